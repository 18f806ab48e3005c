"""Results do not depend on row order or partitioning, and teaching segments of disjoint
leaves do not overlap."""

import pytest
from pyspark.sql import functions as F

from payrail.plans import (
    appointments, benefits, claims, coordination, deductions, positions, reports, teaching,
)
from payrail.sources.tables import TABLE_NAMES, Tables
from tests.oracle import rows_of_spark

JOBS = {
    "overtime_feed": claims.overtime_feed,
    "teaching_hours_feed": teaching.teaching_hours_feed,
    "appointments_feed": appointments.appointments_feed,
    "absence_deductions_feed": deductions.absence_deductions_feed,
    "election_pay_feed": benefits.election_pay_feed,
    "hours_timeline": positions.hours_timeline,
    "coordination_balance": coordination.coordination_balance,
    "latest_teaching_load": reports.latest_teaching_load,
}


def _shuffled(spark, root, partitions, seed):
    plain = Tables.of(spark, root)
    return Tables.from_frames(spark, **{
        name: plain.table(name).orderBy(F.rand(seed)).repartition(partitions)
        for name in TABLE_NAMES})


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_result_whatever_the_partitioning(spark, sf001, name):
    job = JOBS[name]
    expected = sorted(rows_of_spark(job(spark, sf001))[0], key=repr)
    for partitions, seed in ((5, 1), (13, 2)):
        got = sorted(rows_of_spark(job(spark, _shuffled(spark, sf001, partitions, seed)))[0],
                     key=repr)
        assert got == expected, f"{name} differs with {partitions} partitions"


def test_segments_of_one_job_do_not_overlap_between_disjoint_leaves(spark, sf001):
    segs = teaching.leave_split_segments(spark, sf001).where(F.col("kind") != "paid")
    a, b = segs.alias("a"), segs.alias("b")
    overlaps = a.join(b, (F.col("a.job_id") == F.col("b.job_id"))
                      & (F.col("a.kind") == "before") & (F.col("b.kind") == "after")
                      & (F.col("b.seg_from") <= F.col("a.seg_to")))
    assert overlaps.count() == 0
