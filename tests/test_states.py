"""Changes recorded by runs, read over the given table before and after merges."""

import datetime as dt

from pyspark.sql import functions as F

from payrail.plans import claims, runs
from payrail.sources import outbox, states
from payrail.sources.tables import Tables

CLAIM = "claim_id long, state string, sent_on date, note string"


def test_merges_change_no_view(spark, tmp_path):
    target, day = str(tmp_path), dt.date(2020, 1, 1)
    table = spark.createDataFrame([(n, "P", None, f"n{n}") for n in range(6)], CLAIM)
    steps = {"a": [(1, "E", day), (2, "X", None)], "b": [(2, "R", None), (3, "E", day)],
             "c": [(1, "P", None), (4, "E", day)]}
    for attempt, rows in steps.items():
        states.record_changes(spark.createDataFrame(rows, "claim_id long, state string, sent_on date"),
                              target, "monthly_claims", attempt)
    wanted = {0: "PPPPPP", 1: "PEXPPP", 2: "PERE" + "PP", 3: "PPRE" + "EP"}

    def views():
        for n, expected in wanted.items():
            seen = dict(zip(list(steps)[:n], range(1, n + 1)))
            rows = states.table_after(table, target, "monthly_claims", seen).orderBy("claim_id")
            assert "".join(r.state for r in rows.collect()) == expected
            assert rows.columns == table.columns
            assert [r.note for r in rows.collect()] == [f"n{k}" for k in range(6)]

    views()
    states.merge_changes(spark, target, "monthly_claims", {"a": 1, "b": 2})
    states.merge_changes(spark, target, "monthly_claims", {"a": 1, "b": 2})
    assert spark.read.parquet(f"{target}/state/monthly_claims/merges").count() == 1
    views()
    states.merge_changes(spark, target, "monthly_claims", {"a": 1, "b": 2, "c": 3})
    views()
    # A repeated run counts by its new attempt, and rows that arrive later are seen.
    states.record_changes(spark.createDataFrame([(5, "E", day)], "claim_id long, state string,"
                                                                 " sent_on date"),
                          target, "monthly_claims", "b2")
    grown = table.unionByName(spark.createDataFrame([(6, "P", None, "n6")], CLAIM))
    rows = states.table_after(grown, target, "monthly_claims", {"a": 1, "b2": 2, "c": 3})
    assert "".join(r.state for r in rows.orderBy("claim_id").collect()) == "PPXPEEP"


def test_history_replays_to_each_state(spark, sf001):
    src = Tables.of(spark, sf001)
    own = src.monthly_claims.where("comp_type in (1, 2)")
    history = runs.claim_state_history(spark, sf001).cache()
    assert history.groupBy("run", "claim_id").count().where("count > 1").count() == 0
    for number, day in enumerate(runs.HISTORY_DATES, 1):
        moved = claims.claim_next_states(own, src.people, day)
        rows = history.where(F.col("run") == number).drop("run")
        expected = moved.where("old_state <> new_state").select(
            "claim_id", "old_state", "new_state", "sent_on")
        assert rows.count() == expected.count()
        assert rows.exceptAll(expected).count() == 0
        own = moved.withColumn("state", F.col("new_state")).select(*own.columns).checkpoint()
    assert history.where("run = 1").count() > 0 and history.where("run > 1").count() > 0


def test_repeated_run_records_nothing_twice(spark, sf001, tmp_path):
    target, window = str(tmp_path), (dt.datetime(2020, 6, 1), dt.datetime(2020, 7, 1))
    for _ in range(2):
        runs.run_overtime(spark, sf001, target, "r1", *window, dt.date(2020, 7, 15))
        outbox.merge_state(spark, target, "monthly_claims")
    changes = outbox.recorded_changes(spark, target, "monthly_claims")
    assert changes.count() == changes.select("claim_id").distinct().count() > 0
