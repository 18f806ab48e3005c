"""Results from answers that arrive bit by bit equal those of the whole table, in any order."""

import pytest
from pyspark.sql import functions as F

from payrail.sources.tables import Tables
from payrail.streaming import answers
from tests.oracle import duck, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("latest_first", [False, True])
def test_arrival_order_does_not_matter(spark, sf001, tmp_path, latest_first):
    src = Tables.of(spark, sf001)
    late = F.col("answered_at") > F.lit("2021-05-15").cast("timestamp_ntz")
    parts = [src.payroll_answers.where(late), src.payroll_answers.where(~late)]
    for part in [*(parts if latest_first else parts[::-1]), parts[0].limit(50)]:  # some come again
        part.coalesce(2).write.mode("append").parquet(f"{tmp_path}/arrivals")
        for query in answers.start_answers_stream(
                spark, f"{tmp_path}/arrivals", src.payroll_outbox, f"{tmp_path}/current",
                f"{tmp_path}/checkpoint", max_files_per_trigger=1):
            query.awaitTermination()
    got = answers.sent_results(spark, src.payroll_outbox, f"{tmp_path}/current")
    wanted, _ = rows_of_sql(duck(sf001), answers.PAYROLL_ANSWERS_SQL)
    assert sorted(rows_of_spark(got)[0]) == sorted(wanted)
    lost = src.payroll_answers.join(src.payroll_outbox, "outbox_id", "left_anti")
    apart = answers.unmatched_answers(spark, f"{tmp_path}/current")
    assert apart.count() == lost.select("answer_id").distinct().count() > 0
