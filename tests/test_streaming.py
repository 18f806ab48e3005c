"""The claim-total stream survives restarts and repeated deliveries.

The claims are made up for the test.
"""

import tempfile
from decimal import Decimal

from payrail.streaming import claims as stream

SCHEMA = ("claim_id long, person_id long, comp_type int, claim_year int, claim_month int, "
          "quantity decimal(6,2), movement_type string")


def _totals(spark, path):
    return {(r.person_id, r.comp_type, r.claim_year, r.claim_month): (r.net, r.rows)
            for r in spark.read.parquet(path).collect()}


def test_restart_neither_loses_nor_double_counts(spark):
    work = tempfile.mkdtemp(prefix="claims-stream-test-")
    source = f"{work}/claims"
    first = [(1, 7, 1, 2020, 5, Decimal("3.00"), "N"), (2, 7, 1, 2020, 5, Decimal("1.00"), "E"),
             (3, 8, 2, 2020, 6, Decimal("2.50"), "N")]
    second = [(4, 7, 1, 2020, 5, Decimal("4.00"), "N"),
              (1, 7, 1, 2020, 5, Decimal("3.00"), "N"),   # claim 1 delivered again
              (5, 9, 1, 2020, 7, Decimal("0.00"), "N")]
    third = [(6, 8, 2, 2020, 6, Decimal("2.50"), "E"),    # nets person 8 to zero
             (3, 8, 2, 2020, 6, Decimal("2.50"), "N")]    # claim 3 again
    # The claims table is a folder of Parquet files; later deliveries are appended to it.
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(f"{source}/part=1")
    results, checkpoint = f"{work}/totals", f"{work}/checkpoint"
    stream.start_claim_totals(spark, f"{source}/part=1", results, checkpoint).awaitTermination()
    assert _totals(spark, results) == {(7, 1, 2020, 5): (Decimal("2.00"), 2),
                                       (8, 2, 2020, 6): (Decimal("2.50"), 1)}
    # Later files arrive in the same folder; a restarted query picks up only what is new.
    for rows in (second, third):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append") \
            .parquet(f"{source}/part=1")
        stream.start_claim_totals(spark, f"{source}/part=1", results, checkpoint,
                                  max_files_per_trigger=1).awaitTermination()
    # Re-running with nothing new changes nothing.
    stream.start_claim_totals(spark, f"{source}/part=1", results, checkpoint).awaitTermination()
    assert _totals(spark, results) == {(7, 1, 2020, 5): (Decimal("6.00"), 3),
                                       (8, 2, 2020, 6): (Decimal("0.00"), 2),
                                       (9, 1, 2020, 7): (Decimal("0.00"), 1)}
