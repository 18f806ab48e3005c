"""A catalog backed by a loader (as for JDBC) gives the same results as one over a folder."""

from payrail.plans import claims
from payrail.sources.tables import Tables
from tests.oracle import rows_of_spark


def test_loader_catalog_matches_folder(spark, sf001):
    opened = []

    def load(name):
        opened.append(name)
        return spark.read.parquet(f"{sf001}/{name}.parquet")

    by_loader = claims.overtime_feed(spark, Tables(spark, loader=load))
    by_folder = claims.overtime_feed(spark, sf001)
    assert sorted(rows_of_spark(by_loader)[0]) == sorted(rows_of_spark(by_folder)[0])
    assert sorted(opened) == ["monthly_claims", "people"]
