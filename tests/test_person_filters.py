"""A report asked for some people equals the report for everyone, restricted to them."""

import pytest
from pyspark.sql import functions as F

from payrail.plans import positions, reports
from tests.oracle import rows_of_spark

REPORTS = {
    "latest_teaching_load": reports.latest_teaching_load,
    "has_pending": reports.has_pending,
    "monthly_claim_history": reports.monthly_claim_history,
    "deduction_history": reports.deduction_history,
    "transit_history": reports.transit_history,
    "appointment_history": positions.appointment_history,
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_docs_filter_restricts_the_full_report(spark, sf001, name):
    job = REPORTS[name]
    everyone = job(spark, sf001)
    docs = [r.doc_number for r in everyone.select("doc_number").distinct()
            .orderBy("doc_number").limit(3).collect()]
    asked = job(spark, sf001, docs=docs)
    expected = everyone.where(F.col("doc_number").isin(*docs))
    assert sorted(rows_of_spark(asked)[0], key=repr) == sorted(rows_of_spark(expected)[0], key=repr)
    assert len(docs) == 3
