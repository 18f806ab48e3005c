"""Overtime (``he``) and per-diem (``vi``) feeds over the monthly compensation claims.

Both feeds take pending claims of closed months, net amendments against the original
entries per person and month, and hand one payroll row per person and month to the outbox.
The claims' own states move on in the same run: stale claimed rows are rejected, the
claims that were sent become ``E`` and claims of people unknown to payroll stay claimed.

Plan shape: the claims scan carries the pushed-down filters (type, state, year range);
a partial aggregation nets the quantities before the single shuffle on
(person, year, month), and only the netted rows meet ``people``. A person holding a third of
all claims costs one partial sum per map task, not one hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.functions.dates import as_date, closing_cutoff
from payrail.functions.text import pad_month
from payrail.operators.ledger import signed_quantity
from payrail.plans.params import AS_OF, sql_date
from payrail.sources.tables import Tables

OVERTIME = 1
PER_DIEM = 2
TRANSIT_PASS = 3

OVERTIME_PAY_CODE = "613013"
PER_DIEM_PAY_CODE = "733481"

# The first claim month either feed pays.
FIRST_CLAIM_MONTH = (2019, 4)


def _cutoff_month(as_of) -> int:
    cutoff = closing_cutoff(as_of)
    return cutoff.year * 100 + cutoff.month


def _claim_month(c: DataFrame | None = None) -> Column:
    return F.col("claim_year") * 100 + F.col("claim_month")


def eligible_claims(claims: DataFrame, comp_type: int, as_of) -> DataFrame:
    """Pending claims of one type whose month is closed at ``as_of``."""
    cutoff = closing_cutoff(as_of)
    first = FIRST_CLAIM_MONTH[0] * 100 + FIRST_CLAIM_MONTH[1]
    return claims.where(
        (F.col("comp_type") == comp_type)
        & (F.col("state") == "P")
        # Raw bounds on the year reach the Parquet reader; the month test refines them.
        & (F.col("claim_year") >= FIRST_CLAIM_MONTH[0])
        & (F.col("claim_year") <= cutoff.year)
        & (_claim_month() >= first)
        & (_claim_month() < _cutoff_month(as_of))
    )


def _with_documents(netted: DataFrame, people: DataFrame) -> DataFrame:
    docs = people.select("person_id", "doc_country", "doc_type", "doc_number")
    return netted.join(docs, "person_id", "inner")


def overtime_feed(spark: SparkSession, root, as_of=AS_OF) -> DataFrame:
    """Net pending overtime per person and closed month, as payroll rows (code 613013)."""
    src = Tables.of(spark, root)
    netted = (
        eligible_claims(src.monthly_claims, OVERTIME, as_of)
        .groupBy("person_id", "claim_year", "claim_month")
        .agg(F.sum(signed_quantity("quantity", F.col("movement_type") == "E")).alias("quantity"))
    )
    return _with_documents(netted, src.people).select(
        "person_id", "doc_country", "doc_type", "doc_number",
        F.col("claim_year").cast("string").alias("period_year"),
        pad_month(F.col("claim_month")).alias("period_month"),
        F.lit(OVERTIME_PAY_CODE).alias("pay_code"),
        F.col("quantity").cast("decimal(9,2)").alias("quantity"),
    )


def per_diem_feed(spark: SparkSession, root, as_of=AS_OF) -> DataFrame:
    """Net pending per diems per person, closed month and common/other kind (code 733481).

    Claims without a header are settled like the others but give no payroll row.
    """
    src = Tables.of(spark, root)
    netted = (
        eligible_claims(src.monthly_claims, PER_DIEM, as_of)
        .where(F.col("header_id").isNotNull())
        .withColumn("common", F.when(F.col("header_kind") == "CO", 1).otherwise(0))
        .groupBy("person_id", "claim_year", "claim_month", "common")
        .agg(F.sum(signed_quantity("quantity", F.col("movement_type") == "E")).alias("quantity"))
    )
    return _with_documents(netted, src.people).select(
        "person_id", "doc_country", "doc_type", "doc_number",
        F.col("claim_year").cast("string").alias("period_year"),
        F.col("claim_month").cast("string").alias("period_month"),
        F.col("common").cast("int").alias("common"),
        F.lit(PER_DIEM_PAY_CODE).alias("pay_code"),
        F.col("quantity").cast("decimal(9,2)").alias("quantity"),
    )


def claim_next_states(claims: DataFrame, people: DataFrame, as_of,
                      comp_types=(OVERTIME, PER_DIEM)) -> DataFrame:
    """Every claim with its next state after the listed feeds ran at ``as_of``.

    Claimed (X) rows are rejected first, those of another feed excepted; eligible pending claims
    of the listed types become sent (E, stamped with as_of) when payroll knows the person, else
    claimed.
    """
    known = people.select("person_id").distinct().withColumn("_known", F.lit(True))
    first = FIRST_CLAIM_MONTH[0] * 100 + FIRST_CLAIM_MONTH[1]
    eligible = (
        F.col("comp_type").isin(*comp_types)
        & (F.col("state") == "P")
        & (_claim_month() >= first)
        & (_claim_month() < _cutoff_month(as_of))
    )
    new_state = (
        F.when((F.col("state") == "X") & ~F.col("comp_type").isin(
            *{OVERTIME, PER_DIEM}.difference(comp_types)), F.lit("R"))
        .when(eligible & F.col("_known").isNotNull(), F.lit("E"))
        .when(eligible, F.lit("X"))
        .otherwise(F.col("state"))
    )
    return (
        claims.join(known, "person_id", "left")
        .withColumn("old_state", F.col("state"))
        .withColumn("new_state", new_state)
        .withColumn(
            "sent_on",
            F.when((F.col("new_state") == "E") & (F.col("old_state") != "E"),
                   F.lit(as_date(as_of))).otherwise(F.col("sent_on")),
        )
        .drop("_known")
    )


def claim_state_transitions(spark: SparkSession, root, as_of=AS_OF) -> DataFrame:
    """Next state of each overtime and per-diem claim after a run of both feeds."""
    src = Tables.of(spark, root)
    return (
        claim_next_states(src.monthly_claims, src.people, as_of)
        .where(F.col("comp_type").isin(OVERTIME, PER_DIEM))
        .select("claim_id", "old_state", "new_state", F.col("sent_on").cast("date"))
    )


def changed_claims(spark: SparkSession, root, as_of=AS_OF,
                   comp_types=(OVERTIME, PER_DIEM)) -> DataFrame:
    """The claims whose state changes when the feeds of ``comp_types`` run, in their new state."""
    src = Tables.of(spark, root)
    return (claim_next_states(src.monthly_claims, src.people, as_of, comp_types)
            .where(F.col("new_state") != F.col("old_state"))
            .select("claim_id", "old_state", F.col("new_state").alias("state"),
                    F.col("sent_on").cast("date")))


def _cutoff_sql(as_of) -> str:
    return str(_cutoff_month(as_of))


# DuckDB statements stating what the jobs above return for the example run.
OVERTIME_FEED_SQL = f"""
SELECT c.person_id, p.doc_country, p.doc_type, p.doc_number,
       CAST(c.claim_year AS VARCHAR) AS period_year,
       lpad(CAST(c.claim_month AS VARCHAR), 2, '0') AS period_month,
       '613013' AS pay_code,
       CAST(SUM(CASE WHEN c.movement_type = 'E' THEN -c.quantity ELSE c.quantity END) AS DECIMAL(9,2)) AS quantity
FROM monthly_claims c JOIN people p ON p.person_id = c.person_id
WHERE c.comp_type = 1 AND c.state = 'P'
  AND c.claim_year * 100 + c.claim_month >= 201904
  AND c.claim_year * 100 + c.claim_month < {_cutoff_sql(AS_OF)}
GROUP BY c.person_id, p.doc_country, p.doc_type, p.doc_number, c.claim_year, c.claim_month
"""

PER_DIEM_FEED_SQL = f"""
SELECT c.person_id, p.doc_country, p.doc_type, p.doc_number,
       CAST(c.claim_year AS VARCHAR) AS period_year,
       CAST(c.claim_month AS VARCHAR) AS period_month,
       CAST(CASE WHEN c.header_kind = 'CO' THEN 1 ELSE 0 END AS INTEGER) AS common,
       '733481' AS pay_code,
       CAST(SUM(CASE WHEN c.movement_type = 'E' THEN -c.quantity ELSE c.quantity END) AS DECIMAL(9,2)) AS quantity
FROM monthly_claims c JOIN people p ON p.person_id = c.person_id
WHERE c.comp_type = 2 AND c.state = 'P' AND c.header_id IS NOT NULL
  AND c.claim_year * 100 + c.claim_month >= 201904
  AND c.claim_year * 100 + c.claim_month < {_cutoff_sql(AS_OF)}
GROUP BY ALL
"""

CLAIM_STATE_TRANSITIONS_SQL = f"""
SELECT c.claim_id, c.state AS old_state,
       CASE WHEN c.state = 'X' THEN 'R'
            WHEN c.state = 'P' AND c.claim_year * 100 + c.claim_month >= 201904
                 AND c.claim_year * 100 + c.claim_month < {_cutoff_sql(AS_OF)}
            THEN CASE WHEN EXISTS (SELECT 1 FROM people p WHERE p.person_id = c.person_id)
                      THEN 'E' ELSE 'X' END
            ELSE c.state END AS new_state,
       CASE WHEN c.state = 'P' AND c.claim_year * 100 + c.claim_month >= 201904
                 AND c.claim_year * 100 + c.claim_month < {_cutoff_sql(AS_OF)}
                 AND EXISTS (SELECT 1 FROM people p WHERE p.person_id = c.person_id)
            THEN {sql_date(AS_OF)} ELSE c.sent_on END AS sent_on
FROM monthly_claims c
WHERE c.comp_type IN (1, 2)
"""
