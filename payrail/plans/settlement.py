"""Amounts that must meet: refunds with their charges, and HR's claims with what payroll accepted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrail.functions.text import digits_only
from payrail.operators.ledger import signed_quantity
from payrail.plans.claims import OVERTIME, PER_DIEM
from payrail.sources.tables import Tables

SETTLED_WITHIN = ["doc_number", "pay_code", "unit"]
MONEY = "decimal(18,2)"
# Longest document that fits a 64-bit integer.
LONGEST_DOCUMENT = 18


def settle_first_in_first_out(rows: DataFrame, keys: list[str], id_col: str, quantity: str
                              ) -> DataFrame:
    """Amounts between positive rows (charges) and negative ones (refunds), oldest first.

    Each side's running total cuts the line of money at the ends of its rows. Between two
    neighbouring cuts of both sides lies money of one charge and one refund: those that end
    next. So one ordered pass over a key's rows settles it, without pairing them. Returns
    ``keys``, charge_id, refund_id (NULL where nothing meets the rest) and amount.
    """
    is_charge = F.col(quantity) > 0
    own_side = Window.partitionBy(*keys, is_charge).orderBy(id_col) \
        .rowsBetween(Window.unboundedPreceding, 0)
    cuts = rows.where(F.col(quantity) != 0).select(
        *keys, F.when(is_charge, F.col(id_col)).alias("charge"),
        F.when(~is_charge, F.col(id_col)).alias("refund"),
        F.sum(F.abs(quantity)).over(own_side).cast(MONEY).alias("total"))
    line = Window.partitionBy(*keys).orderBy("total", F.col("charge").isNull())
    onward = line.rowsBetween(0, Window.unboundedFollowing)
    return cuts.select(
        *keys, F.first("charge", ignorenulls=True).over(onward).alias("charge_id"),
        F.first("refund", ignorenulls=True).over(onward).alias("refund_id"),
        (F.col("total") - F.coalesce(F.lag("total").over(line), F.lit(0))).cast(MONEY)
        .alias("amount")).where(F.col("amount") > 0)


def refund_settlement(spark: SparkSession, root) -> DataFrame:
    """Absence refunds settled against deductions, with open charges and unused refunds."""
    src = Tables.of(spark, root)
    rows = src.payroll_outbox.where(
        (F.col("feed") == "mu") & ~F.col("result").eqNullSafe(F.lit("ERROR")))
    return settle_first_in_first_out(rows, SETTLED_WITHIN, "outbox_id", "quantity").select(
        "charge_id", "refund_id", "amount")


def _document(col: Column) -> Column:
    digits = digits_only(col)
    return F.when(F.length(digits).between(1, LONGEST_DOCUMENT), digits.cast("bigint"))


def paid_claims_reconciliation(spark: SparkSession, root) -> DataFrame:
    """Months in which payroll accepted other amounts than HR's sent claims add up to."""
    src = Tables.of(spark, root)
    month = ["person_id", "comp_type", "claim_year", "claim_month"]
    claimed = (src.monthly_claims.where((F.col("state") == "E") & F.col("comp_type").isin(OVERTIME, PER_DIEM))
               .groupBy(*month)
               .agg(F.sum(signed_quantity("quantity", F.col("movement_type") == "E")).alias("hr")))
    hr = claimed.join(src.people.select("person_id", "doc_number"), "person_id").select(
        F.when(F.col("comp_type") == OVERTIME, "he").otherwise("vi").alias("feed"),
        _document(F.col("doc_number")).alias("person_doc"), F.col("claim_year").alias("year"),
        F.col("claim_month").alias("month"), "hr", F.lit(0).alias("payroll"))
    payroll = src.payroll_outbox.where(F.col("feed").isin("he", "vi") & (F.col("result") == "OK")).select(
        "feed", _document(F.col("doc_number")).alias("person_doc"),
        F.col("period_year").try_cast("int").alias("year"),
        F.col("period_month").try_cast("int").alias("month"), F.lit(0).alias("hr"),
        F.col("quantity").alias("payroll"))
    keys = ["feed", "person_doc", "year", "month"]
    return (hr.unionByName(payroll).dropna(subset=keys).groupBy(*keys)
            .agg(F.sum("hr").cast(MONEY).alias("hr_quantity"),
                 F.sum("payroll").cast(MONEY).alias("payroll_quantity"))
            .where(F.col("hr_quantity") != F.col("payroll_quantity"))
            .withColumn("difference", (F.col("payroll_quantity") - F.col("hr_quantity")).cast(MONEY)))


# DuckDB statements stating what the jobs above return.
REFUND_SETTLEMENT_SQL = """
WITH r AS (
  SELECT *, coalesce(doc_number, '-') || '|' || coalesce(pay_code, '-') || '|' || coalesce(unit, '-') AS k
  FROM payroll_outbox WHERE feed = 'mu' AND coalesce(result, '') <> 'ERROR'),
c AS (
  SELECT k, outbox_id, quantity AS q,
         sum(quantity) OVER (PARTITION BY k ORDER BY outbox_id) AS hi FROM r WHERE quantity > 0),
f AS (
  SELECT k, outbox_id, -quantity AS q,
         sum(-quantity) OVER (PARTITION BY k ORDER BY outbox_id) AS hi FROM r WHERE quantity < 0),
met AS (
  SELECT c.k, c.outbox_id AS charge_id, f.outbox_id AS refund_id,
         least(c.hi, f.hi) - greatest(c.hi - c.q, f.hi - f.q) AS amount
  FROM c JOIN f ON f.k = c.k AND f.hi - f.q < c.hi AND c.hi - c.q < f.hi)
SELECT charge_id, refund_id, CAST(amount AS DECIMAL(18,2)) AS amount FROM met
UNION ALL
SELECT c.outbox_id, NULL, CAST(c.q - coalesce(m.amount, 0) AS DECIMAL(18,2))
FROM c LEFT JOIN (SELECT charge_id, sum(amount) AS amount FROM met GROUP BY charge_id) m
  ON m.charge_id = c.outbox_id WHERE c.q > coalesce(m.amount, 0)
UNION ALL
SELECT NULL, f.outbox_id, CAST(f.q - coalesce(m.amount, 0) AS DECIMAL(18,2))
FROM f LEFT JOIN (SELECT refund_id, sum(amount) AS amount FROM met GROUP BY refund_id) m
  ON m.refund_id = f.outbox_id WHERE f.q > coalesce(m.amount, 0)
"""

PAID_CLAIMS_RECONCILIATION_SQL = """
WITH hr AS (
  SELECT CASE c.comp_type WHEN 1 THEN 'he' ELSE 'vi' END AS feed,
         regexp_replace(p.doc_number, '[^0-9]', '', 'g') AS d, c.claim_year AS y, c.claim_month AS m,
         CASE WHEN c.movement_type = 'E' THEN -c.quantity ELSE c.quantity END AS q
  FROM monthly_claims c JOIN people p ON p.person_id = c.person_id
  WHERE c.state = 'E' AND c.comp_type IN (1, 2)),
paid AS (
  SELECT feed, regexp_replace(doc_number, '[^0-9]', '', 'g') AS d,
         TRY_CAST(period_year AS INTEGER) AS y, TRY_CAST(period_month AS INTEGER) AS m, quantity AS q
  FROM payroll_outbox WHERE feed IN ('he', 'vi') AND result = 'OK'),
both_sides AS (
  SELECT feed, d, y, m, q AS h, 0 AS p FROM hr UNION ALL SELECT feed, d, y, m, 0, q FROM paid)
SELECT feed, CAST(d AS BIGINT) AS person_doc, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
       CAST(sum(h) AS DECIMAL(18,2)) AS hr_quantity, CAST(sum(p) AS DECIMAL(18,2)) AS payroll_quantity,
       CAST(sum(p) - sum(h) AS DECIMAL(18,2)) AS difference
FROM both_sides WHERE length(d) BETWEEN 1 AND 18 AND y IS NOT NULL AND m IS NOT NULL
GROUP BY feed, CAST(d AS BIGINT), y, m HAVING sum(h) <> sum(p)
"""
