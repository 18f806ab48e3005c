"""The payroll side's row layout: what every published row must have, whatever its feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrail.functions.dates import as_date
from payrail.functions.text import digits_only, pad_month

REQUIRED = ("doc_number", "period_year", "period_month", "pay_code", "quantity")

# Feeds name their amounts differently; the first of these columns is the quantity.
AMOUNTS = ("quantity", "amount", "hours", "assigned_hours")
# Pay code of rows that describe an appointment and pay nothing themselves.
NO_PAY_CODE = "0"


def payroll_rows(rows: DataFrame, people: DataFrame, as_of) -> DataFrame:
    """A feed's rows with every column that payroll requires; their own columns stay.

    Documents come from ``people`` where the feed names persons only. Persons missing there get
    no row. Rows without a period belong to the month of ``as_of``.
    """
    columns, day = rows.columns, as_date(as_of)
    if "doc_number" not in columns:
        rows = rows.join(people.select("person_id", "doc_country", "doc_type", "doc_number"),
                         "person_id")
    amount = next(c for c in AMOUNTS if c in columns)
    year, month = ((F.col(c) if c in columns else F.lit(value)).cast("string") for c, value in (
        ("period_year", day.year), ("period_month", day.month)))
    return rows.withColumns({
        "period_year": year, "period_month": pad_month(month),
        "pay_code": F.col("pay_code") if "pay_code" in columns else F.lit(NO_PAY_CODE),
        "quantity": F.col(amount).cast("decimal(9,2)")})


def conform(rows: DataFrame) -> DataFrame:
    """Rows with documents as digits, empty where there are none. Required columns must exist."""
    missing = [c for c in REQUIRED if c not in rows.columns]
    if missing:
        raise ValueError(f"payroll rows lack {', '.join(missing)}")
    return rows.withColumn("doc_number", F.coalesce(
        digits_only(F.col("doc_number").cast("string")), F.lit("")))
