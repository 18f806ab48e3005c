"""Reports over the payroll outbox and the person tables.

The person reports are computed for everyone at once (a ``docs`` filter narrows them when
one person is asked for). "Newest load" and "not superseded" questions are answered with
grouped aggregates joined back to the rows, not with per-person windows: a person holding a
third of all outbox rows then costs partial aggregates spread over every map task instead of
one task that sorts all of their rows, and the join back is skew-split by AQE.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrail.functions.dates import current_years, lit_date
from payrail.functions.text import clean_document, clean_message, check_digit, digits_only, \
    document_number
from payrail.operators.temporal import not_superseded
from payrail.plans.params import AS_OF, EPOCH, sql_date
from payrail.sources.tables import Tables

# Results payroll writes back that count as an answer to a row.
KNOWN_RESULTS = ("", "OK", "ERROR", "PE")

# Example page of the person search.
SEARCH_NEEDLE = "error"
SEARCH_PAGE = 2
SEARCH_SIZE = 25
# Width of the number ranges in which rows are counted to find a page.
PAGE_RANGE = 10_000


def _known_result(col: Column) -> Column:
    return col.isNull() | col.isin(*KNOWN_RESULTS)


def _for_docs(outbox: DataFrame, docs) -> DataFrame:
    """The outbox rows of the requested documents (digit strings); everyone when empty.
    The filter is on a raw column, so it reaches the scan."""
    docs = [str(d) for d in (docs or ())]
    return outbox.where(F.col("doc_number").isin(*docs)) if docs else outbox


def _since_epoch(df: DataFrame, epoch=EPOCH) -> DataFrame:
    return df.where(F.col("load_date") >= lit_date(epoch))


def pending_summary(spark: SparkSession, root) -> DataFrame:
    """Rows waiting for payroll per feed and load date: distinct people and row count."""
    src = Tables.of(spark, root)
    loaded_unprocessed = F.col("load_date").isNotNull() & F.col("processed_date").isNull()
    pending = (
        (F.col("feed").isin("dd", "he", "vi", "ia", "ce") & loaded_unprocessed)
        | ((F.col("feed") == "di") & loaded_unprocessed & (F.col("result") == "PE"))
        | ((F.col("feed") == "mu") & (F.col("result") == "PE"))
    )
    return (src.payroll_outbox.where(pending)
            .groupBy("feed", "load_date")
            .agg(F.count_distinct("doc_number").alias("people"), F.count("*").alias("rows")))


def _teaching_loads(outbox: DataFrame) -> DataFrame:
    return outbox.where((F.col("feed") == "dd") & (F.col("tombstone") == 0)
                        & F.col("load_date").isNotNull())


def newest_teaching_load(outbox: DataFrame) -> DataFrame:
    """Per document, the winning row of its newest ``dd`` load.

    Ranked by load date (newest first), unprocessed before processed, then lot (highest
    first, NULL last). One grouped ``max`` of a struct: partial aggregation, no sort.
    """
    rows = _teaching_loads(outbox)
    return rows.groupBy("doc_number").agg(
        F.max(F.struct(F.col("load_date"), F.col("processed_date").isNull().alias("unprocessed"),
                       F.col("lot"), F.col("processed_date"))).alias("w")
    ).select("doc_number", F.col("w.load_date").alias("w_load_date"),
             F.col("w.unprocessed").alias("w_unprocessed"), F.col("w.lot").alias("w_lot"),
             F.col("w.processed_date").alias("w_processed_date"))


def latest_teaching_load(spark: SparkSession, root, docs=()) -> DataFrame:
    """Each person's newest classroom-hours load: rows, total hours and job ids."""
    src = Tables.of(spark, root)
    outbox = _for_docs(src.payroll_outbox, docs)
    rows = _teaching_loads(outbox)
    winners = newest_teaching_load(outbox)
    in_load = F.when(
        F.col("w_unprocessed"),
        F.col("processed_date").isNull() & (F.col("load_date") == F.col("w_load_date")),
    ).otherwise(
        (F.col("processed_date") == F.col("w_processed_date"))
        & (F.col("lot").isNull() | (F.col("lot") == F.col("w_lot")))
    )
    return (
        rows.join(winners, "doc_number", "inner").where(in_load)
        .groupBy("doc_number", "w_load_date", "w_unprocessed")
        .agg(F.count("*").alias("rows"), F.sum("quantity").alias("hours"),
             F.array_sort(F.collect_set("job_id")).alias("job_ids"))
        .select("doc_number", F.col("w_load_date").alias("load_date"),
                F.col("w_unprocessed").alias("pending"), "rows",
                F.col("hours").cast("decimal(19,2)").alias("hours"),
                F.col("job_ids").cast("array<bigint>").alias("job_ids"))
    )


def has_pending(spark: SparkSession, root, docs=()) -> DataFrame:
    """Whether each person's newest classroom-hours load still waits for payroll."""
    src = Tables.of(spark, root)
    return newest_teaching_load(_for_docs(src.payroll_outbox, docs)).select(
        "doc_number", F.col("w_unprocessed").alias("pending"))


def _current_year_rows(outbox: DataFrame, feeds, as_of, epoch=EPOCH) -> DataFrame:
    years = current_years(as_of)
    return _since_epoch(outbox.where(F.col("feed").isin(*feeds)), epoch).where(
        F.col("period_year").try_cast("int").isin(*years))


def monthly_claim_history(spark: SparkSession, root, as_of=AS_OF, docs=()) -> DataFrame:
    """Current-year overtime and per-diem rows with a positive quantity."""
    src = Tables.of(spark, root)
    return _current_year_rows(_for_docs(src.payroll_outbox, docs), ("he", "vi"), as_of).where(
        F.col("quantity") > 0).select(
        "outbox_id", "feed", "doc_number",
        F.col("period_year").try_cast("int").alias("period_year"),
        F.col("period_month").try_cast("int").alias("period_month"),
        F.col("quantity").cast("decimal(9,2)"), "result")


def deduction_history(spark: SparkSession, root, as_of=AS_OF, docs=()) -> DataFrame:
    """Current-year non-zero absence deductions with site name and amount text ('2.00 H')."""
    src = Tables.of(spark, root)
    names = (src.sites.where(F.col("payroll_code").isNotNull())
             .groupBy(F.trim("payroll_code").alias("code"))
             .agg(F.min("site_name").alias("site_name")))
    rows = _current_year_rows(_for_docs(src.payroll_outbox, docs), ("mu",), as_of).where(F.col("quantity") != 0)
    return rows.join(names, F.trim(rows["site_code"]) == names["code"], "left").select(
        "outbox_id", "doc_number", "site_name", "pay_code",
        F.when(F.col("unit").isNotNull(),
               F.concat(F.col("quantity").cast("decimal(9,2)").cast("string"), F.lit(" "),
                        F.col("unit"))).alias("amount"),
        "result")


def transit_history(spark: SparkSession, root, as_of=AS_OF, docs=()) -> DataFrame:
    """Current-year transit benefit entries (positive code only)."""
    src = Tables.of(spark, root)
    return _current_year_rows(_for_docs(src.payroll_outbox, docs), ("ia",), as_of).where(
        F.col("pay_code") == "740016").select(
        "outbox_id", "doc_number",
        F.col("period_year").try_cast("int").alias("period_year"),
        F.col("period_month").try_cast("int").alias("period_month"),
        F.col("quantity").cast("decimal(9,2)"), "result")


def teaching_errors(spark: SparkSession, root, epoch=EPOCH) -> DataFrame:
    """Classroom-hours errors that no later load supersedes, per person and load date.

    A row supersedes an error of the same person when its load date is later, or equal
    with a NULL or higher lot. Only errors on a person's newest load date can survive, and
    only with the highest lot of that date when no row of that date has a NULL lot.
    """
    src = Tables.of(spark, root)
    rows = _since_epoch(src.payroll_outbox.where(F.col("feed") == "dd"), epoch)
    per_day = rows.groupBy("doc_number", "load_date").agg(
        F.max("lot").alias("max_lot"), F.count_if(F.col("lot").isNull()).alias("null_lots"))
    newest = rows.groupBy("doc_number").agg(F.max("load_date").alias("load_date"))
    survivors = per_day.join(newest, ["doc_number", "load_date"], "inner").where(
        (F.col("null_lots") == 0) & F.col("max_lot").isNotNull())
    errors = rows.where(F.col("result").isNotNull() & ~F.col("result").isin("OK", "PE")
                        & (F.col("tombstone") == 0))
    return (errors.join(survivors, ["doc_number", "load_date"], "inner")
            .where(F.col("lot") == F.col("max_lot"))
            .groupBy("doc_number", "load_date").agg(F.count("*").alias("errors")))


def unsuperseded_errors(rows: DataFrame, keys: list[str], known_only: bool) -> DataFrame:
    """Error rows with no later row (higher outbox_id) sharing all ``keys``.

    NULL keys never match, so errors with a NULL key part always stay. With
    ``known_only`` only rows of a known result can supersede.
    """
    candidates = rows.where(_known_result(F.col("result"))) if known_only else rows
    return not_superseded(rows.where(F.col("result") == "ERROR"), candidates, keys)


def _count_errors(errors: DataFrame, by: list[str]) -> DataFrame:
    return errors.groupBy(*by).agg(F.max("load_date").alias("last_load"),
                                   F.count("*").alias("errors"))


def appointment_errors(spark: SparkSession, root, epoch=EPOCH) -> DataFrame:
    """Unresolved appointment errors per person: no later known-result row for the same
    job, start and status (NULL status read as 0)."""
    src = Tables.of(spark, root)
    rows = _since_epoch(src.payroll_outbox.where(F.col("feed") == "di"), epoch) \
        .withColumn("status0", F.coalesce(F.col("status"), F.lit(0)))
    errors = unsuperseded_errors(rows, ["job_id", "start_date", "status0"], known_only=True)
    return _count_errors(errors, ["doc_number"])


def monthly_claim_errors(spark: SparkSession, root, epoch=EPOCH) -> DataFrame:
    """Unresolved overtime and per-diem errors per feed and person."""
    src = Tables.of(spark, root)
    rows = _since_epoch(src.payroll_outbox.where(F.col("feed").isin("he", "vi")), epoch)
    errors = unsuperseded_errors(rows, ["feed", "doc_number", "period_year", "period_month"],
                                 known_only=True)
    return _count_errors(errors, ["feed", "doc_number"])


def ledger_errors(spark: SparkSession, root, epoch=EPOCH) -> DataFrame:
    """Unresolved deduction and transit errors per feed and person."""
    src = Tables.of(spark, root)
    rows = _since_epoch(src.payroll_outbox, epoch)
    mu = unsuperseded_errors(
        rows.where(F.col("feed") == "mu"),
        ["feed", "doc_number", "position_number", "site_code", "period_year", "period_month",
         "pay_code"], known_only=False)
    ia = unsuperseded_errors(
        rows.where(F.col("feed") == "ia"),
        ["feed", "doc_number", "position_number", "period_year", "period_month", "pay_code"],
        known_only=False)
    return _count_errors(mu.unionByName(ia), ["feed", "doc_number"])


def person_names(spark: SparkSession, root) -> DataFrame:
    """National documents (country UY, type CI) resolved to full names."""
    src = Tables.of(spark, root)
    return (src.people.where((F.col("doc_country") == "UY") & (F.col("doc_type") == "CI"))
            .select("person_id", digits_only(F.col("doc_number")).alias("doc"), "full_name")
            .where(F.col("doc") != ""))


def clean_documents(spark: SparkSession, root) -> DataFrame:
    """Typed documents validated and split into number and check digit."""
    src = Tables.of(spark, root)
    digits = clean_document(F.col("doc_number"))
    return src.people.select("person_id", digits.alias("digits")).select(
        "person_id", "digits", document_number(F.col("digits")).alias("number"),
        check_digit(F.col("digits")).alias("check_digit"))


def clean_messages(spark: SparkSession, root) -> DataFrame:
    """Payroll messages shortened for display."""
    src = Tables.of(spark, root)
    return src.payroll_outbox.select("outbox_id", clean_message(F.col("message")).alias("clean"))


def sorted_page(rows: DataFrame, day: str, number: str, page: int, size: int) -> DataFrame:
    """One page of ``rows`` by ``day`` descending (NULL last) and the unique ``number``, with ``pos``.

    Rows are counted in ranges that follow this order: a day's rows by thousands of ``number``.
    The counts tell in which ranges the page lies, and only their rows are numbered. So the page
    ten thousand puts no more rows in a task than the first.
    """
    last = page * size
    ranged = rows.withColumn("_range", F.floor(F.col(number) / PAGE_RANGE))
    counts = ranged.groupBy(day, "_range").agg(F.count("*").alias("_n"))
    within = Window.partitionBy(day).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each day of the calendar.
    days = counts.groupBy(F.col(day).alias("_day")).agg(F.sum("_n").alias("_of_day"))
    newer = Window.orderBy(F.desc_nulls_last("_day")).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        counts.withColumn("_earlier", F.coalesce(F.sum("_n").over(within), F.lit(0)))
        .join(days.withColumn("_newer", F.coalesce(F.sum("_of_day").over(newer), F.lit(0))),
              F.col(day).eqNullSafe(F.col("_day")))
        .select("_day", F.col("_range").alias("_chosen"), "_n",
                (F.col("_newer") + F.col("_earlier")).alias("_before"))
        .where((F.col("_before") < last) & (F.col("_before") + F.col("_n") > last - size)))
    place = F.row_number().over(Window.partitionBy("_day", "_range").orderBy(number))
    return (ranged.join(starts, F.col(day).eqNullSafe(F.col("_day"))
                        & (F.col("_range") == F.col("_chosen")))
            .withColumn("pos", (F.col("_before") + place).cast("bigint"))
            .where((F.col("pos") > last - size) & (F.col("pos") <= last))
            .orderBy("pos").limit(size).select("pos", *rows.columns))


def report_search_page(spark: SparkSession, root, needle: str = SEARCH_NEEDLE,
                       page: int = SEARCH_PAGE, size: int = SEARCH_SIZE) -> DataFrame:
    """One page of the outbox search: rows matching the text, newest load first."""
    src = Tables.of(spark, root)
    rows = src.payroll_outbox
    if needle:
        n = F.lit(needle.lower())
        rows = rows.where(F.coalesce(F.contains(F.lower("doc_number"), n), F.lit(False))
                          | F.coalesce(F.contains(F.lower("pay_code"), n), F.lit(False))
                          | F.coalesce(F.contains(F.lower("message"), n), F.lit(False)))
    return sorted_page(rows.select("outbox_id", "doc_number", "pay_code", "load_date", "message"),
                       "load_date", "outbox_id", page, size)


def discard_pending(spark: SparkSession, root, docs=None) -> DataFrame:
    """Outbox rows removed before restating people: their unprocessed ``dd``/``di`` rows.

    ``docs`` are document digit strings. Without them, the people are those with
    unresolved classroom-hours errors, the same default as the restatement.
    """
    src = Tables.of(spark, root)
    ob = src.payroll_outbox
    base = ob.where(F.col("feed").isin("dd", "di") & F.col("processed_date").isNull())
    if docs is None:
        requested = teaching_errors(src.spark, src).select(
            F.col("doc_number").alias("_doc")).distinct()
    else:
        requested = src.spark.createDataFrame([(str(d),) for d in docs], "_doc string")
    rows = base.join(requested, digits_only(base["doc_number"]) == requested["_doc"],
                     "left_semi")
    return rows.select("outbox_id", "feed", "doc_number")


_AS_OF = sql_date(AS_OF)
_YEARS = ", ".join(str(y) for y in current_years(AS_OF))
_EP = sql_date(EPOCH)
_KNOWN_S = "(s.result IS NULL OR s.result IN ('', 'OK', 'ERROR', 'PE'))"

# DuckDB statements stating what the reports above return for the example run.
PENDING_SUMMARY_SQL = """
SELECT feed, load_date, count(DISTINCT doc_number) AS people, count(*) AS rows FROM payroll_outbox
WHERE (feed IN ('dd', 'he', 'vi', 'ia', 'ce') AND load_date IS NOT NULL AND processed_date IS NULL)
   OR (feed = 'di' AND load_date IS NOT NULL AND processed_date IS NULL AND result = 'PE')
   OR (feed = 'mu' AND result = 'PE')
GROUP BY feed, load_date
"""

_WINNER = """
  r AS (SELECT * FROM payroll_outbox WHERE feed = 'dd' AND tombstone = 0 AND load_date IS NOT NULL),
  w AS (
    SELECT * FROM (
      SELECT r.*, row_number() OVER (PARTITION BY doc_number
        ORDER BY load_date DESC, (processed_date IS NULL) DESC, lot DESC NULLS LAST) AS rk FROM r) x
    WHERE rk = 1)
"""

LATEST_TEACHING_LOAD_SQL = f"""
WITH {_WINNER}
SELECT w.doc_number, w.load_date, w.processed_date IS NULL AS pending, count(*) AS rows,
       CAST(sum(r.quantity) AS DECIMAL(19,2)) AS hours,
       coalesce(list_sort(list_distinct(list(r.job_id) FILTER (WHERE r.job_id IS NOT NULL))), []) AS job_ids
FROM w JOIN r ON r.doc_number = w.doc_number
WHERE (w.processed_date IS NULL AND r.processed_date IS NULL AND r.load_date = w.load_date)
   OR (w.processed_date IS NOT NULL AND r.processed_date = w.processed_date
       AND (r.lot IS NULL OR r.lot = w.lot))
GROUP BY w.doc_number, w.load_date, w.processed_date IS NULL
"""

HAS_PENDING_SQL = f"""
WITH {_WINNER}
SELECT doc_number, processed_date IS NULL AS pending FROM w
"""

MONTHLY_CLAIM_HISTORY_SQL = f"""
SELECT outbox_id, feed, doc_number, TRY_CAST(period_year AS INTEGER) AS period_year,
       TRY_CAST(period_month AS INTEGER) AS period_month, CAST(quantity AS DECIMAL(9,2)) AS quantity, result
FROM payroll_outbox
WHERE feed IN ('he', 'vi') AND quantity > 0 AND load_date >= {_EP}
  AND TRY_CAST(period_year AS INTEGER) IN ({_YEARS})
"""

DEDUCTION_HISTORY_SQL = f"""
SELECT o.outbox_id, o.doc_number,
       (SELECT min(s.site_name) FROM sites s WHERE trim(s.payroll_code) = trim(o.site_code)) AS site_name,
       o.pay_code,
       CASE WHEN o.unit IS NULL THEN NULL
            ELSE CAST(CAST(o.quantity AS DECIMAL(9,2)) AS VARCHAR) || ' ' || o.unit END AS amount,
       o.result
FROM payroll_outbox o
WHERE o.feed = 'mu' AND o.quantity <> 0 AND o.load_date >= {_EP}
  AND TRY_CAST(o.period_year AS INTEGER) IN ({_YEARS})
"""

TRANSIT_HISTORY_SQL = f"""
SELECT outbox_id, doc_number, TRY_CAST(period_year AS INTEGER) AS period_year,
       TRY_CAST(period_month AS INTEGER) AS period_month, CAST(quantity AS DECIMAL(9,2)) AS quantity, result
FROM payroll_outbox
WHERE feed = 'ia' AND pay_code = '740016' AND load_date >= {_EP}
  AND TRY_CAST(period_year AS INTEGER) IN ({_YEARS})
"""

TEACHING_ERRORS_SQL = f"""
WITH r AS (SELECT * FROM payroll_outbox WHERE feed = 'dd' AND load_date >= {_EP})
SELECT e.doc_number, e.load_date, count(*) AS errors
FROM r e
WHERE e.result IS NOT NULL AND e.result NOT IN ('OK', 'PE') AND e.tombstone = 0
  AND NOT EXISTS (SELECT 1 FROM r s WHERE s.doc_number = e.doc_number
                  AND (s.load_date > e.load_date
                       OR (s.load_date = e.load_date AND (s.lot IS NULL OR s.lot > e.lot OR e.lot IS NULL))))
GROUP BY e.doc_number, e.load_date
"""

APPOINTMENT_ERRORS_SQL = f"""
WITH r AS (SELECT * FROM payroll_outbox WHERE feed = 'di' AND load_date >= {_EP})
SELECT e.doc_number, max(e.load_date) AS last_load, count(*) AS errors
FROM r e
WHERE e.result = 'ERROR'
  AND NOT EXISTS (SELECT 1 FROM r s WHERE s.outbox_id > e.outbox_id AND {_KNOWN_S}
                  AND s.job_id = e.job_id AND s.start_date = e.start_date
                  AND coalesce(s.status, 0) = coalesce(e.status, 0))
GROUP BY e.doc_number
"""

MONTHLY_CLAIM_ERRORS_SQL = f"""
WITH r AS (SELECT * FROM payroll_outbox WHERE feed IN ('he', 'vi') AND load_date >= {_EP})
SELECT e.feed, e.doc_number, max(e.load_date) AS last_load, count(*) AS errors
FROM r e
WHERE e.result = 'ERROR'
  AND NOT EXISTS (SELECT 1 FROM r s WHERE s.feed = e.feed AND s.outbox_id > e.outbox_id AND {_KNOWN_S}
                  AND s.doc_number = e.doc_number AND s.period_year = e.period_year
                  AND s.period_month = e.period_month)
GROUP BY e.feed, e.doc_number
"""

LEDGER_ERRORS_SQL = f"""
WITH r AS (SELECT * FROM payroll_outbox WHERE feed IN ('mu', 'ia') AND load_date >= {_EP})
SELECT e.feed, e.doc_number, max(e.load_date) AS last_load, count(*) AS errors
FROM r e
WHERE e.result = 'ERROR'
  AND NOT EXISTS (SELECT 1 FROM r s WHERE s.feed = e.feed AND s.outbox_id > e.outbox_id
                  AND s.doc_number = e.doc_number AND s.position_number = e.position_number
                  AND (e.feed = 'ia' OR s.site_code = e.site_code)
                  AND s.period_year = e.period_year AND s.period_month = e.period_month
                  AND s.pay_code = e.pay_code)
GROUP BY e.feed, e.doc_number
"""

PERSON_NAMES_SQL = """
SELECT person_id, regexp_replace(doc_number, '[^0-9]', '', 'g') AS doc, full_name FROM people
WHERE doc_country = 'UY' AND doc_type = 'CI' AND regexp_replace(doc_number, '[^0-9]', '', 'g') <> ''
"""

CLEAN_DOCUMENTS_SQL = r"""
WITH t AS (SELECT person_id, regexp_replace(doc_number, '^\s+|\s+$', '', 'g') AS d FROM people),
v AS (SELECT person_id, CASE WHEN length(d) > 0 AND regexp_full_match(d, '[0-9 .\-]+')
                             AND length(regexp_replace(d, '[^0-9]', '', 'g')) > 0
                        THEN regexp_replace(d, '[^0-9]', '', 'g') END AS digits FROM t)
SELECT person_id, digits,
       CASE WHEN length(digits) >= 2 THEN left(digits, length(digits) - 1) END AS number,
       CASE WHEN length(digits) >= 2 THEN CAST(right(digits, 1) AS INTEGER) END AS check_digit
FROM v
"""

CLEAN_MESSAGES_SQL = """
SELECT outbox_id,
       left(replace(replace(replace(message, '"', ''), chr(39), ''), 'ERROR: ', ''), 60) AS clean
FROM payroll_outbox
"""

REPORT_SEARCH_PAGE_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY load_date DESC NULLS LAST, outbox_id) AS pos,
         outbox_id, doc_number, pay_code, load_date, message
  FROM payroll_outbox
  WHERE contains(lower(doc_number), '{SEARCH_NEEDLE}') OR contains(lower(pay_code), '{SEARCH_NEEDLE}')
     OR contains(lower(message), '{SEARCH_NEEDLE}')) x
WHERE pos > {(SEARCH_PAGE - 1) * SEARCH_SIZE} AND pos <= {SEARCH_PAGE * SEARCH_SIZE}
"""

DISCARD_PENDING_SQL = f"""
WITH te AS ({TEACHING_ERRORS_SQL})
SELECT outbox_id, feed, doc_number FROM payroll_outbox
WHERE feed IN ('dd', 'di') AND processed_date IS NULL
  AND regexp_replace(doc_number, '[^0-9]', '', 'g') IN (SELECT doc_number FROM te)
"""
