"""Records of other offices about people: medical certificates, pay suspensions and payroll
processes, plus rules that reassign classroom rows by suspension reason.

The records lie in the ``hr_records`` table, one kind each. The ``*_of`` functions take them as
DataFrames with these columns, so they also work on records read from elsewhere:

* certificates: certificate_id, person_id, start_date, end_date, days
* suspensions: suspension_id, person_id, start_date, end_date, reason
* processes: process_id, state, cancelled, done, total, started_at, updated_at,
  finished_at (timestamps without zone)
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.functions.dates import lit_date, lit_ts, school_year_start_of
from payrail.functions.text import check_digit, code, digits_only, document_number
from payrail.plans.params import AS_OF, WINDOW_END, WINDOW_START
from payrail.plans.teaching import classify_teaching_hours
from payrail.sources.tables import Tables

# A payroll process that has not reported progress for this long is stalled.
STALL_SECONDS = 600
RUNNING_STATE = 1
# Example time at which the processes are looked at.
PROCESS_AS_OF = dt.datetime(2021, 1, 6, 12, 0, 0)

# What a suspension changes in a person's classroom rows: reason, field and new value.
SUSPENSION_RULES = [("JUNTA MÉDICA", "subject", 162), ("COMISION FUERA", "site", "8901"),
                    ("COMISION DENTRO", "site", "8902")]


def _of_kind(src: Tables, kind: str) -> DataFrame:
    return src.table("hr_records").where(F.col("kind") == kind)


def _people_by_document(records: DataFrame, document: Column, people: DataFrame) -> DataFrame:
    """``records`` with the ``person_id`` of everyone who has the document, a string of digits."""
    known = people.select("person_id", digits_only(F.col("doc_number")).alias("_digits"))
    return (records.drop("person_id").withColumn("_digits", document).where(F.col("_digits") != "")
            .join(known, "_digits").drop("_digits"))


def _suspensions(src: Tables) -> DataFrame:
    records = _people_by_document(_of_kind(src, "suspension"), F.col("doc_number"), src.people)
    return records.select(F.col("record_id").alias("suspension_id"), "person_id", "start_date",
                          "end_date", code(F.col("reason")).alias("reason"))


def medical_certificates(spark: SparkSession, root, as_of=AS_OF, docs=()) -> DataFrame:
    """Medical certificates that touch the school year or start later, per person."""
    src = Tables.of(spark, root)
    records = _people_by_document(_of_kind(src, "certificate"), F.concat("doc_body", "check_digit"),
                                  src.people)
    certificates = records.select(
        F.col("record_id").alias("certificate_id"), "person_id", "start_date", "end_date",
        (F.datediff("end_date", "start_date") + 1).alias("days"))
    return medical_certificates_of(certificates, src.people, as_of, docs)


def pay_suspensions(spark: SparkSession, root) -> DataFrame:
    """Everyone's pay suspensions and transfers."""
    src = Tables.of(spark, root)
    return pay_suspensions_of(_suspensions(src), src.people)


def suspension_overrides(spark: SparkSession, root, window_start=WINDOW_START,
                         window_end=WINDOW_END) -> DataFrame:
    """Classified classroom rows, with subject or site changed for suspended people."""
    src = Tables.of(spark, root)
    rows = classify_teaching_hours(spark, src, window_start, window_end).withColumn(
        "site_code", F.col("site_override"))
    return suspension_overrides_of(rows, _suspensions(src), SUSPENSION_RULES)


def process_progress(spark: SparkSession, root, as_of=PROCESS_AS_OF) -> DataFrame:
    """How far the running payroll processes have come, and which of them stalled."""
    records = _of_kind(Tables.of(spark, root), "process")
    processes = records.select(
        F.col("record_id").alias("process_id"), F.col("process_state").alias("state"), "cancelled",
        F.col("steps_done").alias("done"), F.col("steps_total").alias("total"), "started_at",
        "updated_at", F.when(F.col("steps_done") >= F.col("steps_total"),
                             F.coalesce("updated_at", "started_at")).alias("finished_at"))
    names = records.select(F.col("record_id").alias("process_id"), "description")
    return process_progress_of(processes, as_of).join(names, "process_id")


def _with_document(df: DataFrame, people: DataFrame) -> DataFrame:
    docs = people.select("person_id", digits_only(F.col("doc_number")).alias("doc_digits"))
    return df.join(docs, "person_id", "inner").withColumns({
        "document": document_number(F.col("doc_digits")),
        "check_digit": check_digit(F.col("doc_digits")),
    })


def medical_certificates_of(certificates: DataFrame, people: DataFrame, as_of,
                            docs=()) -> DataFrame:
    """Certificates starting or ending on or after the school-year start, per person, with
    the person's document split into number and check digit."""
    year_start = lit_date(school_year_start_of(as_of))
    rows = certificates.where((F.col("start_date") >= year_start)
                              | (F.col("end_date") >= year_start))
    out = _with_document(rows, people)
    docs = [str(d) for d in (docs or ())]
    if docs:
        out = out.where(F.col("doc_digits").isin(*docs))
    return out.select("person_id", "document", "check_digit", "certificate_id",
                      "start_date", "end_date", F.col("days").cast("int"))


def pay_suspensions_of(suspensions: DataFrame, people: DataFrame) -> DataFrame:
    """Suspension intervals and reasons per person, with the length in days."""
    return _with_document(suspensions, people).select(
        "person_id", "document", "check_digit", "suspension_id", "reason", "start_date",
        "end_date",
        (F.datediff(F.coalesce("end_date", "start_date"), F.col("start_date")) + 1)
        .cast("int").alias("days"))


def suspension_overrides_of(rows: DataFrame, suspensions: DataFrame,
                            rules: list[tuple[str, str, object]]) -> DataFrame:
    """Reassign subject or site of classroom rows by suspension reason, ignoring dates.

    ``rows`` need person_id, subject_code and site_code. ``rules`` are (reason, field,
    value) with field 'subject' or 'site'; a person with any suspension of a rule's reason
    gets the rule applied to all their rows, later rules winning. ``override_reason`` names
    the rule that set each field last.
    """
    reasons = [r for r, _, _ in rules]
    flags = suspensions.where(F.col("reason").isin(*reasons)).groupBy("person_id").agg(
        *[F.max(F.col("reason") == r).alias(f"_has_{i}") for i, r in enumerate(reasons)])
    out = rows.join(flags, "person_id", "left")
    subject, site, why = F.col("subject_code"), F.col("site_code"), F.lit(None).cast("string")
    for i, (reason, field, value) in enumerate(rules):
        hit = F.coalesce(F.col(f"_has_{i}"), F.lit(False))
        if field == "subject":
            subject = F.when(hit, F.lit(value).cast("int")).otherwise(subject)
        else:
            site = F.when(hit, F.lit(str(value))).otherwise(site)
        why = F.when(hit, F.lit(reason)).otherwise(why)
    return out.withColumns({"subject_code": subject, "site_code": site,
                            "override_reason": why}).drop(
        *[f"_has_{i}" for i in range(len(rules))])


def process_progress_of(processes: DataFrame, as_of: dt.datetime,
                        stall_seconds: int = STALL_SECONDS) -> DataFrame:
    """Unfinished, uncancelled running processes: percent done and whether they stalled.

    A process stalled when it never reported progress or has been idle longer than
    ``stall_seconds`` at ``as_of``.
    """
    now = lit_ts(as_of)
    idle = F.unix_timestamp(now.cast("timestamp")) - F.unix_timestamp(
        F.col("updated_at").cast("timestamp"))
    percent = F.round(F.try_divide(F.col("done") * F.lit(100.0), F.col("total")), 2)
    return (processes.where(F.col("finished_at").isNull()
                            & (F.coalesce(F.col("cancelled"), F.lit(0)) == 0)
                            & (F.col("state") == RUNNING_STATE))
            .select("process_id", "done", "total",
                    percent.cast("decimal(7,2)").alias("percent"),
                    F.concat(F.format_number(percent, 2), F.lit("%")).alias("percent_text"),
                    idle.cast("bigint").alias("idle_seconds"),
                    (F.col("updated_at").isNull() | (idle > stall_seconds)).alias("stalled")))


# DuckDB statements stating what the reports return for the example run.
_PEOPLE = "(SELECT person_id, regexp_replace(doc_number, '[^0-9]', '', 'g') AS d FROM people)"
_DOCUMENT = """CASE WHEN length(p.d) >= 2 THEN left(p.d, length(p.d) - 1) END AS document,
       CASE WHEN length(p.d) >= 2 THEN CAST(right(p.d, 1) AS INTEGER) END AS check_digit"""

MEDICAL_CERTIFICATES_SQL = f"""
SELECT p.person_id, {_DOCUMENT}, c.record_id AS certificate_id, c.start_date, c.end_date,
       CAST(datediff('day', c.start_date, c.end_date) + 1 AS INTEGER) AS days
FROM hr_records c JOIN {_PEOPLE} p ON p.d = c.doc_body || c.check_digit AND p.d <> ''
WHERE c.kind = 'certificate'
  AND (c.start_date >= DATE '2020-03-01' OR c.end_date >= DATE '2020-03-01')
"""

PAY_SUSPENSIONS_SQL = f"""
SELECT p.person_id, {_DOCUMENT}, s.record_id AS suspension_id, upper(trim(s.reason)) AS reason,
       s.start_date, s.end_date,
       CAST(datediff('day', s.start_date, coalesce(s.end_date, s.start_date)) + 1 AS INTEGER) AS days
FROM hr_records s JOIN {_PEOPLE} p ON p.d = s.doc_number AND p.d <> ''
WHERE s.kind = 'suspension'
"""

PROCESS_PROGRESS_SQL = """
SELECT record_id AS process_id, steps_done AS done, steps_total AS total,
       CAST(round(steps_done * 100.0 / steps_total, 2) AS DECIMAL(7,2)) AS percent,
       printf('%.2f', round(steps_done * 100.0 / steps_total, 2)) || '%' AS percent_text,
       CAST(floor(epoch(TIMESTAMP '2021-01-06 12:00:00')) - floor(epoch(updated_at)) AS BIGINT)
         AS idle_seconds,
       updated_at IS NULL
         OR floor(epoch(TIMESTAMP '2021-01-06 12:00:00')) - floor(epoch(updated_at)) > 600 AS stalled,
       description
FROM hr_records
WHERE kind = 'process' AND NOT coalesce(steps_done >= steps_total, false)
  AND coalesce(cancelled, 0) = 0 AND process_state = 1
"""
