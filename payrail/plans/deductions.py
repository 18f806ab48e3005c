"""Absence-deduction feed (``mu``): claim absences, match them to the payroll roster, price
them in hours or days, link refunds to their charges and flag excess.

Staff types and their roster match:

=====  ==========================  ===========================  ================
type   roster type and match key   quantity                     pay code
=====  ==========================  ===========================  ================
ND PA  1: absence site, month      hours: floor(d*wh/wd) + h    81117 (MG 381117)
DI     2: job site, month          days: days, or 1 for hours   81131 (MG 381131)
DD     3: job site, month, cycle   as ND                        81118 (MG 381118)
=====  ==========================  ===========================  ================

Cause ``SA`` doubles a quantity and an amendment negates it. Plan shape: absences are
de-duplicated on their id (whole-row copies) with a partial aggregation before anything
else; the roster is reduced to the least position per match key *before* it meets the
absences, so a roster with repeated rows cannot multiply them; every join is an equi-join
on keys that include the person, so a busy site does not make a hot partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.functions.dates import as_date, lit_date
from payrail.functions.text import digits_only
from payrail.operators.temporal import flag_group
from payrail.operators.updates import update_where
from payrail.plans.params import AS_OF, sql_date
from payrail.sources.tables import Tables

LOOK_BACK_MONTHS = 5
AMENDMENTS_ONLY_UNTIL_DAY = 9  # on days 1 to 9 only amendments are claimed
EXCESS_LIMIT = 46
HOURS_PER_DAY = 8

ROSTER_TYPE = {"ND": 1, "PA": 1, "DI": 2, "DD": 3}
HOUR_PAY_CODE = {"ND": "81117", "PA": "81117", "DD": "81118"}
DAY_PAY_CODE = "81131"
MG_PREFIX = "3"

# Example batch span for the six-day-week lookup.
SPAN_FROM = dt.date(2020, 2, 17)
SPAN_TO = dt.date(2020, 6, 30)

# Example day of the refund link post-step: a day with pending refunds.
REFUND_AS_OF = dt.date(2020, 5, 5)


def distinct_absences(absences: DataFrame) -> DataFrame:
    """One row per absence id (rows that share an id are whole copies)."""
    return absences.dropDuplicates(["absence_id"])


def absence_next_claim_state(absences: DataFrame) -> DataFrame:
    """Absences after the first step of a run: earlier claimed rows (X) become rejected (R)."""
    return absences.withColumn(
        "state", F.when(F.col("state") == "X", F.lit("R")).otherwise(F.col("state")))


def eligible_rows(absences: DataFrame, sites: DataFrame, as_of, force_ids=()) -> DataFrame:
    """Absences the run may claim, over the table as it is after stale claims are rejected."""
    as_of = as_date(as_of)
    floor_day = F.add_months(lit_date(as_of), -LOOK_BACK_MONTHS)
    recent = F.col("start_date") > floor_day
    if force_ids:
        recent = recent | F.col("absence_id").isin(*force_ids)
    rows = (
        absence_next_claim_state(absences)
        .where(F.col("state").isin("P", "R")
               & (F.col("end_date") == F.col("start_date"))
               & (F.col("cause_kind") == "I") & (F.col("cause_factor") != 0)
               & recent)
    )
    if as_of.day <= AMENDMENTS_ONLY_UNTIL_DAY:
        rows = rows.where(F.col("movement_type") == "E")
    closed = sites.select("site_id", "closed_months")
    return (
        rows.join(closed, "site_id", "inner")
        .where(F.array_contains(F.col("closed_months"),
                                (F.year("start_date") * 100 + F.month("start_date")).cast("int")))
        .drop("closed_months")
    )


def eligible_absences(spark: SparkSession, root, as_of=AS_OF, force_ids=()) -> DataFrame:
    """Deductible one-day absences in closed site-months that this run claims."""
    src = Tables.of(spark, root)
    return distinct_absences(eligible_rows(src.absences, src.sites, as_of, force_ids)).select(
        "absence_id", "staff_type", "site_id", "start_date", "movement_type")


def _matchable(absences: DataFrame) -> DataFrame:
    """Absences of the four staff types that go to the roster match (teachers' ATD do not)."""
    return absences.where(
        F.col("staff_type").isin(*ROSTER_TYPE)
        & ~(F.col("staff_type").isin("DI", "DD") & (F.col("cause_code") == "ATD")))


def batch_spans(absences: DataFrame) -> DataFrame:
    """Per staff type, the least and greatest start date of the batch sent to the roster
    match (before rejections): the span the six-day-week lookup covers."""
    return (_matchable(absences).groupBy("staff_type")
            .agg(F.min("start_date").alias("span_from"), F.max("start_date").alias("span_to")))


# Roster rows of classroom teachers, which also match on the pay cycle.
CLASSROOM_ROSTER = 3
ANY_CYCLE = -1


def _match_input(absences: DataFrame, src: Tables) -> DataFrame:
    """Absences of the four staff types with their roster match keys."""
    rows = _matchable(distinct_absences(absences))
    assignments = src.assignments.select("assignment_id", F.col("job_id").alias("a_job_id"),
                                         F.col("weekly_hours").alias("a_weekly_hours"))
    jobs = src.jobs.select(F.col("job_id").alias("a_job_id"), F.col("site_id").alias("job_site_id"),
                           F.col("pay_cycle").alias("job_pay_cycle"))
    digits = digits_only(F.col("doc_number"))
    people = src.people.select("person_id", digits.alias("doc_digits"),
                               digits.try_cast("bigint").alias("doc"))
    rtype = F.col("staff_type")
    for staff, t in ROSTER_TYPE.items():
        rtype = F.when(F.col("staff_type") == staff, F.lit(t)) if staff == "ND" else \
            rtype.when(F.col("staff_type") == staff, F.lit(t))
    return (
        rows.join(assignments, "assignment_id", "left")
        .join(jobs, "a_job_id", "left")
        .join(people, "person_id", "left")
        .withColumn("m_type", rtype)
        .withColumn("m_site", F.when(F.col("staff_type").isin("ND", "PA"), F.col("site_id"))
                    .otherwise(F.col("job_site_id")))
        .withColumn("m_cycle", F.when(F.col("staff_type") == "DD",
                                      F.coalesce(F.col("pay_cycle"), F.col("job_pay_cycle"))))
        .withColumn("m_year", F.year("start_date"))
        .withColumn("m_month", F.month("start_date"))
    )


def match_roster(absences: DataFrame, src: Tables) -> DataFrame:
    """Each absence with its roster position (least position, institution, subject; NULLs
    first) or ``matched`` false. Non-classroom rows match on the site only, classroom rows
    also on the pay cycle."""
    keyed = _match_input(absences, src)
    pos = F.struct("position_number", "inst_code", "subject_code")
    # Only the batch's months can match: bound the roster by the first and last month of
    # the absences (two scalar subqueries over their scan) before reducing it per key.
    month = F.year("start_date") * 100 + F.month("start_date")
    span = _matchable(absences).agg(F.min(month).alias("lo"), F.max(month).alias("hi"))
    roster_month = F.col("roster_year") * 100 + F.col("roster_month")
    roster = src.roster.where((roster_month >= span.select("lo").scalar())
                              & (roster_month <= span.select("hi").scalar()))
    # Cycle 0 is a real one, so -1 stands for "any" on both sides; an unknown cycle matches nothing.
    def cycle(kind: str, own: str) -> Column:
        return F.when(F.col(kind) == CLASSROOM_ROSTER, F.col(own)).otherwise(ANY_CYCLE)

    keys = ["doc", "m_year", "m_month", "m_type", "match_site", "match_cycle"]
    positions = (
        roster.select(F.col("person_doc").alias("doc"), F.col("roster_year").alias("m_year"),
                      F.col("roster_month").alias("m_month"), F.col("roster_type").alias("m_type"),
                      F.col("site_id").alias("match_site"),
                      cycle("roster_type", "pay_cycle").alias("match_cycle"), pos.alias("pos"))
        .groupBy(*keys).agg(F.min("pos").alias("pos")))
    matched = keyed.withColumns({"match_site": F.col("m_site"),
                                 "match_cycle": cycle("m_type", "m_cycle")}).join(positions, keys, "left")
    return matched.select(
        *keyed.columns, F.col("pos").isNotNull().alias("matched"),
        F.col("pos.position_number").alias("position_number"),
        F.col("pos.inst_code").alias("inst_code"),
        F.col("pos.subject_code").alias("subject_code"))


def roster_match(spark: SparkSession, root) -> DataFrame:
    """Each absence of the four staff types attached to its roster position, or rejected."""
    src = Tables.of(spark, root)
    return match_roster(src.absences, src).select(
        "absence_id", "matched", "position_number", "inst_code", "subject_code")


# What pricing and the absences' next states need of a match.
MATCH_COLUMNS = (
    "absence_id", "original_absence_id", "staff_type", "site_id", "start_date", "cause_code",
    "movement_type", "unit", "quantity", "a_weekly_hours", "doc_digits", "m_cycle", "matched",
    "position_number", "inst_code", "subject_code")


def claimed_matches(src: Tables, as_of, force_ids=()) -> DataFrame:
    """The absences that a run claims, matched to the roster once for all that the run does."""
    claimed = _matchable(eligible_rows(src.absences, src.sites, as_of, force_ids))
    return match_roster(claimed, src).select(*MATCH_COLUMNS).checkpoint(eager=True)


def saturday_site_ids(sites: DataFrame, span_from: Column, span_to: Column) -> DataFrame:
    """Sites whose Saturday slot covers the whole span."""
    return sites.where(F.col("saturday_from").isNotNull()
                       & (F.col("saturday_from") <= span_from)
                       & (F.col("saturday_to").isNull() | (F.col("saturday_to") >= span_to))
                       ).select("site_id")


def saturday_sites(spark: SparkSession, root, span_from=SPAN_FROM, span_to=SPAN_TO) -> DataFrame:
    """Sites that work a six-day week over a batch's date span."""
    src = Tables.of(spark, root)
    return saturday_site_ids(src.sites, lit_date(span_from), lit_date(span_to))


def _sign(value: Column) -> Column:
    doubled = F.when(F.col("cause_code") == "SA", value * 2).otherwise(value)
    return F.when(F.col("movement_type") == "E", -doubled).otherwise(doubled)


def _pay_code(base: Column) -> Column:
    return F.when(F.col("cause_code") == "MG", F.concat(F.lit(MG_PREFIX), base)).otherwise(base)


def hours_from_matches(matched: DataFrame, sites: DataFrame, spans: DataFrame) -> DataFrame:
    """Hours to deduct for matched absences of non-teaching staff and classroom teachers.

    The six-day week is looked up per staff type over the span of its whole input batch
    (matched or not): ``spans`` is :func:`batch_spans` of the absences that were matched,
    a small aggregate over their scan, so the match itself is computed once.
    """
    batch = matched.where(F.col("staff_type").isin(*HOUR_PAY_CODE))
    # Each Saturday site once per hour-priced staff type, so the span lookup is an
    # equi-join on the staff type (sites is a fixed-size table).
    site_types = sites.where(F.col("saturday_from").isNotNull()).select(
        "site_id", "saturday_from", "saturday_to",
        F.explode(F.array(*[F.lit(t) for t in HOUR_PAY_CODE])).alias("staff_type"))
    six_day = (spans.join(site_types, "staff_type", "inner")
               .where(F.col("saturday_from").isNotNull()
                      & (F.col("saturday_from") <= F.col("span_from"))
                      & (F.col("saturday_to").isNull() | (F.col("saturday_to") >= F.col("span_to"))))
               .select("staff_type", "site_id", F.lit(True).alias("six_day")))
    rows = (batch.where(F.col("matched") & (F.col("a_weekly_hours") > 0))
            .join(six_day, ["staff_type", "site_id"], "left"))
    workdays = F.when(F.col("six_day"), F.lit(6)).otherwise(F.lit(5))
    days = F.when(F.col("unit") == "D", F.col("quantity")).otherwise(F.lit(0))
    hours = F.when(F.col("unit") == "H", F.col("quantity")).otherwise(F.lit(0))
    value = F.floor(days * F.col("a_weekly_hours") / workdays) + hours
    code = F.col("staff_type")
    for staff, pc in HOUR_PAY_CODE.items():
        code = F.when(F.col("staff_type") == staff, F.lit(pc)) if staff == "ND" else \
            code.when(F.col("staff_type") == staff, F.lit(pc))
    return rows.select("*", _pay_code(code).alias("pay_code"),
                       _sign(value).cast("decimal(7,2)").alias("amount"),
                       F.lit("H").alias("amount_unit")).drop("six_day")


def hour_deductions(spark: SparkSession, root) -> DataFrame:
    """Hours to deduct for each matched absence of staff types ND, PA and DD."""
    src = Tables.of(spark, root)
    return hours_from_matches(match_roster(src.absences, src), src.sites,
                              batch_spans(src.absences)).select(
        "absence_id", "pay_code", F.col("amount").alias("hours"))


def days_from_matches(matched: DataFrame) -> DataFrame:
    """Days to deduct for matched absences of non-classroom teachers (a date with hours
    only counts one day)."""
    rows = matched.where((F.col("staff_type") == "DI") & F.col("matched")
                         & (F.col("cause_code") != "ATD") & (F.col("a_weekly_hours") > 0))
    days = (F.when(F.col("unit") == "D", F.col("quantity"))
            .when((F.col("unit") == "H") & (F.col("quantity") > 0), F.lit(1))
            .otherwise(F.lit(0)))
    return rows.select("*", _pay_code(F.lit(DAY_PAY_CODE)).alias("pay_code"),
                       _sign(days).cast("decimal(7,2)").alias("amount"),
                       F.lit("D").alias("amount_unit"))


def day_deductions(spark: SparkSession, root) -> DataFrame:
    """Days to deduct for each matched absence of non-classroom teachers."""
    src = Tables.of(spark, root)
    return days_from_matches(match_roster(src.absences, src)).select(
        "absence_id", "pay_code", F.col("amount").alias("days"))


def refund_links(outbox: DataFrame, as_of) -> DataFrame:
    """Today's pending negative ``mu`` rows linked to the earlier charge they refund.

    A refund links first to charges of its original absence; failing that, to charges
    with the same document, position, site, month, pay code and unit and exactly the
    opposite quantity. The newest such charge wins; one charge may serve many refunds.
    """
    mu = outbox.where(F.col("feed") == "mu")
    refunds = mu.where((F.col("load_date") == lit_date(as_of)) & F.col("processed_date").isNull()
                       & (F.col("quantity") < 0))
    charges = mu.where(F.col("quantity") > 0)
    r = refunds.select(F.col("outbox_id").alias("r_id"), F.col("original_absence_id").alias("r_orig"),
                       F.col("doc_number").alias("r_doc"), F.col("position_number").alias("r_pos"),
                       F.col("site_code").alias("r_site"),
                       F.col("period_year").try_cast("int").alias("r_year"),
                       F.col("period_month").try_cast("int").alias("r_month"),
                       F.col("pay_code").alias("r_code"), F.col("unit").alias("r_unit"),
                       (-F.col("quantity")).alias("r_qty"))
    c = charges.select(F.col("outbox_id").alias("c_id"), F.col("source_absence_id").alias("c_src"),
                       F.col("doc_number").alias("c_doc"), F.col("position_number").alias("c_pos"),
                       F.col("site_code").alias("c_site"),
                       F.col("period_year").try_cast("int").alias("c_year"),
                       F.col("period_month").try_cast("int").alias("c_month"),
                       F.col("pay_code").alias("c_code"), F.col("unit").alias("c_unit"),
                       F.col("quantity").alias("c_qty"))
    by_absence = (r.join(c, (r["r_orig"] == c["c_src"]) & (c["c_id"] < r["r_id"]), "inner")
                  .groupBy("r_id").agg(F.max("c_id").alias("by_absence")))
    attrs = ((r["r_doc"] == c["c_doc"]) & (r["r_pos"] == c["c_pos"]) & (r["r_site"] == c["c_site"])
             & (r["r_year"] == c["c_year"]) & (r["r_month"] == c["c_month"])
             & (r["r_code"] == c["c_code"]) & (r["r_unit"] == c["c_unit"])
             & (r["r_qty"] == c["c_qty"]) & (c["c_id"] < r["r_id"]))
    by_attrs = r.join(c, attrs, "inner").groupBy("r_id").agg(F.max("c_id").alias("by_attrs"))
    linked = r.select("r_id").join(by_absence, "r_id", "left").join(by_attrs, "r_id", "left")
    return linked.select(
        F.col("r_id").alias("outbox_id"),
        F.coalesce("by_absence", "by_attrs").alias("ref_id"),
        F.when(F.col("by_absence").isNotNull(), F.lit("absence"))
        .when(F.col("by_attrs").isNotNull(), F.lit("attributes")).alias("matched_by"))


def link_refunds(spark: SparkSession, root, as_of=REFUND_AS_OF) -> DataFrame:
    """Link today's pending refunds to the charges they reverse."""
    src = Tables.of(spark, root)
    return refund_links(src.payroll_outbox, as_of)


def excess_flags(outbox: DataFrame, limit=EXCESS_LIMIT) -> DataFrame:
    """Pending ``mu`` rows of people whose pending total (days + hours / 8) exceeds the limit."""
    pending = outbox.where((F.col("feed") == "mu") & (F.col("result") == "PE"))
    total = (F.coalesce(F.sum(F.when(F.col("unit") == "D", F.col("quantity"))), F.lit(0))
             + F.coalesce(F.sum(F.when(F.col("unit") == "H", F.col("quantity"))), F.lit(0))
             / HOURS_PER_DAY)
    return flag_group(pending, ["doc_number"], total, lambda t: t > limit).select(
        "outbox_id", "doc_number", F.col("group_total").cast("decimal(12,4)").alias("total"),
        F.lit("ERROR").alias("result"))


def flag_excess_deductions(spark: SparkSession, root, limit=EXCESS_LIMIT) -> DataFrame:
    """Mark every pending deduction row of a person whose pending total exceeds the limit."""
    src = Tables.of(spark, root)
    return excess_flags(src.payroll_outbox, limit)


def deduction_rows(matched: DataFrame, sites: DataFrame, spans: DataFrame, as_of) -> DataFrame:
    """Outbox rows for matched absences: hours for ND, PA and DD, days for DI."""
    priced = hours_from_matches(matched, sites, spans).unionByName(days_from_matches(matched))
    return priced.select(
        F.lit("mu").alias("feed"), F.col("doc_digits").alias("doc_number"),
        "position_number", F.col("inst_code").alias("site_code"),
        F.col("subject_code").try_cast("int").alias("subject_code"),
        F.col("m_cycle").alias("pay_cycle"), "pay_code",
        F.year("start_date").cast("string").alias("period_year"),
        F.month("start_date").cast("string").alias("period_month"),
        F.col("amount").cast("decimal(9,2)").alias("quantity"),
        F.col("amount_unit").alias("unit"),
        F.col("absence_id").alias("source_absence_id"), "original_absence_id",
        lit_date(as_of).alias("load_date"), F.lit("PE").alias("result"), "staff_type",
    )


def absence_state_transitions(spark: SparkSession, root, as_of=AS_OF, force_ids=(),
                              matched: DataFrame | None = None) -> DataFrame:
    """Next state of each absence after a deduction run.

    Earlier claimed rows (X) are rejected first; claimed rows that match no roster position
    are rejected (R); matched claims are sent (E, stamped with ``as_of``), including those
    whose deduction is zero and so produce no row; everything else keeps its state, absences
    that never go to the roster match among it. ``matched`` is :func:`claimed_matches` where a
    run has it already.
    """
    src = Tables.of(spark, root)
    if matched is None:
        matched = match_roster(
            _matchable(eligible_rows(src.absences, src.sites, as_of, force_ids)), src)
    matched = matched.select("absence_id", "matched")
    all_ids = distinct_absences(src.absences).select("absence_id", "state", "sent_on")
    new_state = (F.when(F.col("matched"), F.lit("E"))
                 .when(F.col("matched").isNotNull(), F.lit("R"))
                 .when(F.col("state") == "X", F.lit("R"))
                 .otherwise(F.col("state")))
    return (all_ids.join(matched, "absence_id", "left")
            .select("absence_id", F.col("state").alias("old_state"), new_state.alias("new_state"),
                    F.when(F.col("matched"), lit_date(as_of)).otherwise(F.col("sent_on"))
                    .alias("sent_on")))


def deduction_outbox(spark: SparkSession, root, as_of=AS_OF, force_ids=(),
                     limit=EXCESS_LIMIT, matched: DataFrame | None = None) -> DataFrame:
    """All ``mu`` outbox rows as a run leaves them: its new rows (``is_new``) and earlier ones.

    ``ref_id`` is the outbox row that a refund loaded on ``as_of`` reverses, ``refund_of`` the
    absence it gives back, if that was ever charged. All pending rows of people over the limit
    are errors, earlier rows included; ``changed`` marks the rows that the run adds or alters.
    ``matched`` is :func:`claimed_matches` where a run has it already.
    """
    src = Tables.of(spark, root)
    if matched is None:
        matched = claimed_matches(src, as_of, force_ids)
    rows = deduction_rows(matched, src.sites, batch_spans(matched), as_of)
    # New ids sit above every earlier row and follow the source absence ids: unique (one
    # row per absence), repeatable on a retry, and computed without a global window.
    top = src.payroll_outbox.agg(F.coalesce(F.max("outbox_id"), F.lit(0))).scalar()
    # The new rows feed the refund links, the excess totals and the result; a reliable
    # checkpoint (in the session's shared checkpoint folder) computes them once and cuts
    # the lineage, so a lost executor recomputes from the checkpoint, not from the scans.
    new = rows.withColumn(
        "outbox_id", (top + F.col("source_absence_id")).cast("bigint")).checkpoint(eager=True)
    every = src.payroll_outbox.where(F.col("feed") == "mu").withColumn("is_new", F.lit(False)) \
        .unionByName(new.withColumn("is_new", F.lit(True)), allowMissingColumns=True)
    links = refund_links(every, as_of).select("outbox_id", F.col("ref_id").alias("link"))
    charged = every.where(F.col("quantity") > 0).select(
        F.col("source_absence_id").alias("charged_id")).distinct()
    over = excess_flags(every, limit).select(F.col("doc_number").alias("over_doc")).distinct()
    waiting = F.col("result") == "PE"
    refund = waiting & (F.col("quantity") < 0) & (F.col("load_date") == lit_date(as_of))
    linked = F.col("link").isNotNull() & ~F.col("link").eqNullSafe(F.col("ref_id"))
    excess = F.coalesce(waiting, F.lit(False)) & F.col("over_doc").isNotNull()
    after = (
        every.join(links.dropDuplicates(["outbox_id"]), "outbox_id", "left")
        .join(charged, F.col("original_absence_id") == F.col("charged_id"), "left")
        .join(over, F.col("doc_number") == F.col("over_doc"), "left")
        .withColumns({"changed": F.col("is_new") | linked | excess,
                      "ref_id": F.coalesce("link", "ref_id"),
                      "refund_of": F.when(refund, F.col("charged_id"))})
    )
    return update_where(after, excess, {"result": F.lit("ERROR")}).drop(
        "link", "charged_id", "over_doc")


def absence_deductions_feed(spark: SparkSession, root, as_of=AS_OF, force_ids=(),
                            limit=EXCESS_LIMIT) -> DataFrame:
    """Whole ``mu`` feed: the new pending outbox rows with their refund links and flags."""
    return deduction_outbox(spark, root, as_of, force_ids, limit).where("is_new").select(
        "outbox_id", "feed", "doc_number", "position_number", "site_code", "subject_code",
        "pay_cycle", "pay_code", "period_year", "period_month", "quantity", "unit",
        "source_absence_id", "original_absence_id", "load_date", "result", "staff_type", "ref_id",
        "refund_of")


def deduction_outbox_after_run(spark: SparkSession, root, as_of=AS_OF, limit=EXCESS_LIMIT
                               ) -> DataFrame:
    """What payroll finds in the deduction outbox after a run; new rows have no outbox id yet."""
    return deduction_outbox(spark, root, as_of, limit=limit).select(
        F.when(~F.col("is_new"), F.col("outbox_id")).alias("outbox_id"),
        F.col("source_absence_id").alias("absence_id"), "doc_number", "unit", "quantity",
        "refund_of", "result")


def _eligible_sql(as_of) -> str:
    as_of = as_date(as_of)
    amend = " AND a.movement_type = 'E'" if as_of.day <= AMENDMENTS_ONLY_UNTIL_DAY else ""
    return f"""
SELECT DISTINCT a.absence_id, a.staff_type, a.site_id, a.start_date, a.movement_type
FROM absences a JOIN sites s ON s.site_id = a.site_id
WHERE a.state IN ('P', 'R', 'X') AND a.end_date = a.start_date AND a.cause_kind = 'I'
  AND a.cause_factor <> 0
  AND list_contains(s.closed_months, CAST(year(a.start_date) * 100 + month(a.start_date) AS INTEGER))
  AND a.start_date > CAST({sql_date(as_of)} - INTERVAL {LOOK_BACK_MONTHS} MONTH AS DATE){amend}
"""


_MATCH_BASE = """
  a AS (SELECT DISTINCT * FROM absences WHERE staff_type IN ('ND', 'PA', 'DI', 'DD')
        AND NOT (staff_type IN ('DI', 'DD') AND cause_code = 'ATD')),
  k AS (SELECT a.*, s.weekly_hours AS wh,
               TRY_CAST(regexp_replace(p.doc_number, '[^0-9]', '', 'g') AS BIGINT) AS doc,
               year(a.start_date) AS y, month(a.start_date) AS m,
               CASE a.staff_type WHEN 'DI' THEN 2 WHEN 'DD' THEN 3 ELSE 1 END AS t,
               CASE WHEN a.staff_type IN ('ND', 'PA') THEN a.site_id ELSE j.site_id END AS msite,
               CASE WHEN a.staff_type = 'DD' THEN coalesce(a.pay_cycle, j.pay_cycle) END AS cyc
        FROM a LEFT JOIN assignments s ON s.assignment_id = a.assignment_id
               LEFT JOIN jobs j ON j.job_id = s.job_id
               LEFT JOIN people p ON p.person_id = a.person_id),
  mm AS (SELECT k.absence_id, r.position_number, r.inst_code, r.subject_code,
                row_number() OVER (PARTITION BY k.absence_id ORDER BY r.position_number NULLS FIRST,
                                   r.inst_code NULLS FIRST, r.subject_code NULLS FIRST) AS rk
         FROM k JOIN roster r ON r.person_doc = k.doc AND r.roster_year = k.y AND r.roster_month = k.m
                AND r.roster_type = k.t AND r.site_id = k.msite AND (k.t <> 3 OR r.pay_cycle = k.cyc)),
  mb AS (SELECT k.*, mm.absence_id IS NOT NULL AS matched, mm.position_number, mm.inst_code, mm.subject_code
         FROM k LEFT JOIN mm ON mm.absence_id = k.absence_id AND mm.rk = 1)
"""

# DuckDB statements stating what the jobs above return for the example run.
ELIGIBLE_ABSENCES_SQL = _eligible_sql(AS_OF)

ROSTER_MATCH_SQL = f"""
WITH {_MATCH_BASE}
SELECT absence_id, matched, position_number, inst_code, subject_code FROM mb
"""

SATURDAY_SITES_SQL = f"""
SELECT site_id FROM sites
WHERE saturday_from IS NOT NULL AND saturday_from <= {sql_date(SPAN_FROM)}
  AND (saturday_to IS NULL OR saturday_to >= {sql_date(SPAN_TO)})
"""

HOUR_DEDUCTIONS_SQL = f"""
WITH {_MATCH_BASE},
  spans AS (SELECT staff_type, min(start_date) AS f, max(start_date) AS t FROM mb
            WHERE staff_type IN ('ND', 'PA', 'DD') GROUP BY staff_type),
  six AS (SELECT spans.staff_type, s.site_id FROM spans JOIN sites s
          ON s.saturday_from IS NOT NULL AND s.saturday_from <= spans.f
         AND (s.saturday_to IS NULL OR s.saturday_to >= spans.t))
SELECT mb.absence_id,
       CASE WHEN cause_code = 'MG' THEN '3' ELSE '' END
         || CASE WHEN mb.staff_type = 'DD' THEN '81118' ELSE '81117' END AS pay_code,
       CAST((CASE WHEN cause_code = 'SA' THEN 2 ELSE 1 END) * (CASE WHEN movement_type = 'E' THEN -1 ELSE 1 END)
            * ((CAST(round((CASE WHEN unit = 'D' THEN quantity ELSE 0 END) * 100) AS BIGINT)
                * CAST(round(wh * 100) AS BIGINT))
               // ((CASE WHEN six.site_id IS NOT NULL THEN 6 ELSE 5 END) * 10000)
               + CASE WHEN unit = 'H' THEN quantity ELSE 0 END) AS DECIMAL(7,2)) AS hours
FROM mb LEFT JOIN six ON six.staff_type = mb.staff_type AND six.site_id = mb.site_id
WHERE mb.staff_type IN ('ND', 'PA', 'DD') AND matched AND wh > 0
"""

DAY_DEDUCTIONS_SQL = f"""
WITH {_MATCH_BASE}
SELECT absence_id, CASE WHEN cause_code = 'MG' THEN '381131' ELSE '81131' END AS pay_code,
       CAST((CASE WHEN cause_code = 'SA' THEN 2 ELSE 1 END) * (CASE WHEN movement_type = 'E' THEN -1 ELSE 1 END)
            * (CASE WHEN unit = 'D' THEN quantity WHEN unit = 'H' AND quantity > 0 THEN 1 ELSE 0 END)
            AS DECIMAL(7,2)) AS days
FROM mb WHERE staff_type = 'DI' AND matched AND cause_code <> 'ATD' AND wh > 0
"""

LINK_REFUNDS_SQL = f"""
WITH mu AS (SELECT * FROM payroll_outbox WHERE feed = 'mu'),
  r AS (SELECT * FROM mu WHERE load_date = {sql_date(REFUND_AS_OF)} AND processed_date IS NULL AND quantity < 0),
  c AS (SELECT * FROM mu WHERE quantity > 0),
  a AS (SELECT r.outbox_id, max(c.outbox_id) AS m FROM r JOIN c
        ON c.source_absence_id = r.original_absence_id AND c.outbox_id < r.outbox_id GROUP BY r.outbox_id),
  b AS (SELECT r.outbox_id, max(c.outbox_id) AS m FROM r JOIN c
        ON c.doc_number = r.doc_number AND c.position_number = r.position_number AND c.site_code = r.site_code
       AND TRY_CAST(c.period_year AS INTEGER) = TRY_CAST(r.period_year AS INTEGER)
       AND TRY_CAST(c.period_month AS INTEGER) = TRY_CAST(r.period_month AS INTEGER)
       AND c.pay_code = r.pay_code AND c.unit = r.unit AND c.quantity = -r.quantity
       AND c.outbox_id < r.outbox_id GROUP BY r.outbox_id)
SELECT r.outbox_id, coalesce(a.m, b.m) AS ref_id,
       CASE WHEN a.m IS NOT NULL THEN 'absence' WHEN b.m IS NOT NULL THEN 'attributes' END AS matched_by
FROM r LEFT JOIN a ON a.outbox_id = r.outbox_id LEFT JOIN b ON b.outbox_id = r.outbox_id
"""

FLAG_EXCESS_DEDUCTIONS_SQL = f"""
WITH p AS (SELECT * FROM payroll_outbox WHERE feed = 'mu' AND result = 'PE'),
  t AS (SELECT doc_number, coalesce(sum(quantity) FILTER (WHERE unit = 'D'), 0) * 8
                           + coalesce(sum(quantity) FILTER (WHERE unit = 'H'), 0) AS t8
        FROM p GROUP BY doc_number),
  o AS (SELECT doc_number, (CAST(round(t8 * 100) AS BIGINT) * 25 + 1) // 2 AS t4 FROM t
        WHERE t8 > {EXCESS_LIMIT} * 8)
SELECT p.outbox_id, p.doc_number, CAST(CAST(o.t4 AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(12,4)) AS total,
       'ERROR' AS result
FROM p JOIN o ON o.doc_number = p.doc_number
"""

# The absences that the example run claims stand in for the whole table in the pricing statements.
DUE_ABSENCES = f"""
  due AS ({_eligible_sql(AS_OF).replace("FROM absences", "FROM main.absences")}),
  absences AS (SELECT * FROM main.absences WHERE absence_id IN (SELECT absence_id FROM due))
"""

DEDUCTION_OUTBOX_AFTER_RUN_SQL = f"""
WITH {DUE_ABSENCES},
  priced AS (SELECT absence_id, 'H' AS unit, hours AS quantity FROM ({HOUR_DEDUCTIONS_SQL})
             UNION ALL SELECT absence_id, 'D', days FROM ({DAY_DEDUCTIONS_SQL})),
  every AS (
    SELECT outbox_id, source_absence_id AS absence_id, original_absence_id, doc_number, unit,
           quantity, load_date, result FROM payroll_outbox WHERE feed = 'mu'
    UNION ALL
    SELECT NULL, n.absence_id, a.original_absence_id, regexp_replace(p.doc_number, '[^0-9]', '', 'g'),
           n.unit, n.quantity, {sql_date(AS_OF)}, 'PE'
    FROM priced n JOIN (SELECT DISTINCT * FROM absences) a ON a.absence_id = n.absence_id
    JOIN people p ON p.person_id = a.person_id),
  over AS (SELECT doc_number FROM every WHERE result = 'PE' GROUP BY doc_number
           HAVING sum(CASE unit WHEN 'D' THEN quantity * 8 WHEN 'H' THEN quantity ELSE 0 END)
                  > {EXCESS_LIMIT} * 8)
SELECT outbox_id, absence_id, doc_number, unit, quantity,
       CASE WHEN result = 'PE' AND quantity < 0 AND load_date = {sql_date(AS_OF)}
             AND original_absence_id IN (SELECT absence_id FROM every
                                         WHERE quantity > 0 AND absence_id IS NOT NULL)
            THEN original_absence_id END AS refund_of,
       CASE WHEN result = 'PE' AND doc_number IN (SELECT doc_number FROM over
                                                  WHERE doc_number IS NOT NULL)
            THEN 'ERROR' ELSE result END AS result
FROM every
"""
