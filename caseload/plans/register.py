"""Jobs about spells on the register: how long they last, and who has been there for long.

A seeker is on the register while in one of the stock states (job_seeker,
pasiv, pause).  Moves among these do not end a spell.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseload.functions.columns import as_date, blank_null, month_label
from caseload.operators import calendar as cal
from caseload.operators.changes import dedupe_transitions
from caseload.operators.disclosure import protect
from caseload.operators.org import office_join
from caseload.operators.pathways import with_typical
from caseload.operators.spells import register_spells as spells_of
from caseload.operators.spells import state_on_day
from caseload.plans.common import DEFAULT_AS_OF
from caseload.sources import tables

FIRST_MONTH, LAST_MONTH = "2018-04", "2023-03"

# Days on the register from which on it counts as long-term.
LONG_TERM_DAYS = 365

# Counts of persons below this are not published.
LEAST_PUBLISHED = 5

# Stands for an unknown date of birth.
NO_BIRTH_DATE = "1900-01-01"


def _spells(spark: SparkSession, root: str, as_of, *attributes) -> DataFrame:
    """Spells of seekers on record, with some columns of their record."""
    changes = dedupe_transitions(tables.history(spark, root))
    seekers = tables.seekers(spark, root).select("seeker_id", *attributes)
    return spells_of(changes, as_of).join(seekers, "seeker_id")


def register_spells(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each seeker's consecutive stays in the stock states as one spell, with its length and how it ended."""
    return _spells(spark, root, as_of).select("change_id", "seeker_id", "start_date", "end_date", "days", "stays", "is_open", "exit_state")


def survival_curve(lengths: DataFrame, group: str) -> DataFrame:
    """Product-limit (Kaplan-Meier) estimate of how long spells last, for each ``group``.

    ``lengths`` has the group, days, spells and closed: how many spells of that
    length there are and how many of them ended; the others were still
    open, so they count as at risk until then.  One row per group and length at
    which a spell ended: at_risk, exits and survival, the share that lasts longer.
    """
    later = Window.partitionBy(group).orderBy(F.desc("days"))
    earlier = Window.partitionBy(group).orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = (lengths.groupBy(group, "days").agg(F.sum("spells").alias("spells"), F.sum("closed").alias("exits"))
             .withColumn("at_risk", F.sum("spells").over(later)).where("exits > 0"))
    return (steps.withColumn("survival", F.product(1 - F.col("exits") / F.col("at_risk")).over(earlier))
            .select(group, "days", "at_risk", "exits", "survival"))


def register_survival_curve(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per directorate and number of days, the share of spells that last longer; open spells are censored.

    Spells are counted per office and length before names are joined, so
    the curve is computed from at most one row per directorate and day.
    """
    lengths = (_spells(spark, root, as_of, "company_id").where("days >= 0").groupBy("company_id", "days")
               .agg(F.count(F.lit(1)).alias("spells"), F.count_if(~F.col("is_open")).alias("closed")))
    named = office_join(lengths, tables.units(spark, root), "company_id").withColumn("directorate", blank_null("directorate"))
    return survival_curve(named, "directorate")


def on_register_at_month_end(spells: DataFrame, first_month: str, last_month: str, persons: DataFrame | None = None) -> DataFrame:
    """seeker_id, day (a month's last) and since: the start of the earliest spell that covers the day.

    A spell is expanded to the month ends it covers, not to its days, and only
    to those that no earlier spell covers, so expanded rows need no grouping.
    ``persons`` (seeker_id and more columns) is joined before spells are expanded.
    """
    low, high = F.last_day(as_date(f"{first_month}-01")), F.last_day(as_date(f"{last_month}-01"))
    # the last month end on or before the spell's end: the end itself, or that of the month before
    last = F.least(F.last_day(F.date_sub(F.trunc(F.date_add("end_date", 1), "month"), 1)), high)

    def first(start: str):
        return F.greatest(F.last_day(start), low)

    longest = (spells.where((F.col("start_date") <= F.col("end_date")) & (first("start_date") <= last))
               .groupBy("seeker_id", "start_date").agg(F.max("end_date").alias("end_date")))
    earlier = Window.partitionBy("seeker_id").orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    alone = F.greatest("start_date", F.date_add(F.max("end_date").over(earlier), 1))
    found = longest.withColumn("alone", alone).where(first("alone") <= last)
    if persons is not None:
        found = found.join(persons, "seeker_id")
    months = F.transform(F.sequence(F.trunc(first("alone"), "month"), F.trunc(last, "month"), F.expr("interval 1 month")), F.last_day)
    others = [] if persons is None else [c for c in persons.columns if c != "seeker_id"]
    return found.select("seeker_id", F.explode(months).alias("day"), F.col("start_date").alias("since"), *others)


def age_group(birth_date: str, day: str):
    """'under 25', '25-54' or '55+' on ``day``; 'unknown' without a date of birth."""
    born, now = F.col(birth_date), F.col(day)
    later_in_year = F.struct(F.month(born), F.dayofmonth(born)) > F.struct(F.month(now), F.dayofmonth(now))
    age = F.year(now) - F.year(born) - later_in_year.cast("int")
    return (F.when(born.isNull() | (born == as_date(NO_BIRTH_DATE)), "unknown")
            .when(age < 25, "under 25").when(age < 55, "25-54").otherwise("55+"))


def long_term_register_share(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, first_month: str = FIRST_MONTH,
                             last_month: str = LAST_MONTH) -> DataFrame:
    """Persons on the register at each month's end, and how many for a year or longer, by gender and age group."""
    seekers = tables.seekers(spark, root).select("seeker_id", "gender", "birth_date")
    persons = on_register_at_month_end(_spells(spark, root, as_of), first_month, last_month, seekers)
    long_term = F.count_if(F.datediff("day", "since") >= LONG_TERM_DAYS)
    return (persons.groupBy(month_label("day").alias("month"), "gender", age_group("birth_date", "day").alias("age_group"))
            .agg(F.count(F.lit(1)).alias("registered"), long_term.alias("long_term"))
            .withColumn("share", F.col("long_term") / F.col("registered")))


def request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """For each request, the seeker's state when it began and when it fell due, and the changes in between."""
    requests = tables.read_table(spark, root, "shift_requests").dropDuplicates(["request_id"])
    due = cal.shift_past_holidays(requests.select("request_id", "seeker_id", "start_date", "days"),
                                  tables.read_table(spark, root, "holidays"), "start_date", "days")
    due = due.withColumn("known", F.col("due_date").isNotNull())
    changes = dedupe_transitions(tables.history(spark, root))
    days = due.where("known").select("seeker_id", F.explode(F.array("start_date", "due_date")).alias("day"))
    states = state_on_day(changes, days)

    def on(day: str, prefix: str) -> DataFrame:
        return states.select("seeker_id", F.col("day").alias(day), F.col("state").alias(f"{prefix}_state"), F.col("changes").alias(f"{prefix}_changes"))

    return (due.join(on("start_date", "start"), ["seeker_id", "start_date"], "left").join(on("due_date", "due"), ["seeker_id", "due_date"], "left")
            .select("request_id", "seeker_id", "start_date", "due_date", F.when(F.col("known"), F.col("start_state")).alias("state_at_start"),
                    F.col("due_state").alias("state_at_due"), (F.col("due_changes") - F.col("start_changes")).alias("changes")))


def state_flows(changes: DataFrame, persons: DataFrame, ends: list[dt.date]) -> DataFrame:
    """How persons moved between the days ``ends``, counted together over all steps.

    ``persons`` has seeker_id and group.  Output per group: kind, origin, state
    and n; kind is "move" (from origin to state), "entry" (no change before the
    step) or "last" (persons in the state on the last day).
    """
    asked = persons.select("seeker_id", F.explode(F.array(*map(F.lit, ends))).alias("day"))
    states = state_on_day(changes, asked).where("changes > 0").select("seeker_id", "day", "state")
    before = F.lag(F.struct("state")).over(Window.partitionBy("seeker_id").orderBy("day"))
    moved = states.withColumn("before", before).join(persons, "seeker_id")
    last = F.col("day") == F.lit(ends[-1])
    kinds = F.array(F.when(F.col("day") > F.lit(ends[0]), F.when(F.col("before").isNull(), "entry").otherwise("move")), F.when(last, "last"))
    return (moved.select("group", F.explode(F.filter(kinds, lambda k: k.isNotNull())).alias("kind"), F.col("before.state").alias("origin"), "state")
            .groupBy("group", "kind", F.when(F.col("kind") == "move", F.col("origin")).alias("origin"), "state").agg(F.count(F.lit(1)).alias("n")))


def _projected(months: list[str], steps: int):
    """Expected persons per state in each of ``months``, from the flows of one group over ``steps`` months."""
    def project(flows: pa.Table) -> pa.Table:
        moves, entries, persons, starts = {}, {}, {}, {}
        for row in flows.to_pylist():
            if row["kind"] == "move":
                moves.setdefault(row["origin"], []).append((row["state"], row["n"]))
                starts[row["origin"]] = starts.get(row["origin"], 0) + row["n"]
            else:
                (entries if row["kind"] == "entry" else persons)[row["state"]] = row["n"]
        found = []
        for month in months:
            then = {state: n / steps for state, n in entries.items()}
            for origin, n in persons.items():
                for state, moved in moves.get(origin, [(origin, 1)]):  # a state that nobody started in keeps its persons
                    then[state] = then.get(state, 0) + n * moved / starts.get(origin, 1)
            persons = then
            found += [{"month": month, "directorate": flows["directorate"][0].as_py(), "state": s, "expected": float(n)} for s, n in then.items() if n > 0]
        return pa.Table.from_pylist(found, pa.schema([("month", pa.string()), ("directorate", pa.string()), ("state", pa.string()), ("expected", pa.float64())]))
    return project


def register_stock_projection(spark: SparkSession, root: str, month: str = LAST_MONTH, steps: int = 12) -> DataFrame:
    """Expected persons in each state over the next twelve months, per directorate, if they keep moving as in the past year."""
    first = dt.date.fromisoformat(f"{month}-01")
    starts = [dt.date(first.year + (first.month + k - 1) // 12, (first.month + k - 1) % 12 + 1, 1) for k in range(1 - steps, steps + 2)]
    ends = [day - dt.timedelta(days=1) for day in starts[:steps + 1]]
    persons = tables.seekers(spark, root).select("seeker_id", F.col("company_id").alias("group"))
    flows = state_flows(dedupe_transitions(tables.history(spark, root)), persons, ends)
    named = (office_join(flows, tables.units(spark, root), "group").withColumn("directorate", blank_null("directorate"))
             .groupBy("directorate", "kind", "origin", "state").agg(F.sum("n").alias("n")))
    months = [day.strftime("%Y-%m") for day in starts[steps:2 * steps]]
    return named.groupBy("directorate").applyInArrow(_projected(months, steps), "month string, directorate string, state string, expected double")


def register_publication_table(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, first_month: str = FIRST_MONTH,
                               last_month: str = LAST_MONTH) -> DataFrame:
    """Persons on the register at each month's end by office and age group, with totals, fit to publish.

    Small counts are NULL, and so are as many others as it takes to keep
    anyone from working them out.  NULL as office or age group stands for all.
    """
    seekers = tables.seekers(spark, root).select("seeker_id", "company_id", "birth_date")
    persons = on_register_at_month_end(_spells(spark, root, as_of), first_month, last_month, seekers)
    by_unit = persons.groupBy(month_label("day").alias("month"), "company_id", age_group("birth_date", "day").alias("age_group")).count()
    cells = (office_join(by_unit, tables.units(spark, root), "company_id").withColumn("office", blank_null("office"))
             .groupingSets([["month", "office", "age_group"], ["month", "office"], ["month", "age_group"], ["month"]], "month", "office", "age_group")
             .agg(F.sum("count").alias("persons")))
    return protect(cells.select("month", "office", "age_group", "persons"), "month", "office", "age_group", "persons", LEAST_PUBLISHED)


def typical_pathways(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, step: int = 30, steps: int = 12) -> DataFrame:
    """Each seeker's state every 30 days of their first year, and the typical pathway of seekers like them."""
    changes = dedupe_transitions(tables.history(spark, root))
    begun = changes.where("ts is not null").groupBy("seeker_id").agg(F.min(F.to_date("ts")).alias("first"))
    whole = begun.where(F.date_add("first", step * steps) <= as_date(as_of)).join(tables.seekers(spark, root).select("seeker_id"), "seeker_id")
    days = whole.select("seeker_id", F.explode(F.array(*[F.date_add("first", step * k) for k in range(1, steps + 1)])).alias("day"))
    in_order = F.array_sort(F.collect_list(F.struct("day", "state")))
    paths = state_on_day(changes, days, repeats=False).groupBy("seeker_id").agg(in_order["state"].alias("pathway"))
    return with_typical(paths, "pathway", "typical_pathway")


def long_term_risks(changes: DataFrame, spells: DataFrame, cutoff, every: int = 30, most_changes: int = 12, weight: int = 50) -> DataFrame:
    """For spells that are open on ``cutoff`` and younger than a year: ``risk``, the chance that they last for a year.

    Learned from spells that began a year or more before ``cutoff``: each is
    looked at every 30 days while it was open.  The share that went on to last
    for a year is taken by days still missing and by the seeker's number of
    changes so far.  Where few spells are alike, it leans on the share of
    all with as many days missing (``weight`` is the number of spells that this
    counts for).  The table of shares has at most 13 x 13 rows.
    """
    end = as_date(cutoff)
    age = F.datediff(end, "start_date")
    learned = age >= LONG_TERM_DAYS
    first = F.greatest(F.ceil((age - LONG_TERM_DAYS + 1) / every), F.floor(F.datediff(end, "end_date") / every) + 1, F.lit(0)).cast("int")
    last = F.floor(age / every).cast("int")
    looks = F.when(learned & (first <= last), F.sequence(first, last)).when(~learned & (age >= 0) & F.col("is_open"), F.array(F.lit(0)))
    seen = (spells.select("change_id", "seeker_id", "start_date", learned.alias("learned"), (F.col("is_open") | (F.col("days") >= LONG_TERM_DAYS)).alias("lasted"),
                          F.explode(looks).alias("look"))
            .withColumn("day", F.date_sub(end, F.col("look") * every)).withColumn("days_so_far", F.datediff("day", "start_date")))
    until = state_on_day(changes, seen).select("seeker_id", "day", F.least("changes", F.lit(most_changes)).alias("many"))
    missing = F.ceil((LONG_TERM_DAYS - 1 - F.col("days_so_far")) / every)
    seen = seen.join(until, ["seeker_id", "day"]).withColumn("missing", missing)

    cells = seen.groupBy("missing", "many").agg(F.count_if("learned").alias("n"), F.count_if(F.col("learned") & F.col("lasted")).alias("lasted"))
    alike, all_cells = Window.partitionBy("missing"), Window.partitionBy(F.lit(0))
    overall = (F.sum("lasted").over(all_cells) + 1) / (F.sum("n").over(all_cells) + 2)
    shares = (cells.withColumn("overall", overall)
              .withColumn("share", (F.sum("lasted").over(alike) + weight * F.col("overall")) / (F.sum("n").over(alike) + weight))
              .select("missing", "many", ((F.col("lasted") + weight * F.col("share")) / (F.col("n") + weight)).alias("risk")))
    return (seen.where("not learned").join(F.broadcast(shares), ["missing", "many"])
            .select("change_id", "seeker_id", "days_so_far", F.when(F.col("missing") == 0, 1.0).otherwise(F.col("risk")).alias("risk")))


def long_term_risk_profile(spark: SparkSession, root: str, cutoff: str = "2022-03-31") -> DataFrame:
    """For everyone newly on the register, the chance that they will still be there after a year, by what was known on ``cutoff``."""
    end = F.date_add(as_date(cutoff), 1)
    log = tables.read_table(spark, root, "status_history").where((F.col("date") < end) & (F.col("create_date") < end))
    seekers = tables.seekers(spark, root).select("seeker_id")
    changes = dedupe_transitions(tables.project_history(log)).join(seekers, "seeker_id", "left_semi")
    return long_term_risks(changes, spells_of(changes, cutoff), cutoff)


# ------------------------------------------------- DuckDB reference SQL

_SPELLS_CTE = f"""WITH changes AS (
    SELECT seeker_id, date AS ts, new_state, min(id) AS change_id,
           coalesce(new_state IN ('job_seeker', 'pasiv', 'pause'), false) AS inside
    FROM status_history WHERE date IS NOT NULL AND seeker_id IN (SELECT seeker_id FROM seekers)
    GROUP BY seeker_id, date, old_state, new_state
),
ordered AS (
    SELECT *, lead(ts) OVER w AS next_ts, lead(new_state) OVER w AS next_state, lead(change_id) OVER w IS NULL AS is_last,
           row_number() OVER w - row_number() OVER (PARTITION BY seeker_id, inside ORDER BY ts, change_id) AS run
    FROM changes WINDOW w AS (PARTITION BY seeker_id ORDER BY ts, change_id)
),
spells AS (
    SELECT arg_min(change_id, (ts, change_id)) AS change_id, seeker_id, CAST(min(ts) AS DATE) AS start_date,
           coalesce(CAST(max(next_ts) FILTER (WHERE NOT is_last) AS DATE), DATE '{DEFAULT_AS_OF}' + 1) AS end_date, count(*) AS stays,
           bool_or(is_last) AS is_open, last(next_state ORDER BY ts, change_id) AS exit_state
    FROM ordered WHERE inside GROUP BY seeker_id, run
),
open_spells AS (SELECT * REPLACE (CASE WHEN is_open THEN DATE '{DEFAULT_AS_OF}' + 1 ELSE end_date END AS end_date) FROM spells)"""

REGISTER_SPELLS_SQL = _SPELLS_CTE + """
SELECT change_id, seeker_id, start_date, end_date, CAST(end_date - start_date AS INTEGER) AS days, stays, is_open, exit_state
FROM open_spells"""

REGISTER_SURVIVAL_CURVE_SQL = _SPELLS_CTE + """,
lengths AS (
    SELECT coalesce(p.name, '') AS directorate, end_date - start_date AS days, is_open
    FROM open_spells JOIN seekers USING (seeker_id) LEFT JOIN units u ON u.unit_id = company_id LEFT JOIN units p ON p.unit_id = u.parent_id
    WHERE end_date >= start_date
),
steps AS (
    SELECT directorate, days, count(*) FILTER (WHERE NOT is_open) AS exits,
           (SELECT count(*) FROM lengths x WHERE x.directorate = l.directorate AND x.days >= l.days) AS at_risk
    FROM lengths l GROUP BY directorate, days HAVING exits > 0
)
SELECT directorate, CAST(days AS INTEGER), at_risk, exits, product(1 - exits / at_risk) OVER (PARTITION BY directorate ORDER BY days) AS survival
FROM steps"""

LONG_TERM_REGISTER_SHARE_SQL = _SPELLS_CTE + f""",
ends AS (SELECT last_day(CAST(range AS DATE)) AS d FROM range(DATE '{FIRST_MONTH}-01', DATE '{LAST_MONTH}-02', INTERVAL 1 MONTH)),
persons AS (
    SELECT d, seeker_id, min(start_date) AS since FROM open_spells JOIN ends ON d BETWEEN start_date AND end_date GROUP BY ALL
),
aged AS (
    SELECT strftime(d, '%Y-%m') AS month, gender, d - since AS days, CASE WHEN birth_date = DATE '{NO_BIRTH_DATE}' THEN NULL ELSE
           year(d) - year(birth_date) - CAST(strftime(birth_date, '%m%d') > strftime(d, '%m%d') AS INTEGER) END AS age
    FROM persons JOIN seekers USING (seeker_id)
)
SELECT month, gender, CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN 'under 25' WHEN age < 55 THEN '25-54' ELSE '55+' END AS age_group,
       count(*) AS registered, count(*) FILTER (WHERE days >= {LONG_TERM_DAYS}) AS long_term, long_term / registered AS share
FROM aged GROUP BY ALL"""
