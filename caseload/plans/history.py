"""Jobs over the state-change log itself: changes, transitions, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.columns import month_label, null_safe_differs, to_day
from caseload.operators.changes import dedupe_transitions, next_change_date, with_previous
from caseload.operators.daily import USUAL_STATES
from caseload.operators.org import office_join, parent_join
from caseload.plans.common import DEFAULT_AS_OF, intervals_from
from caseload.sources import tables


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_transitions(tables.history(spark, root))


def _known(spark: SparkSession, root: str) -> DataFrame:
    return tables.seekers(spark, root).select("seeker_id")


def dedupe_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct changes with their smallest id and how many records each had."""
    return _changes(spark, root).select("change_id", "seeker_id", "ts", "old_state",
                                        "new_state", "records")


def next_change_dates(spark: SparkSession, root: str) -> DataFrame:
    """Day of each change and of the seeker's next change (NULL if none or undated)."""
    return (next_change_date(_changes(spark, root))
            .select("change_id", "seeker_id", "start_date", "next_date"))


def first_state_dates(spark: SparkSession, root: str) -> DataFrame:
    """First day each seeker entered each state, with the number of changes into it."""
    return (_changes(spark, root).where(F.col("seeker_id").isNotNull())
            .groupBy("seeker_id", F.col("new_state").alias("state"))
            .agg(F.min(to_day("ts")).alias("first_date"),
                 F.count(F.lit(1)).alias("changes")))


def transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (old_state -> new_state) changes per month of the change."""
    return (_changes(spark, root).where(F.col("ts").isNotNull())
            .groupBy(month_label("ts").alias("month"), "old_state", "new_state")
            .agg(F.count(F.lit(1)).alias("n")))


def state_transition_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Share of moves from each state into each next state, over consecutive changes."""
    moves = (with_previous(_changes(spark, root), ["new_state"])
             .where(F.col("prev_exists") & F.col("prev_new_state").isNotNull()
                    & F.col("new_state").isNotNull())
             .groupBy("seeker_id", F.col("prev_new_state").alias("from_state"),
                      F.col("new_state").alias("to_state"))
             .agg(F.count(F.lit(1)).alias("moves")))
    # Known seekers are told apart by these few rows each, not by change rows.
    pairs = (moves.join(_known(spark, root), "seeker_id", "left_semi")
             .groupBy("from_state", "to_state").agg(F.sum("moves").alias("moves")))
    totals = pairs.groupBy("from_state").agg(F.sum("moves").alias("total"))
    return (pairs.join(totals, "from_state")
            .select("from_state", "to_state", "moves",
                    (F.col("moves") / F.col("total")).cast("double").alias("share")))


def inconsistent_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Changes whose old state is not the previous change's new state."""
    return (with_previous(_changes(spark, root), ["new_state"])
            .where(F.col("prev_exists")
                   & null_safe_differs(F.col("old_state"), F.col("prev_new_state")))
            .select("change_id", "seeker_id", "ts",
                    F.col("prev_new_state").alias("expected_old"),
                    F.col("old_state").alias("recorded_old")))


def history_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly data-quality counts of the log by entry month (create_date).

    Rows are counted per month and seeker before seekers are looked up, so a
    seeker who owns a large share of the log is one row a month by then.
    """
    log = tables.read_table(spark, root, "status_history").withColumn("month", month_label("create_date"))
    known = tables.seekers(spark, root).select("seeker_id", F.lit(True).alias("_known"))
    odd = ~F.col("new_state").isin(USUAL_STATES)
    late = F.col("create_date") > F.col("date") + F.expr("INTERVAL 7 DAYS")
    by_seeker = (log.groupBy("month", "seeker_id")
                 .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("date").isNull()).alias("null_date"),
                      F.count_if(F.col("new_state").isNull()).alias("null_state"), F.count_if(odd).alias("odd_state"),
                      F.count_if(late).alias("late"))
                 .join(known.hint("shuffle_hash"), "seeker_id", "left")
                 .withColumn("null_seeker", F.when(F.col("seeker_id").isNull(), F.col("rows")))
                 .withColumn("unknown_seeker", F.when(F.col("seeker_id").isNotNull() & F.col("_known").isNull(), F.col("rows"))))
    # ids pack so well that Spark would merge their partitions into few large ones, unless told how many to make
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = log.where("id is not null").select("month", "id").repartition(parts, "id").distinct().select("month", F.lit(1).alias("ids"))
    changes = log.select("month", "seeker_id", "date", "old_state", "new_state").distinct().select("month", F.lit(1).alias("changes"))

    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0))

    return (by_seeker.drop("seeker_id", "_known").unionByName(ids, allowMissingColumns=True).unionByName(changes, allowMissingColumns=True)
            .groupBy("month")
            .agg(total("rows").alias("rows"), (total("rows") - total("ids")).alias("repeated_rows"),
                 (total("ids") - total("changes")).alias("duplicate_changes"),
                 *[total(c).alias(c) for c in ("null_seeker", "unknown_seeker", "null_date", "null_state", "odd_state", "late")]))


def staff_entry_backlog(spark: SparkSession, root: str, late_days: int = 7) -> DataFrame:
    """Per staff user (create_uid) and entry month: records entered and how many late.

    A record is late when it was entered more than ``late_days`` days after
    the change took effect.  Repeated rows count as entered (they were).
    """
    raw = tables.read_table(spark, root, "status_history")
    late = F.col("create_date") > F.col("date") + F.make_dt_interval(F.lit(late_days))
    return (raw.groupBy(F.col("create_uid").alias("staff_user"),
                        month_label("create_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(late, 1)).alias("late_records"))
            .withColumn("late_share", (F.col("late_records") / F.col("records")).cast("double")))


def _last_dated_change(changes: DataFrame) -> DataFrame:
    """Per seeker, the change with the latest ts, ties to the larger change_id."""
    return (changes.where(F.col("ts").isNotNull() & F.col("seeker_id").isNotNull())
            .groupBy("seeker_id")
            .agg(F.max(F.struct("ts", "change_id", "new_state")).alias("last")))


def current_state_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Seekers whose recorded current state differs from their log's last state."""
    last = _last_dated_change(_changes(spark, root))
    seekers = tables.seekers(spark, root).select("seeker_id", "current_state")
    both = seekers.join(last, "seeker_id", "left")
    return (both.where(null_safe_differs(F.col("current_state"), F.col("last.new_state")))
            .select("seeker_id", "current_state", F.col("last.new_state").alias("log_state"),
                    F.col("last.ts").alias("last_change")))


def seeker_state_snapshot(spark: SparkSession, root: str, on="2022-06-30") -> DataFrame:
    """Each seeker's state on a date: the latest change on or before it."""
    changes = _changes(spark, root).where(to_day("ts") <= F.to_date(F.lit(on)))
    last = _last_dated_change(changes)
    seekers = tables.seekers(spark, root).select("seeker_id", "company_id")
    return (seekers.join(last, "seeker_id", "inner")
            .select("seeker_id", F.col("last.new_state").alias("state"),
                    to_day(F.col("last.ts")).alias("since"),
                    F.col("company_id").alias("office_id")))


def same_day_churn(spark: SparkSession, root: str, min_changes: int = 3) -> DataFrame:
    """Seekers with at least ``min_changes`` distinct changes on one day."""
    return (_changes(spark, root)
            .where(F.col("seeker_id").isNotNull() & F.col("ts").isNotNull())
            .groupBy("seeker_id", to_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.array_sort(F.collect_set("new_state")).alias("states"))
            .where(F.col("changes") >= min_changes))


def seeker_state_counts_json(spark: SparkSession, root: str) -> DataFrame:
    """Per seeker, a sparse JSON object of distinct changes into each state.

    Keys are new_state values as recorded, sorted by code point; no zeros,
    no whitespace, e.g. {"draft":1,"job_seeker":3}.
    """
    from caseload.functions.columns import counts_object
    per_state = (_changes(spark, root)
                 .where(F.col("seeker_id").isNotNull() & F.col("new_state").isNotNull())
                 .groupBy("seeker_id", "new_state").agg(F.count(F.lit(1)).alias("n")))
    return per_state.groupBy("seeker_id").agg(counts_object("new_state", "n").alias("counts"))


def time_to_first_job_seeker(spark: SparkSession, root: str) -> DataFrame:
    """Days from a seeker's first draft to their first job_seeker entry."""
    changes = _changes(spark, root).where(F.col("new_state").isin("draft", "job_seeker"))
    per = (changes.groupBy("seeker_id")
           .agg(F.min(F.when(F.col("new_state") == "draft", to_day("ts"))).alias("draft_date"),
                F.min(F.when(F.col("new_state") == "job_seeker", to_day("ts"))).alias("job_seeker_date")))
    return (per.where(F.col("draft_date").isNotNull() & F.col("job_seeker_date").isNotNull())
            .join(_known(spark, root), "seeker_id", "left_semi")
            .select("seeker_id", "draft_date", "job_seeker_date",
                    F.datediff("job_seeker_date", "draft_date").cast("int").alias("days")))


def seekers_without_history(spark: SparkSession, root: str) -> DataFrame:
    """Seekers with no log rows, and log seekers missing from the seeker records.

    Log rows are first counted per seeker (combined map-side), so a seeker
    with a huge history is one row before any join.
    """
    raw = tables.read_table(spark, root, "status_history").select("seeker_id")
    per_seeker = (raw.where(F.col("seeker_id").isNotNull())
                  .groupBy("seeker_id").agg(F.count(F.lit(1)).alias("records")))
    seekers = tables.seekers(spark, root).select("seeker_id", "company_id")
    no_history = (seekers.join(per_seeker, "seeker_id", "left_anti")
                  .select("seeker_id", F.lit("no_history").alias("kind"),
                          F.lit(0).cast("bigint").alias("records"),
                          F.col("company_id").alias("office_id")))
    missing = (per_seeker.join(seekers, "seeker_id", "left_anti")
               .select("seeker_id", F.lit("not_on_record").alias("kind"), "records",
                       F.lit(None).cast("bigint").alias("office_id")))
    return no_history.unionByName(missing)


def seeker_office_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Every seeker with their office and that office's directorate."""
    seekers = tables.seekers(spark, root).select("seeker_id", F.col("company_id").alias("office_id"))
    return (office_join(seekers, tables.units(spark, root), "office_id")
            .select("seeker_id", "office_id", "office", "directorate_id", "directorate"))


def unit_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Each unit with its parent's id and name."""
    return parent_join(tables.units(spark, root))


def unit_ancestry(spark: SparkSession, root: str) -> DataFrame:
    """Path from every unit up to its root, following parent links.

    All units climb together, one hop per round (an equi-join with the
    unit table); a unit stops at a parent that is NULL or unknown.  The
    number of rounds is the tree's depth; a unit that would come to a unit
    on its path again is in a cycle, which fails the job.
    """
    units = tables.units(spark, root).select("unit_id", "name", "parent_id")
    known = units.select(F.col("unit_id").alias("_p"))
    hop = (units.join(known, units.parent_id == known._p, "left")
           .select(F.col("unit_id").alias("_at"), F.col("name").alias("_at_name"),
                   F.col("_p").alias("_up")))
    state = hop.select(F.col("_at").alias("unit_id"), F.col("_at").alias("root_id"),
                       F.lit(0).alias("depth"), F.array("_at").alias("ids"),
                       F.array(F.coalesce("_at_name", F.lit(""))).alias("names"),
                       F.col("_up").alias("next"))
    while True:
        climbing = state.where(F.col("next").isNotNull())
        if climbing.isEmpty():
            break
        if not climbing.where(F.array_contains("ids", F.col("next"))).isEmpty():
            raise ValueError("the unit tree has a cycle")
        moved = (climbing.join(hop, climbing.next == hop._at)
                 .select("unit_id", F.col("_at").alias("root_id"),
                         (F.col("depth") + 1).alias("depth"), F.concat("ids", F.array("_at")).alias("ids"),
                         F.concat(F.array(F.coalesce("_at_name", F.lit(""))), "names").alias("names"),
                         F.col("_up").alias("next")))
        state = state.where(F.col("next").isNull()).unionByName(moved).checkpoint()
    return state.select("unit_id", "root_id", F.col("depth").cast("int"),
                        F.array_join("names", " / ").alias("path"))


# ---------------------------------------------------------------- intervals


def reentry_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Entries into a state that are not the seeker's first, per state and month."""
    iv = intervals_from(spark, root, as_of)
    return (iv.where(F.col("start_date").isNotNull() & (F.col("start_date") > F.col("first_date")))
            .groupBy("state", month_label("start_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("reentries"),
                 F.countDistinct("seeker_id").alias("seekers")))


def job_seeker_retention_cohorts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per first-job-seeker month: seekers, and how many are job seekers 30 / 90 days on."""
    iv = (intervals_from(spark, root, as_of)
          .where((F.col("state") == "job_seeker") & F.col("start_date").isNotNull()))

    def covers(days: int):
        d = F.date_add("first_date", days)
        return F.max(((F.col("start_date") <= d) & (d <= F.col("next_date"))).cast("int"))

    per = (iv.groupBy("seeker_id")
           .agg(F.min("first_date").alias("f"), covers(30).alias("c30"), covers(90).alias("c90")))
    return (per.groupBy(month_label("f").alias("cohort"))
            .agg(F.count(F.lit(1)).alias("seekers"),
                 F.sum("c30").cast("bigint").alias("in_state_30"),
                 F.sum("c90").cast("bigint").alias("in_state_90")))


def _lengths(spark, root, as_of):
    iv = intervals_from(spark, root, as_of, keep_last=True)
    return iv.where(F.col("start_date").isNotNull()).withColumn("length", F.datediff("next_date", "start_date"))


def stay_length_stats(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per state: number, mean and longest stay length, and how many are open."""
    return (_lengths(spark, root, as_of).groupBy("state")
            .agg(F.count(F.lit(1)).alias("stays"),
                 F.avg("length").cast("double").alias("mean_days"),
                 F.max("length").cast("int").alias("max_days"),
                 F.count_if("is_last").alias("open_stays")))


def approx_stay_length_quantiles(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate median and 90th percentile of stay length per state."""
    stays = _lengths(spark, root, as_of)
    q = F.percentile_approx("length", [0.5, 0.9], 10000)
    return (stays.groupBy("state")
            .agg(F.count(F.lit(1)).alias("stays"), q.alias("q"))
            .select("state", "stays", F.col("q")[0].cast("double").alias("p50_days"),
                    F.col("q")[1].cast("double").alias("p90_days")))


def long_open_stays(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open job_seeker / pasiv / pause stays that began a year or more before as_of."""
    iv = intervals_from(spark, root, as_of, keep_last=True)
    a = F.to_date(F.lit(as_of))
    opened = (iv.where("is_last").where(F.col("state").isin("job_seeker", "pasiv", "pause")
                     & F.col("start_date").isNotNull()
                     & (F.col("start_date") <= F.date_sub(a, 365))))
    return (office_join(opened, tables.units(spark, root))
            .select("change_id", "seeker_id", "state", "start_date",
                    F.datediff(a, F.col("start_date")).cast("int").alias("days_open"), "office"))


# ------------------------------------------------- DuckDB reference SQL

_CHANGES_CTE = """WITH changes AS (
    SELECT seeker_id, date AS ts, old_state, new_state,
           min(id) AS change_id, count(*) AS records
    FROM status_history GROUP BY seeker_id, date, old_state, new_state
)"""

_ORDERED_CTE = _CHANGES_CTE + """,
ordered AS (
    SELECT *, lag(new_state) OVER w AS prev_state,
           lag(change_id) OVER w AS prev_id,
           lead(CAST(ts AS DATE)) OVER w AS nd
    FROM changes WHERE seeker_id IS NOT NULL
    WINDOW w AS (PARTITION BY seeker_id ORDER BY ts NULLS LAST, change_id)
)"""

DEDUPE_STATUS_CHANGES_SQL = _CHANGES_CTE + """
SELECT change_id, seeker_id, ts, old_state, new_state, records FROM changes"""

NEXT_CHANGE_DATES_SQL = _ORDERED_CTE + """
SELECT change_id, seeker_id, CAST(ts AS DATE) AS start_date, nd AS next_date FROM ordered"""

FIRST_STATE_DATES_SQL = _CHANGES_CTE + """
SELECT seeker_id, new_state AS state, min(CAST(ts AS DATE)) AS first_date, count(*) AS changes
FROM changes WHERE seeker_id IS NOT NULL GROUP BY seeker_id, new_state"""

TRANSITION_COUNTS_SQL = _CHANGES_CTE + """
SELECT strftime(ts, '%Y-%m') AS month, old_state, new_state, count(*) AS n
FROM changes WHERE ts IS NOT NULL GROUP BY ALL"""

STATE_TRANSITION_PROBABILITIES_SQL = _CHANGES_CTE + """,
known AS (SELECT * FROM changes WHERE seeker_id IN (SELECT seeker_id FROM seekers)),
pairs AS (
    SELECT lag(new_state) OVER (PARTITION BY seeker_id ORDER BY ts NULLS LAST, change_id) AS from_state,
           new_state AS to_state,
           lag(change_id) OVER (PARTITION BY seeker_id ORDER BY ts NULLS LAST, change_id) AS prev_id
    FROM known
),
moves AS (
    SELECT from_state, to_state, count(*) AS moves FROM pairs
    WHERE prev_id IS NOT NULL AND from_state IS NOT NULL AND to_state IS NOT NULL GROUP BY ALL
)
SELECT from_state, to_state, moves,
       moves / sum(moves) OVER (PARTITION BY from_state) AS share FROM moves"""

INCONSISTENT_TRANSITIONS_SQL = _ORDERED_CTE + """
SELECT change_id, seeker_id, ts, prev_state AS expected_old, old_state AS recorded_old
FROM ordered WHERE prev_id IS NOT NULL AND old_state IS DISTINCT FROM prev_state"""

HISTORY_QUALITY_SUMMARY_SQL = """
SELECT strftime(h.create_date, '%Y-%m') AS month, count(*) AS rows,
       count(*) - count(DISTINCT h.id) AS repeated_rows,
       count(DISTINCT h.id) - count(DISTINCT (h.seeker_id, h.date, h.old_state, h.new_state))
         AS duplicate_changes,
       count(*) FILTER (WHERE h.seeker_id IS NULL) AS null_seeker,
       count(*) FILTER (WHERE h.seeker_id IS NOT NULL AND s.seeker_id IS NULL) AS unknown_seeker,
       count(*) FILTER (WHERE h.date IS NULL) AS null_date,
       count(*) FILTER (WHERE h.new_state IS NULL) AS null_state,
       count(*) FILTER (WHERE h.new_state NOT IN ('draft', 'registered', 'categorized',
                        'job_seeker', 'pasiv', 'pause', 'deactivated')) AS odd_state,
       count(*) FILTER (WHERE h.create_date > h.date + INTERVAL 7 DAY) AS late
FROM status_history h LEFT JOIN seekers s ON s.seeker_id = h.seeker_id
GROUP BY ALL"""

CURRENT_STATE_RECONCILIATION_SQL = _CHANGES_CTE + """,
last AS (
    SELECT seeker_id, new_state AS log_state, ts AS last_change
    FROM (SELECT *, row_number() OVER (PARTITION BY seeker_id ORDER BY ts DESC, change_id DESC) AS r
          FROM changes WHERE ts IS NOT NULL) WHERE r = 1
)
SELECT s.seeker_id, s.current_state, l.log_state, l.last_change
FROM seekers s LEFT JOIN last l ON l.seeker_id = s.seeker_id
WHERE s.current_state IS DISTINCT FROM l.log_state"""

SEEKER_STATE_SNAPSHOT_SQL = _CHANGES_CTE + """,
last AS (
    SELECT seeker_id, new_state AS state, ts
    FROM (SELECT *, row_number() OVER (PARTITION BY seeker_id ORDER BY ts DESC, change_id DESC) AS r
          FROM changes WHERE CAST(ts AS DATE) <= DATE '2022-06-30') WHERE r = 1
)
SELECT s.seeker_id, l.state, CAST(l.ts AS DATE) AS since, s.company_id AS office_id
FROM seekers s JOIN last l ON l.seeker_id = s.seeker_id"""

SAME_DAY_CHURN_SQL = _CHANGES_CTE + """
SELECT seeker_id, CAST(ts AS DATE) AS day, count(*) AS changes,
       list_sort(list_distinct(list(new_state))) AS states
FROM changes WHERE seeker_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL HAVING count(*) >= 3"""

TIME_TO_FIRST_JOB_SEEKER_SQL = _CHANGES_CTE + """,
firsts AS (
    SELECT seeker_id,
           min(CAST(ts AS DATE)) FILTER (WHERE new_state = 'draft') AS draft_date,
           min(CAST(ts AS DATE)) FILTER (WHERE new_state = 'job_seeker') AS job_seeker_date
    FROM changes WHERE seeker_id IN (SELECT seeker_id FROM seekers) GROUP BY seeker_id
)
SELECT seeker_id, draft_date, job_seeker_date,
       CAST(job_seeker_date - draft_date AS INTEGER) AS days
FROM firsts WHERE draft_date IS NOT NULL AND job_seeker_date IS NOT NULL"""

SEEKERS_WITHOUT_HISTORY_SQL = """
SELECT seeker_id, 'no_history' AS kind, 0::BIGINT AS records, company_id AS office_id
FROM seekers WHERE seeker_id NOT IN (SELECT seeker_id FROM status_history
                                     WHERE seeker_id IS NOT NULL)
UNION ALL
SELECT seeker_id, 'not_on_record', count(*), NULL
FROM status_history
WHERE seeker_id IS NOT NULL AND seeker_id NOT IN (SELECT seeker_id FROM seekers)
GROUP BY seeker_id"""

SEEKER_OFFICE_ASSIGNMENT_SQL = """
SELECT s.seeker_id, s.company_id AS office_id, u.name AS office,
       u.parent_id AS directorate_id, p.name AS directorate
FROM seekers s LEFT JOIN units u ON u.unit_id = s.company_id
LEFT JOIN units p ON p.unit_id = u.parent_id"""

UNIT_HIERARCHY_SQL = """
SELECT u.unit_id, u.name, u.parent_id, p.name AS parent_name
FROM units u LEFT JOIN units p ON p.unit_id = u.parent_id"""


def _intervals_sql(body: str) -> str:
    from caseload.plans.common import STATE_INTERVALS_CTE
    return "WITH " + STATE_INTERVALS_CTE.format(as_of=DEFAULT_AS_OF) + body


REENTRY_COUNTS_SQL = _intervals_sql("""
SELECT state, strftime(start_date, '%Y-%m') AS month, count(*) AS reentries,
       count(DISTINCT seeker_id) AS seekers
FROM intervals WHERE start_date IS NOT NULL AND start_date > first_date GROUP BY ALL""")

JOB_SEEKER_RETENTION_COHORTS_SQL = _intervals_sql("""
, js AS (SELECT * FROM intervals WHERE state = 'job_seeker' AND start_date IS NOT NULL),
per AS (
    SELECT seeker_id, min(first_date) AS f,
           max(CASE WHEN start_date <= first_date + 30 AND first_date + 30 <= next_date
               THEN 1 ELSE 0 END) AS c30,
           max(CASE WHEN start_date <= first_date + 90 AND first_date + 90 <= next_date
               THEN 1 ELSE 0 END) AS c90
    FROM js GROUP BY seeker_id
)
SELECT strftime(f, '%Y-%m') AS cohort, count(*) AS seekers,
       sum(c30)::BIGINT AS in_state_30, sum(c90)::BIGINT AS in_state_90
FROM per GROUP BY ALL""")

STAY_LENGTH_STATS_SQL = _intervals_sql("""
SELECT state, count(*) AS stays, avg(next_date - start_date) AS mean_days,
       max(next_date - start_date)::INTEGER AS max_days,
       count(*) FILTER (WHERE is_open) AS open_stays
FROM intervals WHERE start_date IS NOT NULL GROUP BY state""")

LONG_OPEN_STAYS_SQL = _intervals_sql(f"""
SELECT i.change_id, i.seeker_id, i.state, i.start_date,
       (DATE '{DEFAULT_AS_OF}' - i.start_date)::INTEGER AS days_open, o.office
FROM intervals i LEFT JOIN offices o ON o.unit_id = i.unit_id
WHERE i.is_open AND i.state IN ('job_seeker', 'pasiv', 'pause')
  AND i.start_date <= DATE '{DEFAULT_AS_OF}' - 365""")

UNIT_ANCESTRY_SQL = """
WITH RECURSIVE climb(unit_id, at_id, depth, path) AS (
    SELECT unit_id, unit_id, 0, coalesce(name, '') FROM units
    UNION ALL
    SELECT c.unit_id, p.unit_id, c.depth + 1, coalesce(p.name, '') || ' / ' || c.path
    FROM climb c JOIN units u ON u.unit_id = c.at_id JOIN units p ON p.unit_id = u.parent_id
)
SELECT unit_id, at_id AS root_id, depth::INTEGER AS depth, path FROM climb
QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY depth DESC) = 1"""

SEEKER_STATE_COUNTS_JSON_SQL = _CHANGES_CTE + """,
per_state AS (
    SELECT seeker_id, new_state, count(*) AS n FROM changes
    WHERE seeker_id IS NOT NULL AND new_state IS NOT NULL GROUP BY ALL
)
SELECT seeker_id,
       '{' || string_agg('"' || new_state || '":' || n, ',' ORDER BY new_state COLLATE "C") || '}'
         AS counts
FROM per_state GROUP BY seeker_id"""

STAFF_ENTRY_BACKLOG_SQL = """
SELECT create_uid AS staff_user, strftime(create_date, '%Y-%m') AS month, count(*) AS records,
       count(*) FILTER (WHERE create_date > date + INTERVAL 7 DAY) AS late_records,
       (count(*) FILTER (WHERE create_date > date + INTERVAL 7 DAY)) / count(*) AS late_share
FROM status_history GROUP BY ALL"""
