"""Daily and monthly counts of first entries and stock, at several grains.

All stock figures come from summed +1/-1 deltas and a running sum per
group (see ``caseload.operators.daily``), so the cost does not grow with
the length of stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseload.functions.columns import as_date, blank_null, month_label
from caseload.operators.daily import (NEW_STATES, STOCK_STATES, USUAL_STATES,
                                      day_interval_join, daily_stock, expand_segments,
                                      first_entry_counts, stock_deltas, stock_segments)
from caseload.operators.intervals import clip_to_range
from caseload.operators.org import office_join
from caseload.plans.common import (DEFAULT_AS_OF, DEFAULT_END, DEFAULT_START,
                                   intervals_from, units_from)

HISTORY_FIRST_DAY = "2018-04-01"
HISTORY_LAST_DAY = "2023-03-31"


def _named(df: DataFrame, units: DataFrame, blank: bool) -> DataFrame:
    df = office_join(df, units)
    if blank:
        df = df.withColumn("office", blank_null("office")).withColumn(
            "directorate", blank_null("directorate"))
    return df


def daily_first_entries(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END,
                        as_of=DEFAULT_AS_OF, states=tuple(NEW_STATES)) -> DataFrame:
    """First entries per day, directorate, office and state (NULL names kept)."""
    iv = intervals_from(spark, root, as_of)
    counts = _named(first_entry_counts(iv, start, end, states), units_from(spark, root), False)
    return (counts.groupBy("day", "directorate", "office", "state")
            .agg(F.sum("n").cast("bigint").alias("n")))


def daily_state_stock(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END,
                      as_of=DEFAULT_AS_OF, states=tuple(STOCK_STATES)) -> DataFrame:
    """Stock per day, directorate, office and state (NULL names kept)."""
    iv = intervals_from(spark, root, as_of)
    deltas = _named(stock_deltas(iv, start, end, states), units_from(spark, root), False)
    return (daily_stock(deltas, ["directorate", "office", "state"], end)
            .select("day", "directorate", "office", "state", F.col("n").cast("bigint").alias("n")))


def seeker_days_in_state(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END,
                         as_of=DEFAULT_AS_OF, states=tuple(STOCK_STATES)) -> DataFrame:
    """One row per interval and covered day in the range."""
    iv = intervals_from(spark, root, as_of).where(F.col("state").isin(list(states)))
    return day_interval_join(iv, start, end).select("change_id", "seeker_id", "state",
                                                    "unit_id", "day")


def _office_stock(spark, root, as_of, start, end, states, **days):
    iv = intervals_from(spark, root, as_of)
    deltas = _named(stock_deltas(iv, start, end, states), units_from(spark, root), True)
    segs = stock_segments(deltas, ["office", "state"])
    return segs, expand_segments(segs, ["office", "state"], end, **days)


def office_state_stock_wide(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per day and office, the stock of each of the seven usual states."""
    _, daily = _office_stock(spark, root, as_of, start, end, USUAL_STATES)
    cols = [F.coalesce(F.sum(F.when(F.col("state") == s, F.col("n"))), F.lit(0))
            .cast("bigint").alias(s) for s in USUAL_STATES]
    return daily.groupBy("day", "office").agg(*cols)


def monthly_first_entries(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """First entries per month and office over the whole history."""
    iv = intervals_from(spark, root, as_of)
    counts = _named(first_entry_counts(iv, None, None, NEW_STATES), units_from(spark, root), True)
    cols = [F.coalesce(F.sum(F.when(F.col("state") == s, F.col("n"))), F.lit(0))
            .cast("bigint").alias(f"new_{s}") for s in NEW_STATES]
    return counts.groupBy(month_label("day").alias("month"), "office").agg(*cols)


def month_end_stock(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                    first=HISTORY_FIRST_DAY, last=HISTORY_LAST_DAY) -> DataFrame:
    """Stock of job_seeker, pasiv and pause on each month's last day, per office."""
    _, ends = _office_stock(spark, root, as_of, first, last, STOCK_STATES, month_ends=True)
    cols = [F.coalesce(F.sum(F.when(F.col("state") == s, F.col("n"))), F.lit(0))
            .cast("bigint").alias(f"stock_{s}") for s in STOCK_STATES]
    return ends.groupBy(month_label("day").alias("month"), "office").agg(*cols)


def average_daily_stock_by_month(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                                 first=HISTORY_FIRST_DAY, last=HISTORY_LAST_DAY) -> DataFrame:
    """Average and peak daily job_seeker stock per office and month."""
    _, daily = _office_stock(spark, root, as_of, first, last, ["job_seeker"])
    days_in_month = F.dayofmonth(F.last_day(F.min("day")))
    return (daily.groupBy(month_label("day").alias("month"), "office")
            .agg((F.sum("n") / days_in_month).cast("double").alias("avg_stock"),
                 F.max("n").cast("bigint").alias("max_stock"))
            .where(F.col("max_stock") > 0))


def stock_day_over_day_change(spark: SparkSession, root: str, start=DEFAULT_START,
                              end=DEFAULT_END, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily job_seeker stock per office and its change from the day before."""
    before = F.date_sub(as_date(start), 1)
    iv = intervals_from(spark, root, as_of)
    deltas = _named(stock_deltas(iv, before, end, ["job_seeker"]), units_from(spark, root), True)
    deltas = deltas.groupBy("office", "day").agg(F.sum("delta").alias("delta"))
    # A zero delta on the day before the range anchors every office's
    # timeline there, so days without stock appear with 0.
    anchors = deltas.select("office").distinct().select(
        "office", before.alias("day"), F.lit(0).cast("bigint").alias("delta"))
    segs = stock_segments(deltas.unionByName(anchors), ["office"])
    daily = expand_segments(segs, ["office"], end, keep_zero=True)
    w = Window.partitionBy("office").orderBy("day")
    return (daily.withColumn("change", F.col("n") - F.lag("n").over(w))
            .where(F.col("day") >= as_date(start))
            .select("day", "office", F.col("n").cast("bigint").alias("stock"),
                    F.col("change").cast("bigint")))


def rolling_7day_first_entries(spark: SparkSession, root: str, start=DEFAULT_START,
                               end=DEFAULT_END, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per office and day, job_seeker first entries over the seven days ending that day."""
    iv = intervals_from(spark, root, as_of)
    lo = F.date_sub(as_date(start), 6)
    counts = _named(first_entry_counts(iv, lo, end, ["job_seeker"]), units_from(spark, root), True)
    per_day = counts.groupBy("office", "day").agg(F.sum("n").alias("n"))
    spread = per_day.select("office", F.explode(F.sequence("day", F.date_add("day", 6))).alias("d"), "n")
    return (spread.where(F.col("d").between(as_date(start), as_date(end)))
            .groupBy(F.col("d").alias("day"), "office")
            .agg(F.sum("n").cast("bigint").alias("week_total"))
            .where(F.col("week_total") > 0))


def peak_stock_day(spark: SparkSession, root: str, start="2021-01-01", end="2021-12-31",
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """For each office and stock state, the earliest day of highest stock in the range."""
    segs, _ = _office_stock(spark, root, as_of, start, end, STOCK_STATES)
    segs = segs.where((F.col("n") > 0) & (F.col("day") <= as_date(end)))
    best = F.max(F.struct(F.col("n"), (-F.unix_date("day")).alias("neg_day")))
    return (segs.groupBy("office", "state").agg(best.alias("b"))
            .select("office", "state",
                    F.date_from_unix_date(-F.col("b.neg_day")).alias("peak_day"),
                    F.col("b.n").cast("bigint").alias("peak_stock")))


def top_offices_by_first_entries(spark: SparkSession, root: str, start="2021-01-01",
                                 end="2021-12-31", as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """The k offices with the most first entries into registered in the range."""
    iv = intervals_from(spark, root, as_of)
    counts = _named(first_entry_counts(iv, start, end, ["registered"]), units_from(spark, root), True)
    totals = (counts.groupBy("office").agg(F.sum("n").cast("bigint").alias("total"))
              .where(F.col("total") > 0))
    top = totals.orderBy(F.col("total").desc(), F.col("office").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("office").asc()))
    return top.select(rank.cast("int").alias("rank"), "office", "total")


def approx_distinct_seekers_by_office_month(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                                            first=HISTORY_FIRST_DAY,
                                            last=HISTORY_LAST_DAY) -> DataFrame:
    """Approximate distinct seekers in job_seeker stock at any day of each month, per office.

    Each clipped interval is spread over the months it touches and seekers
    are counted with HyperLogLog++ sketches, merged per (month, office).
    """
    iv = intervals_from(spark, root, as_of).where(F.col("state") == "job_seeker")
    clipped = clip_to_range(iv, first, last)
    months = F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))
    spread = _named(clipped.select("seeker_id", "unit_id", F.explode(months).alias("m")),
                    units_from(spark, root), True)
    return (spread.groupBy(month_label("m").alias("month"), "office")
            .agg(F.approx_count_distinct("seeker_id", 0.01).cast("double").alias("seekers_estimate")))


# ------------------------------------------------- DuckDB reference SQL

def _sql(body: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> str:
    from caseload.plans.common import STATE_INTERVALS_CTE
    return "WITH " + STATE_INTERVALS_CTE.format(as_of=DEFAULT_AS_OF) + f""",
days AS (
    SELECT CAST(range AS DATE) AS day
    FROM range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY)
)""" + body


SEEKER_DAYS_IN_STATE_SQL = _sql("""
SELECT i.change_id, i.seeker_id, i.state, i.unit_id, d.day
FROM days d JOIN intervals i
  ON i.state IN ('job_seeker', 'pasiv', 'pause') AND d.day BETWEEN i.start_date AND i.next_date""")

OFFICE_STATE_STOCK_WIDE_SQL = _sql("""
, stock AS (
    SELECT d.day, coalesce(o.office, '') AS office, i.state
    FROM days d JOIN intervals i ON d.day BETWEEN i.start_date AND i.next_date
    LEFT JOIN offices o ON o.unit_id = i.unit_id
    WHERE i.state IN ('draft', 'registered', 'categorized', 'job_seeker', 'pasiv', 'pause',
                      'deactivated')
)
SELECT day, office,
       count(*) FILTER (WHERE state = 'draft') AS draft,
       count(*) FILTER (WHERE state = 'registered') AS registered,
       count(*) FILTER (WHERE state = 'categorized') AS categorized,
       count(*) FILTER (WHERE state = 'job_seeker') AS job_seeker,
       count(*) FILTER (WHERE state = 'pasiv') AS pasiv,
       count(*) FILTER (WHERE state = 'pause') AS pause,
       count(*) FILTER (WHERE state = 'deactivated') AS deactivated
FROM stock GROUP BY day, office""")

MONTHLY_FIRST_ENTRIES_SQL = _sql("""
SELECT strftime(i.start_date, '%Y-%m') AS month, coalesce(o.office, '') AS office,
       count(*) FILTER (WHERE i.state = 'draft') AS new_draft,
       count(*) FILTER (WHERE i.state = 'job_seeker') AS new_job_seeker,
       count(*) FILTER (WHERE i.state = 'registered') AS new_registered
FROM intervals i LEFT JOIN offices o ON o.unit_id = i.unit_id
WHERE i.state IN ('draft', 'job_seeker', 'registered') AND i.start_date = i.first_date
GROUP BY ALL""")

MONTH_END_STOCK_SQL = _sql("""
SELECT strftime(d.day, '%Y-%m') AS month, coalesce(o.office, '') AS office,
       count(*) FILTER (WHERE i.state = 'job_seeker') AS stock_job_seeker,
       count(*) FILTER (WHERE i.state = 'pasiv') AS stock_pasiv,
       count(*) FILTER (WHERE i.state = 'pause') AS stock_pause
FROM days d JOIN intervals i
  ON i.state IN ('job_seeker', 'pasiv', 'pause') AND d.day BETWEEN i.start_date AND i.next_date
LEFT JOIN offices o ON o.unit_id = i.unit_id
WHERE d.day = last_day(d.day)
GROUP BY ALL""", HISTORY_FIRST_DAY, HISTORY_LAST_DAY)

AVERAGE_DAILY_STOCK_BY_MONTH_SQL = _sql("""
, daily AS (
    SELECT d.day, coalesce(o.office, '') AS office, count(*) AS n
    FROM days d JOIN intervals i
      ON i.state = 'job_seeker' AND d.day BETWEEN i.start_date AND i.next_date
    LEFT JOIN offices o ON o.unit_id = i.unit_id
    GROUP BY ALL
)
SELECT strftime(day, '%Y-%m') AS month, office,
       sum(n) / day(last_day(min(day))) AS avg_stock, max(n) AS max_stock
FROM daily GROUP BY ALL HAVING max(n) > 0""", HISTORY_FIRST_DAY, HISTORY_LAST_DAY)

STOCK_DAY_OVER_DAY_CHANGE_SQL = _sql("""
, daily AS (
    SELECT d.day, coalesce(o.office, '') AS office, count(*) AS n
    FROM days d JOIN intervals i
      ON i.state = 'job_seeker' AND d.day BETWEEN i.start_date AND i.next_date
    LEFT JOIN offices o ON o.unit_id = i.unit_id
    GROUP BY ALL
),
grid AS (
    SELECT d.day, f.office, coalesce(x.n, 0) AS n
    FROM days d CROSS JOIN (SELECT DISTINCT office FROM daily) f
    LEFT JOIN daily x ON x.day = d.day AND x.office = f.office
)
SELECT day, office, n AS stock, n - lag(n) OVER (PARTITION BY office ORDER BY day) AS change
FROM grid QUALIFY day >= DATE '2021-09-01'""", "2021-08-31", DEFAULT_END)

ROLLING_7DAY_FIRST_ENTRIES_SQL = _sql("""
, firsts AS (
    SELECT i.start_date AS day, coalesce(o.office, '') AS office, count(*) AS n
    FROM intervals i LEFT JOIN offices o ON o.unit_id = i.unit_id
    WHERE i.state = 'job_seeker' AND i.start_date = i.first_date
    GROUP BY ALL
)
SELECT d.day, f.office, sum(f.n) AS week_total
FROM days d JOIN firsts f ON f.day BETWEEN d.day - 6 AND d.day
GROUP BY ALL HAVING sum(f.n) > 0""")

PEAK_STOCK_DAY_SQL = _sql("""
, daily AS (
    SELECT d.day, coalesce(o.office, '') AS office, i.state, count(*) AS n
    FROM days d JOIN intervals i
      ON i.state IN ('job_seeker', 'pasiv', 'pause') AND d.day BETWEEN i.start_date AND i.next_date
    LEFT JOIN offices o ON o.unit_id = i.unit_id
    GROUP BY ALL
)
SELECT office, state, day AS peak_day, n AS peak_stock FROM daily
QUALIFY row_number() OVER (PARTITION BY office, state ORDER BY n DESC, day) = 1""",
                         "2021-01-01", "2021-12-31")

TOP_OFFICES_BY_FIRST_ENTRIES_SQL = _sql("""
, totals AS (
    SELECT coalesce(o.office, '') AS office, count(*) AS total
    FROM intervals i LEFT JOIN offices o ON o.unit_id = i.unit_id
    WHERE i.state = 'registered' AND i.start_date = i.first_date
      AND i.start_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'
    GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, office COLLATE "C") AS INTEGER) AS rank,
       office, total
FROM totals ORDER BY rank LIMIT 5""")


def stock_flows_by_month(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                         state: str = "job_seeker") -> DataFrame:
    """Per month and office: stays in ``state`` that began and that ended.

    ``entered`` counts intervals of the state whose start_date falls in the
    month; ``left`` counts those whose stay ended in the month, i.e. whose
    next change (next_date) is in the month and on or before ``as_of``
    (open stays have not ended).  Offices by name, NULL shown as ''.
    """
    iv = intervals_from(spark, root, as_of).where(
        (F.col("state") == state) & F.col("start_date").isNotNull())
    ended = F.col("next_date") <= F.to_date(F.lit(as_of))
    events = iv.select("unit_id", F.explode(F.array(
        F.struct(month_label("start_date").alias("month"), F.lit(1).alias("entered"),
                 F.lit(0).alias("left")),
        F.struct(F.when(ended, month_label("next_date")).alias("month"), F.lit(0).alias("entered"),
                 F.when(ended, 1).otherwise(0).alias("left")))).alias("e"))
    per_unit = (events.where(F.col("e.month").isNotNull())
                .groupBy("unit_id", F.col("e.month").alias("month"))
                .agg(F.sum("e.entered").alias("entered"), F.sum("e.left").alias("left")))
    named = _named(per_unit, units_from(spark, root), True)
    return (named.groupBy("month", "office")
            .agg(F.sum("entered").cast("bigint").alias("entered"),
                 F.sum("left").cast("bigint").alias("left"))
            .where((F.col("entered") > 0) | (F.col("left") > 0)))


STOCK_FLOWS_BY_MONTH_SQL = _sql("""
, flows AS (
    SELECT strftime(start_date, '%Y-%m') AS month, unit_id, 1 AS entered, 0 AS "left"
    FROM intervals WHERE state = 'job_seeker' AND start_date IS NOT NULL
    UNION ALL
    SELECT strftime(next_date, '%Y-%m'), unit_id, 0, 1
    FROM intervals WHERE state = 'job_seeker' AND start_date IS NOT NULL
      AND next_date <= DATE '2023-03-31'
)
SELECT month, coalesce(o.office, '') AS office, sum(entered)::BIGINT AS entered,
       sum("left")::BIGINT AS "left"
FROM flows f LEFT JOIN offices o ON o.unit_id = f.unit_id
GROUP BY ALL""")
