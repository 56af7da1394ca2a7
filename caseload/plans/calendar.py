"""Calendar jobs: holiday calendars, date shifts and working days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.operators import calendar as cal
from caseload.plans.common import DEFAULT_AS_OF, intervals_from
from caseload.sources import store, tables

REQUEST_COLUMNS = ["request_id", "start_date", "days"]


def _holidays(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "holidays")


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "shift_requests")


def working_day_calendar(spark: SparkSession, root: str, first="2015-01-01",
                         last="2030-12-31") -> DataFrame:
    """Every date with its holiday records and running working-day index; stored."""
    c = (cal.dense_calendar(spark, _holidays(spark, root), first, last)
         .select("day", "holiday_records", "is_working", "working_index"))
    return store.replace_table(c, store.store_path(spark, "working_day_calendar", root))


def holiday_calendar_load(spark: SparkSession, root: str) -> DataFrame:
    """Distinct holiday dates with their number of records and kinds; stored."""
    h = (_holidays(spark, root).where(F.col("date").isNotNull())
         .groupBy("date")
         .agg(F.count(F.lit(1)).alias("records"),
              F.array_sort(F.collect_set("kind")).alias("kinds")))
    return store.replace_table(h, store.store_path(spark, "holiday_calendar", root))


def holidays_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Per request: holiday records in [start_date, start_date + days]."""
    req = _requests(spark, root).select(*REQUEST_COLUMNS)
    return cal.holidays_in_range(req, _holidays(spark, root), "start_date", "days")


def shift_past_holidays(spark: SparkSession, root: str) -> DataFrame:
    """Per request (repeats kept): start plus days, extended past the holidays crossed."""
    req = _requests(spark, root).select(*REQUEST_COLUMNS)
    return cal.shift_past_holidays(req, _holidays(spark, root), "start_date", "days")


def add_working_days(spark: SparkSession, root: str) -> DataFrame:
    """Per request (repeats kept): the days-th non-holiday date after the start."""
    req = _requests(spark, root).select(*REQUEST_COLUMNS)
    return cal.add_working_days(req, _holidays(spark, root), "start_date", "days")


def shift_step_trace(spark: SparkSession, root: str) -> DataFrame:
    """Every step of the recursive shift for each distinct request with days > 0."""
    req = _requests(spark, root).select(*REQUEST_COLUMNS).distinct()
    pairs = req.select(F.col("start_date").alias("start"), F.col("days").alias("n")).distinct()
    trace = cal.shift_trace(pairs, _holidays(spark, root))
    return (req.join(trace, (req.start_date == trace.start) & (req.days == trace.n))
            .select("request_id", F.col("step").cast("int"), "from_date", "to_date",
                    F.col("carried").cast("bigint")))


def shift_requests_due_dates(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct request: the recursive shift beside the working-day date."""
    holidays = _holidays(spark, root)
    req = _requests(spark, root).select("request_id", "kind", "start_date", "days").distinct()
    shifted = cal.shift_past_holidays(req, holidays, "start_date", "days", out="shifted_date")
    both = cal.add_working_days(shifted, holidays, "start_date", "days", out="working_date")
    differs = (F.when(F.col("shifted_date").isNull() | F.col("working_date").isNull(), F.lit(None))
               .otherwise(F.col("shifted_date") != F.col("working_date")))
    return both.select("request_id", "kind", "start_date", "days", "shifted_date",
                       "working_date", differs.alias("differs"))


def working_days_in_stays(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Length of every dated stay in calendar days and in working days."""
    iv = intervals_from(spark, root, as_of).where(F.col("start_date").isNotNull())
    out = cal.working_days_between(iv, _holidays(spark, root), "start_date", "next_date")
    return out.select("change_id", "seeker_id", "state",
                      F.datediff("next_date", "start_date").cast("int").alias("calendar_days"),
                      "working_days")


# ------------------------------------------------- DuckDB reference SQL

WORKING_DAY_CALENDAR_SQL = """
WITH days AS (
    SELECT CAST(range AS DATE) AS day
    FROM range(DATE '2015-01-01', DATE '2030-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY)
),
recs AS (SELECT date AS day, count(*) AS n FROM holidays WHERE date IS NOT NULL GROUP BY date),
cal AS (
    SELECT d.day, coalesce(r.n, 0) AS holiday_records, coalesce(r.n, 0) = 0 AS is_working
    FROM days d LEFT JOIN recs r ON r.day = d.day
)
SELECT day, holiday_records, is_working,
       sum(CASE WHEN is_working THEN 1 ELSE 0 END) OVER (ORDER BY day) AS working_index
FROM cal"""

HOLIDAY_CALENDAR_LOAD_SQL = """
SELECT date, count(*) AS records,
       coalesce(list_sort(list_distinct(list(kind) FILTER (WHERE kind IS NOT NULL))), [])
         AS kinds
FROM holidays WHERE date IS NOT NULL GROUP BY date"""

HOLIDAYS_IN_RANGE_SQL = """
SELECT r.request_id, r.start_date, r.days,
       CASE WHEN r.start_date IS NULL OR r.days IS NULL THEN NULL
            WHEN r.days < 0 THEN 0
            ELSE (SELECT count(*) FROM holidays h
                  WHERE h.date BETWEEN r.start_date AND r.start_date + r.days) END AS holidays
FROM shift_requests r"""

_SHIFT_STEPS_CTE = """WITH RECURSIVE
pairs AS (
    SELECT DISTINCT start_date, days FROM shift_requests
    WHERE start_date IS NOT NULL AND days > 0
),
steps(start_date, days, step, from_date, to_date, carried) AS (
    SELECT start_date, days, 1, start_date, start_date + days,
           (SELECT count(*) FROM holidays h
            WHERE h.date BETWEEN p.start_date AND p.start_date + p.days)
    FROM pairs p
    UNION ALL
    SELECT s.start_date, s.days, s.step + 1, s.to_date, s.to_date + CAST(s.carried AS INTEGER),
           (SELECT count(*) FROM holidays h
            WHERE h.date BETWEEN s.to_date AND s.to_date + CAST(s.carried AS INTEGER))
    FROM steps s WHERE s.carried > 0
),
final AS (SELECT start_date, days, to_date AS due FROM steps WHERE carried = 0)"""

SHIFT_PAST_HOLIDAYS_SQL = _SHIFT_STEPS_CTE + """
SELECT r.request_id, r.start_date, r.days,
       CASE WHEN r.start_date IS NULL OR r.days IS NULL THEN NULL
            WHEN r.days <= 0 THEN r.start_date ELSE f.due END AS due_date
FROM shift_requests r LEFT JOIN final f ON f.start_date = r.start_date AND f.days = r.days"""

SHIFT_STEP_TRACE_SQL = _SHIFT_STEPS_CTE + """
SELECT DISTINCT r.request_id, s.step, s.from_date, s.to_date, s.carried
FROM shift_requests r JOIN steps s ON s.start_date = r.start_date AND s.days = r.days"""

_WORKING_CTE = """
hol AS (SELECT DISTINCT date FROM holidays WHERE date IS NOT NULL),
cal AS (
    SELECT CAST(range AS DATE) AS day
    FROM range(DATE '1990-01-01', DATE '2040-12-31', INTERVAL 1 DAY)
),
workdays AS (
    SELECT day, row_number() OVER (ORDER BY day) AS idx
    FROM cal WHERE day NOT IN (SELECT date FROM hol)
),
widx AS (
    SELECT c.day, (SELECT count(*) FROM workdays w WHERE w.day <= c.day) AS idx FROM cal c
)"""

ADD_WORKING_DAYS_SQL = "WITH" + _WORKING_CTE + """
SELECT r.request_id, r.start_date, r.days,
       CASE WHEN r.start_date IS NULL OR r.days IS NULL THEN NULL
            WHEN r.days <= 0 THEN r.start_date
            ELSE (SELECT w.day FROM workdays w JOIN widx x ON x.day = r.start_date
                  WHERE w.idx = x.idx + r.days) END AS due_date
FROM shift_requests r"""

SHIFT_REQUESTS_DUE_DATES_SQL = _SHIFT_STEPS_CTE + "," + _WORKING_CTE + """,
req AS (SELECT DISTINCT request_id, kind, start_date, days FROM shift_requests),
both_dates AS (
    SELECT r.request_id, r.kind, r.start_date, r.days,
           CASE WHEN r.start_date IS NULL OR r.days IS NULL THEN NULL
                WHEN r.days <= 0 THEN r.start_date ELSE f.due END AS shifted_date,
           CASE WHEN r.start_date IS NULL OR r.days IS NULL THEN NULL
                WHEN r.days <= 0 THEN r.start_date
                ELSE (SELECT w.day FROM workdays w JOIN widx x ON x.day = r.start_date
                      WHERE w.idx = x.idx + r.days) END AS working_date
    FROM req r LEFT JOIN final f ON f.start_date = r.start_date AND f.days = r.days
)
SELECT *, CASE WHEN shifted_date IS NULL OR working_date IS NULL THEN NULL
               ELSE shifted_date <> working_date END AS differs
FROM both_dates"""


def _working_days_in_stays_sql() -> str:
    from caseload.plans.common import STATE_INTERVALS_CTE
    return "WITH " + STATE_INTERVALS_CTE.format(as_of=DEFAULT_AS_OF) + """,
hol AS (SELECT DISTINCT date FROM holidays WHERE date IS NOT NULL)
SELECT i.change_id, i.seeker_id, i.state,
       CAST(i.next_date - i.start_date AS INTEGER) AS calendar_days,
       CAST(greatest(i.next_date - i.start_date, 0)
            - (SELECT count(*) FROM hol WHERE hol.date > i.start_date
                                          AND hol.date <= i.next_date) AS INTEGER) AS working_days
FROM intervals i WHERE i.start_date IS NOT NULL"""


WORKING_DAYS_IN_STAYS_SQL = _working_days_in_stays_sql()

SHIFT_REQUESTS_STREAM_SQL = _SHIFT_STEPS_CTE + """
SELECT DISTINCT r.request_id, r.start_date, r.days,
       CASE WHEN r.start_date IS NULL OR r.days IS NULL THEN NULL
            WHEN r.days <= 0 THEN r.start_date ELSE f.due END AS due_date
FROM shift_requests r LEFT JOIN final f ON f.start_date = r.start_date AND f.days = r.days"""
