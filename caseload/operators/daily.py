"""Daily first entries and standing stock.

Stock is computed from +1/-1 deltas, not by joining intervals to a day
spine: each interval clipped to the range contributes +1 on its first day
and -1 the day after its last, the deltas are summed per group and day
(map-side combined), and a running sum per group gives the stock.  The
work is 2 rows per interval plus at most groups x days rows, however long
the stays are.  ``day_interval_join`` keeps the direct per-day expansion
for per-seeker output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.columns import as_date
from caseload.operators.intervals import clip_to_range, first_entry_filter, state_filter

NEW_STATES = ["draft", "job_seeker", "registered"]
STOCK_STATES = ["job_seeker", "pasiv", "pause"]
USUAL_STATES = ["draft", "registered", "categorized", "job_seeker", "pasiv",
                "pause", "deactivated"]


def day_spine(spark, start, end) -> DataFrame:
    """One row per day in [start, end]; empty if start is after end."""
    lo, hi = as_date(start), as_date(end)
    return (spark.range(1)
            .select(F.explode(F.when(lo <= hi, F.sequence(lo, hi))
                              .otherwise(F.array().cast("array<date>"))).alias("day")))


def day_equi_join(intervals: DataFrame, days: DataFrame) -> DataFrame:
    """Match each interval to the spine day it starts on (any set of days).

    The spine is one row per day, so it is bounded by the length of the
    range; the planner broadcasts it when its size estimate is small.
    """
    return intervals.join(days, intervals["start_date"] == days["day"], "inner")


def day_interval_join(intervals: DataFrame, start, end) -> DataFrame:
    """One row per interval and covered day in [start, end], ends included."""
    clipped = clip_to_range(intervals, start, end)
    return (clipped.withColumn("day", F.explode(F.sequence("lo", "hi")))
            .drop("lo", "hi"))


def first_entry_counts(intervals: DataFrame, start, end, states,
                       keys=("unit_id",)) -> DataFrame:
    """Count first entries per (keys, state, day).

    An interval counts on day d when its state is in ``states`` and
    start_date = first_date = d; two entries on that first day count
    twice.  ``start``/``end`` may be None for an open range.
    """
    iv = first_entry_filter(state_filter(intervals, states))
    if start is not None:
        iv = iv.where(F.col("start_date") >= as_date(start))
    if end is not None:
        iv = iv.where(F.col("start_date") <= as_date(end))
    return (iv.groupBy(*keys, "state", F.col("start_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n")))


def stock_deltas(intervals: DataFrame, start, end, states,
                 keys=("unit_id",)) -> DataFrame:
    """Summed +1/-1 deltas per (keys, state, day) of intervals clipped to range."""
    clipped = clip_to_range(state_filter(intervals, states), start, end)
    edge = F.explode(F.array(
        F.struct(F.col("lo").alias("day"), F.lit(1).alias("delta")),
        F.struct(F.date_add("hi", 1).alias("day"), F.lit(-1).alias("delta"))))
    return (clipped.select(*keys, "state", edge.alias("e"))
            .groupBy(*keys, "state", F.col("e.day").alias("day"))
            .agg(F.sum("e.delta").alias("delta")))


def day_events(intervals: DataFrame, start, end, new_states, stock_states,
               keys=("unit_id",)) -> DataFrame:
    """First entries and stock deltas of intervals in one aggregated pass.

    Each interval yields at most one first entry (``entries``, on its start
    day) and two changes of the stock (``delta``: +1 on the clipped start,
    -1 the day after the clipped end); both are summed per (keys, state,
    day).  Two columns of one table, unlike two tables told apart by a
    filter, keep the interval plan from running twice.
    """
    lo_bound = as_date(start) if start is not None else None
    hi_bound = as_date(end) if end is not None else None
    lo = F.greatest("start_date", lo_bound) if lo_bound is not None else F.col("start_date")
    hi = F.least("next_date", hi_bound) if hi_bound is not None else F.col("next_date")
    first = (F.col("state").isin(list(new_states))
             & (F.col("start_date") == F.col("first_date")))
    if lo_bound is not None:
        first = first & (F.col("start_date") >= lo_bound)
    if hi_bound is not None:
        first = first & (F.col("start_date") <= hi_bound)
    covers = F.col("state").isin(list(stock_states)) & (lo <= hi)

    def event(day, entries, delta):
        return F.struct(day.alias("day"), F.lit(entries).alias("entries"), F.lit(delta).alias("delta"))

    events = F.concat(
        F.when(first, F.array(event(F.col("start_date"), 1, 0))).otherwise(F.array()),
        F.when(covers, F.array(event(lo, 0, 1), event(F.date_add(hi, 1), 0, -1)))
         .otherwise(F.array()))
    return (intervals.where(F.col("start_date").isNotNull())
            .select(*keys, "state", F.explode(events).alias("e"))
            .groupBy(*keys, "state", F.col("e.day").alias("day"))
            .agg(F.sum("e.entries").alias("entries"), F.sum("e.delta").alias("delta")))


def stock_segments(deltas: DataFrame, keys) -> DataFrame:
    """Running stock per group as segments [day, until] of constant value.

    ``deltas`` has (keys..., day, delta); groups are ``keys``.  Output
    columns: keys..., day, until (NULL for the last segment), n.  The
    windows run per group over at most two rows per day of the range; the
    daily sum and the windows share one exchange on the group keys.
    """
    keys = list(keys)
    summed = deltas.repartition(*[F.col(k) for k in keys]).groupBy(*keys, "day").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy(*keys).orderBy("day")
    return (summed
            .withColumn("n", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("until", F.date_sub(F.lead("day").over(w), 1))
            .select(*keys, "day", "until", "n"))


def expand_segments(segments: DataFrame, keys, end, keep_zero: bool = False,
                    month_ends: bool = False) -> DataFrame:
    """Daily rows (keys..., day, n) from segments, up to ``end``; only last days of months if ``month_ends``."""
    keys = list(keys)
    last = F.coalesce(F.col("until"), as_date(end))
    last = F.least(last, as_date(end))
    seg = segments.where(F.col("day") <= as_date(end))
    if not keep_zero:
        seg = seg.where(F.col("n") != 0)
    days = F.sequence("day", last)
    if month_ends:
        months = F.sequence(F.trunc("day", "month"), last, F.expr("INTERVAL 1 MONTH"))
        days = F.filter(F.transform(months, lambda d: F.last_day(d)), lambda d: d <= last)
    return (seg.where(F.col("day") <= last)
            .select(*keys, F.explode(days).alias("day"), "n"))


def daily_stock(deltas: DataFrame, keys, end) -> DataFrame:
    """Daily stock (keys..., day, n) with n > 0 from summed deltas."""
    return expand_segments(stock_segments(deltas, keys), keys, end)
