"""Holiday calendars and date shifting.

Everything is answered from a dense calendar over the holidays' own span:
per date, the number of holiday records on it, a running count of records
and a running working-day index.  Its size is the number of days the
holiday table spans, whatever the requests are, so it is broadcast after
that size is checked; requests look their dates up with equi-joins, and
dates outside the span are extrapolated (every such date is a working
date with no records).

Two shift rules are provided:

* ``shift_past_holidays`` adds N days, then keeps adding the number of
  holiday records in the closed range just crossed, until that number is
  0.  A holiday on the start date counts, one on a step boundary counts
  twice, and repeated records each count.
* ``add_working_days`` returns the N-th non-holiday date after the start
  (repeated records change nothing).

Both return the start date for N <= 0 and NULL for a NULL start or N.
Weekends count as holidays only when listed.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# Calendars up to this many days are broadcast; longer ones are joined
# by shuffle.
BROADCAST_DAYS = 400_000

# Calendars up to this many days (about a century) are also used as one constant.
CONSTANT_DAYS = 40_000


def holiday_records(holidays: DataFrame) -> DataFrame:
    """(day, records): holiday records per non-NULL date, repeats counted."""
    return (holidays.where(F.col("date").isNotNull())
            .groupBy(F.col("date").alias("day")).agg(F.count(F.lit(1)).alias("records")))


def dense_calendar(spark: SparkSession, holidays: DataFrame, first, last) -> DataFrame:
    """One row per date in [first, last] (empty if first > last).

    Columns: day, holiday_records, is_working, working_index (working
    dates in [first, day]) and cum_records (holiday records in [first,
    day]).  The running sums are one window over the calendar, whose size
    is the number of days in the range.
    """
    first_d = _to_date(first)
    last_d = _to_date(last)
    n_days = (last_d - first_d).days + 1 if first_d and last_d else 0
    days = (spark.range(0, max(n_days, 0), numPartitions=max(1, min(8, n_days // 20000 + 1)))
            .select(F.date_add(F.lit(first_d), F.col("id").cast("int")).alias("day")))
    records = holiday_records(holidays).where(
        F.col("day").between(F.lit(first_d), F.lit(last_d)) if n_days > 0 else F.lit(False))
    cal = (days.join(records, "day", "left")
           .select("day", F.coalesce("records", F.lit(0)).cast("bigint").alias("holiday_records")))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cal = (cal.withColumn("is_working", F.col("holiday_records") == 0)
           .withColumn("working_index", F.sum(F.col("is_working").cast("bigint")).over(running))
           .withColumn("cum_records", F.sum("holiday_records").over(running)))
    return F.broadcast(cal) if n_days <= BROADCAST_DAYS else cal


def _to_date(value):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


class HolidayIndex:
    """Working-day index and running holiday count for any date.

    The dense calendar covers only the holidays' own span, (anchor, last]
    with anchor the day before the first holiday, so its size is bounded
    by the holiday table and not by the requests.  Outside the span every
    date is a working date and no records fall there, so

    * W(x), the working dates in (anchor, x], continues with slope 1
      beyond ``last`` and is datediff(x, anchor) before the anchor;
    * R(x), the holiday records in (anchor, x], is 0 before the span and
      the total after it.

    A date is looked up by clamping it into the span, an equi-join with
    the calendar (broadcast when the span is at most ``BROADCAST_DAYS``),
    and adding the slope outside the span.
    """

    def __init__(self, spark: SparkSession, holidays: DataFrame):
        dated = holidays.where(F.col("date").isNotNull())
        row = dated.agg(F.min("date").alias("lo"), F.max("date").alias("hi"),
                        F.count(F.lit(1)).alias("n"),
                        F.countDistinct("date").alias("dates")).first()
        self.records = row["n"]
        self.empty = row["lo"] is None
        if self.empty:
            return
        self.anchor = row["lo"] - dt.timedelta(days=1)
        self.last = row["hi"]
        # Working dates in (anchor, last]: every day of the span but the
        # distinct holiday dates.
        self.w_last = (self.last - self.anchor).days - row["dates"]
        cal = dense_calendar(spark, holidays, self.anchor, self.last)
        self.calendar = cal.select("day", "is_working",
                                   (F.col("working_index") - 1).alias("w"),
                                   F.col("cum_records").alias("r"))

    def lookup(self, df: DataFrame, date_col: str, prefix: str) -> DataFrame:
        """Add ``<prefix>_w`` = W(date) and ``<prefix>_r`` = R(date)."""
        if self.empty:
            x = F.col(date_col)
            return (df.withColumn(f"{prefix}_w", F.datediff(x, F.lit(dt.date(1970, 1, 1))))
                    .withColumn(f"{prefix}_r", F.lit(0).cast("bigint")))
        anchor, last = F.lit(self.anchor), F.lit(self.last)
        key = f"_{prefix}_key"
        x = F.col(date_col)
        cal = self.calendar.select(F.col("day").alias(key), F.col("w").alias(f"_{prefix}_cw"),
                                   F.col("r").alias(f"{prefix}_r"))
        keyed = df.withColumn(key, F.least(F.greatest(x, anchor), last))
        joined = keyed.join(cal, key, "left")
        w = (F.col(f"_{prefix}_cw")
             + F.when(x > last, F.datediff(x, last)).otherwise(0)
             + F.when(x < anchor, F.datediff(x, anchor)).otherwise(0))
        return joined.withColumn(f"{prefix}_w", w.cast("bigint")).drop(key, f"_{prefix}_cw")

    def date_of_working_index(self, df: DataFrame, index_col: str, out: str) -> DataFrame:
        """Add ``out``: the working date whose W equals ``index_col``."""
        i = F.col(index_col)
        if self.empty:
            return df.withColumn(out, F.date_add(F.lit(dt.date(1970, 1, 1)), i.cast("int")))
        w_last = F.lit(self.w_last)
        key = f"_{out}_idx"
        working = self.calendar.where("is_working").select(F.col("w").alias(key),
                                                             F.col("day").alias(f"_{out}_day"))
        keyed = df.withColumn(key, F.when((i > 0), i))
        joined = keyed.join(working, key, "left")
        date = (F.when(i <= 0, F.date_add(F.lit(self.anchor), i.cast("int")))
                .when(i > w_last, F.date_add(F.lit(self.last), (i - w_last).cast("int")))
                .otherwise(F.col(f"_{out}_day")))
        return joined.withColumn(out, date).drop(key, f"_{out}_day")


def holidays_in_range(df: DataFrame, holidays: DataFrame, start: str, n: str) -> DataFrame:
    """Add ``holidays``: records with start <= date <= start + n (0 if n < 0)."""
    index = HolidayIndex(df.sparkSession, holidays)
    keyed = (df.withColumn("_hi", F.date_add(F.col(start), F.col(n)))
             .withColumn("_lo", F.date_sub(F.col(start), 1)))
    out = index.lookup(index.lookup(keyed, "_hi", "_h"), "_lo", "_l")
    count = (F.when(F.col(start).isNull() | F.col(n).isNull(), F.lit(None))
             .when(F.col(n) < 0, F.lit(0))
             .otherwise(F.col("_h_r") - F.col("_l_r")))
    return out.select(*[F.col(c) for c in df.columns], count.cast("bigint").alias("holidays"))


def shift_trace(pairs: DataFrame, holidays: DataFrame) -> DataFrame:
    """Every step of the recursive shift for distinct (start, n) pairs, n > 0.

    ``pairs`` has columns start, n.  Output: start, n, step, from_date,
    to_date, carried.  All pairs advance together, one step per round; a
    pair stops after a step that carries 0.  Each holiday record is
    crossed by at most two steps, so H records allow at most 2H + 1
    rounds.  The state is checkpointed every round to keep the plan short.
    """
    spark = pairs.sparkSession
    index = HolidayIndex(spark, holidays)
    state = (pairs.where(F.col("start").isNotNull() & F.col("n").isNotNull() & (F.col("n") > 0))
             .select("start", "n", F.lit(0).alias("step"), F.col("start").alias("d"),
                     F.col("n").cast("bigint").alias("k")))
    steps = []
    for _ in range(2 * index.records + 2):
        moved = (state.withColumn("to_date", F.date_add("d", F.col("k").cast("int")))
                 .withColumn("_before", F.date_sub("d", 1)))
        moved = index.lookup(index.lookup(moved, "to_date", "_t"), "_before", "_b")
        moved = (moved.select("start", "n", (F.col("step") + 1).alias("step"),
                              F.col("d").alias("from_date"), "to_date",
                              (F.col("_t_r") - F.col("_b_r")).alias("carried"))
                 .checkpoint())
        steps.append(moved)
        state = (moved.where(F.col("carried") > 0)
                 .select("start", "n", "step", F.col("to_date").alias("d"),
                         F.col("carried").alias("k")))
        if state.isEmpty():
            break
    else:
        raise RuntimeError("holiday shift did not settle within 2H + 2 rounds")
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return out


def _settled(pairs: DataFrame, index: HolidayIndex) -> DataFrame:
    """``due`` for distinct (start, n) pairs, n > 0, without keeping the steps between.

    The running holiday counts of a short calendar are one array constant, so
    a pair takes many steps in one pass over the pairs.  Each pass takes
    twice as many as the last: their number grows with the logarithm of the
    longest chain, and nearly always one is enough.
    """
    if index.empty:
        return pairs.select("start", "n", F.date_add("start", F.col("n")).alias("due"))
    counts = F.lit(np.array([row["r"] for row in index.calendar.orderBy("day").collect()]))
    span = (index.last - index.anchor).days

    def records_until(day):  # days count from the anchor, the day before the first holiday
        return F.get(counts, F.greatest(F.lit(0), F.least(day, F.lit(span))).cast("int"))

    def step(s, _):
        reached = s["day"] + s["left"]
        moved = F.struct(reached.alias("day"), (records_until(reached) - records_until(s["day"] - 1)).alias("left"))
        return F.when(s["left"] == 0, s).otherwise(moved)

    day = F.datediff("start", F.lit(index.anchor)).cast("long")
    state = pairs.select("start", "n", F.struct(day.alias("day"), F.col("n").cast("long").alias("left")).alias("s"))
    steps = 8
    while True:
        state = state.select("start", "n", F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.col("s"), step).alias("s")).checkpoint()
        if state.where("s.left > 0").isEmpty():
            return state.select("start", "n", F.date_add(F.lit(index.anchor), F.col("s.day").cast("int")).alias("due"))
        steps *= 2


def shift_past_holidays(df: DataFrame, holidays: DataFrame, start: str, n: str,
                        out: str = "due_date") -> DataFrame:
    """Add ``out``: the start moved by N days and extended past holidays crossed.

    The recursion runs once per distinct (start, N) pair, whose number is
    bounded by dates x day counts, and the result is joined back.
    """
    pairs = (df.select(F.col(start).alias("start"), F.col(n).cast("int").alias("n"))
             .where(F.col("start").isNotNull() & (F.col("n") > 0)).distinct())
    index = HolidayIndex(df.sparkSession, holidays)
    if index.empty or (index.last - index.anchor).days <= CONSTANT_DAYS:
        final = _settled(pairs, index)
    else:
        final = shift_trace(pairs, holidays).groupBy("start", "n").agg(F.max_by("to_date", "step").alias("due"))
    final = final.toDF("_start", "_n", "_due")
    joined = df.join(final, (df[start] == final["_start"]) & (df[n] == final["_n"]), "left")
    due = (F.when(F.col(start).isNull() | F.col(n).isNull(), F.lit(None))
           .when(F.col(n) <= 0, F.col(start))
           .otherwise(F.col("_due")))
    return joined.select(*[df[c] for c in df.columns], due.cast("date").alias(out))


def add_working_days(df: DataFrame, holidays: DataFrame, start: str, n: str,
                     out: str = "due_date") -> DataFrame:
    """Add ``out``: the N-th non-holiday date after the start.

    With W the working-date index, the answer is the working date whose
    index is W(start) + N.
    """
    index = HolidayIndex(df.sparkSession, holidays)
    keyed = index.lookup(df, start, "_s").withColumn("_target", F.col("_s_w") + F.col(n))
    found = index.date_of_working_index(keyed, "_target", "_due")
    due = (F.when(F.col(start).isNull() | F.col(n).isNull(), F.lit(None))
           .when(F.col(n) <= 0, F.col(start))
           .otherwise(F.col("_due")))
    return found.select(*[F.col(c) for c in df.columns], due.cast("date").alias(out))


def working_days_between(df: DataFrame, holidays: DataFrame, lo: str, hi: str,
                         out: str = "working_days") -> DataFrame:
    """Add ``out``: non-holiday dates d with lo < d <= hi (NULL if lo is NULL).

    An empty range (hi <= lo) gives 0.
    """
    index = HolidayIndex(df.sparkSession, holidays)
    keyed = index.lookup(index.lookup(df, lo, "_a"), hi, "_b")
    days = F.when(F.col(lo).isNull(), F.lit(None)).otherwise(
        F.greatest(F.col("_b_w") - F.col("_a_w"), F.lit(0)))
    return keyed.select(*[F.col(c) for c in df.columns], days.cast("int").alias(out))
