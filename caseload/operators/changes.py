"""Distinct changes of the state log and their ordering facts.

A *change* is a group of log rows equal in (seeker_id, ts, old_state,
new_state), NULLs equal; its id is the smallest record id.  A seeker's
changes are ordered by ts (NULL last), then change id.

No window here is partitioned by seeker alone over change rows: one
seeker (a staff training account, say) may own a large share of the log,
and a per-seeker window would put all of it in one task.  Instead, changes
are summarised per (seeker, day) first; the only per-seeker windows run
over that summary, whose size per seeker is bounded by the number of
calendar days in the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.columns import to_day

CHANGE_KEYS = ["seeker_id", "ts", "old_state", "new_state"]


def dedupe_transitions(history: DataFrame) -> DataFrame:
    """Collapse repeated records into distinct changes.

    Input columns: id, seeker_id, ts, old_state, new_state.  Output: one
    row per change with ``change_id`` (smallest id) and ``records`` (rows in
    the group, whole-row repeats included).  Partial aggregation combines
    repeats before the shuffle, so a change recorded many times never
    concentrates in one task.
    """
    return (history.groupBy(*CHANGE_KEYS)
            .agg(F.min("id").alias("change_id"), F.count(F.lit(1)).alias("records")))


# Day key of undated changes: sorts before every real day, so it never
# changes which dated day follows another.
UNDATED_DAY = "0001-01-01"


def _day_key(ts: str = "ts"):
    return F.coalesce(to_day(ts), F.to_date(F.lit(UNDATED_DAY)))


def state_day_summary(changes: DataFrame) -> DataFrame:
    """One row per (seeker, day key, new_state).

    ``dkey`` is the change's day, or ``UNDATED_DAY`` for undated changes.
    Columns: seeker_id, dkey, day (NULL when undated), new_state, last
    (max struct(ts, change_id) that day in that state) and first_date (the
    earliest real day the seeker entered that state, over the whole log).
    The window runs per (seeker, state) over distinct days only.
    """
    keyed = (changes.where(F.col("seeker_id").isNotNull())
             .select("seeker_id", _day_key().alias("dkey"), to_day("ts").alias("day"),
                     "new_state", "ts", "change_id"))
    # The summary has at most (days in the history x states) rows per
    # seeker, so one exchange on seeker serves the window below and both
    # steps of ``day_summary`` however many changes a seeker has.
    per_state_day = (keyed.groupBy("seeker_id", "dkey", "new_state")
                     .agg(F.max("day").alias("day"),
                          F.max(F.struct("ts", "change_id")).alias("last"))
                     .repartition("seeker_id"))
    by_state = Window.partitionBy("seeker_id", "new_state")
    return per_state_day.withColumn("first_date", F.min("day").over(by_state))


def day_summary(state_days: DataFrame) -> DataFrame:
    """One row per (seeker, day key) with changes.

    ``day_last`` is the day's last change as struct(ts, change_id),
    ``following_day`` the seeker's next day with a dated change,
    ``firsts`` the (state, first_date) pairs of states entered that day, and
    ``last_day`` tells whether the seeker's last change is among the day's.
    """
    per_day = (state_days.groupBy("seeker_id", "dkey")
               .agg(F.max("last").alias("day_last"),
                    F.collect_list(F.struct(F.col("new_state").alias("state"),
                                            F.col("first_date"))).alias("firsts")))
    by_seeker = Window.partitionBy("seeker_id").orderBy("dkey")
    first_key = F.min("dkey").over(Window.partitionBy("seeker_id"))  # undated changes come last
    undated = F.to_date(F.lit(UNDATED_DAY))
    return (per_day.withColumn("following_day", F.lead("dkey").over(by_seeker))
            .withColumn("last_day", F.when(first_key == undated, F.col("dkey") == undated)
                        .otherwise(F.col("following_day").isNull())))


def _first_of_state(firsts: str, state: str):
    matches = F.filter(F.col(firsts), lambda x: x["state"].eqNullSafe(F.col(state)))
    return F.element_at(matches, 1)["first_date"]


def order_facts(changes: DataFrame, seeker_attrs: DataFrame | None = None) -> DataFrame:
    """Attach ``start_date``, ``next_date``, ``first_date`` and ``is_last`` to changes.

    ``next_date`` is the day of the seeker's next change in (ts NULLS LAST,
    change_id) order, NULL when there is none or its ts is NULL.
    ``first_date`` is the earliest day among the seeker's changes into the
    same new_state (NULL if all are undated).  ``is_last`` marks the
    seeker's last change in that order.  Changes with a NULL seeker are
    dropped.  When ``seeker_attrs`` (seeker_id plus extra columns) is
    given, it is inner-joined on the small summary side, which also drops
    changes of seekers it lacks.

    The change rows meet the per-(seeker, day) summary in one equi-join;
    a hot seeker spreads over its days, and AQE splits any day that is
    still too large.
    """
    summary = day_summary(state_day_summary(changes))
    extra = []
    if seeker_attrs is not None:
        summary = summary.join(seeker_attrs, "seeker_id")
        extra = [c for c in seeker_attrs.columns if c != "seeker_id"]
    keyed = (changes.where(F.col("seeker_id").isNotNull())
             .withColumn("dkey", _day_key()))
    later_same_day = F.struct("ts", "change_id") < F.col("day_last")
    return (keyed.join(summary, ["seeker_id", "dkey"], "inner")
            .select(*changes.columns,
                    to_day("ts").alias("start_date"),
                    F.when(F.col("ts").isNull(), F.lit(None).cast("date"))
                     .when(later_same_day, to_day("ts"))
                     .otherwise(F.col("following_day")).alias("next_date"),
                    _first_of_state("firsts", "new_state").alias("first_date"),
                    (F.col("last_day") & ~later_same_day).alias("is_last"),
                    *extra))


def next_change_date(changes: DataFrame) -> DataFrame:
    """Changes with ``start_date`` and ``next_date`` (day of the next change)."""
    return order_facts(changes).drop("first_date", "is_last")


def first_state_date(changes: DataFrame) -> DataFrame:
    """Changes with ``first_date``: the seeker's first day in that state."""
    return order_facts(changes).drop("next_date", "is_last")


# Far-future bucket that sorts undated changes after every dated one.
_UNDATED_BUCKET = "9999-12-31 00:00:00"


def with_previous(changes: DataFrame, cols, bucket: str = "hour") -> DataFrame:
    """Add ``prev_<col>`` for each of ``cols``: the seeker's previous change.

    Order is (ts NULLS LAST, change_id) per seeker.  Changes are cut into
    time buckets (``bucket`` is a ``date_trunc`` unit; undated changes share
    a last bucket).  Inside a bucket the previous change comes from a
    window over (seeker, bucket); the first change of a bucket takes the
    last change of the seeker's preceding non-empty bucket, found by a
    window over the per-bucket summary.  No window holds more than one
    bucket of one seeker's changes, or one row per bucket of one seeker.
    ``prev_exists`` tells whether there is a previous change.
    """
    cols = list(cols)
    keyed = (changes.where(F.col("seeker_id").isNotNull())
             .withColumn("_bucket", F.coalesce(F.date_trunc(bucket, "ts"),
                                               F.to_timestamp_ntz(F.lit(_UNDATED_BUCKET)))))
    order = [F.col("ts").asc_nulls_last(), F.col("change_id")]
    in_bucket = Window.partitionBy("seeker_id", "_bucket").orderBy(*order)
    payload = F.struct(F.lit(True).alias("exists"), *[F.col(c) for c in cols])
    local = keyed.withColumn("_prev", F.lag(payload).over(in_bucket))

    last_of_bucket = (keyed.groupBy("seeker_id", "_bucket")
                      .agg(F.max(F.struct(F.col("ts").isNull().alias("undated"), "ts", "change_id",
                                          payload.alias("p"))).alias("_last")))
    by_seeker = Window.partitionBy("seeker_id").orderBy("_bucket")
    carried = (last_of_bucket
               .select("seeker_id", "_bucket",
                       F.lag(F.col("_last.p")).over(by_seeker).alias("_carry")))
    joined = local.join(carried, ["seeker_id", "_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return (joined.select(*changes.columns,
                          F.coalesce(prev["exists"], F.lit(False)).alias("prev_exists"),
                          *[prev[c].alias(f"prev_{c}") for c in cols]))
