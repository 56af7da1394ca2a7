"""State intervals: one stay of one seeker in one state.

Built from the whole log; state and date filters come afterwards, because
the next change and the first entry into a state depend on every change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.columns import as_date, open_interval_end
from caseload.operators.changes import dedupe_transitions, order_facts

INTERVAL_COLUMNS = ["change_id", "seeker_id", "start_date", "next_date",
                    "first_date", "state", "unit_id"]


def state_intervals(history: DataFrame, seekers: DataFrame, as_of,
                    keep_last: bool = False) -> DataFrame:
    """Turn the change log into validity intervals.

    history: id, seeker_id, ts, old_state, new_state.
    seekers: seeker_id, company_id.

    One row per distinct change of a seeker present in ``seekers``:
    change_id, seeker_id, start_date (day of ts), next_date (day of the
    next change, or ``as_of`` + 1 when there is none or it is undated),
    first_date (first day in this state over the whole log, or ``as_of`` +
    1), state (new_state as recorded) and unit_id (the seeker's current
    office).  Several changes on one day all survive.  ``keep_last``
    adds ``is_last``: whether the change is its seeker's last, so still open.
    """
    raw = open_ended_intervals(history, seekers)
    return resolve_open_ends(raw, as_of, keep_last=keep_last)


def open_ended_intervals(history: DataFrame, seekers: DataFrame) -> DataFrame:
    """Intervals before ``as_of`` is applied: open ends stay NULL.

    Same rows as ``state_intervals`` plus ``ts`` and ``is_last``; next_date is NULL when
    there is no dated next change and first_date NULL when the seeker has
    no dated change into that state.  This form does not depend on the
    reporting date, so it can be stored and refreshed per seeker.
    """
    changes = dedupe_transitions(history.select("id", "seeker_id", "ts", "old_state", "new_state"))
    attrs = seekers.select("seeker_id", F.col("company_id").alias("unit_id"))
    facts = order_facts(changes, attrs)
    return facts.select("change_id", "seeker_id", "start_date", "next_date", "first_date",
                        F.col("new_state").alias("state"), "unit_id", "ts", "is_last")


def resolve_open_ends(raw: DataFrame, as_of, keep_last: bool = False) -> DataFrame:
    """Close open ends of stored intervals at ``as_of`` + 1 day."""
    return raw.select(
        "change_id", "seeker_id", "start_date",
        open_interval_end("next_date", as_of).alias("next_date"),
        open_interval_end("first_date", as_of).alias("first_date"),
        "state", "unit_id", *(["is_last"] if keep_last else []))


def interval_view(intervals: DataFrame, name: str = "state_intervals") -> str:
    """Publish intervals as a replaceable, unmaterialised SQL view."""
    intervals.createOrReplaceTempView(name)
    return name


def interval_function(open_ended: DataFrame, name: str = "state_intervals_as_of") -> str:
    """Publish ``open_ended_intervals`` as a SQL function of the date at which open stays are closed.

    ``SELECT * FROM state_intervals_as_of(DATE '2021-12-31')`` gives intervals
    as of that day, so one statement can compare several dates.
    """
    source = f"{name}_source"
    open_ended.createOrReplaceTempView(source)
    open_ended.sparkSession.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(as_of DATE)
        RETURNS TABLE (change_id BIGINT, seeker_id BIGINT, start_date DATE, next_date DATE, first_date DATE, state STRING, unit_id BIGINT)
        RETURN SELECT change_id, seeker_id, start_date, coalesce(next_date, date_add(as_of, 1)), coalesce(first_date, date_add(as_of, 1)),
                      state, unit_id FROM {source}""")
    return name


def state_filter(intervals: DataFrame, states) -> DataFrame:
    """Keep intervals whose state is in ``states`` (exact match)."""
    return intervals.where(F.col("state").isin(list(states)))


def first_entry_filter(intervals: DataFrame) -> DataFrame:
    """Keep intervals that start on the seeker's first day in that state."""
    return intervals.where(F.col("start_date") == F.col("first_date"))


def clip_to_range(intervals: DataFrame, start, end) -> DataFrame:
    """Intervals clipped to [start, end] as (lo, hi); empty clips dropped."""
    lo = F.greatest(F.col("start_date"), as_date(start)) if start is not None else F.col("start_date")
    hi = F.least(F.col("next_date"), as_date(end)) if end is not None else F.col("next_date")
    return (intervals.where(F.col("start_date").isNotNull())
            .withColumn("lo", lo).withColumn("hi", hi)
            .where(F.col("lo") <= F.col("hi")))
