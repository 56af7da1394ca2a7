"""Column-level helpers: built-in expressions only, so they stay in codegen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = "str | dt.date | Column"


def as_date(value) -> Column:
    """A date literal from ``'2021-09-01'``, a ``date`` or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def to_day(ts: Column | str) -> Column:
    """Calendar day of a zoneless timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def open_interval_end(next_date: Column | str, as_of) -> Column:
    """A missing end becomes the day after ``as_of`` (an open stay)."""
    col = F.col(next_date) if isinstance(next_date, str) else next_date
    return F.coalesce(col, F.date_add(as_date(as_of), 1))


def day_label(day: Column | str) -> Column:
    """Day as ``dd.MM.yyyy`` text, e.g. 01.10.2021."""
    return F.date_format(F.col(day) if isinstance(day, str) else day, "dd.MM.yyyy")


def month_label(day: Column | str) -> Column:
    """Month as ``yyyy-MM`` text."""
    return F.date_format(F.col(day) if isinstance(day, str) else day, "yyyy-MM")


def measure_key(prefix: str, state: Column | str) -> Column:
    """Measure key: a prefix (``_`` or ``__``) followed by the state."""
    return F.concat(F.lit(prefix), F.col(state) if isinstance(state, str) else state)


def blank_null(name: Column | str) -> Column:
    """Show a missing name as the empty string."""
    return F.coalesce(F.col(name) if isinstance(name, str) else name, F.lit(""))


def blank_null_names(df, columns=("directorate", "office")):
    """Show missing office / directorate names as empty strings."""
    for c in columns:
        if c in df.columns:
            df = df.withColumn(c, blank_null(c))
    return df


def add_days(day: Column | str, n: Column | str) -> Column:
    """Add a per-row number of calendar days."""
    d = F.col(day) if isinstance(day, str) else day
    k = F.col(n) if isinstance(n, str) else n
    return F.date_add(d, k.cast("int"))


def json_count(json_text: Column | str, key: str) -> Column:
    """One count out of a JSON object of counts; a missing key gives 0."""
    text = F.col(json_text) if isinstance(json_text, str) else json_text
    parsed = F.from_json(text, "map<string,bigint>")
    return F.coalesce(F.try_element_at(parsed, F.lit(key)), F.lit(0)).cast("bigint")


def counts_object(key: Column | str, n: Column | str) -> Column:
    """Aggregate expression folding (key, n) rows into a JSON object text.

    Keys are sorted by code point; repeated keys are summed first by the
    caller.  Output has no whitespace, e.g. ``{"draft":1,"job_seeker":3}``.
    """
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(n) if isinstance(n, str) else n
    entries = F.array_sort(F.collect_list(F.struct(k.alias("key"), v.alias("value"))))
    return F.to_json(F.map_from_entries(entries))


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when a and b differ, NULL equal only to NULL."""
    return ~a.eqNullSafe(b)
