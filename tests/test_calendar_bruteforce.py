"""Holiday rules against direct day-by-day loops, inside and outside the holiday span."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from caseload.operators import calendar as cal
from tests.compare import assert_same

DAY = dt.timedelta(days=1)


def _records(holidays):
    return [d for d in holidays if d is not None]


def shift_loop(start, n, holidays):
    if start is None or n is None:
        return None
    d, k = start, n
    while k > 0:
        d2 = d + k * DAY
        k = sum(1 for h in _records(holidays) if d <= h <= d2)
        d = d2
    return d


def working_loop(start, n, holidays):
    if start is None or n is None:
        return None
    if n <= 0:
        return start
    off = set(_records(holidays))
    d, left = start, n
    while left:
        d += DAY
        if d not in off:
            left -= 1
    return d


def in_range_loop(start, n, holidays):
    if start is None or n is None:
        return None
    if n < 0:
        return 0
    return sum(1 for h in _records(holidays) if start <= h <= start + n * DAY)


def working_between_loop(lo, hi, holidays):
    if lo is None:
        return None
    off = set(_records(holidays))
    count, d = 0, lo
    while d < hi:
        d += DAY
        if d not in off:
            count += 1
    return count


@pytest.fixture(scope="module")
def cases(spark):
    rng = random.Random(7)
    base = dt.date(2022, 3, 1)
    # Dense holidays with repeats, a run of listed days and one undated record.
    holidays = [base + rng.randrange(0, 60) * DAY for _ in range(25)]
    holidays += [base + 30 * DAY] * 2 + [base + (40 + i) * DAY for i in range(6)] + [None]
    requests = [(i, base + rng.randrange(-40, 100) * DAY, rng.choice([-3, 0, 1, 2, 5, 9, 30, 90]))
                for i in range(120)]
    requests += [(1000, None, 5), (1001, base, None)]
    hol_df = spark.createDataFrame([(i, d, "h", None) for i, d in enumerate(holidays)],
                                   "holiday_id bigint, date date, name string, kind string")
    req_df = spark.createDataFrame(requests, "request_id bigint, start_date date, days int")
    return holidays, requests, hol_df, req_df


def _by_id(df, col):
    return {r["request_id"]: r[col] for r in df.collect()}


def test_shift_rules_and_counts(cases):
    holidays, requests, hol_df, req_df = cases
    shifted = _by_id(cal.shift_past_holidays(req_df, hol_df, "start_date", "days"), "due_date")
    working = _by_id(cal.add_working_days(req_df, hol_df, "start_date", "days"), "due_date")
    counts = _by_id(cal.holidays_in_range(req_df, hol_df, "start_date", "days"), "holidays")
    for rid, start, n in requests:
        assert shifted[rid] == shift_loop(start, n, holidays), rid
        assert working[rid] == working_loop(start, n, holidays), rid
        assert counts[rid] == in_range_loop(start, n, holidays), rid


def test_working_days_between(spark, cases):
    holidays, requests, hol_df, _ = cases
    rows = [(rid, start, start + n * DAY if start and n is not None else None)
            for rid, start, n in requests]
    df = spark.createDataFrame(rows, "request_id bigint, lo date, hi date")
    got = _by_id(cal.working_days_between(df, hol_df, "lo", "hi"), "working_days")
    for rid, lo, hi in rows:
        expected = None if lo is None else (0 if hi is None else working_between_loop(lo, hi, holidays))
        if hi is None and lo is not None:
            continue
        assert got[rid] == expected, rid


@pytest.mark.parametrize("per_day", [1, 3])
def test_long_chains_equal_the_last_step_of_the_trace(spark, per_day):
    """A year in which nearly every day is a holiday, some recorded several times."""
    first = dt.date(2021, 1, 1)
    days = [first + dt.timedelta(i) for i in range(365) if i % 50 != 49]
    holidays = spark.createDataFrame([(i, d, "h", "public") for i, d in enumerate(days * per_day)],
                                     "holiday_id bigint, date date, name string, kind string")
    pairs = spark.createDataFrame([(first + dt.timedelta(i), n) for i in range(-20, 380, 9) for n in (1, 2, 30)], "start date, n int")
    trace = cal.shift_trace(pairs, holidays).groupBy("start", "n").agg(F.max_by("to_date", "step")).collect()
    assert_same(cal.shift_past_holidays(pairs, holidays, "start", "n").collect(), trace)
