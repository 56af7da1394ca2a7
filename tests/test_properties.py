"""Random logs against a plain-Python statement of intervals and the daily report."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from caseload.operators import calendar as cal
from caseload.operators.intervals import state_intervals
from caseload.plans.report import REPORT_COLUMNS, build_daily_status_report
from tests.compare import assert_same

AS_OF = dt.date(2021, 1, 20)
STATES = ["draft", "registered", "job_seeker", "pasiv", "pause", "categorized", "Job_Seeker", None]
HISTORY = "id bigint, seeker_id bigint, ts timestamp_ntz, old_state string, new_state string"


def random_log(seed: int, rows: int = 400):
    rng = random.Random(seed)
    base = dt.datetime(2021, 1, 1)
    log, next_id = [], 1
    for _ in range(rows):
        seeker = rng.choice([1, 2, 3, 4, 5, 6, 7, 8, 9, None, 99])  # 99 is not on record
        ts = None if rng.random() < 0.05 else base + dt.timedelta(
            days=rng.randrange(0, 25), hours=rng.choice([8, 9, 9, 10]))  # many ties
        row = (next_id, seeker, ts, rng.choice(STATES), rng.choice(STATES))
        log.append(row)
        next_id += 1
        if rng.random() < 0.1:  # the same change recorded again under a new id
            log.append((next_id,) + row[1:])
            next_id += 1
    log += log[:5]  # whole rows exported twice
    seekers = [(s, rng.choice([1, 2, None])) for s in range(1, 10)]
    return log, seekers


def python_intervals(log, seekers, as_of=AS_OF):
    changes = {}
    for rid, seeker, ts, old, new in log:
        key = (seeker, ts, old, new)
        changes[key] = min(rid, changes.get(key, rid))
    unit = dict(seekers)
    by_seeker = defaultdict(list)
    for (seeker, ts, old, new), cid in changes.items():
        if seeker is not None:
            by_seeker[seeker].append((ts, cid, new))
    out = []
    for seeker, items in by_seeker.items():
        if seeker not in unit:
            continue
        items.sort(key=lambda x: (x[0] is None, x[0] or dt.datetime.min, x[1]))
        firsts = {}
        for ts, cid, new in items:
            if ts is not None:
                d = ts.date()
                firsts[new] = min(d, firsts.get(new, d))
        for i, (ts, cid, new) in enumerate(items):
            nxt = items[i + 1][0] if i + 1 < len(items) else None
            out.append((cid, seeker, ts.date() if ts else None,
                        nxt.date() if nxt else as_of + dt.timedelta(days=1),
                        firsts.get(new, as_of + dt.timedelta(days=1)), new, unit[seeker]))
    return out


def python_report(intervals, units, start, end):
    names = {u: (n, p) for u, n, p in units}
    counts = defaultdict(lambda: defaultdict(int))
    day = start
    while day <= end:
        for cid, seeker, s, nxt, first, state, unit in intervals:
            office, parent = names.get(unit, (None, None))
            directorate = names.get(parent, (None, None))[0] if parent is not None else None
            key = (day, directorate or "", office or "")
            if state in ("draft", "job_seeker", "registered") and s == day == first:
                counts[key]["new_" + state] += 1
            if state in ("job_seeker", "pasiv", "pause") and s is not None and s <= day <= nxt:
                counts[key]["stock_" + state] += 1
        day += dt.timedelta(days=1)
    cols = REPORT_COLUMNS[3:]
    return [(d.strftime("%d.%m.%Y"), dr, of, *[c[k] for k in cols])
            for (d, dr, of), c in sorted(counts.items())]


UNITS = [(10, "North", None), (1, "Alpha", 10), (2, "Beta", None)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_intervals_and_report_match_plain_python(spark, seed):
    log, seekers = random_log(seed)
    hist = spark.createDataFrame(log, HISTORY)
    seek = spark.createDataFrame(seekers, "seeker_id bigint, company_id bigint")
    units = spark.createDataFrame(UNITS, "unit_id bigint, name string, parent_id bigint")
    expected = python_intervals(log, seekers)
    iv = state_intervals(hist, seek, AS_OF)
    assert_same(iv.collect(), expected)
    start, end = dt.date(2021, 1, 3), dt.date(2021, 1, 22)
    report = (build_daily_status_report(iv, units, start, end)
              .orderBy("day", "directorate", "office").select(*REPORT_COLUMNS))
    assert_same(report.collect(), python_report(expected, UNITS, start, end), ordered=True)


def test_repeating_log_rows_changes_nothing(spark):
    log, seekers = random_log(4)
    hist = spark.createDataFrame(log, HISTORY)
    seek = spark.createDataFrame(seekers, "seeker_id bigint, company_id bigint")
    once = state_intervals(hist, seek, AS_OF).collect()
    twice = state_intervals(hist.unionByName(hist), seek, AS_OF).collect()
    assert_same(twice, once)


def test_without_holidays_both_rules_add_days(spark):
    rng = random.Random(5)
    rows = [(i, dt.date(2022, 1, 1) + dt.timedelta(days=rng.randrange(0, 400)), rng.randrange(0, 60))
            for i in range(50)]
    req = spark.createDataFrame(rows, "request_id bigint, start_date date, days int")
    hol = spark.createDataFrame([(1, None, "undated", None)],
                                "holiday_id bigint, date date, name string, kind string")
    expected = {i: s + dt.timedelta(days=n) for i, s, n in rows}
    for job in (cal.shift_past_holidays, cal.add_working_days):
        got = {r["request_id"]: r["due_date"] for r in job(req, hol, "start_date", "days").collect()}
        assert got == expected
