"""Spells on the register, and states on days, against plain loops. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from caseload.operators.changes import dedupe_transitions
from caseload.operators.spells import register_spells, state_on_day
from caseload.plans import calendar, register
from tests.compare import assert_same, duck

STATES = ["job_seeker", "pasiv", "pause", "draft", "Job_Seeker", None]
AS_OF = dt.date(2020, 12, 31)
LOG = "id long, seeker_id long, ts timestamp_ntz, old_state string, new_state string"


def random_log(seed: int, rows: int = 900) -> list[tuple]:
    """Most rows belong to one seeker; hours and days hold many changes, some at the same second."""
    rng = random.Random(seed)
    start = dt.datetime(2020, 1, 1)
    log = []
    for i in range(rows):
        seeker = rng.choices([1, 2, 3, 4, None], [5, 2, 1, 1, 1])[0]
        ts = rng.choice([None, *[start + dt.timedelta(hours=rng.randint(0, 400), seconds=rng.randint(0, 3)) for _ in range(20)]])
        log.append((rng.randint(1, 10**6), seeker, ts, rng.choice([None, "draft"]), rng.choices(STATES, [6, 3, 3, 1, 1, 1])[0]))
    return log + rng.choices(log, k=50)


def ordered(log) -> dict[int, list[tuple]]:
    first = {}
    for i, *change in log:
        first[tuple(change)] = min(i, first.get(tuple(change), i))
    found = {}
    for (seeker, ts, _, new), i in first.items():
        if seeker is not None and ts is not None:
            found.setdefault(seeker, []).append((ts, i, new))
    return {s: sorted(c, key=lambda x: x[:2]) for s, c in found.items()}


def loop_spells(log):
    for seeker, changes in ordered(log).items():
        current = None
        for ts, i, state in [*changes, (None, None, None)]:
            if state in STATES[:3]:
                current = current or [i, seeker, ts.date(), 0]
                current[3] += 1
            elif current:
                end = ts.date() if ts else AS_OF + dt.timedelta(1)
                yield (*current[:3], end, (end - current[2]).days, current[3], ts is None, state)
                current = None


@pytest.mark.parametrize("seed", range(3))
def test_spells_equal_a_plain_loop(spark, seed):
    log = random_log(seed)
    changes = dedupe_transitions(spark.createDataFrame(log, LOG))
    assert_same(register_spells(changes, AS_OF).collect(), list(loop_spells(log)))


def test_no_window_holds_a_whole_history(spark):
    """Runs that end within their piece are dealt apart from the seeker's other runs."""
    log = random_log(9)
    plan = register_spells(dedupe_transitions(spark.createDataFrame(log, LOG)), AS_OF)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("piece#" in line or "within#" in line for line in windows)


def test_states_on_days_equal_a_plain_loop(spark):
    log = random_log(4)
    days = [(s, dt.date(2019, 12, 30) + dt.timedelta(d)) for s in (1, 2, 4, 9) for d in range(25)]
    asked = spark.createDataFrame([*days, *days[:5], (None, days[0][1]), (1, None)], "seeker_id long, day date")
    got = state_on_day(dedupe_transitions(spark.createDataFrame(log, LOG)), asked).collect()
    by_seeker = ordered(log)
    expected = []
    for seeker, day in days:
        until = [c for c in by_seeker.get(seeker, []) if c[0].date() <= day]
        expected.append((seeker, day, until[-1][2] if until else None, len(until)))
    assert_same(got, expected)


def test_survival_by_hand(spark):
    """Lengths 0, 2, 2+, 3, 5 and 7+, where + is still open; in the other group all end on one day."""
    rows = [("a", 0, 1, 1), ("a", 2, 2, 1), ("a", 3, 1, 1), ("a", 5, 1, 1), ("a", 7, 1, 0), ("b", 4, 1, 1), ("b", 4, 1, 1), ("c", 9, 1, 0)]
    got = register.survival_curve(spark.createDataFrame(rows, "g string, days int, spells long, closed long"), "g").collect()
    assert_same(got, [("a", 0, 6, 1, 5 / 6), ("a", 2, 5, 1, 4 / 6), ("a", 3, 3, 1, 4 / 9), ("a", 5, 2, 1, 2 / 9), ("b", 4, 2, 2, 0.0)])


def test_month_ends_and_ages(spark):
    def day(text):
        return dt.date.fromisoformat(text)
    spells = [(1, "2020-01-31", "2020-02-29"), (2, "2020-02-01", "2020-02-28"), (3, "2019-12-01", "2020-01-31"), (3, "2020-01-31", "2020-06-01"),
              (4, "2020-03-01", "2020-02-01"), (5, "2018-01-01", "2021-01-01")]
    df = spark.createDataFrame([(s, day(a), day(b)) for s, a, b in spells], "seeker_id long, start_date date, end_date date")
    got = register.on_register_at_month_end(df, "2020-01", "2020-03").collect()
    expected = [(1, "2020-01-31", "2020-01-31"), (1, "2020-02-29", "2020-01-31"), (3, "2020-01-31", "2019-12-01"), (3, "2020-02-29", "2020-01-31"),
                (3, "2020-03-31", "2020-01-31"), *[(5, f"2020-{d}", "2018-01-01") for d in ("01-31", "02-29", "03-31")]]
    assert_same(got, [(s, day(a), day(b)) for s, a, b in expected])
    ages = [("1996-02-29", "2021-02-28", "under 25"), ("1996-02-29", "2021-03-31", "25-54"), ("1996-02-29", "2020-02-29", "under 25"),
            ("1965-03-31", "2020-03-31", "55+"), ("1965-04-01", "2020-03-31", "25-54"), ("1900-01-01", "2020-01-31", "unknown"), (None, "2020-01-31", "unknown")]
    df = spark.createDataFrame([(b and day(b), day(d), g) for b, d, g in ages], "b date, d date, g string")
    assert df.where(register.age_group("b", "d") != F.col("g")).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [(register.register_spells, register.REGISTER_SPELLS_SQL),
                                      (register.register_survival_curve, register.REGISTER_SURVIVAL_CURVE_SQL),
                                      (register.long_term_register_share, register.LONG_TERM_REGISTER_SHARE_SQL)])
def test_register_jobs_equal_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root).collect(), duck(root).execute(sql).fetchall())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_outcomes_follow_due_dates(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duck(root)
    due = calendar.shift_past_holidays(spark, root).distinct().toArrow()  # noted as ``due`` for the statement below
    con.register("due", due)
    expected = con.execute("""
        WITH changes AS (SELECT seeker_id, CAST(date AS DATE) AS day, new_state, date, min(id) AS change_id FROM status_history
                         WHERE date IS NOT NULL GROUP BY seeker_id, date, old_state, new_state),
        r AS (SELECT DISTINCT s.request_id, s.seeker_id, s.start_date, d.due_date FROM shift_requests s JOIN due d ON d.request_id = s.request_id)
        SELECT r.*, (SELECT arg_max(struct_pack(s := new_state), (date, change_id)) FROM changes c WHERE c.seeker_id = r.seeker_id
                     AND day <= start_date AND due_date IS NOT NULL).s,
               (SELECT arg_max(struct_pack(s := new_state), (date, change_id)) FROM changes c WHERE c.seeker_id = r.seeker_id AND day <= due_date).s,
               CASE WHEN seeker_id IS NOT NULL AND due_date IS NOT NULL THEN
                    (SELECT count(*) FROM changes c WHERE c.seeker_id = r.seeker_id AND day > start_date AND day <= due_date) END
        FROM r""").fetchall()
    assert_same(register.request_outcomes(spark, root).collect(), expected)


@pytest.mark.parametrize("folder, month", [("small_dir", "2023-03"), ("odd_dir", "2021-12")])
def test_projection_equals_a_plain_loop(spark, request, folder, month):
    root = request.getfixturevalue(folder)
    con = duck(root)
    ends = [d for (d,) in con.execute(f"""SELECT last_day(CAST(range AS DATE)) FROM range(DATE '{month}-01' - INTERVAL 12 MONTH, DATE '{month}-02', INTERVAL 1 MONTH)""").fetchall()]
    later = [m for (m,) in con.execute(f"""SELECT strftime(range, '%Y-%m') FROM range(DATE '{month}-01' + INTERVAL 1 MONTH, DATE '{month}-02' + INTERVAL 12 MONTH, INTERVAL 1 MONTH)""").fetchall()]
    assert len(ends) == 13 and len(later) == 12
    office = {s: d or "" for s, d in con.execute("""SELECT seeker_id, p.name FROM seekers LEFT JOIN units u ON u.unit_id = company_id
                                                   LEFT JOIN units p ON p.unit_id = u.parent_id""").fetchall()}
    log = con.execute("SELECT id, seeker_id, date, old_state, new_state FROM status_history").fetchall()
    states = {}
    for seeker, changes in ordered(log).items():
        if seeker in office:
            states[seeker] = [([c[2:] for c in changes if c[0].date() <= d] or [None])[-1] for d in ends]  # (state,), or None without a change
    expected = []
    for name in set(office.values()):
        mine = [s for seeker, s in states.items() if office[seeker] == name]
        persons = {}
        for s in mine:
            if s[-1]:
                persons[s[-1]] = persons.get(s[-1], 0) + 1
        for m in later:
            then = {}
            for s in mine:
                for a, b in zip(s, s[1:]):
                    if a is None and b:
                        then[b] = then.get(b, 0) + 1 / 12
            for r, n in persons.items():
                ends_of_r = [b for s in mine for a, b in zip(s, s[1:]) if a == r] or [r]
                for b in ends_of_r:
                    then[b] = then.get(b, 0) + n / len(ends_of_r)
            persons = then
            expected += [(m, name, s[0], n) for s, n in then.items() if n > 0]
    assert_same(register.register_stock_projection(spark, root, month).collect(), expected)
