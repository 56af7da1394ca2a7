"""Withheld counts, typical pathways and the risk of long spells, against direct computations. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest

from caseload.operators.disclosure import withheld
from caseload.operators.pathways import with_typical
from caseload.plans import register
from tests.compare import assert_same, duck
from tests.conftest import data_dir


def worked_out(counts: dict, hidden: set) -> set:
    """Hidden cells whose value is the same in every solution of the table's equations."""
    cells = sorted(hidden, key=str)
    lines = sorted({(axis, cell[axis]) for cell in counts for axis in (0, 1)}, key=str)
    sums = np.zeros((len(lines), len(cells)))
    for j, cell in enumerate(cells):
        for axis in (0, 1):
            sums[lines.index((axis, cell[axis])), j] = -1 if cell[1 - axis] is None else 1
    if not cells:
        return set()
    _, values, basis = np.linalg.svd(sums)
    free = basis[(values > 1e-9).sum():]
    return {cell for j, cell in enumerate(cells) if not np.abs(free[:, j]).max(initial=0) > 1e-9}


def check_publication(counts: dict, hidden: set, least: int = 5):
    small = {c for c, n in counts.items() if n < least}
    assert small <= hidden
    assert not worked_out(counts, hidden)
    for cell in hidden - small:
        assert worked_out(counts, hidden - {cell}) & small, f"{cell} is withheld without need"


def with_totals(table: dict) -> dict:
    counts = Counter()
    for (row, column), n in table.items():
        for key in ((row, column), (row, None), (None, column), (None, None)):
            counts[key] += n
    return dict(counts)


@pytest.mark.parametrize("seed", range(60))
def test_withheld_counts_cannot_be_worked_out_and_are_few(seed):
    rng = random.Random(seed)
    rows, columns, most = rng.randint(1, 6), rng.randint(1, 4), rng.choice([3, 8, 40])
    table = {(r, c): rng.randint(1, most) for r in range(rows) for c in range(columns) if rng.random() < 0.7}
    counts = with_totals(table)
    check_publication(counts, withheld(counts, 5))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_publication_table(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = register.register_publication_table(spark, root).collect()
    sql = register._SPELLS_CTE + """,
        ends AS (SELECT last_day(CAST(range AS DATE)) AS d FROM range(DATE '2018-04-01', DATE '2023-03-02', INTERVAL 1 MONTH)),
        persons AS (SELECT DISTINCT d, seeker_id FROM open_spells JOIN ends ON d BETWEEN start_date AND end_date)
        SELECT strftime(d, '%Y-%m'), coalesce(u.name, ''), CASE WHEN birth_date IS NULL OR birth_date = DATE '1900-01-01' THEN 'unknown'
               WHEN birth_date + INTERVAL 25 YEAR > d THEN 'under 25' WHEN birth_date + INTERVAL 55 YEAR > d THEN '25-54' ELSE '55+' END, count(*)
        FROM persons JOIN seekers USING (seeker_id) LEFT JOIN units u ON unit_id = company_id GROUP BY ALL"""
    tables = {}
    for month, office, age, n in duck(root).execute(sql).fetchall():
        tables.setdefault(month, {})[office, age] = n
    assert {r.month for r in got} == set(tables)
    for month, table in tables.items():
        counts = with_totals(table)
        rows = [r for r in got if r.month == month]
        assert len(rows) == len(counts) and {(r.office, r.age_group) for r in rows} == set(counts)
        assert all(r.persons in (None, counts[r.office, r.age_group]) for r in rows)
        check_publication(counts, {(r.office, r.age_group) for r in rows if r.persons is None})


def check_groups(rows, groups: int = 6):
    def apart(a, b):
        return sum(x != y for x, y in zip(a, b))
    paths = [(tuple(p), tuple(t)) for p, t in rows]
    typical = {t for _, t in paths}
    assert len(typical) <= groups
    for t in typical:
        for place, states in enumerate(zip(*[p for p, own in paths if own == t])):
            assert states.count(t[place]) == max(Counter(states).values())
    assert all(apart(p, t) == min(apart(p, other) for other in typical) for p, t in paths)
    frequent = [p for p, _ in Counter(p for p, _ in paths).most_common(groups)]
    assert sum(apart(p, t) for p, t in paths) <= sum(min(apart(p, f) for f in frequent) for p, _ in paths)


@pytest.mark.parametrize("seed, rows", [(0, 400), (1, 400), (2, 3), (3, 1)])
def test_groups_of_random_pathways(spark, seed, rows):
    rng = random.Random(seed)
    kinds = [[rng.choice(["a", "b", "c", None]) for _ in range(5)] for _ in range(8)]
    paths = [([s if rng.random() < 0.7 else rng.choice(["a", "b", "c", None]) for s in rng.choice(kinds)],) for _ in range(rows)]
    got = with_typical(spark.createDataFrame(paths, "path array<string>"), "path", "typical").collect()
    assert_same([r[:1] for r in got], paths)
    check_groups(got)


def test_no_pathways(spark):
    assert with_typical(spark.createDataFrame([], "path array<string>"), "path", "typical").collect() == []


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_pathways_list_the_state_every_30_days(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = register.typical_pathways(spark, root).collect()
    check_groups([r[1:] for r in got])
    expected = duck(root).execute("""
        WITH changes AS (SELECT seeker_id, date, new_state, min(id) AS change_id FROM status_history
                         WHERE date IS NOT NULL AND seeker_id IN (SELECT seeker_id FROM seekers) GROUP BY seeker_id, date, old_state, new_state),
        days AS (SELECT seeker_id, min(CAST(date AS DATE)) + CAST(30 * k AS INTEGER) AS day FROM changes, range(1, 13) r(k) GROUP BY seeker_id, k),
        states AS (SELECT d.seeker_id, day, arg_max(struct_pack(s := new_state), (date, change_id)).s AS state
                   FROM days d JOIN changes c ON c.seeker_id = d.seeker_id AND CAST(date AS DATE) <= day GROUP BY ALL)
        SELECT seeker_id, list(state ORDER BY day) FROM states GROUP BY seeker_id HAVING max(day) <= DATE '2023-03-31'""").fetchall()
    assert_same([r[:2] for r in got], expected)


def test_risk_tells_who_stays(spark):
    """Against what the log says later: closer than giving everyone the same chance."""
    root = data_dir("sf0.1")
    got = {r.change_id: r for r in register.long_term_risk_profile(spark, root).collect()}
    sql = register._SPELLS_CTE.replace("WHERE date IS NOT NULL", "WHERE date < DATE '2022-04-01' AND create_date < DATE '2022-04-01'").replace("2023-03-31", "2022-03-31")
    truth = duck(root).execute(sql + """
        SELECT change_id, seeker_id, DATE '2022-03-31' - start_date, NOT EXISTS (
            SELECT 1 FROM status_history h WHERE h.seeker_id = s.seeker_id AND coalesce(new_state NOT IN ('job_seeker', 'pasiv', 'pause'), true)
            AND CAST(date AS DATE) > DATE '2022-03-31' AND CAST(date AS DATE) < start_date + 365)
        FROM open_spells s WHERE is_open AND start_date BETWEEN DATE '2022-03-31' - 364 AND DATE '2022-03-31'""").fetchall()
    assert_same([r[:3] for r in got.values()], [t[:3] for t in truth])
    risk, lasted = np.array([got[t[0]].risk for t in truth]), np.array([t[3] for t in truth], float)
    assert ((0 <= risk) & (risk <= 1)).all()
    error = ((risk - lasted) ** 2).mean() / lasted.var()
    print("relative error", error)
    assert error < 0.9


def test_risk_without_earlier_spells(spark):
    """Nothing to learn from: every open spell still gets a chance, and one that lacks no day is certain."""
    day = dt.datetime(2020, 1, 1)
    log = [(1, 7, day, None, "pasiv"), (2, 8, day - dt.timedelta(364), None, "pause"), (3, 9, day, None, "draft")]
    changes = spark.createDataFrame(log, "change_id long, seeker_id long, ts timestamp_ntz, old_state string, new_state string")
    got = register.long_term_risks(changes, register.spells_of(changes, day.date()), day.date()).collect()
    assert_same(got, [(1, 7, 0, 0.5), (2, 8, 364, 1.0)])
