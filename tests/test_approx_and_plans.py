"""Accuracy of the approximate queries, and the shape of the main plans."""

from __future__ import annotations

import math

import pytest

from caseload.plans import common, history, report, stock
from tests.compare import duck

EXACT_DISTINCT_SQL = "WITH " + common.STATE_INTERVALS_CTE.format(as_of=common.DEFAULT_AS_OF) + """,
months AS (
    SELECT CAST(range AS DATE) AS m FROM range(DATE '2018-04-01', DATE '2023-04-01', INTERVAL 1 MONTH)
)
SELECT strftime(m.m, '%Y-%m') AS month, coalesce(o.office, '') AS office,
       count(DISTINCT i.seeker_id) AS exact
FROM months m JOIN intervals i
  ON i.state = 'job_seeker' AND i.start_date <= last_day(m.m) AND i.next_date >= m.m
 AND i.start_date <= i.next_date
LEFT JOIN offices o ON o.unit_id = i.unit_id
GROUP BY ALL"""

LENGTHS_SQL = "WITH " + common.STATE_INTERVALS_CTE.format(as_of=common.DEFAULT_AS_OF) + """
SELECT state, list_sort(list(next_date - start_date)) AS lengths
FROM intervals WHERE start_date IS NOT NULL GROUP BY state"""


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_distinct_seekers_estimate_is_close(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = {(m, o): n for m, o, n in duck(root).execute(EXACT_DISTINCT_SQL).fetchall()}
    got = {(r["month"], r["office"]): r["seekers_estimate"]
           for r in stock.approx_distinct_seekers_by_office_month(spark, root).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stay_length_quantiles_are_within_rank_tolerance(spark, request, folder):
    root = request.getfixturevalue(folder)
    lengths = dict(duck(root).execute(LENGTHS_SQL).fetchall())
    for r in history.approx_stay_length_quantiles(spark, root).collect():
        values = lengths[r["state"]]
        assert r["stays"] == len(values)
        for level, q in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            assert q in values
            target = math.ceil(level * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            tolerance = 0.01 * len(values)
            assert min(abs(rank - target) for rank in ranks) <= max(tolerance, 1)


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_no_python_or_nested_loops(spark, small_dir):
    plan = _plan(report.daily_status_report(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(common.intervals_from(spark, small_dir))
    history_scans = [line for line in plan.split("\n")
                     if "FileScan parquet" in line and "status_history" in line]
    assert history_scans
    for line in history_scans:
        assert "create_date" not in line and "user_id" not in line and "name" not in line


def test_no_window_over_seekers_alone_on_change_rows(spark, small_dir):
    """Per-seeker windows may only run over per-day summaries."""
    plan = _plan(common.intervals_from(spark, small_dir))
    for line in plan.split("\n"):
        if "Window [" in line and "lead(" in line:
            assert "dkey" in line
