"""What a task has to hold in memory must not grow with one seeker's rows or with expanded rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caseload.operators.changes import dedupe_transitions
from caseload.operators.spells import state_on_day
from caseload.plans import history, loads, register
from caseload.sources import schemas, store

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}


@pytest.fixture()
def shuffling(spark):
    """Joins are planned as for tables too large to broadcast."""
    before = {k: spark.conf.get(k) for k in NO_BROADCAST}
    for k, v in NO_BROADCAST.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_checked_log_rows_of_one_seeker_are_spread(shuffling):
    rows = shuffling.range(400).select(*[F.col("id") if f.name == "id" else F.lit(7 if f.name == "seeker_id" else None).cast(f.dataType).alias(f.name)
                                         for f in schemas.STATUS_HISTORY])
    checked = loads.split_quarantine(rows, shuffling.createDataFrame([(7,), (8,)], "seeker_id long"))
    tasks = checked.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in tasks) == 400 and max(r["count"] for r in tasks) < 300
    assert checked.where("reason = 'null_date'").count() == 400
    assert "SortMergeJoin" not in checked._jdf.queryExecution().executedPlan().toString()


def test_quality_counts_are_taken_before_seekers_are_joined(shuffling, small_dir):
    plan = optimized(history.history_quality_summary(shuffling, small_dir))
    assert "Aggregate" in plan[plan.index("Join LeftOuter"):].splitlines()[1]


def test_month_ends_are_not_grouped_once_expanded(spark):
    days = "seeker_id long, start_date date, end_date date"
    spells = [(1, 1, 40), (1, 1, 70), (1, 35, 100), (1, 100, 130), (2, 5, 90)]
    df = spark.createDataFrame([(s, dt.date(2020, 1, 1) + dt.timedelta(a), dt.date(2020, 1, 1) + dt.timedelta(b)) for s, a, b in spells], days)
    found = register.on_register_at_month_end(df, "2020-01", "2020-12")
    got = sorted((r.seeker_id, r.day.month, (r.since - dt.date(2020, 1, 1)).days) for r in found.collect())
    assert got == [(1, 1, 1), (1, 2, 1), (1, 3, 35), (1, 4, 100), (2, 1, 5), (2, 2, 5), (2, 3, 5)]
    plan = optimized(found)
    assert plan.index("Generate") < plan.index("Aggregate")


def test_published_persons_are_joined_before_months_are_expanded(spark, small_dir):
    plan = optimized(register.long_term_register_share(spark, small_dir))
    assert plan.index("Generate") < plan.index("Join")


def test_days_known_to_be_distinct_are_not_grouped(spark):
    log = [(k, 1, dt.datetime(2020, 1, k), None, "draft") for k in range(1, 9)]
    changes = dedupe_transitions(spark.createDataFrame(log, "id long, seeker_id long, ts timestamp_ntz, old_state string, new_state string"))
    days = spark.createDataFrame([(1, dt.date(2020, 1, 3)), (1, dt.date(2020, 2, 1)), (2, dt.date(2020, 1, 3))], "seeker_id long, day date")
    held, passed = state_on_day(changes, days), state_on_day(changes, days, repeats=False)
    assert sorted(map(str, held.collect())) == sorted(map(str, passed.collect()))
    assert optimized(passed).count("Aggregate") == optimized(held).count("Aggregate") - 1


def test_publication_expands_months_after_persons_are_joined(spark, small_dir):
    plan = optimized(register.register_publication_table(spark, small_dir))
    assert "Join Inner" in plan and "Join Inner" not in plan[:plan.index("Generate")]


def test_changed_keys_are_found_in_one_join_by_key(shuffling, tmp_path):
    def marks(rows):
        return store.key_marks(shuffling.createDataFrame(rows, "k string, v long"), "k")

    store.write_snapshot(marks([("same", 1), ("same", 2), ("other", 1), ("gone", 1)]), str(tmp_path))
    found = store.changed_keys(marks([("same", 2), ("same", 1), ("other", 2), ("new", 1), (None, 1)]), "k", str(tmp_path))
    assert sorted(r.k for r in found.collect()) == ["gone", "new", "other"]
    assert optimized(found).count("Join") == 1
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
