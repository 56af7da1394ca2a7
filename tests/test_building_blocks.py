"""Small building blocks behave as documented."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from caseload.functions.columns import add_days, blank_null_names, measure_key
from caseload.operators.changes import dedupe_transitions, first_state_date, next_change_date
from caseload.operators.daily import day_equi_join, day_spine
from caseload.operators.intervals import first_entry_filter, state_filter
from caseload.operators.org import entity_join

D = dt.date


def test_day_spine_ends_included_and_reversed_empty(spark):
    assert [r.day for r in day_spine(spark, "2021-09-29", "2021-10-01").collect()] == [
        D(2021, 9, 29), D(2021, 9, 30), D(2021, 10, 1)]
    assert day_spine(spark, "2021-10-02", "2021-10-01").count() == 0


def test_filters_joins_and_columns(spark):
    iv = spark.createDataFrame(
        [(1, 7, D(2021, 1, 2), D(2021, 1, 2), "draft"), (2, 7, D(2021, 1, 3), D(2021, 1, 2), "draft"),
         (3, 8, D(2021, 1, 5), D(2021, 1, 5), "Job_Seeker")],
        "change_id bigint, seeker_id bigint, start_date date, first_date date, state string")
    assert [r.change_id for r in state_filter(iv, ["draft"]).collect()] == [1, 2]
    assert [r.change_id for r in first_entry_filter(iv).orderBy("change_id").collect()] == [1, 3]
    days = spark.createDataFrame([(D(2021, 1, 2),), (D(2021, 1, 5),)], "day date")
    assert sorted(r.change_id for r in day_equi_join(iv, days).collect()) == [1, 3]
    people = spark.createDataFrame([(7, 20)], "seeker_id bigint, unit_id bigint")
    assert [r.change_id for r in entity_join(iv, people).orderBy("change_id").collect()] == [1, 2]
    row = iv.select(measure_key("__", "state").alias("k"), add_days("start_date", F.lit(3)).alias("d")).first()
    assert (row.k, row.d) == ("__draft", D(2021, 1, 5))
    names = spark.createDataFrame([(None, "x")], "directorate string, office string")
    assert tuple(blank_null_names(names).first()) == ("", "x")


def test_next_and_first_dates(spark):
    hist = spark.createDataFrame([
        (1, 5, dt.datetime(2021, 1, 1, 9), None, "draft"),
        (2, 5, dt.datetime(2021, 1, 1, 9), None, "draft"),      # same change recorded twice
        (3, 5, dt.datetime(2021, 1, 4, 9), "draft", "job_seeker"),
        (4, 5, None, "job_seeker", "draft")],
        "id bigint, seeker_id bigint, ts timestamp_ntz, old_state string, new_state string")
    changes = dedupe_transitions(hist)
    nxt = {r.change_id: r.next_date for r in next_change_date(changes).collect()}
    assert nxt == {1: D(2021, 1, 4), 3: None, 4: None}
    first = {r.change_id: r.first_date for r in first_state_date(changes).collect()}
    assert first == {1: D(2021, 1, 1), 3: D(2021, 1, 4), 4: D(2021, 1, 1)}
