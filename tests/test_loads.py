"""Loads reject wrong schemas; merges and refreshes are idempotent."""

from __future__ import annotations

import os
import shutil
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caseload.operators.changes import dedupe_transitions, next_change_date
from caseload.operators.sheets import refresh_changed_sheets
from caseload.plans import history, loads, sheets
from caseload.plans.common import intervals_from
from caseload.sources import store
from caseload.sources.tables import SchemaMismatch
from caseload.streaming import jobs as streams
from tests.compare import assert_same


def test_load_rejects_mismatched_schema(spark, small_dir, tmp_path):
    table = pq.read_table(os.path.join(small_dir, "status_history.parquet"))
    narrowed = table.set_column(0, "id", table.column("id").cast(pa.int32()))
    root = str(tmp_path)
    pq.write_table(narrowed, os.path.join(root, "status_history.parquet"))
    with pytest.raises(SchemaMismatch):
        loads.status_history_load(spark, root)


def test_load_keeps_every_row(spark, small_dir):
    got = loads.status_history_load(spark, small_dir)
    assert got.count() == pq.read_metadata(os.path.join(small_dir, "status_history.parquet")).num_rows


def _copy(small_dir, tmp_path) -> str:
    """Copy the files, not their modes: the given tables may be read-only."""
    root = tmp_path / "tables"
    root.mkdir(parents=True)
    for name in os.listdir(small_dir):
        shutil.copyfile(os.path.join(small_dir, name), root / name)
    return str(root)


@pytest.mark.parametrize("job", [loads.status_history_merge, loads.intervals_incremental_refresh,
                                 sheets.refresh_edited_sheets, sheets.sheet_edits_merge])
def test_rerun_gives_the_same_table(spark, small_dir, tmp_path, job):
    root = _copy(small_dir, tmp_path)
    first = job(spark, root).collect()
    second = job(spark, root).collect()
    assert_same(second, first)


def _add_row(root: str, table: str, key: str) -> None:
    """Repeat the first row of a table under a new key."""
    path = os.path.join(root, f"{table}.parquet")
    rows = pq.read_table(path)
    new = rows.slice(0, 1).to_pylist()[0] | {key: max(rows.column(key).to_pylist()) + 1}
    if table == "status_history":
        new |= {"date": new["create_date"] + timedelta(minutes=new[key] % 1000), "new_state": "pause"}
    pq.write_table(pa.concat_tables([rows, pa.Table.from_pylist([new], rows.schema)]), path)


@pytest.mark.parametrize("job", [loads.intervals_incremental_refresh, sheets.refresh_edited_sheets,
                                 sheets.sheet_edits_merge])
def test_rerun_follows_new_rows(spark, small_dir, tmp_path, job):
    root = _copy(small_dir, tmp_path)
    before = job(spark, root).count()
    for _ in range(2):
        _add_row(root, "status_history", "id")
        _add_row(root, "payslip_lines", "line_id")
        again = job(spark, root).collect()
        assert len(again) > before
        before = len(again)
    assert_same(again, job(spark, _copy(root, tmp_path / "fresh")).collect())


def test_quarantine_and_clean_rows_partition_the_log(spark, odd_dir):
    bad = loads.history_quarantine(spark, odd_dir)
    clean = loads.clean_history(spark, odd_dir)
    total = pq.read_metadata(os.path.join(odd_dir, "status_history.parquet")).num_rows
    assert bad.count() + clean.count() == total
    assert {r["reason"] for r in bad.collect()} <= set(loads.QUARANTINE_REASONS)


def test_intervals_are_stored_and_published_as_a_view(spark, small_dir):
    stored = loads.state_intervals(spark, small_dir, view="intervals_under_test")
    viewed = spark.sql("SELECT * FROM intervals_under_test")
    assert_same(viewed.collect(), stored.collect())
    loads.state_intervals(spark, small_dir, as_of="2022-01-01", view="intervals_under_test")
    open_ends = spark.sql("SELECT count(*) FROM intervals_under_test "
                          "WHERE next_date = DATE '2022-01-02'").first()[0]
    assert open_ends > 0
    assert spark.sql("SELECT count(*) FROM intervals_under_test").first()[0] == stored.count()


def test_a_late_change_repairs_its_surroundings_only(spark):
    """One seeker with changes in every hour of three years, made up for the test; one row is late, one month vanishes."""
    hours = spark.range(3 * 365 * 24).select(
        "id", F.lit(1).cast("long").alias("seeker_id"), F.expr("TIMESTAMP_NTZ '2019-01-01' + make_dt_interval(0, CAST(id AS INT))").alias("ts"),
        F.lit(None).cast("string").alias("old_state"), F.concat(F.lit("s"), F.col("id") % 5).alias("new_state"))
    late = hours.where("id = 12000").selectExpr("id + 1000000 AS id", "seeker_id", "ts + INTERVAL '1' MINUTE AS ts", "old_state", "'pause' AS new_state")
    month = late.select(loads.piece_of("ts").alias("piece"))
    log = hours.unionByName(late)
    for history in (log, log.join(month, loads.piece_of("ts") == F.col("piece"), "left_anti").drop("piece")):
        fresh, touched = loads.repaired_pieces(history, month)
        assert [r.piece for r in touched.orderBy("piece").collect()] == ["1:2020-04", "1:2020-05"]
        whole = next_change_date(dedupe_transitions(history)).select("change_id", "start_date", "next_date")
        got = fresh.select("change_id", "start_date", "next_date")
        assert 0 < got.count() < 1500 and got.exceptAll(whole).isEmpty()
        assert whole.where("start_date BETWEEN DATE '2020-04-01' AND DATE '2020-05-31'").exceptAll(got).isEmpty()


def test_one_statement_sees_intervals_of_two_dates(spark, small_dir):
    loads.state_intervals(spark, small_dir, view="dated")
    early, late = "2021-06-30", "2023-03-31"
    got = spark.sql(f"""SELECT a.change_id, a.next_date AS early, b.next_date AS late
                        FROM dated_as_of(DATE '{early}') a JOIN dated_as_of(DATE '{late}') b USING (change_id)""").collect()
    expected = {as_of: {r.change_id: r.next_date for r in intervals_from(spark, small_dir, as_of).collect()} for as_of in (early, late)}
    assert {r.change_id: r.early for r in got} == expected[early]
    assert {r.change_id: r.late for r in got} == expected[late]


def test_a_bucket_without_rows_left_is_empty(spark, tmp_path):
    table = store.BucketedStore(str(tmp_path / "table"), "k")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    table.replace_keys(spark, rows, rows, rows.schema, version=1)
    table.replace_keys(spark, rows.where("k = 3"), rows.where("k = 1"), rows.schema, version=2)
    assert [tuple(r) for r in table.read(spark, rows.schema).collect()] == [(2, "b")]
    assert table.read(spark, rows.schema, before=2).count() == 2


def test_a_cycle_of_units_fails(spark, small_dir, tmp_path):
    root = _copy(small_dir, tmp_path)
    path = os.path.join(root, "units.parquet")
    units = pq.read_table(path)
    loop = [units.slice(0, 1).to_pylist()[0] | {"unit_id": a, "parent_id": b} for a, b in ((901, 902), (902, 901))]
    pq.write_table(pa.concat_tables([units, pa.Table.from_pylist(loop, units.schema)]), path)
    with pytest.raises(ValueError, match="cycle"):
        history.unit_ancestry(spark, root)


def test_edit_stream_follows_new_lines(spark, small_dir, tmp_path):
    root = _copy(small_dir, tmp_path)
    for table in ("payslip_lines", "line_edits"):
        path = os.path.join(root, f"{table}.parquet")
        rows = pq.read_table(path)
        few = pq.read_table(os.path.join(small_dir, "line_edits.parquet"))["sheet_id"].unique()[:3]
        pq.write_table(rows.filter(pc.is_in(rows["sheet_id"], few)), path)
    before = streams.sheet_edits_stream(spark, root).count()
    _add_row(root, "payslip_lines", "line_id")
    after = streams.sheet_edits_stream(spark, root).collect()
    lines, edits = (spark.read.parquet(os.path.join(root, f"{t}.parquet")) for t in ("payslip_lines", "line_edits"))
    assert len(after) == before + 12
    assert_same(after, refresh_changed_sheets(lines, edits).select("sheet_id", "line_id", "period", "value").collect())
