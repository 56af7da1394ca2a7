"""Streams equal their batch jobs across restarts and replayed batches."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from caseload.operators.sheets import refresh_changed_sheets
from caseload.plans import calendar, loads, report
from caseload.streaming import jobs as streams
from tests.compare import assert_same

PARTS = 4


def _split(src_root: str, dst_root: str, name: str, parts: list[int]) -> None:
    """Write chosen parts of table ``name`` (rows dealt round-robin) as files."""
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    folder = os.path.join(dst_root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    for p in parts:
        idx = list(range(p, n, PARTS))
        pq.write_table(table.take(idx), os.path.join(folder, f"part-{p}.parquet"))


def _root(tmp_path, src, streamed: str, parts: list[int]) -> str:
    root = str(tmp_path / "tables")
    os.makedirs(root, exist_ok=True)
    for f in os.listdir(src):
        name = f[:-8]
        if f.endswith(".parquet") and name != streamed and not os.path.exists(os.path.join(root, f)):
            shutil.copy(os.path.join(src, f), os.path.join(root, f))
    _split(src, root, streamed, parts)
    return root


def _replay_last_batch(spark, name: str, root: str) -> None:
    """Forget the last committed batch, so the next start runs it again."""
    commits = os.path.join(streams.checkpoint_location(spark, name, root), "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.mark.parametrize("case", ["status_counts", "history_dedupe", "due_dates", "edits"])
def test_stream_restart_matches_batch(spark, small_dir, tmp_path, case):
    streamed, checkpoint, run, batch = {
        "status_counts": ("status_history", streams.report_stream_name(),
                          streams.status_counts_stream, report.daily_status_report),
        "history_dedupe": ("status_history", "history_stream",
                           streams.history_stream_dedupe, None),
        "due_dates": ("shift_requests", "due_dates_stream",
                      streams.shift_requests_stream, None),
        "edits": ("line_edits", "edits_stream", streams.sheet_edits_stream, None),
    }[case]
    root = _root(tmp_path, small_dir, streamed, [0, 1])
    run(spark, root, max_files_per_trigger=1).collect()
    _replay_last_batch(spark, checkpoint, root)
    _split(small_dir, root, streamed, [2, 3])
    got = run(spark, root, max_files_per_trigger=1).collect()

    if case == "status_counts":
        assert_same(got, batch(spark, small_dir).collect(), ordered=True)
        dates = {"start": "2022-01-01", "end": "2022-01-31", "as_of": "2022-06-30"}
        assert_same(run(spark, root, **dates).collect(), batch(spark, small_dir, **dates).collect(), ordered=True)
    elif case == "history_dedupe":
        assert_same(got, loads.status_history_merge(spark, small_dir, cutoff="1900-01-01").collect())
    elif case == "due_dates":
        expected = calendar.shift_past_holidays(spark, small_dir).distinct().collect()
        assert_same(got, expected)
    else:
        expected = (refresh_changed_sheets(
            spark.read.parquet(os.path.join(small_dir, "payslip_lines.parquet")),
            spark.read.parquet(os.path.join(small_dir, "line_edits.parquet")))
            .select("sheet_id", "line_id", "period", "value").collect())
        assert_same(got, expected)
