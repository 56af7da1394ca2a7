"""The report export holds exact texts under display headers; readers keep declared types."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from caseload.plans import report
from caseload.sources import schemas, store, tables
from caseload.sources.sinks import REPORT_LABELS, read_report, report_export


def _lines(folder: str) -> list[list[str]]:
    (file,) = Path(folder).glob("*.csv")
    with open(file, encoding="utf-8", newline="") as f:
        return list(csv.reader(f))


def test_export_keeps_odd_texts_and_is_replaced(spark, tmp_path):
    columns = ", ".join(f"{c} {'string' if i < 3 else 'bigint'}" for i, c in enumerate(report.REPORT_COLUMNS))
    names = ["", " outer ", 'a "quoted", name', "two\r\nlines\n", "Çerkezë", "\\", '\\"', "null"]
    rows = [("01.10.2021", name, name[::-1], i, 2, 3, 4, 5, 6) for i, name in enumerate(names)]
    path = str(tmp_path / "export")
    for given in (rows[:1], rows, []):
        df = spark.createDataFrame(given, columns)
        lines = _lines(report_export(df, path, order_by=["directorate"]))
        assert lines[0] == REPORT_LABELS
        assert [line[1] for line in lines[1:]] == sorted(r[1] for r in given)
        assert sorted(tuple(r) for r in read_report(spark, path, df.schema).collect()) == sorted(given)


def test_export_has_one_place_for_its_parameters(spark, small_dir):
    scope = {"start": "2021-09-29", "end": "2021-10-02"}
    path = report.export_path(spark, small_dir, **scope)
    assert path == report.export_path(spark, small_dir, **scope, offices=[])
    assert path != report.export_path(spark, small_dir)
    for _ in range(2):
        rows = report.daily_report_export(spark, small_dir, **scope).collect()
        lines = _lines(store.latest(spark, path))
        assert lines == [REPORT_LABELS, *[[str(v) for v in r] for r in rows]]
    with pytest.raises(TypeError):
        report.export_path(spark, small_dir, begin="2021-09-29")


def test_declared_schema_is_used(spark, small_dir):
    df = tables.read_table(spark, small_dir, "status_history")
    assert df.schema == schemas.STATUS_HISTORY
