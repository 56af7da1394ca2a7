"""Every form of the daily report tells the same counts, and the export keeps them."""

import json
from collections import Counter

from caseload.plans import loads, report, stock

KEYS = dict(report.REPORT_MEASURES)


def cells(rows):
    return Counter({(r.day_label, r.directorate, r.office, KEYS[c]): r[c] for r in rows for c in KEYS if r[c]})


def test_json_stock_and_export_agree_with_the_report(spark, small_dir):
    plain = report.daily_status_report(spark, small_dir).collect()
    expected = cells(plain)
    from_json = Counter({(r.day_label, r.directorate, r.office, k): v for r in report.org_daily_counts(spark, small_dir).collect()
                         for k, v in json.loads(r.total_counts).items()})
    assert from_json == expected
    by_measure = Counter()
    for job, mark in ((stock.daily_first_entries, "_"), (stock.daily_state_stock, "__")):
        for r in job(spark, small_dir).collect():
            by_measure[r.day.strftime("%d.%m.%Y"), r.directorate or "", r.office or "", mark + r.state] += r.n
    assert by_measure == expected
    export = report.daily_report_export(spark, small_dir).collect()
    assert cells(export) == expected and len(export) == len(plain)
    assert [r.day_label for r in export] == sorted(r.day_label for r in export)


def test_the_latest_write_wins_whatever_the_other_columns(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/status_history.parquet").limit(1)
    old = rows.selectExpr("* except (name, write_date)", "'z' as name", "timestamp_ntz'2021-01-01' as write_date")
    new = rows.selectExpr("* except (name, write_date)", "'a' as name", "timestamp_ntz'2022-01-01' as write_date")
    assert [r.name for r in loads._latest_per_id(old.unionByName(new)).select("name").collect()] == ["a"]
