"""Hand-derived cases: intervals, the daily report, sheet formulas, holiday shifts."""

from __future__ import annotations

import datetime as dt

import pytest

from caseload.operators import calendar as cal
from caseload.operators import sheets as ops
from caseload.operators.intervals import state_intervals
from caseload.plans.report import (REPORT_COLUMNS, build_daily_status_report, counts_json,
                                   json_report, measure_rows, report_order)
from caseload.sources.schemas import LINE_EDITS, PAYSLIP_LINES
from caseload.functions.columns import day_label

D = dt.datetime
HISTORY = "id bigint, seeker_id bigint, ts timestamp_ntz, old_state string, new_state string"


def test_intervals_reproduce_sample(spark):
    hist = spark.createDataFrame([
        (1, 148702, D(2021, 8, 19, 9), None, "draft"),
        (2, 148702, D(2021, 8, 19, 10), "draft", "registered"),
        (3, 148702, D(2021, 8, 19, 11), "registered", "job_seeker"),
        (4, 148703, D(2021, 8, 19, 9), None, "draft"),
        (5, 148704, D(2021, 8, 19, 9), None, "draft"),
        (6, 148724, D(2021, 8, 31, 9), None, "draft"),
        (7, 148724, D(2021, 9, 1, 9), "draft", "registered")], HISTORY)
    seekers = spark.createDataFrame([(148724, 1), (148702, 185), (148703, None), (148704, None)],
                                    "seeker_id bigint, company_id bigint")
    got = {tuple(r[1:]) for r in state_intervals(hist, seekers, "2022-04-21").collect()}
    d = dt.date
    assert got == {
        (148702, d(2021, 8, 19), d(2021, 8, 19), d(2021, 8, 19), "draft", 185),
        (148702, d(2021, 8, 19), d(2021, 8, 19), d(2021, 8, 19), "registered", 185),
        (148702, d(2021, 8, 19), d(2022, 4, 22), d(2021, 8, 19), "job_seeker", 185),
        (148703, d(2021, 8, 19), d(2022, 4, 22), d(2021, 8, 19), "draft", None),
        (148704, d(2021, 8, 19), d(2022, 4, 22), d(2021, 8, 19), "draft", None),
        (148724, d(2021, 8, 31), d(2021, 9, 1), d(2021, 8, 31), "draft", 1),
        (148724, d(2021, 9, 1), d(2022, 4, 22), d(2021, 9, 1), "registered", 1),
    }


@pytest.fixture(scope="module")
def report_inputs(spark):
    hist = spark.createDataFrame([
        (1, 1, D(2021, 9, 30, 9), None, "draft"),
        (2, 1, D(2021, 9, 30, 9), "draft", "job_seeker"),
        (3, 1, D(2021, 9, 30, 9), "draft", "job_seeker"),      # repeated record
        (4, 1, D(2021, 10, 1, 10), "job_seeker", "pasiv"),
        (5, 2, D(2021, 10, 1, 8), None, "job_seeker"),
        (6, 2, D(2021, 10, 1, 9), "job_seeker", "pause"),
        (7, 2, D(2021, 10, 1, 10), "pause", "job_seeker"),
        (8, 3, D(2021, 10, 1, 12), None, "registered"),
        (9, 4, D(2021, 8, 1, 12), None, "registered"),
        (10, 4, D(2021, 9, 1, 12), "registered", "pause"),
        (11, 4, D(2021, 10, 1, 12), "pause", "registered"),
        (12, 99, D(2021, 10, 1, 12), None, "draft"),          # unknown seeker
        (13, None, D(2021, 10, 1, 12), None, "draft"),        # no seeker
        (14, 3, None, "registered", "pasiv")], HISTORY)       # no date
    seekers = spark.createDataFrame([(1, 1), (2, 1), (3, None), (4, 2)],
                                    "seeker_id bigint, company_id bigint")
    units = spark.createDataFrame([(10, "North", None), (1, "Alpha", 10), (2, "Beta", None)],
                                  "unit_id bigint, name string, parent_id bigint")
    return state_intervals(hist, seekers, "2021-10-01"), units


def _report(report_inputs, **scope):
    iv, units = report_inputs
    rep = build_daily_status_report(iv, units, "2021-09-30", "2021-10-03", **scope)
    return [tuple(r) for r in report_order(rep).select(*REPORT_COLUMNS).collect()]


def test_report_edge_cases(report_inputs):
    assert _report(report_inputs) == [
        ("30.09.2021", "", "Beta", 0, 0, 0, 0, 0, 1),
        ("30.09.2021", "North", "Alpha", 1, 1, 0, 1, 0, 0),
        ("01.10.2021", "", "", 0, 0, 1, 0, 0, 0),
        ("01.10.2021", "", "Beta", 0, 0, 0, 0, 0, 1),
        ("01.10.2021", "North", "Alpha", 0, 2, 0, 3, 1, 1),
        ("02.10.2021", "North", "Alpha", 0, 0, 0, 1, 1, 0),
    ]


def test_report_scopes(report_inputs):
    alpha = _report(report_inputs, directorates=["North"])
    assert [r[2] for r in alpha] == ["Alpha"] * 3
    beta = _report(report_inputs, offices=["Beta"], directorates=["North"])
    assert [r[2] for r in beta] == ["Beta"] * 2


def test_reversed_range_is_empty(report_inputs):
    iv, units = report_inputs
    assert build_daily_status_report(iv, units, "2021-10-03", "2021-09-30").count() == 0


def test_json_forms(report_inputs):
    iv, units = report_inputs
    org = counts_json(measure_rows(iv, units, "2021-10-02", "2021-10-02"),
                      ["day", "directorate", "office"]).collect()
    assert [r["total_counts"] for r in org] == ['{"__job_seeker":1,"__pasiv":1}']
    office = counts_json(measure_rows(iv, units, "2021-10-02", "2021-10-02", offices=["Alpha"],
                                      group=("office",), new_prefix="__", stock_prefix="_"),
                         ["day", "office"]).collect()
    assert [r["total_counts"] for r in office] == ['{"_job_seeker":1,"_pasiv":1}']


def test_json_round_trip_equals_flat_report(report_inputs):
    iv, units = report_inputs
    m = measure_rows(iv, units, "2021-09-30", "2021-10-03")
    org = counts_json(m, ["day", "directorate", "office"]).select(
        day_label("day").alias("day_label"), "directorate", "office", "total_counts")
    back = {tuple(r) for r in json_report(org).collect()}
    assert back == set(_report(report_inputs))


# ------------------------------------------------------------------ sheets


def _line(lid, seq, code, formula, jan, feb, sheet=1):
    return (lid, sheet, seq, code, formula, jan, feb) + (None,) * 10


@pytest.fixture(scope="module")
def sheet(spark):
    return spark.createDataFrame([
        _line(1, 1, "PAY", None, 1000.0, 1100.0),
        _line(2, 2, "XPAY", None, 100.0, 0.0),
        _line(3, 3, "XPAY", None, 50.0, 20.0),
        _line(4, 4, "EARLY", "NET.balance + 1", 0.0, 0.0),
        _line(5, 5, "GROSS", "PAY.balance + XPAY.balance", 0.0, 0.0),
        _line(6, 6, "TAX", "GROSS.balance * 0.25", 0.0, 0.0),
        _line(7, 7, "NET", "GROSS.balance - TAX.balance + ABSENT.balance", 7.0, 9.0),
        _line(8, 1, "PAY", None, 5.0, None, sheet=2),
        _line(9, 2, "GROSS", "PAY.balance + 1", 0.0, 0.0, sheet=2)], PAYSLIP_LINES)


def _values(df, period):
    return {r["line_id"]: r["value"] for r in df.where(f"period = {period}").collect()}


def test_formula_lines(sheet):
    out = ops.derive_lines(ops.with_amounts(sheet))
    assert out.count() == 9 * 12
    assert _values(out, 1) == {1: 1000.0, 2: 100.0, 3: 50.0, 4: 8.0, 5: 1150.0, 6: 287.5,
                               7: 862.5, 8: 5.0, 9: 6.0}
    feb = _values(out, 2)
    assert (feb[4], feb[5], feb[6], feb[7], feb[9]) == (10.0, 1120.0, 280.0, 840.0, 1.0)
    assert _values(out, 3)[8] is None      # an input cell without amount stays NULL


def test_edits_recompute_touched_sheets_only(spark, sheet):
    edits = spark.createDataFrame([
        (1, 1, 1, 1, 2000.0, D(2022, 1, 1), 7),
        (2, 1, 1, 1, 3000.0, D(2021, 1, 1), 7),     # older edit of the same cell
        (3, 1, 1, 13, 1.0, D(2023, 1, 1), 7),       # month out of range
        (4, 2, 1, 1, 9.0, D(2023, 1, 1), 7),        # names another sheet
        (1, 1, 1, 1, 2000.0, D(2022, 1, 1), 7)],    # delivered twice
        LINE_EDITS)
    out = ops.refresh_changed_sheets(sheet, edits)
    jan = {r["line_id"]: (r["value"], r["recomputed"]) for r in out.where("period = 1").collect()}
    assert jan[1] == (2000.0, True)
    assert (jan[4][0], jan[5][0], jan[6][0], jan[7][0]) == (8.0, 2150.0, 537.5, 1612.5)
    assert jan[9] == (0.0, False)                   # untouched sheet keeps stored amounts
    wide = {r["line_id"]: r["jan"] for r in ops.merge_edits(sheet, edits).collect()}
    assert wide[1] == 2000.0 and wide[5] == 0.0


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_division_by_zero_fails(spark, ansi):
    lines = spark.createDataFrame([_line(1, 1, "PAY", None, 1.0, 1.0),
                                   _line(2, 2, "X", "PAY.balance / ABSENT.balance", 0.0, 0.0)],
                                  PAYSLIP_LINES)
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="(?i)divi"):
            ops.derive_lines(ops.with_amounts(lines)).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_codes_are_case_exact(spark):
    lines = spark.createDataFrame([_line(1, 1, "PAY", None, 1.0, 1.0),
                                   _line(2, 2, "pay", None, 10.0, 10.0),
                                   _line(3, 3, "X", "PAY.balance + 2 * pay.balance", 0.0, 0.0)],
                                  PAYSLIP_LINES)
    assert _values(ops.derive_lines(ops.with_amounts(lines)), 1)[3] == 21.0


# ------------------------------------------------------------------ holidays

SHIFT_CASES = [  # start day, days, holiday days (April 2022), shifted day, working day
    (18, 7, [18, 19], 27, 26),
    (18, 2, [18, 19], 22, 21),
    (18, 1, [19], 21, 20),
    (22, 1, [23, 24], 27, 25),
    (22, 1, [], 23, 23),
    (18, 3, [19, 19], 23, 22),
    (18, 0, [18], 18, 18),
    (18, -3, [18], 18, 18),
]


@pytest.mark.parametrize("start,days,holidays,shifted,working", SHIFT_CASES)
def test_holiday_shifts(spark, start, days, holidays, working, shifted):
    hol = spark.createDataFrame(
        [(i, dt.date(2022, 4, d), "h", "public") for i, d in enumerate(holidays)]
        + [(99, None, "no date", None)], "holiday_id bigint, date date, name string, kind string")
    req = spark.createDataFrame([(1, dt.date(2022, 4, start), days), (2, None, 3), (3, dt.date(2022, 4, 1), None)],
                                "request_id bigint, start_date date, days int")
    a = {r[0]: r[3] for r in cal.shift_past_holidays(req, hol, "start_date", "days").collect()}
    b = {r[0]: r[3] for r in cal.add_working_days(req, hol, "start_date", "days").collect()}
    assert a == {1: dt.date(2022, 4, shifted), 2: None, 3: None}
    assert b == {1: dt.date(2022, 4, working), 2: None, 3: None}
