"""Formula jobs against a per-sheet evaluation written independently in Python."""

from __future__ import annotations

import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from pyspark.sql import functions as F
from caseload.operators import sheets as ops
from caseload.plans import sheets
from caseload.sources.schemas import MONTHS
from tests.compare import assert_same


def _round(x, digits=0):
    q = Decimal(1).scaleb(-digits)
    return float(Decimal(repr(float(x))).quantize(q, rounding=ROUND_HALF_UP))


NAMES = {"abs": abs, "round": _round, "least": min, "greatest": max,
         "iff": lambda c, a, b: a if c else b}


def test_wide_export_round_trips_long_form(spark, small_dir):
    wide = sheets.sheet_lines_wide_export(spark, small_dir)
    derived = sheets.derive_sheet_lines(spark, small_dir)
    back = [(r["sheet_id"], r["line_id"], p, r[m])
            for r in wide.collect() for p, m in enumerate(MONTHS, start=1)]
    assert_same(back, derived.collect())


def _values(spark, texts):
    """Value of each text, as the formula of the second line of a sheet whose line PAY holds 100000."""
    rows = spark.createDataFrame(list(enumerate(texts)), "sheet_id long, formula string")
    lines = "stack(2, 1, 'PAY', CAST(NULL AS STRING), 2, 'X', formula) AS (sequence, code, formula)"
    long = (rows.selectExpr("sheet_id", lines)
            .withColumn("line_id", F.col("sheet_id") * 2 + F.col("sequence"))
            .withColumn("amounts", F.array(F.when(F.col("code") == "PAY", 100000.0))))
    return [r.value for r in ops.derive_lines(long).where("line_id % 2 = 0").orderBy("sheet_id").collect()]


def test_formula_values(spark):
    expected = {
        "PAY.balance * (1.5/7)": 100000 * (1.5 / 7), "0.5/3": 0.5 / 3, "2000000000 * 2": 4e9,
        "round(2.345, 2) + .5": 2.35 + .5, "round(1.005, 2)": 1.01, "round(-2.5)": -3.0, "round(1250, -2)": 1300.0,
        "2 - 3 - 4": -5.0, "8 / 4 / 2": 1.0, "- 2 * - 3 + + 1": 7.0, "007": 7.0, "1 + 2 < 4": 1.0,
        "least(3, 1, 2) + greatest(3, 1, 2, 5)": 6.0, "if ( PAY.balance >= 5, abs(0 - 1), 2)": 1.0,
        "if(NONE.balance == 0, 9, 1 / NONE.balance)": 9.0}
    assert _values(spark, expected) == list(expected.values())


@pytest.mark.parametrize("text", ["least(1, 1 / ABSENT.balance)", "if(1 / ABSENT.balance > 0, 1, 2)"])
def test_division_by_zero_is_never_hidden(spark, text):
    with pytest.raises(Exception, match="division by zero"):
        _values(spark, [text])


@pytest.mark.parametrize("broadcast", [True, False])
def test_any_number_of_distinct_formulas(spark, monkeypatch, broadcast):
    monkeypatch.setattr(ops, "BROADCAST_STEPS", 10**6 if broadcast else 0)
    assert _values(spark, [f"PAY.balance + {i}" for i in range(20000)]) == [100000.0 + i for i in range(20000)]


# ------------------------------------------------ order of a spreadsheet
