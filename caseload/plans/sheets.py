"""Payslip sheet jobs: balances, lineage, validation, recomputation, edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions import formulas
from caseload.operators import sheets as ops
from caseload.sources import store, tables
from caseload.sources.schemas import MONTHS, PAYSLIP_LINES, SHEET_CELLS

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "payslip_lines")


def _long(spark: SparkSession, root: str) -> DataFrame:
    return ops.lines_long(_lines(spark, root))


def code_balances(spark: SparkSession, root: str) -> DataFrame:
    """Per sheet, code and month: summed stored amounts and number of lines."""
    return ops.code_balance(_long(spark, root)).select("sheet_id", "code", "period",
                                                       "balance", "lines")


def formula_references(spark: SparkSession, root: str) -> DataFrame:
    """Which codes each formula line reads, and whether / where its sheet has them."""
    return ops.formula_references(_lines(spark, root))


def sheet_templates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ordered formula-line lists with how many sheets use each."""
    return ops.sheet_templates(_lines(spark, root))


def validate_formulas(lines: DataFrame) -> DataFrame:
    """Problems of formula lines: (line_id, sheet_id, problem, detail).

    disallowed: a token outside the grammar.  case_collision: a reference
    whose code equals another referenced code of the sheet up to letter
    case.  unknown_code: a reference to a code no line of the sheet has.
    forward_reference: a reference only to lines later in the sheet.
    """
    flines = ops.formula_line_filter(lines)
    disallowed = (flines.select("line_id", "sheet_id",
                                F.explode(formulas.bad_tokens("formula")).alias("detail"))
                  .select("line_id", "sheet_id", F.lit("disallowed").alias("problem"), "detail"))
    refs = ops.formula_references(lines)
    unknown = refs.where(~F.col("ref_exists")).select(
        "line_id", "sheet_id", F.lit("unknown_code").alias("problem"), F.col("ref_code").alias("detail"))
    forward = refs.where(F.col("ref_later")).select(
        "line_id", "sheet_id", F.lit("forward_reference").alias("problem"),
        F.col("ref_code").alias("detail"))
    spellings = (refs.groupBy("sheet_id", F.lower("ref_code").alias("folded"))
                 .agg(F.countDistinct("ref_code").alias("spellings"))
                 .where(F.col("spellings") > 1))
    collision = (refs.join(spellings, (refs.sheet_id == spellings.sheet_id)
                           & (F.lower(refs.ref_code) == spellings.folded), "left_semi")
                 .select("line_id", "sheet_id", F.lit("case_collision").alias("problem"),
                         F.col("ref_code").alias("detail")))
    return disallowed.unionByName(collision).unionByName(unknown).unionByName(forward).distinct()


def formula_validation(spark: SparkSession, root: str) -> DataFrame:
    """Formula lines that would fail or read oddly; stored as a quarantine table."""
    problems = validate_formulas(_lines(spark, root))
    path = store.store_path(spark, "formula_quarantine", root)
    return store.replace_table(problems, path)


def _derived(spark: SparkSession, root: str) -> DataFrame:
    return ops.derive_lines(ops.with_amounts(_lines(spark, root)))


def _completed_sheets(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "payslip_sheets").where(F.col("state") == "done")


def derive_sheet_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every formula line of every sheet and month, recomputed; stored as a table."""
    path = store.store_path(spark, "derived_lines", root)
    return store.replace_table(_derived(spark, root).select("sheet_id", "line_id", "period", "value"), path)


def stale_formula_cells(spark: SparkSession, root: str) -> DataFrame:
    """Formula cells whose stored amount is NULL or off by more than 0.005."""
    return (_derived(spark, root).where("is_formula")
            .where(F.col("stored").isNull() | (F.abs(F.col("stored") - F.col("value")) > 0.005))
            .select("sheet_id", "line_id", "code", "period", "stored", F.col("value").alias("derived")))


def spreadsheet_recalculation(spark: SparkSession, root: str) -> DataFrame:
    """Every formula line and month as a spreadsheet computes it, whatever the order of the lines.

    ``circular`` marks lines on a cycle of references and lines that read one; they have no value.
    """
    done = ops.recalculated(ops.with_amounts(_lines(spark, root)))
    return done.select("sheet_id", "line_id", "period", "value", "circular")


def payslip_correction_differences(spark: SparkSession, root: str) -> DataFrame:
    """For completed payslips corrected by cell edits, each month whose net pay changes by more than 0.005.

    A positive difference is to be paid out, a negative one claimed back.
    """
    sheets = _completed_sheets(spark, root).select("sheet_id", "employee_id", "year")
    lines = _lines(spark, root).join(sheets, "sheet_id", "left_semi")
    pay = ops.net_pay_corrections(lines, tables.read_table(spark, root, "line_edits"))
    return (pay.withColumn("difference", F.col("after") - F.col("before")).where(F.abs("difference") > 0.005).join(sheets, "sheet_id")
            .select("sheet_id", "employee_id", "year", "period", "edited_cells", "before", "after", "difference"))


def net_pay_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """For completed payslips, every edit that changed its month's net pay by more than 0.005: when, by whom, from what to what."""
    sheets = _completed_sheets(spark, root).select("sheet_id", "employee_id")
    lines = _lines(spark, root).join(sheets, "sheet_id", "left_semi")
    edits = tables.read_table(spark, root, "line_edits")
    trail = ops.net_pay_trail(lines, edits).where(F.abs(F.col("after") - F.col("before")) > 0.005)
    return (trail.join(edits.dropDuplicates(["edit_id"]), "edit_id").join(sheets, "sheet_id")
            .select("edit_id", "sheet_id", "employee_id", F.col("month").alias("period"), "edited_at", "edited_by", "before", "after"))


def sheet_line_totals(spark: SparkSession, root: str) -> DataFrame:
    """Yearly total of each line's stored month amounts (NULL as 0), before formulas run.

    Also counts the months that hold an amount.  This is what the sheet's
    recalculation shows as line totals before the formula lines are
    recomputed.
    """
    lines = _lines(spark, root)
    total = sum((F.coalesce(F.col(m), F.lit(0.0)) for m in MONTHS[1:]),
                F.coalesce(F.col(MONTHS[0]), F.lit(0.0)))
    filled = sum((F.col(m).isNotNull().cast("int") for m in MONTHS[1:]),
                 F.col(MONTHS[0]).isNotNull().cast("int"))
    return lines.select("line_id", "sheet_id", "sequence", "code",
                        total.cast("double").alias("total"), filled.cast("int").alias("months"))


def company_payroll_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly gross and net pay per company and year from recomputed done sheets; others are not computed."""
    sheets = _completed_sheets(spark, root).select("sheet_id", "company_id", "year")
    lines = _lines(spark, root).join(sheets, "sheet_id", "left_semi")
    amounts = (ops.derive_lines(ops.with_amounts(lines))
               .where(F.col("code").isin("GROSS", "NET_PAY"))
               .groupBy("sheet_id", "period")
               .agg(F.sum(F.when(F.col("code") == "GROSS", F.coalesce("value", F.lit(0.0))))
                    .alias("gross"),
                    F.sum(F.when(F.col("code") == "NET_PAY", F.coalesce("value", F.lit(0.0))))
                    .alias("net_pay")))
    months = sheets.select("sheet_id", "company_id", "year",
                           F.explode(F.sequence(F.lit(1), F.lit(12))).alias("period"))
    return (months.join(amounts, ["sheet_id", "period"], "left")
            .groupBy("company_id", "year", "period")
            .agg(F.count(F.lit(1)).alias("sheets"),
                 F.coalesce(F.sum("gross"), F.lit(0.0)).cast("double").alias("gross"),
                 F.coalesce(F.sum("net_pay"), F.lit(0.0)).cast("double").alias("net_pay")))


def payslip_code_year_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per sheet and line code, the yearly total of recomputed amounts.

    These are the figures a yearly payslip prints per code: the twelve
    months of every line with that code, formula lines recomputed, NULL
    as 0.
    """
    return (_derived(spark, root)
            .groupBy("sheet_id", "code")
            .agg(F.sum(F.coalesce("value", F.lit(0.0))).cast("double").alias("year_total"),
                 F.countDistinct("line_id").alias("lines")))


def sheet_lines_wide_export(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed lines written back in their stored shape (overwritten on rerun)."""
    wide = ops.as_months(ops.computed(ops.sheets_with_steps(ops.with_amounts(_lines(spark, root)))), "values")
    path = store.store_path(spark, "lines_wide_export", root)
    return store.replace_table(wide, path)


def sheet_lines_load(spark: SparkSession, root: str) -> DataFrame:
    """Payslip lines in long form, one row per line and month, stored as a table."""
    long = _long(spark, root).select("sheet_id", "line_id", "sequence", "code", "formula",
                                     "is_formula", "period", "value")
    path = store.store_path(spark, "lines_long", root)
    return store.replace_table(long, path)


def _refreshed(spark: SparkSession, root: str, name: str, schema, rebuild) -> DataFrame:
    """Stored table ``name``, after ``rebuild(lines, edits)`` of the sheets whose lines or edits changed.

    The table is bucketed by sheet; marks of what each sheet was built from
    are stored after it, so a run that stopped midway is done again.
    """
    lines = _lines(spark, root)
    edits = tables.read_table(spark, root, "line_edits")
    table = store.BucketedStore(store.store_path(spark, name, root), "sheet_id")
    seen = store.store_path(spark, f"{name}_seen", root)
    sources = [t.select("sheet_id", F.xxhash64(*t.columns).alias("row")) for t in (lines, edits)]
    marks = store.key_marks(sources[0].unionByName(sources[1]), "sheet_id")
    changed = store.changed_keys(marks, "sheet_id", seen)
    if not changed.isEmpty():
        fresh = rebuild(lines.join(changed, "sheet_id", "left_semi"), edits)
        table.replace_keys(spark, fresh, changed, schema)
        store.write_snapshot(marks, seen)
    return table.read(spark, schema)


def refresh_edited_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Stored line amounts (one row per line and month) with all cell edits applied.

    Sheets with edits are recomputed, others keep their amounts.  A rerun
    rebuilds only sheets whose lines or edits changed.
    """
    return _refreshed(spark, root, "lines_current", SHEET_CELLS, ops.refresh_changed_sheets)


def sheet_edits_merge(spark: SparkSession, root: str) -> DataFrame:
    """Upsert cell edits into the stored wide lines table (no recomputation).

    A rerun rebuilds only sheets whose lines or edits changed.
    """
    return _refreshed(spark, root, "lines_merged", PAYSLIP_LINES, ops.merge_edits)


# ------------------------------------------------- DuckDB reference SQL

_LONG_CTE = "WITH long AS (\n" + "\n    UNION ALL\n".join(
    f"    SELECT sheet_id, line_id, sequence, code, formula, {i + 1} AS period, {m} AS value "
    f"FROM payslip_lines" for i, m in enumerate(MONTHS)) + "\n)"

CODE_BALANCES_SQL = _LONG_CTE + """
SELECT sheet_id, code, period, sum(coalesce(value, 0))::DOUBLE AS balance, count(*) AS lines
FROM long GROUP BY ALL"""

SHEET_LINES_LOAD_SQL = _LONG_CTE + """
SELECT sheet_id, line_id, sequence, code, formula,
       coalesce(length(formula) > 0, false) AS is_formula, period, value
FROM long"""

FORMULA_REFERENCES_SQL = """
WITH refs AS (
    SELECT line_id, sheet_id, code, sequence,
           unnest(list_distinct(regexp_extract_all(formula,
                  '\\b([A-Za-z][A-Za-z0-9_]*)\\.balance\\b', 1))) AS ref_code
    FROM payslip_lines WHERE length(formula) > 0
),
firsts AS (
    SELECT sheet_id, code AS ref_code, min((sequence, line_id)) AS first_pos
    FROM payslip_lines GROUP BY ALL
)
SELECT r.line_id, r.sheet_id, r.code, r.ref_code, f.first_pos IS NOT NULL AS ref_exists,
       coalesce(f.first_pos > (r.sequence, r.line_id), false) AS ref_later
FROM refs r LEFT JOIN firsts f ON f.sheet_id = r.sheet_id AND f.ref_code = r.ref_code"""

SHEET_TEMPLATES_SQL = """
WITH per_sheet AS (
    SELECT sheet_id, list({'code': code, 'formula': formula} ORDER BY sequence, line_id) AS template
    FROM payslip_lines WHERE length(formula) > 0 GROUP BY sheet_id
)
SELECT template, count(*) AS sheets, min(sheet_id) AS first_sheet_id
FROM per_sheet GROUP BY template"""

SHEET_LINE_TOTALS_SQL = "SELECT line_id, sheet_id, sequence, code, (" + " + ".join(
    f"coalesce({m}, 0)" for m in MONTHS) + ")::DOUBLE AS total, (" + " + ".join(
    f"CAST({m} IS NOT NULL AS INTEGER)" for m in MONTHS) + ") AS months FROM payslip_lines"

SHEET_EDITS_MERGE_SQL = """
WITH valid AS (
    SELECT DISTINCT e.* FROM line_edits e
    JOIN payslip_lines l ON l.line_id = e.line_id AND l.sheet_id = e.sheet_id
    WHERE e.month BETWEEN 1 AND 12
),
win AS (
    SELECT line_id, month, value FROM valid
    QUALIFY row_number() OVER (PARTITION BY line_id, month
                               ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT l.line_id, l.sheet_id, l.sequence, l.code, l.formula,
""" + ",\n".join(
    f"       CASE WHEN EXISTS (SELECT 1 FROM win w WHERE w.line_id = l.line_id AND w.month = {i + 1})"
    f" THEN (SELECT w.value FROM win w WHERE w.line_id = l.line_id AND w.month = {i + 1})"
    f" ELSE l.{m} END AS {m}" for i, m in enumerate(MONTHS)) + """
FROM payslip_lines l"""
