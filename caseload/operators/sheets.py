"""Payslip sheets: long form, code balances, cell edits and formula lines.

A sheet's lines carry one amount per month.  Formula lines are computed
from other lines of the same sheet and month: lines are taken in
(sequence, line_id) order and each formula line gets the value of its
formula, where ``CODE.balance`` is the sum over the sheet's lines with that
code of their current amounts (new values for formula lines already done,
stored values otherwise; NULL counts 0; an absent code gives 0).
``recalculated`` takes lines in the order of their dependencies instead, as a
spreadsheet does.

A line stays one row with an array of amounts until it is computed, so its
code and formula are shuffled once, not once a month.  The lines of a sheet
are folded with Spark's ``aggregate`` higher-order function for each place of
their arrays.  Formulas are data: each distinct text is parsed once into
steps, which are joined to its lines and folded in turn.  The plan is the same
for any number of formulas and sheets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions import formulas
from caseload.sources.schemas import MONTHS

# Identity columns of a stored line.
LINE_KEYS = ["line_id", "sheet_id", "sequence", "code", "formula"]

# Most formula steps, over all distinct texts, that are broadcast to the lines; more are joined by shuffle.
BROADCAST_STEPS = 200_000

# Edits of one month of a sheet that are followed in one go.
EDITS_AT_ONCE = 100


def is_formula(formula: str = "formula"):
    """True for a non-NULL, non-empty formula (spaces count as a formula)."""
    return F.coalesce(F.length(F.col(formula)) > 0, F.lit(False))


def formula_line_filter(lines: DataFrame) -> DataFrame:
    """Only the computed (formula) lines."""
    return lines.where(is_formula())


def lines_long(lines: DataFrame) -> DataFrame:
    """One row per line and month (1-12) from the wide month fields.

    Columns: sheet_id, line_id, sequence, code, formula, is_formula,
    period, value (stored amount, NULL kept).
    """
    months = F.array(*[F.struct(F.lit(i + 1).alias("period"), F.col(m).alias("value"))
                       for i, m in enumerate(MONTHS)])
    return (lines.select("sheet_id", "line_id", "sequence", "code", "formula",
                         is_formula().alias("is_formula"), F.explode(months).alias("m"))
            .select("sheet_id", "line_id", "sequence", "code", "formula", "is_formula",
                    F.col("m.period").cast("int").alias("period"), F.col("m.value").alias("value")))


def code_balance(long: DataFrame) -> DataFrame:
    """Per sheet, code and month: summed stored amounts (NULL as 0) and line count."""
    return (long.groupBy("sheet_id", "code", "period")
            .agg(F.sum(F.coalesce(F.col("value"), F.lit(0.0))).cast("double").alias("balance"),
                 F.count(F.lit(1)).alias("lines")))


def formula_references(lines: DataFrame) -> DataFrame:
    """Lineage: one row per formula line and distinct code it reads.

    ref_exists: the sheet has a line with that exact code.  ref_later:
    every such line comes after this one in (sequence, line_id) order.
    """
    refs = (formula_line_filter(lines)
            .select("line_id", "sheet_id", "code", "sequence",
                    F.explode(formulas.reference_codes("formula")).alias("ref_code")))
    first_pos = (lines.groupBy("sheet_id", F.col("code").alias("ref_code"))
                 .agg(F.min(F.struct("sequence", "line_id")).alias("first_pos")))
    out = refs.join(first_pos, ["sheet_id", "ref_code"], "left")
    return out.select("line_id", "sheet_id", "code", "ref_code",
                      F.col("first_pos").isNotNull().alias("ref_exists"),
                      F.coalesce(F.col("first_pos") > F.struct("sequence", "line_id"),
                                 F.lit(False)).alias("ref_later"))


def sheet_templates(lines: DataFrame) -> DataFrame:
    """Distinct ordered (code, formula) lists of formula lines, with usage."""
    per_sheet = (formula_line_filter(lines).groupBy("sheet_id")
                 .agg(F.array_sort(F.collect_list(F.struct("sequence", "line_id", "code",
                                                           "formula"))).alias("lines")))
    tmpl = F.transform("lines", lambda x: F.struct(x["code"].alias("code"),
                                                   x["formula"].alias("formula")))
    return (per_sheet.select("sheet_id", tmpl.alias("template"))
            .groupBy("template")
            .agg(F.count(F.lit(1)).alias("sheets"), F.min("sheet_id").alias("first_sheet_id")))


def valid_edits(edits: DataFrame, lines: DataFrame) -> DataFrame:
    """Edits of months 1-12 and of lines that the named sheet has."""
    return (edits.where(F.col("month").between(1, 12))
            .join(lines.select("line_id", "sheet_id"), ["line_id", "sheet_id"], "left_semi"))


def latest_edits(edits: DataFrame, lines: DataFrame) -> DataFrame:
    """The edit that applies to each cell, or none.

    Repeated rows are one edit and invalid ones are ignored; per (line_id,
    month) the latest edited_at wins, ties to the larger edit_id.  Output:
    sheet_id, line_id, period, value (NULL empties the cell).
    """
    valid = valid_edits(edits, lines)
    win = (valid.groupBy("line_id", "month")
           .agg(F.max(F.struct("edited_at", "edit_id", "value", "sheet_id")).alias("w")))
    return win.select(F.col("w.sheet_id").alias("sheet_id"), "line_id",
                      F.col("month").cast("int").alias("period"), F.col("w.value").alias("value"))


def with_amounts(lines: DataFrame) -> DataFrame:
    """Stored lines with their twelve months as one array, ``amounts``."""
    return lines.select(*LINE_KEYS, F.array(*MONTHS).alias("amounts"))


def apply_edits(lines: DataFrame, applied: DataFrame) -> DataFrame:
    """Lines (``with_amounts``) with ``edited``: their amounts with edited cells replaced."""
    cells = applied.groupBy("line_id").agg(F.map_from_entries(F.collect_list(F.struct("period", "value"))).alias("_cells"))
    new = F.expr("transform(amounts, (a, i) -> IF(map_contains_key(_cells, i + 1), _cells[i + 1], a))")
    return (lines.join(cells, "line_id", "left")
            .select(*lines.columns, F.when(F.col("_cells").isNull(), F.col("amounts")).otherwise(new).alias("edited")))


def as_months(lines: DataFrame, amounts: str) -> DataFrame:
    """Lines in their stored shape, the month fields taken from an array of twelve."""
    return lines.select(*LINE_KEYS, *[F.col(amounts)[i].cast("double").alias(m) for i, m in enumerate(MONTHS)])


def refresh_changed_sheets(lines: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply cell edits and recompute only the sheets they touch.

    Output: sheet_id, line_id, period, value, recomputed.
    """
    applied = latest_edits(edits, lines)
    touched = applied.select("sheet_id").distinct()
    edited = apply_edits(with_amounts(lines.join(touched, "sheet_id", "left_semi")), applied)
    recomputed = (derive_lines(edited.withColumn("amounts", F.col("edited")))
                  .select("sheet_id", "line_id", "period", "value", F.lit(True).alias("recomputed")))
    untouched = (lines_long(lines.join(touched, "sheet_id", "left_anti"))
                 .select("sheet_id", "line_id", "period", "value", F.lit(False).alias("recomputed")))
    return recomputed.unionByName(untouched)


def merge_edits(lines: DataFrame, edits: DataFrame) -> DataFrame:
    """Stored wide lines with each applied edit written into its month field."""
    return as_months(apply_edits(with_amounts(lines), latest_edits(edits, lines)), "edited")


def formula_steps(lines: DataFrame) -> DataFrame:
    """``formula`` and its ``steps``, one row per distinct text; raises FormulaError if one is malformed."""
    texts = (formula_line_filter(lines).select("formula").distinct()
             .select("formula", formulas.parsed("formula").alias("p")).select("formula", "p.*").checkpoint())
    error, steps = texts.agg(F.min("error"), F.sum(F.size("steps"))).first()
    if error:
        raise formulas.FormulaError(error)
    texts = texts.select("formula", "steps")
    return F.broadcast(texts) if (steps or 0) <= BROADCAST_STEPS else texts


def sheets_with_steps(lines: DataFrame) -> DataFrame:
    """sheet_id and ``lines``, an array of the sheet's lines in (sequence, line_id) order with their formula's steps.

    ``lines`` has the columns of a stored line and ``amounts``, an array of the
    same length for all.  Formulas outside the grammar are rejected before
    anything is computed.
    """
    line = F.struct("sequence", "line_id", "code", "formula", "steps", "amounts")
    return (lines.join(formula_steps(lines), "formula", "left").groupBy("sheet_id")
            .agg(F.array_sort(F.collect_list(line)).alias("lines")))


def computed(sheets: DataFrame) -> DataFrame:
    """Fold each sheet's ``lines`` once for each place of their amounts.

    Step k replaces the amount of line k, when it has steps, by its formula's
    value over the current amounts.  Sheets are small (tens of lines), so each
    is a handful of values.  Output: one row per line with its fields, sheet_id
    and ``values``; lines without steps keep their amounts.  Division by zero
    fails the job, with or without ANSI mode.
    """
    balance = ("aggregate(filter(sequence(0, size(lines) - 1), j -> lines[j].code = s.code), "
               "CAST(0 AS DOUBLE), (t, j) -> t + acc[j])")
    value = f"""coalesce(element_at(aggregate(lines[k].steps, CAST(array() AS ARRAY<DOUBLE>),
        (r, s) -> concat(r, array({formulas.step_value('s', 'r', balance)}))), -1),
        raise_error('division by zero in a payslip formula'))"""
    fold = F.expr(f"""transform(sequence(0, size(lines[0].amounts) - 1), m -> aggregate(
        sequence(0, size(lines) - 1), transform(lines, l -> CAST(coalesce(l.amounts[m], 0) AS DOUBLE)),
        (acc, k) -> IF(lines[k].steps IS NULL, acc,
                       concat(slice(acc, 1, k), array({value}), slice(acc, k + 2, size(lines))))))""")
    done = F.expr("""transform(lines, (l, k) -> struct(l AS line,
        IF(l.steps IS NULL, l.amounts, transform(columns, c -> c[k])) AS values))""")
    return (sheets.withColumn("columns", fold).select("sheet_id", F.explode(done).alias("z"))
            .select("sheet_id", "z.line.*", "z.values"))


def cells(lines: DataFrame, *more: str) -> DataFrame:
    """One row per line and month of ``computed`` lines: code, is_formula, period, stored, value and ``more`` columns."""
    months = F.posexplode(F.arrays_zip("amounts", "values")).alias("month", "m")
    return (lines.select("sheet_id", "line_id", "code", is_formula().alias("is_formula"), *more, months)
            .select("sheet_id", "line_id", "code", "is_formula", (F.col("month") + 1).alias("period"),
                    F.col("m.amounts").alias("stored"), F.col("m.values").alias("value"), *more))


def derive_lines(lines: DataFrame) -> DataFrame:
    """Compute every formula line for every month of every sheet, in the order of the lines.

    Input: lines as ``with_amounts`` gives them.  Output: sheet_id, line_id,
    code, is_formula, period, stored (the amount that came in) and value, one
    row per line and month; input lines keep their stored value.
    """
    return cells(computed(sheets_with_steps(lines)))


def recalculated(lines: DataFrame) -> DataFrame:
    """Compute formula lines as a spreadsheet does: wherever they stand, they read finished values.

    Formula lines are put in layers: a line is in the first round by which all
    formula lines whose code it reads are done, itself included.  Those that no
    round reaches lie on a cycle or read a line that does.  Output: formula lines
    only, as from ``derive_lines``, with ``circular``; their value is NULL then.
    """
    # For each line, the places of the formula lines that it reads; others and input lines need none.
    needs = f"""transform(lines, l -> IF(l.steps IS NULL, CAST(array() AS ARRAY<INT>), filter(sequence(0, size(lines) - 1),
        j -> lines[j].steps IS NOT NULL AND exists(l.steps, s -> s.op = 'balance' AND s.code = lines[j].code))))"""
    # A round that reached no line ends the search; the rest keeps layer 0.
    layers = f"""transform(array({needs}), needs -> aggregate(sequence(1, size(lines)), array_repeat(0, size(lines)),
        (layer, r) -> IF(array_max(layer) < r - 1, layer, transform(layer,
            (done, i) -> IF(done > 0 OR exists(needs[i], j -> layer[j] = 0), done, r)))))[0]"""
    # An array of one names a result that the function then uses many times.
    ordered = f"""transform(array({layers}), layers -> array_sort(transform(lines, (l, i) -> struct(
        layers[i] AS sequence, l.line_id AS line_id, l.code AS code, l.formula AS formula,
        IF(layers[i] = 0, NULL, l.steps) AS steps, l.amounts AS amounts))))[0]"""
    found = formula_line_filter(computed(sheets_with_steps(lines).select("sheet_id", F.expr(ordered).alias("lines"))))
    circular = F.col("sequence") == 0
    values = F.when(circular, F.expr("transform(values, v -> CAST(NULL AS DOUBLE))")).otherwise(F.col("values"))
    return cells(found.withColumn("values", values).withColumn("circular", circular), "circular")


def net_pay_corrections(lines: DataFrame, edits: DataFrame, code: str = "NET_PAY") -> DataFrame:
    """What cell edits change in the sum of the lines with ``code``, per sheet and month.

    Both versions of a sheet are computed side by side, as 24 amounts a line:
    twelve as stored and twelve edited.  Only sheets with an applied edit are
    computed.  Output: sheet_id, period, edited_cells, before and after.
    """
    applied = latest_edits(edits, lines)
    touched = applied.select("sheet_id").distinct()
    both = apply_edits(with_amounts(lines.join(touched, "sheet_id", "left_semi")), applied)
    done = computed(sheets_with_steps(both.withColumn("amounts", F.concat("amounts", "edited")))).where(F.col("code") == code)
    versions = F.posexplode(F.arrays_zip(F.slice("values", 1, 12).alias("before"), F.slice("values", 13, 12).alias("after")))
    pay = (done.select("sheet_id", versions.alias("month", "v")).groupBy("sheet_id", (F.col("month") + 1).alias("period"))
           .agg(*[F.sum(F.coalesce(f"v.{c}", F.lit(0.0))).alias(c) for c in ("before", "after")]))
    edited = applied.groupBy("sheet_id", "period").agg(F.count(F.lit(1)).alias("edited_cells"))
    return (pay.join(edited, ["sheet_id", "period"], "left")
            .select("sheet_id", "period", F.coalesce("edited_cells", F.lit(0)).cast("long").alias("edited_cells"), "before", "after"))


def net_pay_trail(lines: DataFrame, edits: DataFrame, code: str = "NET_PAY") -> DataFrame:
    """The sum of the lines with ``code`` before and after each edit, in the month it edits.

    Edits of a month take effect by (edited_at, edit_id).  They are cut by
    day, and into parts of ``EDITS_AT_ONCE``; a part starts from what the parts
    before left in each cell, so parts are computed apart, however many edits a
    sheet has.  A part's versions of the month are the places of its lines'
    amounts, and one fold computes them all.  Output: edit_id, before, after.
    """
    month = ["sheet_id", "month"]
    by_day = Window.partitionBy(*month, "day").orderBy("edited_at", "edit_id")
    placed = (valid_edits(edits, lines).dropDuplicates(["edit_id"]).withColumn("day", F.to_date("edited_at"))
              .withColumn("number", F.row_number().over(by_day) - 1)
              .withColumn("part", F.struct("day", F.floor(F.col("number") / EDITS_AT_ONCE).alias("number")))
              .withColumn("place", (F.col("number") % EDITS_AT_ONCE + 1).cast("int")).checkpoint())
    parts = placed.groupBy(*month, "part").agg(F.max("place").alias("edits"))
    changes = (placed.groupBy("line_id", "month", "part")
               .agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("changes")))
    before = Window.partitionBy("line_id", "month").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last_value = F.when(F.col("changes").isNotNull(), F.struct(F.element_at("changes", -1)["value"].alias("value")))
    grid = (with_amounts(lines).join(parts, "sheet_id").join(changes, ["line_id", "month", "part"], "left")
            .withColumn("left", F.last(last_value, ignorenulls=True).over(before)))
    start = F.when(F.col("left").isNotNull(), F.col("left.value")).otherwise(F.element_at("amounts", F.col("month")))
    versions = F.transform(F.sequence(F.lit(0), F.col("edits")), lambda v: F.element_at(F.concat(
        F.array(start), F.transform(F.filter(F.coalesce("changes", F.array()), lambda c: c["place"] <= v), lambda c: c["value"])), -1))
    part = F.struct(*month, "part").alias("sheet_id")
    done = computed(sheets_with_steps(grid.select(part, "line_id", "sequence", "code", "formula", versions.alias("amounts")))).where(F.col("code") == code)
    pay = (done.select("sheet_id", F.posexplode("values").alias("place", "value")).groupBy("sheet_id", "place")
           .agg(F.sum(F.coalesce("value", F.lit(0.0))).alias("after"))
           .withColumn("before", F.lag("after").over(Window.partitionBy("sheet_id").orderBy("place"))))
    return placed.select("edit_id", part, "place").join(pay, ["sheet_id", "place"]).select("edit_id", "before", "after")
