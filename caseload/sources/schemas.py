"""Declared schemas of the stored tables.

Reading always uses these: no type inference, 64-bit ids and zoneless
timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, D, TS = T.LongType(), T.StringType(), T.DateType(), T.TimestampNTZType()
I, DBL, B = T.IntegerType(), T.DoubleType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The state-change log as declared: fourteen columns.
STATUS_HISTORY = _schema(
    ("id", L), ("name", S), ("date", TS), ("old_state", S), ("new_state", S),
    ("user_id", L), ("company_id", L), ("deactivate_reason_id", L),
    ("seeker_id", L), ("create_uid", L), ("create_date", TS),
    ("write_uid", L), ("write_date", TS), ("migration_id", L),
)

SEEKERS = _schema(
    ("seeker_id", L), ("company_id", L), ("current_state", S), ("gender", S),
    ("birth_date", D), ("personal_no", S), ("registered_at", TS), ("write_date", TS),
)

UNITS = _schema(
    ("unit_id", L), ("name", S), ("parent_id", L), ("short_code", S), ("is_active", B),
)

PAYSLIP_SHEETS = _schema(
    ("sheet_id", L), ("name", S), ("employee_id", L), ("company_id", L),
    ("year", I), ("state", S), ("create_date", TS),
)

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun",
          "jul", "aug", "sep", "oct", "nov", "dec"]

PAYSLIP_LINES = _schema(
    ("line_id", L), ("sheet_id", L), ("sequence", I), ("code", S), ("formula", S),
    *[(m, DBL) for m in MONTHS],
)

LINE_EDITS = _schema(
    ("edit_id", L), ("sheet_id", L), ("line_id", L), ("month", I), ("value", DBL),
    ("edited_at", TS), ("edited_by", L),
)

HOLIDAYS = _schema(("holiday_id", L), ("date", D), ("name", S), ("kind", S))

SHIFT_REQUESTS = _schema(
    ("request_id", L), ("seeker_id", L), ("start_date", D), ("days", I),
    ("kind", S), ("requested_at", TS),
)

TABLES: dict[str, T.StructType] = {
    "status_history": STATUS_HISTORY,
    "seekers": SEEKERS,
    "units": UNITS,
    "payslip_sheets": PAYSLIP_SHEETS,
    "payslip_lines": PAYSLIP_LINES,
    "line_edits": LINE_EDITS,
    "holidays": HOLIDAYS,
    "shift_requests": SHIFT_REQUESTS,
}

# Typed history as the analysis jobs read it.
HISTORY = _schema(
    ("id", L), ("seeker_id", L), ("ts", TS), ("old_state", S), ("new_state", S),
    ("company_id", L),
)

# One cell of a sheet: the amount of a line in a month.
SHEET_CELLS = _schema(("sheet_id", L), ("line_id", L), ("period", I), ("value", DBL),
                      ("recomputed", B))

# Sparse report counts: one row per day, directorate, office and measure.
REPORT_COUNTS = _schema(("day", D), ("directorate", S), ("office", S), ("measure", S), ("n", L))

# Due dates of shift requests.
DUE_DATES = _schema(("request_id", L), ("start_date", D), ("days", I), ("due_date", D))
