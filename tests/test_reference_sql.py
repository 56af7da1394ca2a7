"""Every query with a reference SQL statement equals it on small and odd tables."""

from __future__ import annotations

import pytest

from caseload.plans import calendar, common, history, loads, sheets, stock
from caseload.streaming import jobs as streams
from tests.compare import assert_same, duck

CASES = {
    "state_intervals": (loads.state_intervals, common.STATE_INTERVALS_SQL),
    "seeker_state_counts_json": (history.seeker_state_counts_json,
                                 history.SEEKER_STATE_COUNTS_JSON_SQL),
    "staff_entry_backlog": (history.staff_entry_backlog, history.STAFF_ENTRY_BACKLOG_SQL),
    "dedupe_status_changes": (history.dedupe_status_changes, history.DEDUPE_STATUS_CHANGES_SQL),
    "next_change_dates": (history.next_change_dates, history.NEXT_CHANGE_DATES_SQL),
    "first_state_dates": (history.first_state_dates, history.FIRST_STATE_DATES_SQL),
    "transition_counts": (history.transition_counts, history.TRANSITION_COUNTS_SQL),
    "state_transition_probabilities": (history.state_transition_probabilities,
                                       history.STATE_TRANSITION_PROBABILITIES_SQL),
    "inconsistent_transitions": (history.inconsistent_transitions,
                                 history.INCONSISTENT_TRANSITIONS_SQL),
    "history_quality_summary": (history.history_quality_summary,
                                history.HISTORY_QUALITY_SUMMARY_SQL),
    "current_state_reconciliation": (history.current_state_reconciliation,
                                     history.CURRENT_STATE_RECONCILIATION_SQL),
    "seeker_state_snapshot": (history.seeker_state_snapshot, history.SEEKER_STATE_SNAPSHOT_SQL),
    "same_day_churn": (history.same_day_churn, history.SAME_DAY_CHURN_SQL),
    "time_to_first_job_seeker": (history.time_to_first_job_seeker,
                                 history.TIME_TO_FIRST_JOB_SEEKER_SQL),
    "seekers_without_history": (history.seekers_without_history,
                                history.SEEKERS_WITHOUT_HISTORY_SQL),
    "seeker_office_assignment": (history.seeker_office_assignment,
                                 history.SEEKER_OFFICE_ASSIGNMENT_SQL),
    "unit_hierarchy": (history.unit_hierarchy, history.UNIT_HIERARCHY_SQL),
    "unit_ancestry": (history.unit_ancestry, history.UNIT_ANCESTRY_SQL),
    "reentry_counts": (history.reentry_counts, history.REENTRY_COUNTS_SQL),
    "job_seeker_retention_cohorts": (history.job_seeker_retention_cohorts,
                                     history.JOB_SEEKER_RETENTION_COHORTS_SQL),
    "stay_length_stats": (history.stay_length_stats, history.STAY_LENGTH_STATS_SQL),
    "long_open_stays": (history.long_open_stays, history.LONG_OPEN_STAYS_SQL),
    "seeker_days_in_state": (stock.seeker_days_in_state, stock.SEEKER_DAYS_IN_STATE_SQL),
    "office_state_stock_wide": (stock.office_state_stock_wide, stock.OFFICE_STATE_STOCK_WIDE_SQL),
    "monthly_first_entries": (stock.monthly_first_entries, stock.MONTHLY_FIRST_ENTRIES_SQL),
    "month_end_stock": (stock.month_end_stock, stock.MONTH_END_STOCK_SQL),
    "average_daily_stock_by_month": (stock.average_daily_stock_by_month,
                                     stock.AVERAGE_DAILY_STOCK_BY_MONTH_SQL),
    "stock_day_over_day_change": (stock.stock_day_over_day_change,
                                  stock.STOCK_DAY_OVER_DAY_CHANGE_SQL),
    "rolling_7day_first_entries": (stock.rolling_7day_first_entries,
                                   stock.ROLLING_7DAY_FIRST_ENTRIES_SQL),
    "peak_stock_day": (stock.peak_stock_day, stock.PEAK_STOCK_DAY_SQL),
    "top_offices_by_first_entries": (stock.top_offices_by_first_entries,
                                     stock.TOP_OFFICES_BY_FIRST_ENTRIES_SQL),
    "stock_flows_by_month": (stock.stock_flows_by_month, stock.STOCK_FLOWS_BY_MONTH_SQL),
    "code_balances": (sheets.code_balances, sheets.CODE_BALANCES_SQL),
    "sheet_lines_load": (sheets.sheet_lines_load, sheets.SHEET_LINES_LOAD_SQL),
    "formula_references": (sheets.formula_references, sheets.FORMULA_REFERENCES_SQL),
    "sheet_templates": (sheets.sheet_templates, sheets.SHEET_TEMPLATES_SQL),
    "sheet_line_totals": (sheets.sheet_line_totals, sheets.SHEET_LINE_TOTALS_SQL),
    "sheet_edits_merge": (sheets.sheet_edits_merge, sheets.SHEET_EDITS_MERGE_SQL),
    "working_day_calendar": (calendar.working_day_calendar, calendar.WORKING_DAY_CALENDAR_SQL),
    "holiday_calendar_load": (calendar.holiday_calendar_load, calendar.HOLIDAY_CALENDAR_LOAD_SQL),
    "holidays_in_range": (calendar.holidays_in_range, calendar.HOLIDAYS_IN_RANGE_SQL),
    "shift_past_holidays": (calendar.shift_past_holidays, calendar.SHIFT_PAST_HOLIDAYS_SQL),
    "shift_step_trace": (calendar.shift_step_trace, calendar.SHIFT_STEP_TRACE_SQL),
    "add_working_days": (calendar.add_working_days, calendar.ADD_WORKING_DAYS_SQL),
    "shift_requests_due_dates": (calendar.shift_requests_due_dates,
                                 calendar.SHIFT_REQUESTS_DUE_DATES_SQL),
    "working_days_in_stays": (calendar.working_days_in_stays, calendar.WORKING_DAYS_IN_STAYS_SQL),
    "intervals_incremental_refresh": (loads.intervals_incremental_refresh,
                                      common.STATE_INTERVALS_SQL),
    "status_history_load": (loads.status_history_load, loads.STATUS_HISTORY_LOAD_SQL),
    "status_history_merge": (loads.status_history_merge, loads.DISTINCT_HISTORY_SQL),
    "history_quarantine": (loads.history_quarantine, loads.HISTORY_QUARANTINE_SQL),
    "history_stream_dedupe": (streams.history_stream_dedupe, loads.DISTINCT_HISTORY_SQL),
    "shift_requests_stream": (streams.shift_requests_stream, calendar.SHIFT_REQUESTS_STREAM_SQL),
}

@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, sql = CASES[name]
    expected = duck(root).execute(sql).fetchall()
    got = job(spark, root).collect()
    assert_same(got, expected)
