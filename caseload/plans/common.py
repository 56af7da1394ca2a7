"""Shared inputs of the jobs: typed tables and intervals from a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseload.operators.intervals import state_intervals
from caseload.sources import tables

DEFAULT_AS_OF = "2023-03-31"
DEFAULT_START = "2021-09-01"
DEFAULT_END = "2021-10-31"


def intervals_from(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                   keep_last: bool = False) -> DataFrame:
    """State intervals of the log stored under ``root``."""
    return state_intervals(tables.history(spark, root), tables.seekers(spark, root),
                           as_of, keep_last=keep_last)


def units_from(spark: SparkSession, root: str) -> DataFrame:
    return tables.units(spark, root)


# DuckDB reference SQL for the state intervals, as a CTE list that other
# reference queries extend.  Tables are views named after the stored tables.
STATE_INTERVALS_CTE = """
changes AS (
    SELECT seeker_id, date AS ts, old_state, new_state,
           min(id) AS change_id, count(*) AS records
    FROM status_history GROUP BY seeker_id, date, old_state, new_state
),
ordered AS (
    SELECT *, CAST(ts AS DATE) AS start_date,
           lead(CAST(ts AS DATE)) OVER (PARTITION BY seeker_id
                                        ORDER BY ts NULLS LAST, change_id) AS nd,
           min(CAST(ts AS DATE)) OVER (PARTITION BY seeker_id, new_state) AS fd,
           row_number() OVER (PARTITION BY seeker_id
                              ORDER BY ts DESC NULLS FIRST, change_id DESC) AS rank_from_last
    FROM changes WHERE seeker_id IS NOT NULL
),
intervals AS (
    SELECT o.change_id, o.seeker_id, o.start_date,
           coalesce(o.nd, DATE '{as_of}' + 1) AS next_date,
           coalesce(o.fd, DATE '{as_of}' + 1) AS first_date,
           o.new_state AS state, s.company_id AS unit_id,
           o.rank_from_last = 1 AS is_open
    FROM ordered o JOIN seekers s ON s.seeker_id = o.seeker_id
),
offices AS (
    SELECT u.unit_id, u.name AS office, p.name AS directorate
    FROM units u LEFT JOIN units p ON p.unit_id = u.parent_id
)"""

STATE_INTERVALS_SQL = ("WITH " + STATE_INTERVALS_CTE.format(as_of=DEFAULT_AS_OF) + """
SELECT change_id, seeker_id, start_date, next_date, first_date, state, unit_id
FROM intervals""")
