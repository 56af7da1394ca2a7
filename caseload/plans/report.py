"""The daily status report and its JSON and per-office forms.

For each day of a range and each directorate / office, the report counts
first entries into draft, job_seeker and registered (an interval starting
on the seeker's first day in that state) and the stock of job_seeker,
pasiv and pause (intervals covering the day, both ends included).  Rows
are counted, not persons, so a seeker counts in both states on a change
day.  Scope: a non-empty office list wins, else a non-empty directorate
list, else everything including seekers without an office.
"""

from __future__ import annotations

import hashlib
import inspect
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseload.functions.columns import as_date, blank_null_names, counts_object, day_label, json_count, measure_key
from caseload.operators.daily import NEW_STATES, STOCK_STATES, day_events
from caseload.operators.org import office_join, scope_filter
from caseload.plans.common import (DEFAULT_AS_OF, DEFAULT_END, DEFAULT_START,
                                   intervals_from, units_from)
from caseload.sources import store
from caseload.sources.sinks import read_report, report_export

# Report columns and the measure key each one reads.
REPORT_MEASURES = [
    ("new_draft", "_draft"),
    ("new_job_seeker", "_job_seeker"),
    ("new_registered", "_registered"),
    ("stock_job_seeker", "__job_seeker"),
    ("stock_pasiv", "__pasiv"),
    ("stock_pause", "__pause"),
]
REPORT_COLUMNS = ["day_label", "directorate", "office"] + [c for c, _ in REPORT_MEASURES]


def measure_rows(intervals: DataFrame, units: DataFrame, start, end,
                 offices=None, directorates=None,
                 group=("directorate", "office"),
                 new_prefix: str = "_", stock_prefix: str = "__") -> DataFrame:
    """Sparse (day, group..., measure, n) rows of first entries and stock.

    Events are aggregated per unit before names are attached, so the name
    join touches at most units x states x days rows.  The scope filter is
    applied to the raw names; NULL names then show as '' and merge with
    empty names.  The named events are partitioned once by the group, which
    then serves the sums, the running stock and the caller's per-group
    pivot; a group holds at most days x states rows.
    """
    group = list(group)
    events = day_events(intervals, start, end, NEW_STATES, STOCK_STATES)
    named = blank_null_names(scope_filter(office_join(events, units), offices, directorates), group)
    daily = (named.repartition(*[F.col(g) for g in group]).groupBy(*group, "state", "day")
             .agg(F.sum("entries").alias("entries"), F.sum("delta").alias("delta")))
    by_state = Window.partitionBy(*group, "state").orderBy("day")
    running = F.sum("delta").over(by_state.rowsBetween(Window.unboundedPreceding, 0))
    until = F.coalesce(F.date_sub(F.lead("day").over(by_state), 1), as_date(end))
    segments = daily.select("*", running.alias("stock"), until.alias("until")).where(F.col("day") <= as_date(end))

    def row(day, prefix, n):
        return F.struct(day.alias("day"), measure_key(prefix, "state").alias("measure"), F.col(n).alias("n"))

    first = F.when(F.col("entries") != 0, F.array(row(F.col("day"), new_prefix, "entries"))).otherwise(F.array())
    stock = F.when(F.col("stock") != 0, F.transform(
        F.sequence("day", "until"), lambda d: row(d, stock_prefix, "stock"))).otherwise(F.array())
    return (segments.select(*group, F.explode(F.concat(first, stock)).alias("m"))
            .select("m.day", *group, "m.measure", "m.n"))


def counts_wide(measures: DataFrame, keys, columns) -> DataFrame:
    """One column per measure (name, key), 0 when absent."""
    aggs = [F.coalesce(F.sum(F.when(F.col("measure") == key, F.col("n"))), F.lit(0))
            .cast("bigint").alias(name) for name, key in columns]
    return measures.groupBy(*keys).agg(*aggs)


def counts_json(measures: DataFrame, keys) -> DataFrame:
    """One sparse JSON object of measure counts per group, keys sorted."""
    summed = measures.groupBy(*keys, "measure").agg(F.sum("n").alias("n")).where("n != 0")
    return summed.groupBy(*keys).agg(counts_object("measure", "n").alias("total_counts"))


def report_order(report: DataFrame, by: str = "date") -> DataFrame:
    """Sort by day, directorate, office; ``by='label'`` sorts on the label text."""
    if by == "label":
        return report.orderBy("day_label", "directorate", "office")
    return report.orderBy("day", "directorate", "office")


def build_daily_status_report(intervals: DataFrame, units: DataFrame, start, end,
                              offices=None, directorates=None) -> DataFrame:
    """Flat nine-column report, unsorted, with the ``day`` column kept."""
    m = measure_rows(intervals, units, start, end, offices, directorates)
    wide = counts_wide(m, ["day", "directorate", "office"], REPORT_MEASURES)
    return wide.select("day", day_label("day").alias("day_label"), *REPORT_COLUMNS[1:])


def daily_status_report(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END,
                        as_of=DEFAULT_AS_OF, offices=(), directorates=()) -> DataFrame:
    """Per day, directorate and office: three first-entry and three stock counts.

    Sorted chronologically by day, then directorate and office.
    """
    iv = intervals_from(spark, root, as_of)
    rep = build_daily_status_report(iv, units_from(spark, root), start, end,
                                    list(offices), list(directorates))
    return report_order(rep).select(*REPORT_COLUMNS)


def report_label_order(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END,
                       as_of=DEFAULT_AS_OF, offices=(), directorates=()) -> DataFrame:
    """The daily report sorted by the day label as text (01.10 before 30.09)."""
    iv = intervals_from(spark, root, as_of)
    rep = build_daily_status_report(iv, units_from(spark, root), start, end,
                                    list(offices), list(directorates))
    return report_order(rep, by="label").select(*REPORT_COLUMNS)


def org_daily_counts(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END,
                     as_of=DEFAULT_AS_OF, offices=(), directorates=()) -> DataFrame:
    """Per day, directorate and office: a sparse JSON object of counts.

    Keys are '_' + state for first entries and '__' + state for stock.
    """
    iv = intervals_from(spark, root, as_of)
    m = measure_rows(iv, units_from(spark, root), start, end, list(offices), list(directorates))
    out = counts_json(m, ["day", "directorate", "office"])
    return (out.orderBy("day", "directorate", "office")
            .select(day_label("day").alias("day_label"), "directorate", "office", "total_counts"))


def office_daily_counts(spark: SparkSession, root: str, start="2021-10-01", end="2021-10-03",
                        as_of=DEFAULT_AS_OF, office: str = "Local Office Aster Central") -> DataFrame:
    """One office's daily counts as a JSON object, keyed the other way round.

    Here '_' + state is stock and '__' + state a first entry.  Offices
    sharing the name merge.
    """
    iv = intervals_from(spark, root, as_of)
    m = measure_rows(iv, units_from(spark, root), start, end, offices=[office],
                     group=("office",), new_prefix="__", stock_prefix="_")
    out = counts_json(m, ["day", "office"])
    return out.select(day_label("day").alias("day_label"), "office", "total_counts")


def report_from_json(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END,
                     as_of=DEFAULT_AS_OF, offices=(), directorates=()) -> DataFrame:
    """Read the organisation counts' JSON objects back into the flat columns."""
    org = org_daily_counts(spark, root, start, end, as_of, offices, directorates)
    return json_report(org)


def json_report(org: DataFrame) -> DataFrame:
    """Flat report columns from (day_label, directorate, office, total_counts)."""
    return org.select("day_label", "directorate", "office",
                      *[json_count("total_counts", key).alias(name)
                        for name, key in REPORT_MEASURES])


def directorate_daily_rollup(spark: SparkSession, root: str, start=DEFAULT_START,
                             end=DEFAULT_END, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily first entries and stock summed per directorate over its offices."""
    iv = intervals_from(spark, root, as_of)
    m = measure_rows(iv, units_from(spark, root), start, end, group=("directorate",))
    wide = counts_wide(m, ["day", "directorate"], REPORT_MEASURES)
    return (wide.orderBy("day", "directorate")
            .select(day_label("day").alias("day_label"), "directorate",
                    *[c for c, _ in REPORT_MEASURES]))


def report_restatement(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END,
                       as_of=DEFAULT_AS_OF, cutoff="2021-11-01 00:00:00") -> DataFrame:
    """Report figures that change once log rows entered after ``cutoff`` count.

    Before: the report over rows with create_date < cutoff; after: over
    all rows.  One row per (day_label, directorate, office, measure) whose
    values differ; a missing row counts 0.
    """
    from caseload.operators.intervals import state_intervals
    from caseload.sources import tables

    raw = tables.read_table(spark, root, "status_history")
    seekers = tables.seekers(spark, root)
    units = units_from(spark, root)
    cut = F.to_timestamp_ntz(F.lit(cutoff))
    early = tables.project_history(raw.where(F.col("create_date") < cut))
    full = tables.project_history(raw)

    def long_form(hist: DataFrame, tag: str) -> DataFrame:
        m = measure_rows(state_intervals(hist, seekers, as_of), units, start, end)
        names = dict((key, name) for name, key in REPORT_MEASURES)
        mapping = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
        return (m.groupBy("day", "directorate", "office", "measure").agg(F.sum("n").alias("n"))
                .select("day", "directorate", "office",
                        mapping[F.col("measure")].alias("measure"), F.col("n").alias(tag)))

    keys = ["day", "directorate", "office", "measure"]
    both = long_form(early, "before").join(long_form(full, "after"), keys, "full")
    both = both.select(*keys, F.coalesce("before", F.lit(0)).alias("before"),
                       F.coalesce("after", F.lit(0)).alias("after"))
    return (both.where(F.col("before") != F.col("after"))
            .select(day_label("day").alias("day_label"), "directorate", "office", "measure",
                    F.col("before").cast("bigint"), F.col("after").cast("bigint")))


def daily_report_export(spark: SparkSession, root: str, **parameters) -> DataFrame:
    """Write the report as CSV under its display headers and return the rows read back from the file.

    Takes the parameters of ``daily_status_report``; lines are in the order
    of the day label as text.  Each source and set of parameters has one
    place for its export, and a rerun replaces what is there.
    """
    rows = report_label_order(spark, root, **parameters)
    path = export_path(spark, root, **parameters)
    order = ["day_label", "directorate", "office"]
    report_export(rows, path, order_by=order)
    return read_report(spark, path, rows.schema).orderBy(*order)


def export_path(spark: SparkSession, root: str, **parameters) -> str:
    """Where the export of the report with these parameters lies; defaults may be left out."""
    given = inspect.signature(daily_status_report).bind(spark, root, **parameters)
    given.apply_defaults()
    values = [[str(x) for x in v] if isinstance(v, (list, tuple)) else str(v) for v in list(given.arguments.values())[2:]]
    name = hashlib.sha256(json.dumps(values).encode()).hexdigest()[:16]
    return f"{store.store_path(spark, 'daily_report_export', root)}/{name}"
