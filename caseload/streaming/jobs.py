"""Streaming jobs: deduplicated ingest, due dates, sheet edits, the daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.operators import calendar as cal
from caseload.operators import sheets as sheet_ops
from caseload.operators.intervals import open_ended_intervals, resolve_open_ends
from caseload.plans.common import DEFAULT_AS_OF, DEFAULT_END, DEFAULT_START
from caseload.plans.loads import OPEN_INTERVALS
from caseload.plans.report import REPORT_COLUMNS, REPORT_MEASURES, counts_wide, measure_rows
from caseload.functions.columns import day_label
from caseload.session import work_dir
from caseload.sources import schemas, store, tables

MEASURE_SCHEMA = schemas.REPORT_COUNTS
#: Version numbers left free between two batches for rebuilds of changed sheets.
REBUILDS = 1_000_000_000


def checkpoint_location(spark: SparkSession, name: str, root: str) -> str:
    return f"{work_dir(spark)}/checkpoints/{store.LAYOUT}/{name}/{store.source_key(root)}"


def table_stream(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a file stream with its declared schema.

    ``<root>/<name>.parquet`` may be a folder of part files, whose new
    files later batches pick up, or a single file, which is then read from
    the folder of tables by name.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    location = tables.table_location(root, name)
    if store.is_dir(spark, location):
        return reader.parquet(location)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------ history ingest


def history_stream_dedupe(spark: SparkSession, root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the log as a stream into a history table without repeated ids.

    Streaming deduplication keeps the ids seen so far in the state store
    (a RocksDB provider suits large id sets); the file sink commits each
    batch exactly once, so a restart neither loses nor repeats records.
    """
    out = store.store_path(spark, "history_stream", root)
    stream = table_stream(spark, root, "status_history", max_files_per_trigger).dropDuplicates(["id"])
    query = (stream.writeStream.format("parquet")
             .option("checkpointLocation", checkpoint_location(spark, "history_stream", root))
             .trigger(availableNow=True).start(out))
    _run(query)
    return spark.read.schema(schemas.STATUS_HISTORY).parquet(out)


# ------------------------------------------------------------ due dates


def shift_requests_stream(spark: SparkSession, root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Due dates (recursive holiday shift) for requests arriving on a stream.

    Repeated request ids are dropped by streaming deduplication; each
    batch's due dates are appended as a step numbered by the batch id.
    """
    holidays = tables.read_table(spark, root, "holidays")
    log = store.AppendLog(store.store_path(spark, "due_dates_stream", root))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        req = batch.select("request_id", "start_date", "days")
        log.append(cal.shift_past_holidays(req, holidays, "start_date", "days"), batch_id)

    stream = table_stream(spark, root, "shift_requests", max_files_per_trigger).dropDuplicates(["request_id"])
    query = (stream.writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint_location(spark, "due_dates_stream", root))
             .trigger(availableNow=True).start())
    _run(query)
    return log.read(spark, schemas.DUE_DATES)


# ------------------------------------------------------------ sheet edits


def sheet_edits_stream(spark: SparkSession, root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep derived sheets current while cell edits arrive on a stream.

    Every batch logs its edits (bucketed by sheet), then recomputes the
    sheets they touch from the stored lines and the edits logged so far for
    those sheets' buckets, so the latest edit of a
    cell wins whatever order edits arrive in.  Only buckets of touched
    sheets are rewritten, as a version numbered by the batch id; sheets no
    edit touches keep their stored amounts.  Before the stream starts,
    sheets whose lines were added, changed or removed since the last run are
    rebuilt with the edits logged so far; the versions of such rebuilds lie
    between those of the batches around them.
    """
    lines = tables.read_table(spark, root, "payslip_lines")
    cell_schema = schemas.SHEET_CELLS
    edit_log = store.AppendLog(store.store_path(spark, "edits_log", root), key="sheet_id")
    cells = store.BucketedStore(store.store_path(spark, "lines_streamed", root), "sheet_id")
    seen = store.store_path(spark, "lines_streamed_seen", root)
    marks = store.key_marks(lines, "sheet_id")
    changed = store.changed_keys(marks, "sheet_id", seen)
    if not changed.isEmpty():
        logged = edit_log.read(spark, schemas.LINE_EDITS).join(changed, "sheet_id", "left_semi")
        fresh = sheet_ops.refresh_changed_sheets(lines.join(changed, "sheet_id", "left_semi"), logged)
        cells.replace_keys(spark, fresh, changed, cell_schema, version=max(cells.versions(spark), default=-1) + 1)
        store.write_snapshot(marks, seen)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        version = (batch_id + 1) * REBUILDS
        edit_log.append(batch.dropDuplicates(["edit_id"]), batch_id)
        touched = sheet_ops.latest_edits(batch, lines).select("sheet_id").distinct()
        edits = edit_log.read(spark, schemas.LINE_EDITS, upto=batch_id,
                              buckets=edit_log.touched_buckets(touched))
        edits = edits.join(touched, "sheet_id", "left_semi")
        fresh = (sheet_ops.refresh_changed_sheets(lines.join(touched, "sheet_id", "left_semi"), edits)
                 .withColumn("recomputed", F.lit(True)))
        cells.replace_keys(spark, fresh, touched, cell_schema,
                           version=version, before=version)

    query = (table_stream(spark, root, "line_edits", max_files_per_trigger).writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint_location(spark, "edits_stream", root))
             .trigger(availableNow=True).start())
    _run(query)
    return cells.read(spark, cell_schema).select("sheet_id", "line_id", "period", "value")


# ------------------------------------------------------------ daily report


def report_stream_name(start=DEFAULT_START, end=DEFAULT_END, as_of=DEFAULT_AS_OF) -> str:
    """Name of the stored tables and checkpoint of the report for these dates."""
    return f"report_stream/{store.source_key(f'{start} {end} {as_of}')}"


def status_counts_stream(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END,
                         as_of=DEFAULT_AS_OF,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the daily report from the log read as a stream.

    Per batch: log the rows (bucketed by seeker); rebuild the stored
    (open-ended) intervals of the seekers the batch touches, from their
    logged rows, reading only the log buckets those seekers fall in; and add to
    the stored report counts the difference between those seekers' new and
    old contributions.  Late rows therefore correct earlier days and first
    entries.  Each side effect is a step or version numbered by the batch
    id and reads only earlier versions, so a replayed batch changes
    nothing twice.  Each choice of dates keeps its own stored tables.
    """
    name = report_stream_name(start, end, as_of)
    seekers = tables.seekers(spark, root)
    units = tables.units(spark, root)
    row_log = store.AppendLog(store.store_path(spark, f"{name}/rows", root), key="seeker_id")
    ivs = store.BucketedStore(store.store_path(spark, f"{name}/intervals", root), "seeker_id")
    counts_path = store.store_path(spark, f"{name}/counts", root)

    def contribution(open_ended: DataFrame, sign: int) -> DataFrame:
        iv = resolve_open_ends(open_ended, as_of)
        m = measure_rows(iv, units, start, end)
        return m.select("day", "directorate", "office", "measure",
                        (F.col("n") * sign).cast("bigint").alias("n"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        row_log.append(batch, batch_id)
        touched = (batch.where(F.col("seeker_id").isNotNull())
                   .select("seeker_id").distinct())
        history = tables.project_history(
            row_log.read(spark, schemas.STATUS_HISTORY, upto=batch_id,
                         buckets=row_log.touched_buckets(touched))
            .join(touched, "seeker_id", "left_semi"))
        old = (ivs.read(spark, OPEN_INTERVALS, before=version,
                        buckets=ivs.touched_buckets(touched))
               .join(touched, "seeker_id", "left_semi"))
        new = open_ended_intervals(history, seekers)
        previous = store.read_latest(spark, counts_path, MEASURE_SCHEMA, before=version)
        updated = (previous.unionByName(contribution(new, 1)).unionByName(contribution(old, -1))
                   .groupBy("day", "directorate", "office", "measure")
                   .agg(F.sum("n").cast("bigint").alias("n"))
                   .where(F.col("n") != 0))
        store.write_snapshot(updated, counts_path, version)
        ivs.replace_keys(spark, new, touched, OPEN_INTERVALS, version=version, before=version)

    query = (table_stream(spark, root, "status_history", max_files_per_trigger).writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint_location(spark, name, root))
             .trigger(availableNow=True).start())
    _run(query)
    counts = store.read_latest(spark, counts_path, MEASURE_SCHEMA)
    wide = counts_wide(counts, ["day", "directorate", "office"], REPORT_MEASURES)
    return (wide.orderBy("day", "directorate", "office")
            .select(day_label("day").alias("day_label"), *REPORT_COLUMNS[1:]))
