"""Loading, validating, merging and refreshing the stored tables.

Stored tables live below the session's work folder (see
``caseload.session``) and are kept by ``caseload.sources.store``: snapshot
folders or hash-bucketed versions, both committed atomically by Spark's
``_SUCCESS`` marker, so reruns and restarts neither lose nor duplicate
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseload.functions.columns import to_day
from caseload.operators.changes import dedupe_transitions, next_change_date
from caseload.operators.daily import USUAL_STATES
from caseload.operators.intervals import (INTERVAL_COLUMNS, interval_function, interval_view,
                                          open_ended_intervals, resolve_open_ends)
from caseload.plans.common import DEFAULT_AS_OF
from caseload.sources import schemas, store, tables

# Parts into which the log rows of each seeker are dealt when they are checked.
SHARES = 8

QUARANTINE_REASONS = ["null_seeker", "unknown_seeker", "null_date", "null_state", "unknown_state"]

OPEN_INTERVALS = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("seeker_id", T.LongType()),
    T.StructField("start_date", T.DateType()), T.StructField("next_date", T.DateType()),
    T.StructField("first_date", T.DateType()), T.StructField("state", T.StringType()),
    T.StructField("unit_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
])


def state_intervals(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                    view: str = "state_intervals") -> DataFrame:
    """Intervals stored as a table and published as a replaceable SQL view, and as a function of the date.

    Open stays end on ``as_of`` in the view; the function ``<view>_as_of``
    takes the date as its argument.
    """
    built = open_ended_intervals(tables.history(spark, root), tables.seekers(spark, root))
    stored = store.replace_table(built, store.store_path(spark, "state_intervals", root))
    interval_function(stored, f"{view}_as_of")
    closed = resolve_open_ends(stored, as_of).select(*INTERVAL_COLUMNS)
    interval_view(closed, view)
    return closed


def status_history_load(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Read raw log files with the declared schema and store the typed history.

    Files whose own schema differs from the declared one are rejected.
    """
    raw = tables.history_scan(spark, tables.table_location(root, "status_history"), fmt)
    typed = tables.project_history(raw)
    return store.replace_table(typed, store.store_path(spark, "history_typed", root))


def quarantine_reason(known: str = "_known"):
    """First failing check of a log row, or NULL when it passes."""
    return (F.when(F.col("seeker_id").isNull(), "null_seeker")
            .when(F.col(known).isNull(), "unknown_seeker")
            .when(F.col("date").isNull(), "null_date")
            .when(F.col("new_state").isNull(), "null_state")
            .when(~F.col("new_state").isin(USUAL_STATES), "unknown_state"))


def split_quarantine(raw: DataFrame, seekers: DataFrame) -> DataFrame:
    """Log rows with a ``reason`` column (NULL for clean rows).

    One seeker may own a large share of the log, so the rows of each are
    dealt into ``SHARES`` parts.  Only seeker ids are held in memory; the log
    rows, which are wide, pass by them unsorted.
    """
    known = seekers.select("seeker_id", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("_share"), F.lit(True).alias("_known"))
    dealt = raw.withColumn("_share", F.pmod(F.xxhash64("id"), F.lit(SHARES)).cast("int"))
    return (dealt.join(known.hint("shuffle_hash"), ["seeker_id", "_share"], "left")
            .withColumn("reason", quarantine_reason()).drop("_known", "_share"))


def history_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows failing validation, with the first failing reason; clean rows stored apart.

    The run writes both tables from one tagged pass over the log.
    """
    raw = tables.read_table(spark, root, "status_history")
    tagged = split_quarantine(raw, tables.seekers(spark, root))
    path = store.store_path(spark, "history_checked", root)
    checked = store.replace_table(tagged.withColumn("quarantined", F.col("reason").isNotNull()),
                                  path, partition_by=["quarantined"])
    checked = checked.withColumn("quarantined", F.col("quarantined").cast("boolean"))
    return (checked.where(F.col("quarantined"))
            .select("id", "seeker_id", "date", "new_state", "reason"))


def clean_history(spark: SparkSession, root: str) -> DataFrame:
    """Rows that passed validation in the last quarantine run."""
    path = store.store_path(spark, "history_checked", root)
    return (store.read_latest(spark, path)
            .where(F.col("quarantined").cast("boolean") == F.lit(False))
            .drop("quarantined", "reason"))


def _latest_per_id(rows: DataFrame) -> DataFrame:
    """One row per id: the latest write_date wins, NULL oldest."""
    cols = schemas.STATUS_HISTORY.fieldNames()
    first = [F.col("write_date").isNotNull().alias("_dated"), F.col("write_date").alias("_written")]
    best = F.max(F.struct(*first, *[F.col(c) for c in cols]))
    return rows.groupBy("id").agg(best.alias("b")).select(*[F.col(f"b.{c}").alias(c) for c in cols])


def merge_history(spark: SparkSession, history_store: store.BucketedStore,
                  batch: DataFrame, version: int | None = None) -> int:
    """Upsert ``batch`` rows into the stored history by id.

    Ids absent from the store are inserted; present ids are replaced by
    the batch row with the latest write_date.  Only buckets holding batch
    ids are rewritten.
    """
    winners = _latest_per_id(batch)
    return history_store.replace_keys(spark, winners, winners.select("id"),
                                      schemas.STATUS_HISTORY, version=version)


def status_history_merge(spark: SparkSession, root: str, cutoff="2021-01-01") -> DataFrame:
    """Upsert the log into a store first filled with rows entered before ``cutoff``."""
    raw = tables.read_table(spark, root, "status_history")
    hist = store.BucketedStore(store.store_path(spark, "history_merged", root), "id")
    if not hist.versions(spark):
        seed = _latest_per_id(raw.where(F.col("create_date") < F.to_timestamp_ntz(F.lit(cutoff))))
        hist.write(hist.bucketed(seed), version=0)
    merge_history(spark, hist, raw)
    return hist.read(spark, schemas.STATUS_HISTORY)


# A piece is one month of one seeker's changes; undated ones are the last piece.
STORED_INTERVALS = T.StructType([
    T.StructField("piece", T.StringType()), T.StructField("change_id", T.LongType()), T.StructField("seeker_id", T.LongType()),
    T.StructField("start_date", T.DateType()), T.StructField("next_date", T.DateType()), T.StructField("state", T.StringType()),
])
FIRST_DATES = T.StructType([
    T.StructField("seeker_id", T.LongType()), T.StructField("state", T.StringType()), T.StructField("first_date", T.DateType()),
])


def piece_of(ts: str):
    """Key of the piece that a change belongs to; a seeker's pieces sort by time."""
    return F.concat_ws(":", "seeker_id", F.coalesce(F.date_format(ts, "yyyy-MM"), F.lit("undated")))


def repaired_pieces(history: DataFrame, changed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Open-ended intervals of the pieces that changes touch, and the keys of these pieces.

    ``changed`` has the pieces whose log rows were added, changed or removed.
    The last interval of the piece before ends where the next change begins,
    so that piece is rebuilt as well; all others stay as they are, however long
    the seeker's history is.
    """
    log = history.where(F.col("seeker_id").isNotNull()).withColumn("piece", piece_of("ts"))
    there = log.groupBy("piece").agg(F.min(to_day("ts")).alias("first_day")).withColumn("there", F.lit(True))
    mine = (there.join(changed.select("piece", F.lit(True).alias("changed")), "piece", "full")
            .withColumn("seeker_id", F.split_part("piece", F.lit(":"), F.lit(1)).cast("long")))
    order = Window.partitionBy("seeker_id").orderBy("piece")
    present = F.when(F.col("there"), F.struct("piece", "first_day"))
    around = (mine.withColumn("before", F.last(present, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))["piece"])
              .withColumn("following", F.first(present, ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))["first_day"])
              .select("piece", "there", "changed", "before", "following").checkpoint())
    touched = around.where("changed").select(F.explode(F.array("piece", "before")).alias("piece")).dropna().distinct().checkpoint()

    facts = next_change_date(dedupe_transitions(log.join(touched, "piece", "left_semi"))).withColumn("piece", piece_of("ts"))
    within = F.coalesce(F.date_format("next_date", "yyyy-MM") == F.date_format("start_date", "yyyy-MM"), F.lit(False))
    fresh = (facts.join(around.where("there").select("piece", "following"), "piece")
             .select("piece", "change_id", "seeker_id", "start_date", F.when(within, F.col("next_date")).otherwise(F.col("following")).alias("next_date"),
                     F.col("new_state").alias("state")))
    return fresh, touched


def intervals_incremental_refresh(spark: SparkSession, root: str, cutoff="2021-01-01",
                                  as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bring stored intervals up to date with the log.

    The first run fills the store from rows entered before ``cutoff``.  A
    refresh rebuilds the months of a seeker in which log rows changed since the
    last one, late rows included, and the month before each (see
    ``repaired_pieces``).  What one late row can change for many
    intervals is kept apart and joined when the table is read: the first day in
    a state, the seeker's office, and ``as_of``, where open stays end.
    """
    raw = tables.read_table(spark, root, "status_history")
    ivs = store.BucketedStore(store.store_path(spark, "interval_pieces", root), "piece")
    firsts = store.BucketedStore(store.store_path(spark, "interval_first_dates", root), "seeker_id")
    seen = store.store_path(spark, "interval_pieces_seen", root)

    def follow(log: DataFrame) -> None:
        rows = log.where(F.col("seeker_id").isNotNull()).select(piece_of("date").alias("piece"), F.xxhash64(*log.columns).alias("row"))
        marks = store.key_marks(rows, "piece")
        changed = store.changed_keys(marks, "piece", seen).checkpoint()
        if changed.isEmpty():
            return
        history = tables.project_history(log)
        fresh, touched = repaired_pieces(history, changed)
        ivs.replace_keys(spark, fresh, touched, STORED_INTERVALS)
        seekers = changed.select(F.split_part("piece", F.lit(":"), F.lit(1)).cast("long").alias("seeker_id")).distinct()
        entered = (history.join(seekers, "seeker_id", "left_semi").groupBy("seeker_id", F.col("new_state").alias("state"))
                   .agg(F.min(to_day("ts")).alias("first_date")))
        firsts.replace_keys(spark, entered, seekers, FIRST_DATES)
        store.write_snapshot(marks, seen)

    if not ivs.versions(spark):
        follow(raw.where(F.col("create_date") < F.to_timestamp_ntz(F.lit(cutoff))))
    follow(raw)
    offices = tables.seekers(spark, root).select("seeker_id", F.col("company_id").alias("unit_id"))
    i, f = ivs.read(spark, STORED_INTERVALS).alias("i"), firsts.read(spark, FIRST_DATES).alias("f")
    dated = i.join(f, (F.col("i.seeker_id") == F.col("f.seeker_id")) & F.col("i.state").eqNullSafe(F.col("f.state")), "left")
    return resolve_open_ends(dated.select("i.*", "f.first_date").join(offices, "seeker_id"), as_of).select(*INTERVAL_COLUMNS)


# ------------------------------------------------- DuckDB reference SQL

STATUS_HISTORY_LOAD_SQL = """
SELECT id, seeker_id, date AS ts, old_state, new_state, company_id FROM status_history"""

DISTINCT_HISTORY_SQL = "SELECT DISTINCT * FROM status_history"

HISTORY_QUARANTINE_SQL = """
SELECT h.id, h.seeker_id, h.date, h.new_state,
       CASE WHEN h.seeker_id IS NULL THEN 'null_seeker'
            WHEN s.seeker_id IS NULL THEN 'unknown_seeker'
            WHEN h.date IS NULL THEN 'null_date'
            WHEN h.new_state IS NULL THEN 'null_state'
            ELSE 'unknown_state' END AS reason
FROM status_history h LEFT JOIN seekers s ON s.seeker_id = h.seeker_id
WHERE h.seeker_id IS NULL OR s.seeker_id IS NULL OR h.date IS NULL OR h.new_state IS NULL
   OR h.new_state NOT IN ('draft', 'registered', 'categorized', 'job_seeker', 'pasiv', 'pause',
                          'deactivated')"""
