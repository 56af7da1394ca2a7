"""Unbroken runs of changes, and the state of a seeker on a given day.

A seeker may own a large share of the log, so no window here holds all of
one seeker's changes.  Runs are found within pieces of a seeker's history
first; only the runs at the edges of pieces, which may go on in the next one,
are joined per seeker.  Days are looked up in a summary with one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.columns import open_interval_end, to_day
from caseload.operators.daily import STOCK_STATES


def runs(changes: DataFrame, inside, piece: str = "hour") -> DataFrame:
    """Longest runs of consecutive dated changes per seeker that all are, or all are not, ``inside``.

    ``changes`` has seeker_id, ts, change_id and new_state; the order is (ts,
    change_id).  ``inside`` is a condition on a change, ``piece`` a unit of
    time: at most one such unit of one seeker is in a window.  Output:
    seeker_id, inside, stays (changes in the run), first and following, the
    run's first change and the one after the run (NULL if none), as
    struct(ts, change_id, new_state).
    """
    this = F.struct("ts", "change_id", "new_state")
    rows = (changes.where(F.col("seeker_id").isNotNull() & F.col("ts").isNotNull())
            .select("seeker_id", F.date_trunc(piece, "ts").alias("piece"), this.alias("this"),
                    F.coalesce(inside, F.lit(False)).alias("inside")))
    in_piece = Window.partitionBy("seeker_id", "piece").orderBy("this")
    begins = ~F.col("inside").eqNullSafe(F.lag("inside").over(in_piece))
    local = (rows.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(in_piece))
             .groupBy("seeker_id", "piece", "run")
             .agg(F.min("this").alias("first"), F.first("inside").alias("inside"), F.count(F.lit(1)).alias("stays")))
    by_run = Window.partitionBy("seeker_id", "piece").orderBy("run")
    local = (local.withColumn("following", F.lead("first").over(by_run))
             .withColumn("within", F.when((F.col("run") > 1) & F.col("following").isNotNull(), F.struct("piece", "run"))))

    # A run within its piece is complete and stands alone; the others of a seeker meet in one window.
    across = Window.partitionBy("seeker_id", "within").orderBy("piece", "run")
    goes_on = (F.lag("inside").over(across) == F.col("inside")) & (F.lag("piece").over(across) != F.col("piece"))
    return (local.withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
            .withColumn("following", F.coalesce("following", F.lead("first").over(across)))
            .withColumn("number", F.sum("begins").over(across))
            .groupBy("seeker_id", "within", "number")
            .agg(F.first("inside").alias("inside"), F.sum("stays").alias("stays"), F.min("first").alias("first"),
                 F.max_by("following", F.struct("piece", "run")).alias("following"))
            .drop("within", "number"))


def register_spells(changes: DataFrame, as_of, states=tuple(STOCK_STATES)) -> DataFrame:
    """Unbroken spells on the register: runs of consecutive stays in ``states``.

    Any other state ends a spell, a missing one included, even within a day.
    Output: change_id and start_date of the first stay, seeker_id, end_date
    (day of the change that ends the spell, or ``as_of`` + 1), days, stays,
    is_open and exit_state (the state after the spell).
    """
    found = runs(changes, F.col("new_state").isin(list(states))).where("inside")
    return (found.select(F.col("first.change_id").alias("change_id"), "seeker_id", to_day("first.ts").alias("start_date"),
                         open_interval_end(to_day("following.ts"), as_of).alias("end_date"), "stays",
                         F.col("following").isNull().alias("is_open"), F.col("following.new_state").alias("exit_state"))
            .withColumn("days", F.datediff("end_date", "start_date"))
            .select("change_id", "seeker_id", "start_date", "end_date", "days", "stays", "is_open", "exit_state"))


def state_on_day(changes: DataFrame, days: DataFrame, repeats: bool = True) -> DataFrame:
    """The latest change on or before each (seeker_id, day), and how many there were until then.

    Returns the distinct rows of ``days`` without NULLs, with ``state`` (that
    of the latest change by (ts, change_id); NULL if none) and ``changes``.
    Both sides are reduced to days first, so a seeker's window has at most two
    rows for each calendar day.  ``repeats`` is False if no row of ``days``
    comes twice; then they are not held in memory to find out.
    """
    dated = changes.where(F.col("seeker_id").isNotNull() & F.col("ts").isNotNull())
    daily = (dated.groupBy("seeker_id", to_day("ts").alias("day"))
             .agg(F.max(F.struct("ts", "change_id", "new_state")).alias("last"), F.count(F.lit(1)).alias("n")))
    asked = days.select("seeker_id", "day").dropna()
    asked = (asked.distinct() if repeats else asked).withColumn("asked", F.lit(True))
    until = Window.partitionBy("seeker_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (daily.unionByName(asked, allowMissingColumns=True)
            .withColumn("latest", F.max("last").over(until)).withColumn("changes", F.coalesce(F.sum("n").over(until), F.lit(0)))
            .where("asked").select("seeker_id", "day", F.col("latest.new_state").alias("state"), "changes"))
