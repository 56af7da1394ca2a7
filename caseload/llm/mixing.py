"""Mix sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent, then
normalised: 1 keeps the natural mix, 0 makes all sources equal.  The
exponent is bisected to reach a target entropy, but not below the point at
which some source would be repeated more often than allowed.

The mix is drawn from permutations: in each epoch a source's documents get
places by a seeded hash, in blocks of neighbouring places.  A source is
taken in that order until its part of the budget is spent: first whole
epochs, then whole blocks, and single documents only of the block in which
the budget ends.  This leaves one last place for each source, so choosing
the documents is a filter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from caseload.llm.common import free_name, read_table, stored

#: Target entropy as a share of the highest possible, and how often a source may be used at most.
ENTROPY, REPEATS = 0.97, 4.0
_PASSES = 3


def count_words(text: str) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]++")).cast("long")


def _place(epoch: str | Column) -> Column:
    """Place of a document in the permutation of an epoch: 0 to 2^62."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text", epoch), 2)


def _block(place: str) -> Column:
    """The 4096 blocks of a permutation."""
    return F.shiftright(place, 50)


def choose_exponent(shares: DataFrame, budget: float = 1.0, entropy: float = ENTROPY, repeats: float = REPEATS) -> float:
    """The highest exponent in 0 to 1 at which the ``share`` column reaches the target entropy.

    It is raised again where the rarest source would be used more than
    ``repeats`` times, as the budget (in multiples of all tokens) has to be
    met.  One or no source gives 1.
    """
    def first_true(wanted) -> float:
        low, high = 0.0, 1.0  # wanted holds at high, if anywhere
        for _ in range(_PASSES):  # each pass reads the sources once and bisects five times
            grid = [low + (high - low) * k / 32 for k in range(33)]
            power = F.pow("share", "at")
            found = {at: rest for at, *rest in shares.select("share", F.explode(F.array(*map(F.lit, grid))).alias("at")).groupBy(
                "at").agg(F.sum(power), F.sum(power * F.log("share")), F.min("share"), F.count("share")).collect()}
            if not found or found[grid[0]][3] < 2:
                return 1.0
            a, b = 0, 32
            while b - a > 1:
                middle = (a + b) // 2
                total, weighted, rarest, n = found[grid[middle]]
                entropy_share = (math.log(total) - grid[middle] * weighted / total) / math.log(n)
                used = budget * rarest ** (grid[middle] - 1) / total
                a, b = (a, middle) if wanted(entropy_share, used) else (middle, b)
            low, high = grid[a], grid[b]
        return high

    # entropy falls with the exponent: just below the point where it is too low, it is met
    met = first_true(lambda share, _: share < entropy)
    return max(met, first_true(lambda _, used: used <= repeats))


def mix_sources(docs: DataFrame, budget: float = 1.0, entropy: float = ENTROPY, repeats: float = REPEATS) -> DataFrame:
    """``docs`` in the new mix, with ``epoch``, ``place``, ``n_tokens`` and the source's ``weight``.

    A document comes once for each epoch it is drawn in.  ``budget`` is in
    multiples of all tokens; no source goes beyond its part.  NULL is a
    source like any other.  Texts without words belong to every whole epoch.
    """
    rows = docs.select("source", _place(F.lit(0)).alias("_0"), "doc_id", "text", count_words("text").alias("tokens"))
    sums = stored(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")), "source-tokens")
    everything = sums.agg(F.sum("tokens")).first()[0] or 0
    shares = sums.where("tokens > 0").withColumn("share", F.col("tokens") / everything)
    exponent = choose_exponent(shares, budget, entropy, repeats)
    power = F.pow("share", F.lit(exponent))
    total = shares.agg(F.sum(power)).first()[0] or 1.0
    plan = shares.select("source", (power / total).alias("weight"), "tokens").withColumn(
        "part", F.col("weight") * everything * budget)
    plan = stored(plan.withColumn("epochs", F.floor(F.col("part") / F.col("tokens")))
                  .withColumn("left", F.floor(F.col("part") - F.col("epochs") * F.col("tokens"))), "source-plan")

    drawn = stored(docs.select("source", "doc_id", "text", count_words("text").alias("tokens"))
                   .join(plan.select(F.col("source").alias("_source"), "epochs", "left"), F.col("source").eqNullSafe(F.col("_source")))
                   .select("source", "tokens", "left", _place("epochs").alias("place")), "last-epoch")
    blocks = drawn.groupBy("source", "left", _block("place").alias("block")).agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.partitionBy("source").orderBy("block")) - F.col("tokens")
    ends = (blocks.withColumn("before", before).where(F.col("before") + F.col("tokens") > F.col("left"))
            .groupBy("source").agg(F.min_by(F.struct("block", "before"), "block").alias("end")).select("source", "end.*"))
    inside = drawn.withColumn("block", _block("place")).alias("d").join(
        ends.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source")) & (F.col("d.block") == F.col("e.block")))
    spent = F.col("before") + F.sum("tokens").over(Window.partitionBy("source").orderBy("place"))
    over = inside.select("d.source", "tokens", "left", "place", "before").withColumn("spent", spent).where("spent > left")
    cuts = over.groupBy(F.col("source").alias("cut_source")).agg(F.min("place").alias("cut"))

    name = free_name(docs, "plan")
    limits = plan.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(F.struct("source", "weight", "epochs", "cut").alias(name))
    limit = F.col(name)
    epochs = F.explode(F.sequence(F.lit(0).cast("long"), limit["epochs"]))
    return (docs.drop("epoch", "place", "n_tokens", "weight")
            .join(stored(limits, "source-cuts"), F.col("source").eqNullSafe(limit["source"]))
            .withColumn("epoch", epochs).withColumn("place", _place("epoch"))
            .where((F.col("epoch") < limit["epochs"]) | limit["cut"].isNull() | (F.col("place") < limit["cut"]))
            .withColumn("n_tokens", count_words("text")).withColumn("weight", limit["weight"]).drop(name))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents make up the new mix: one row for each time a document is used."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "source", "epoch", _block("place").alias("block"), "place", "n_tokens", "weight")
