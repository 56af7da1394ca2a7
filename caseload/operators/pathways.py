"""Groups of similar sequences of states, each with its typical sequence (k-modes).

Sequences are counted once; each pass over the distinct ones is a Spark
aggregate that returns one state for each group and place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.session import work_dir

GROUPS = 6


def _literal(path) -> Column:
    return F.array(*[F.lit(state).cast("string") for state in path])


def nearest(path: str, typical: list[tuple]) -> Column:
    """Number of the sequence in ``typical`` that differs from ``path`` in the fewest places; the first of several."""
    def differing(other) -> Column:
        return sum(((~F.col(path)[place].eqNullSafe(F.lit(state).cast("string"))).cast("int") for place, state in enumerate(other)), F.lit(0))
    return F.array_min(F.array(*[F.struct(differing(other).alias("differing"), F.lit(k).alias("k")) for k, other in enumerate(typical)]))["k"]


def typical_sequences(paths: DataFrame, path: str, groups: int = GROUPS) -> list[tuple]:
    """At most ``groups`` sequences that sum up all of ``paths``, whose column ``path`` holds arrays of one length.

    Starts with the most frequent sequences.  In turn each sequence joins the
    nearest typical one, and each typical one takes the most frequent state
    of its group in every place.  A state is replaced only by a more frequent
    one, so the sum of differences falls with each pass until nothing changes.
    """
    work_dir(paths.sparkSession)  # makes checkpoint() work
    counts = paths.groupBy(path).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    typical = [tuple(r[0]) for r in counts.orderBy(F.desc("n"), path).limit(groups).select(path).collect()]
    while typical:
        current = F.array(*map(_literal, typical))
        votes = (counts.withColumn("k", nearest(path, typical)).select("k", "n", F.posexplode(path).alias("place", "state"))
                 .groupBy("k", "place", "state").agg(F.sum("n").alias("n")))
        stays = F.col("state").eqNullSafe(current[F.col("k")][F.col("place")])
        best = votes.groupBy("k", "place").agg(F.max(F.struct("n", stays.alias("stays"), "state")).alias("best"))
        found: dict[int, dict[int, str]] = {}
        for r in best.select("k", "place", "best.state").collect():  # groups x places rows
            found.setdefault(r.k, {})[r.place] = r.state
        moved = [tuple(state for _, state in sorted(found[k].items())) for k in sorted(found)]
        if moved == typical:
            break
        typical = moved
    return typical


def with_typical(paths: DataFrame, path: str, name: str, groups: int = GROUPS) -> DataFrame:
    """``paths`` with the typical sequence of each row's group as column ``name``."""
    typical = typical_sequences(paths, path, groups)
    if not typical:
        return paths.withColumn(name, F.lit(None).cast("array<string>"))
    return paths.withColumn(name, F.array(*map(_literal, typical))[nearest(path, typical)])
