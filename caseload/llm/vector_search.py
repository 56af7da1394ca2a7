"""Exact top-k search by inner product with an index of pivots and distances.

With one more component that gives all vectors the same length, the highest
inner product is the smallest distance, so the triangle inequality holds:
if a query is d away from a pivot and its k-th best match so far is r away,
better ones lie between d - r and d + r from that pivot.

Each vector is filed under its nearest pivot by its distance, in cells that
hold a ring around the pivot, or a part of a crowded one.  Queries go
through the cells in blocks, ring by ring, and skip what the bound rules
out; the matches found so far tighten it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from caseload.llm.common import read_table, stored

#: Pivots are taken from the vectors by hash; any choice gives exact results.
PIVOTS, CELL, BLOCK, RINGS = 64, 4096, 1024, 32


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(longest - (vectors ** 2).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


def top_matches(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` highest inner products for each query.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers as
    doubles, all of one length.  A query is no match of its own; ties go to
    the smaller id.  Queries with fewer than ``k`` others get them all.
    """
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = vectors.agg(F.max(length)).first()[0]
    if longest is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = _matrix(vectors.orderBy(F.xxhash64("vector")).limit(PIVOTS).select("vector").toArrow()["vector"])
    pivots = _lengthened(np.unique(pivots, axis=0), longest)
    width = 2 * float(np.sqrt(longest)) / RINGS or 1.0

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _distances(_lengthened(_matrix(batch["vector"]), longest), pivots)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.array(far.argmin(axis=1).astype(np.int32)), pa.array(far.min(axis=1))],
                names=["vec_id", "vector", "pivot", "distance"])

    filed = stored(vectors.select("vec_id", "vector").mapInArrow(
        file, "vec_id long, vector array<double>, pivot int, distance double").withColumn(
        "ring", F.floor(F.col("distance") / width)), "filed-vectors")
    crowds = filed.groupBy("pivot", "ring").agg(F.ceil(F.count(F.lit(1)) / CELL).alias("parts"))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("distance")
        return pa.table({
            "pivot": table["pivot"][:1], "ring": table["ring"][:1], "ids": [table["vec_id"].to_numpy().tobytes()],
            "distances": [table["distance"].to_numpy().tobytes()], "data": [_matrix(table["vector"]).tobytes()]})

    cells = (filed.join(F.broadcast(crowds), ["pivot", "ring"])  # at most PIVOTS * RINGS rows
             .withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).groupBy("pivot", "ring", "part")
             .applyInArrow(pack, "pivot int, ring long, ids binary, distances binary, data binary"))
    cells = stored(cells, "cells")

    def block(table: pa.Table) -> pa.Table:
        return pa.table({"query_ids": [table["vec_id"].to_numpy().tobytes()], "queries": [_matrix(table["vector"]).tobytes()]})

    asked = vectors.where(is_query).dropDuplicates(["vec_id"])
    blocks = max(1, -(-asked.count() // BLOCK))
    asked = asked.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).applyInArrow(block, "query_ids binary, queries binary")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}  # of each block of queries: scores and ids so far
        for batch in batches:
            for row in batch.to_pylist():
                name, ids = row["query_ids"], np.frombuffer(row["ids"], np.int64)
                query_ids = np.frombuffer(name, np.int64)
                queries = np.frombuffer(row["queries"]).reshape(len(query_ids), -1)
                scores, found = best.get(name) or (np.full((len(query_ids), k), -np.inf), np.full((len(query_ids), k), -1))
                squares = (queries ** 2).sum(axis=1)
                away = np.sqrt(np.maximum(squares + longest - 2 * scores[:, -1], 0)) * (1 + 1e-9) + 1e-6
                pivot = pivots[row["pivot"]]
                from_pivot = np.sqrt(np.maximum(squares + longest - 2 * queries @ pivot[:-1], 0))
                rings = np.frombuffer(row["distances"])
                first = np.searchsorted(rings, from_pivot - away - 1e-6)
                last = np.searchsorted(rings, from_pivot + away + 1e-6, side="right")
                near = np.flatnonzero(first < last)
                if len(near):
                    a, b = first[near].min(), last[near].max()
                    data = np.frombuffer(row["data"]).reshape(len(ids), -1)[a:b]
                    new = queries[near] @ data.T
                    new[query_ids[near][:, None] == ids[a:b]] = -np.inf
                    every = np.concatenate([scores[near], new], axis=1)
                    names = np.concatenate([found[near], np.broadcast_to(ids[a:b], new.shape)], axis=1)
                    order = np.lexsort((names, -every), axis=1)[:, :k]
                    scores[near], found[near] = np.take_along_axis(every, order, 1), np.take_along_axis(names, order, 1)
                best[name] = scores, found
        for name, (scores, found) in best.items():
            real = np.isfinite(scores)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.frombuffer(name, np.int64), real.sum(axis=1))), pa.array(found[real]),
                 pa.array(scores[real].astype(np.int64))], names=["query_id", "vec_id", "score"])

    # a stated set of queries against all cells, block by block
    matches = cells.crossJoin(asked).mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, in steps of 1/256."""
    rows = read_table(spark, folder, "embeddings")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    sound = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.where(sound & F.col("vec_id").isNotNull()).select("vec_id", whole.alias("vector"))
    return top_matches(vectors, F.col("vec_id") % 50 == 0, 5)
