"""Score texts with a weighted backoff automaton learned from the corpus.

States are the words of the training text, plus a root.  A state has one
weighted arc for each word that followed it in training and a failure arc
to the root, whose arcs are the smoothed word frequencies.  A text is read
once from left to right: the state is the last word, and the weights of the
arcs taken add up to the text's log10 probability.

For a state seen c(h) times, the arc to w weighs

    (1 - f) * c(h w) / c(h)  +  f * (c(w) + 0.5) / (N + 0.5 * (V + 1))

and f is the weight of its failure arc.  f depends on how often the state
was seen; each band's f is the one that gives the training words the
highest leave-one-out likelihood.

The automaton of a large corpus fits no machine, so each block of documents
is scored with the slice of it that the block can reach: blocks send their
distinct word pairs with local counts to hash shards, shards add up and
send each block the totals of its own pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from caseload.llm.common import in_blocks, mix, read_table, split_words, stored

END = np.uint64(0x5BD1E9955BD1E995)
#: Shares of the pair frequency that are tried for each band of states.
PAIR_SHARES = np.array([0.0, 0.05, 0.15, 0.3, 0.5, 0.7, 0.85, 0.95])
BANDS = 8

_SLICES = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("size", pa.int32()),
                     ("keys", pa.binary()), ("counts", pa.binary())])
_TOTALS = pa.schema([("block", pa.int32()), ("shard", pa.int32()), ("size", pa.int32()),
                     ("totals", pa.binary()), ("types", pa.int64()), ("tokens", pa.int64())])


class _Words:
    """Words of a block in reading order, an end after each text, and their distinct 1- and 2-grams."""

    def __init__(self, texts: pa.ChunkedArray):
        doc, code, hashes = split_words(texts)
        self.lengths = np.bincount(doc, minlength=len(texts)) + 1
        self.doc = np.repeat(np.arange(len(texts)), self.lengths)
        word = np.full(len(self.doc), END)
        word[np.arange(len(doc)) + doc] = hashes[code]
        self.before = np.concatenate(([END], word[:-1]))
        self.grams = [np.unique(word, return_inverse=True),
                      np.unique(mix(self.before, word), return_inverse=True)]


def _shard_edges(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's keys begin in the sorted ``keys``: shards are equal ranges of the hash."""
    firsts = np.array([(s << 64) // shards for s in range(shards)], dtype=np.uint64)
    return np.append(np.searchsorted(keys, firsts), len(keys))


def _totals_of_shard(table: pa.Table) -> pa.Table:
    rows, first = [], True
    shard = table["shard"][0].as_py()
    for size in (1, 2):
        part = table.filter(pa.compute.equal(table["size"], size))
        keys = [np.frombuffer(x.as_buffer(), np.uint64) for x in part["keys"]]
        if not keys:
            continue
        counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in part["counts"]])
        _, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(at, weights=counts).astype(np.int64)
        back = np.split(totals[at], np.cumsum([len(k) for k in keys])[:-1])
        for block, own in zip(part["block"].to_pylist(), back):
            tell = size == 1 and first
            rows.append((block, shard, size, own.tobytes(), int((totals > 0).sum()) if tell else 0,
                         int(totals.sum()) if tell else 0))
            first = first and not tell
    return pa.Table.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), _TOTALS)], schema=_TOTALS)


def _band(seen: np.ndarray) -> np.ndarray:
    """States seen 1, 2-3, 4-7, 8-31, 32-127, ... times."""
    bits = np.log2(np.maximum(seen, 1)).astype(np.int64)
    return np.minimum(np.where(bits < 3, bits, 3 + (bits - 3) // 2), BANDS - 1)


def _gains(pair: np.ndarray, state: np.ndarray, root: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """log10 gain over the root alone, summed by group, band and pair share."""
    known = state > 0
    ratio = pair[known] / state[known] / root[known]
    cell = group[known] * BANDS + _band(state[known])
    return np.stack([np.bincount(cell, np.log10(1 - s + s * ratio), groups * BANDS) for s in PAIR_SHARES],
                    axis=1).reshape(groups, BANDS * len(PAIR_SHARES))


def score_texts(docs: DataFrame, is_training) -> DataFrame:
    """``doc_id``, ``training``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    ``is_training`` is a boolean column: the rows to learn from.  NULL and
    empty texts hold one token, the end.  Repeated rows count and are scored
    each.  Without training rows every score is that of the root's 0.5.
    """
    held = docs.select("doc_id", "text", F.coalesce(is_training, F.lit(False)).alias("training"))
    blocks = in_blocks(held, "doc_id", "text", "training")
    shards = max(16, blocks.sparkSession.sparkContext.defaultParallelism,
                 int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def slices(table: pa.Table) -> pa.Table:
        words, block, rows = _Words(table["text"]), table["block"][0].as_py(), []
        learn = np.repeat(table["training"].to_numpy(), words.lengths)
        for size, (keys, at) in enumerate(words.grams, 1):
            counts = np.bincount(at, weights=learn, minlength=len(keys)).astype(np.uint32)
            edges = _shard_edges(keys, shards)
            rows += [(s, block, size, keys[a:b].tobytes(), counts[a:b].tobytes())
                     for s, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
        return pa.Table.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), _SLICES)], schema=_SLICES)

    sent = blocks.groupBy("block").applyInArrow(
        slices, "shard int, block int, size int, keys binary, counts binary")
    totals = stored(sent.groupBy("shard").applyInArrow(
        _totals_of_shard, "block int, shard int, size int, totals binary, types long, tokens long"), "pair-totals")
    types, tokens = totals.agg(F.coalesce(F.sum("types"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    whole = tokens + 0.5 * (types + 1)

    def traverse(table: pa.Table, found: pa.Table) -> pa.Table:
        words, n = _Words(table["text"]), table.num_rows
        found = found.sort_by([("size", "ascending"), ("shard", "ascending")])
        single, double = (np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in
                                          found.filter(pa.compute.equal(found["size"], size))["totals"]])[at]
                          for size, (_, at) in enumerate(words.grams, 1))
        ends = single[words.lengths[0] - 1]
        state = np.concatenate(([ends], single[:-1]))
        root = (single + 0.5) / whole
        base = np.bincount(words.doc, np.log10(root), n)
        gains = _gains(double, state, root, words.doc, n)
        own = np.repeat(table["training"].to_numpy(), words.lengths)
        left_out = _gains(double[own] - 1, state[own] - 1, (single[own] - 0.5) / whole,
                          np.zeros(own.sum(), np.int64), 1)
        return pa.table({
            "doc_id": table["doc_id"], "training": table["training"], "n_tokens": words.lengths,
            "n_known": np.bincount(words.doc, single > 0, n).astype(np.int64), "base_score": base,
            "gains": pa.array(list(gains), pa.list_(pa.float64())),
            "left_out": pa.array([left_out[0]] + [None] * (n - 1), pa.list_(pa.float64()))})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        traverse, f"doc_id {id_type}, training boolean, n_tokens long, n_known long, base_score double,"
                  " gains array<double>, left_out array<double>"), "gains")
    sums = np.zeros(BANDS * len(PAIR_SHARES))
    for at, gain in scored.where("left_out is not null").select(F.posexplode("left_out")).groupBy("pos").agg(
            F.sum("col")).collect():  # one row for each band and share
        sums[at] = gain
    best = sums.reshape(BANDS, -1).argmax(axis=1)
    gain = sum(F.col("gains")[int(b * len(PAIR_SHARES) + k)] for b, k in enumerate(best))
    return scored.select("doc_id", "training", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", (F.col("base_score") + gain).alias("score"))


def held_out_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a model of four fifths of them.

    ``held_out`` marks the fifth that the model has not seen.
    """
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    scores = score_texts(read_table(spark, folder, "documents"), part != 1)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
