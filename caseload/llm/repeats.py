"""Remove passages that occur more than once.

A byte goes if a string of 200 bytes that covers it also starts anywhere
else.  Positions are compared through anchors: of the 64-byte strings in a
200-byte window the one with the lowest hash.  Equal windows have equal
anchors, and neighbouring windows mostly share theirs, so about one position
in seventy is indexed.

First, a run of windows with one anchor is settled as a whole if the text
under all of them occurs twice.  What remains beside repeated anchors, the
edges of repeated passages, is settled window by window, against one
example of each settled run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from caseload.llm.common import broadcast_if_small, free_name, one_array, read_table, stored

LENGTH, ANCHOR = 200, 64
_BASE = 0x9E3779B97F4A7C15 | 1
_BACK = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_SLICE = 4 << 20


class Bytes:
    """The bytes of some texts, one after another, with hashes of any part in constant time."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
        self.data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
        self.begins, self.ends = ends[:-1] - ends[0], ends[1:] - ends[0]
        powers, self.back = (np.full(len(self.data) + 1, base, np.uint64) for base in (_BASE, _BACK))
        for series in (powers, self.back):
            series[0] = 1
            np.cumprod(series, out=series)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_LETTERS[self.data] * powers[:-1], dtype=np.uint64)))

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[begin]) * self.back[begin]
        x ^= x >> np.uint64(31)
        x *= np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))

    def runs(self) -> tuple[np.ndarray, ...]:
        """Text number, first and last window start, and anchor of each run of windows with one anchor."""
        n = len(self.data) - ANCHOR + 1
        if n < LENGTH - ANCHOR + 1:
            return (np.zeros(0, np.int64),) * 4
        place = np.arange(n)
        lowest = (self.hashes(place, place + ANCHOR) & ~np.uint64(0xFFFFFFFF)) | place.astype(np.uint64)
        width, wanted = 1, LENGTH - ANCHOR + 1
        while 2 * width <= wanted:
            lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
        if wanted > width:
            lowest = np.minimum(lowest[:width - wanted], lowest[wanted - width:])
        anchor = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
        doc = np.repeat(np.arange(len(self.ends)), self.ends - self.begins)[:len(anchor)]
        inside = np.flatnonzero(np.arange(len(anchor)) + LENGTH <= self.ends[doc])
        if not len(inside):
            return (np.zeros(0, np.int64),) * 4
        new = np.flatnonzero(np.append(True, (anchor[inside[1:]] != anchor[inside[:-1]]) | (doc[inside[1:]] != doc[inside[:-1]])))
        first, last = inside[new], inside[np.append(new[1:], len(inside)) - 1]
        return doc[first], first, last, anchor[first]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with a few megabytes of text each, or one row."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        cuts = np.unique(np.concatenate(([0], np.flatnonzero(np.diff(sizes // _SLICE)) + 1, [batch.num_rows])))
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _slices(batches):
        text = Bytes(part["text"])
        doc, first, last, anchor = text.runs()
        yield pa.RecordBatch.from_arrays(
            [part["row"].take(pa.array(doc)), pa.array(first - text.begins[doc]), pa.array(last - text.begins[doc]),
             pa.array(text.hashes(anchor, anchor + ANCHOR).view(np.int64)), pa.array(text.hashes(first, last + LENGTH).view(np.int64))],
            names=["row", "first", "last", "gram", "whole"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text under each of the runs that a row lists."""
    for part in _slices(batches):
        for k, runs in enumerate(part["runs"].to_pylist()):
            data = part["text"][k].as_buffer()
            yield pa.RecordBatch.from_arrays(
                [pa.array([part["row"][k].as_py()] * len(runs), pa.int64()), pa.array([r["first"] for r in runs], pa.int64()),
                 pa.array([r["shard"] for r in runs], pa.int64()), pa.array([r["parts"] for r in runs], pa.int64()),
                 pa.array([data[r["first"]:r["last"] + LENGTH].to_pybytes() for r in runs], pa.binary())],
                names=["row", "first", "shard", "parts", "bytes"])


def _compare(table: pa.Table) -> pa.Table:
    """Windows that occur twice in a shard; ``hash`` is set where other shards may hold the same window too."""
    text = Bytes(one_array(table["bytes"]))
    sizes = text.ends - text.begins - LENGTH + 1
    run = np.repeat(np.arange(len(sizes)), sizes)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    begin = text.begins[run] + offset
    value = text.hashes(begin, begin + LENGTH)
    _, example, at, n = np.unique(value, return_index=True, return_inverse=True, return_counts=True)
    twice = n[at] > 1
    split = table["parts"].to_numpy()[run] > 1
    one_each = np.zeros(len(run), bool)
    one_each[example] = True
    keep = twice | split & one_each
    start = table["first"].to_numpy()[run] + offset
    return pa.table({"row": table["row"].to_numpy()[run][keep], "first": start[keep], "last": start[keep],
                     "hash": pa.array(value.view(np.int64)[keep], mask=~(split & one_each)[keep]), "twice": twice[keep]})


def _merge(table: pa.Table) -> pa.Table:
    """Maximal removed runs (``begins``, ``ends``) of each row from runs of repeated windows."""
    table = table.sort_by([("row", "ascending"), ("first", "ascending")])
    row, first, last = (table[c].to_numpy() for c in ("row", "first", "last"))
    rows, at = np.unique(row, return_inverse=True)
    lift = at * (1 << 40)  # rows apart, so that one running maximum serves all
    reach = np.maximum.accumulate(last + LENGTH + lift)
    new = np.append(True, (first + lift)[1:] > reach[:-1])
    starts = np.flatnonzero(new)
    ends = reach[np.append(starts[1:], len(row)) - 1] - lift[starts]
    offsets = pa.array(np.searchsorted(at[starts], np.arange(len(rows) + 1)).astype(np.int32))
    return pa.table({"row": rows, "begins": pa.ListArray.from_arrays(offsets, pa.array(first[starts])),
                     "ends": pa.ListArray.from_arrays(offsets, pa.array(ends))})


def repeated_spans(docs: DataFrame, together: int = 4096) -> DataFrame:
    """``row``, ``begins`` and ``ends`` (bytes) of what repeats, for rows of ``row`` and ``text``.

    Runs beside one anchor are compared in groups of about ``together``; of
    crowded anchors, which have several groups, the groups' distinct windows
    are compared in a second step.
    """
    runs = stored(docs.mapInArrow(_index, "row long, first long, last long, gram long, whole long"), "window-runs")
    again = runs.groupBy("gram").count().where("count > 1").select("gram")
    runs = stored(runs.join(again, "gram"), "repeated-anchors")
    same = runs.groupBy("whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "first")).alias("example")).where("n > 1")
    runs = stored(runs.join(same, "whole", "left"), "settled-runs")
    open_grams = runs.where("n is null").groupBy("gram").agg(F.ceil(F.count(F.lit(1)) / together).alias("parts"))
    beside = runs.where("n is null or example = struct(row, first)").select("row", "first", "last", "gram").distinct().join(open_grams, "gram")
    shards = F.lit(max(1, runs.where("n is null").count() // (8 * together)))
    shard = F.pmod(F.xxhash64("gram", F.pmod(F.xxhash64("row"), "parts")), shards)
    lists = stored(beside.groupBy("row").agg(F.collect_list(F.struct("first", "last", shard.alias("shard"), "parts")).alias("runs")), "open-runs")
    texts = docs.join(broadcast_if_small(lists), "row").select("row", "text", "runs")
    found = stored(texts.mapInArrow(_cut_out, "row long, first long, shard long, parts long, bytes binary").groupBy("shard").applyInArrow(
        _compare, "row long, first long, last long, hash long, twice boolean"), "compared-windows")
    crowded = found.where("hash is not null")
    across = crowded.join(crowded.groupBy("hash").count().where("count > 1"), "hash", "left_semi")
    every = (runs.where("n is not null").select("row", "first", "last").unionByName(found.where("twice").select("row", "first", "last"))
             .unionByName(across.select("row", "first", "last")))
    merged = every.groupBy(F.pmod("row", F.lit(max(1, runs.count() // 500_000 + 12))).alias("_part")).applyInArrow(
        _merge, "row long, begins array<long>, ends array<long>")
    return stored(merged, "repeated-spans")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept``, the bytes of ``text`` that stay, ``n_bytes``, ``n_removed`` and ``n_spans``.

    All occurrences go, the first too.  NULL is an empty text; texts under
    200 bytes stay whole; a repeated row repeats all of its windows.
    """
    columns = [c for c in docs.columns if c not in ("kept", "n_bytes", "n_removed", "n_spans")]
    key = F.xxhash64("doc_id", "text")
    spans = repeated_spans(docs.where("text is not null").select(key.alias("row"), "text"))
    read, row, cuts = (free_name(docs, name) for name in ("read", "row", "cuts"))
    joined = docs.select(*columns, F.col("text").alias(read), key.alias(row)).join(
        broadcast_if_small(spans.select(F.col("row").alias(row), F.struct("begins", "ends").alias(cuts))), row, "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, numbers = [], []
            for text, span in zip(batch[read], batch[cuts].to_pylist()):
                begins, ends = (span["begins"], span["ends"]) if span else ([], [])
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                edges = [0, *(x for pair in zip(begins, ends) for x in pair), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                numbers.append((len(data), len(data) - len(kept[-1]), len(begins)))
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in columns] + [pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in zip(*numbers))],
                names=columns + ["kept", "n_bytes", "n_removed", "n_spans"])

    schema = docs.select(*columns).schema.add("kept", "binary")
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    return joined.mapInArrow(cut, schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the passages that occur more than once."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
