"""Link texts whose word 5-grams overlap (Jaccard similarity) and group what is linked.

The join is exact.  All shingles have one order, rarest first as far as a
fixed-size sketch of their frequencies tells.  Two sets that are alike
enough share a shingle among the first quarter of each, so only these meet.

Candidates are compared in tiles: pairs of sets of two size bands, with
hashed bitmaps as wide as the band needs.  Bits that only one side has show
shingles that the other lacks, which bounds the overlap from above.  What
the bound lets through is decided by intersecting the sorted shingles.

Groups of thousands of near copies would make millions of pairs, so first
each set meets one other of every group it may belong to, in a few rounds;
after that only pairs whose sets are still in different components remain.
The first one to meet is the set with the fewest shingles of its own: the
least edited copy is linked with nearly all that have any link in the group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from caseload.llm.common import broadcast_if_small, free_name, mix, read_table, split_words, stored

WORDS = 5
#: Sets are linked if LINK[1] * intersection >= LINK[0] * union.
LINK = (3, 4)
#: Slots of the sketch that tells rare shingles from frequent ones.
SLOTS = 1 << 22
#: Fewest and most rounds in which each set meets one other of every group.
ROUNDS = 2, 8
_AT_ONCE = 2000


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each distinct run of five words; a shorter text is one run."""
    doc, code, hashes = split_words(texts)
    if not len(doc):
        return doc, np.zeros(0, np.uint64)
    word = hashes[code]
    n = np.bincount(doc, minlength=len(texts))
    place = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
    whole = np.minimum(n, WORDS)
    value = np.zeros(len(doc), np.uint64)
    for step in range(WORDS):  # words beyond the end of a short text leave its run as it is
        ahead = np.concatenate([word[step:], np.zeros(step, np.uint64)])[:len(word)]
        value = np.where(step < whole[doc], mix(value, ahead), value)
    begins = place <= n[doc] - whole[doc]
    doc, value = doc[begins], value[begins]
    order = np.lexsort((value, doc))
    doc, value = doc[order], value[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
    return doc[new], value[new]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(k, _AT_ONCE) for batch in batches for k in range(0, batch.num_rows, _AT_ONCE))


def shingle_order(docs: DataFrame) -> np.ndarray:
    """For each slot of hashes, how many shingles fall into it (65,535 at most): the order of shingles, rarest first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int32)
        for part in _parts(batches):
            slots, times = np.unique(shingles(part["text"])[1] % np.uint64(SLOTS), return_counts=True)
            counts[slots.astype(np.int64)] += times.astype(np.int32)
        parts = np.minimum(counts, 255).astype(np.uint8).reshape(64, -1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(64, dtype=np.int32)), pa.array([p.tobytes() for p in parts])],
                                         names=["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(SLOTS // 64, np.int64)
        for x in table["counts"]:
            total += np.frombuffer(x.as_buffer(), np.uint8)
        return pa.table({"part": table["part"][:1], "counts": [np.minimum(total, 65535).astype(np.uint16).tobytes()]})

    rows = (docs.select("text").mapInArrow(count, "part int, counts binary").groupBy("part")
            .applyInArrow(add, "part int, counts binary").collect())  # 64 rows of SLOTS / 64 counts
    if not rows:
        return np.zeros(SLOTS, np.uint16)
    return np.concatenate([np.frombuffer(r.counts, np.uint16) for r in sorted(rows, key=lambda r: r.part)])


def _nodes(value: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Hash of each set, whatever the order of its members; ``n`` has the sizes."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value, np.uint64(77)))])
    ends = np.cumsum(n)
    return mix(sums[ends] - sums[ends - n], n.astype(np.uint64)).view(np.int64)


def _bitmap(members: np.ndarray) -> tuple[int, bytes]:
    """Hashed bitmap with two to four bits for each member: sets of one size band have one width."""
    width = 1 << max(6, int(2 * len(members) - 1).bit_length())
    bits = np.zeros(width, np.uint8)
    bits[(members >> np.uint64(20)) % np.uint64(width)] = 1
    return width, np.packbits(bits).tobytes()


def row_key() -> Column:
    """Names a row also where ids repeat or are missing; rows with one key are copies of each other."""
    return F.xxhash64("doc_id", "text")


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row`` (its key), ``n_shingles``, ``node`` (hash of the set), its bitmap (``width``, ``bits``) and ``first``,
    the shingles of which a match has to share one."""
    frequency = shingle_order(docs)
    least, of = LINK

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            doc, value = shingles(part["text"])
            order = np.lexsort((value, frequency[value % np.uint64(SLOTS)], doc))
            value = value[order]
            n = np.bincount(doc, minlength=part.num_rows)
            begins = np.cumsum(n) - n
            needed = np.where(n > 0, n - -(-n * least // of) + 1, 0)
            first = np.arange(len(doc)) - np.repeat(begins, n) < np.repeat(needed, n)
            node = _nodes(value, n)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(needed))).astype(np.int32)),
                                             pa.array(value[first].view(np.int64)))
            width, bits = zip(*map(_bitmap, np.split(value, begins[1:])))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["row"], pa.array(n), pa.array(node, mask=n == 0), pa.array(width, pa.int32()), pa.array(bits), lists],
                names=["doc_id", "row", "n_shingles", "node", "width", "bits", "first"])

    return stored(docs.select("doc_id", row_key().alias("row"), "text").mapInArrow(
        sign, "doc_id long, row long, n_shingles long, node long, width int, bits binary, first array<long>"), "signatures")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (one of its nodes) for the ends of ``edges`` (``a``, ``b``).

    In each round every node joins the neighbour that comes first in a fresh
    random order, and the edges are drawn anew between what is left; their
    number falls by a constant factor, whatever the shape.
    """
    ends = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    joined, seed = None, 0
    while True:
        rank = F.xxhash64("b", F.lit(seed))
        nearest = ends.groupBy("a").agg(F.min(F.struct(rank.alias("rank"), "b")).alias("least"))
        own = F.struct(F.xxhash64("a", F.lit(seed)).alias("rank"), F.col("a").alias("b"))
        step = stored(nearest.select("a", F.least("least", own)["b"].alias("to")), "joins")
        joined = step.select(F.col("a").alias("node"), F.col("to").alias("component")) if joined is None else stored(
            joined.join(step, F.col("component") == F.col("a"), "left").select("node", F.coalesce("to", "component").alias("component")),
            "components")
        ends = stored(ends.join(step, "a").select(F.col("to").alias("a"), "b")
                      .join(step.select(F.col("a").alias("b"), F.col("to").alias("_b")), "b")
                      .select("a", F.col("_b").alias("b")).where("a <> b").distinct(), "edges")
        if ends.isEmpty():
            return joined
        seed += 1


def _members(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and its sorted shingles (``members``), from the row that stands for it."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            doc, value = shingles(part["text"])
            n = np.bincount(doc, minlength=part.num_rows)
            members = [m.tobytes() for m in np.split(value, np.cumsum(n)[:-1])]
            yield pa.RecordBatch.from_arrays([part["node"], pa.array(members, pa.binary())], names=["node", "members"])

    texts = docs.select(row_key().alias("row"), "text").join(broadcast_if_small(stored(nodes, "compared")), "row")
    members = stored(texts.select("node", "text").mapInArrow(build, "node long, members binary"), "members")
    return members.dropDuplicates(["node"])  # the row may be there several times


def _may_link(overlap: Column | np.ndarray, a, b):
    return LINK[1] * overlap >= LINK[0] * (a + b - overlap)


def linked(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets are alike enough."""
    def side(sets: DataFrame, name: str, *columns: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_a, size_b, width_a, width_b = (batch[c].to_numpy() for c in ("n_a", "n_b", "width_a", "width_b"))
            keep = np.zeros(batch.num_rows, bool)
            tiles, tile = np.unique(np.stack([width_a, width_b]), axis=1, return_inverse=True)
            for k, (wide_a, wide_b) in enumerate(tiles.T):
                rows = np.flatnonzero(tile.ravel() == k)
                a, b = (np.frombuffer(b"".join(batch[c].take(pa.array(rows)).to_pylist()), np.uint8).reshape(len(rows), -1)
                        for c in ("bits_a", "bits_b"))
                narrow = min(a.shape[1], b.shape[1])  # a wider bitmap folds onto the narrower
                a, b = (np.bitwise_or.reduce(x.reshape(len(rows), -1, narrow), axis=1) for x in (a, b))
                most = np.minimum(size_a[rows] - np.bitwise_count(a & ~b).sum(axis=1, dtype=np.int64),
                                  size_b[rows] - np.bitwise_count(b & ~a).sum(axis=1, dtype=np.int64))
                keep[rows] = _may_link(most, size_a[rows], size_b[rows])
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["members_a"], batch["members_b"]):
                a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(a, b), len(a) - 1)
                keep.append(bool(_may_link(int((a[at] == b).sum()), len(a), len(b))))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    light = ("n", "width", "bits")
    near = stored(pairs.join(side(sets, "a", *light), "a").join(side(sets, "b", *light), "b").mapInArrow(
        bound, "a long, b long"), "near-pairs")
    both = near.select(F.col("a").alias("node")).union(near.select("b")).distinct()
    full = _members(docs, sets.select("node", "row").join(both, "node"))
    return near.join(side(full, "a", "members"), "a").join(side(full, "b", "members"), "b").mapInArrow(
        decide, "a long, b long").distinct()


def merged(labels: DataFrame, links: DataFrame, rank: Callable[[str], Column]) -> DataFrame:
    """``labels`` (``node``, ``label``) after the label of each link's ``a`` has moved to that of its ``b``.

    ``b``'s label has the lower ``rank``, so moves never run in a circle.  Long
    chains of moves are followed for a few steps only: labels tell which sets
    surely belong together, not all that do.
    """
    ends = (links.join(labels.select(F.col("node").alias("a"), "label"), "a")
            .join(labels.select(F.col("node").alias("b"), F.col("label").alias("to")), "b"))
    moves = ends.groupBy("label").agg(F.min_by("to", rank("to")).alias("to"))
    for _ in range(2):
        moves = stored(moves, "moves")
        onward = moves.select(F.col("label").alias("to"), F.col("to").alias("on"))
        moves = moves.join(onward, "to", "left").select("label", F.coalesce("on", "to").alias("to"))
    return stored(labels.join(moves, "label", "left").select("node", F.coalesce("to", "label").alias("label")), "labels")


def _grouped(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row``, ``n_shingles``, and of the row's group the smallest id (``least``) and the key of
    the row that has it (``first``); one row for each row.

    NULL and empty texts have no shingles and are linked with nothing.
    Equal sets are linked without being compared.
    """
    signed = signatures(docs)
    met = signed.where("node is not null").select("node", F.col("n_shingles").alias("n"), F.posexplode("first").alias("place", "shingle"))
    shared = met.groupBy("shingle").agg(F.min("node").alias("x"), F.max("node").alias("y")).where("x <> y").select("shingle")
    met = stored(met.join(shared, "shingle").distinct(), "shared-shingles")
    one = F.min(F.struct("row", F.col("n_shingles").alias("n"), "width", "bits")).alias("one")
    sets = stored(signed.where("node is not null").groupBy("node").agg(one).select("node", "one.*"), "sets")
    # A label is the set it started from, after the number of that set's first shingles that no other set has.
    own = F.floor(F.first("n") * (1 - LINK[0] / LINK[1])) + 1 - F.count(F.lit(1))
    labels = stored(met.groupBy("node").agg(own.alias("own")).select("node", F.struct("own", "node").alias("label")), "labels")
    links = None

    def labelled() -> DataFrame:
        """Shared shingles whose sets are not yet known to be in one component."""
        rows = met.join(labels, "node")
        split = rows.groupBy("shingle").agg(F.min("label.node").alias("x"), F.max("label.node").alias("y")).where("x <> y").select("shingle")
        return stored(rows.join(split, "shingle"), "open-shingles")

    band = F.floor(F.log("n") / F.log(F.lit(LINK[1] / LINK[0])))

    def pays(rows: DataFrame) -> bool:
        """Whether the last round joined a good part of what is open, and many pairs are left."""
        n, pairs = rows.groupBy("shingle", band).count().agg(F.sum("count"), F.sum(F.col("count") * F.col("count"))).first()
        return (pairs or 0) > 4 * (n or 0) and 1000 * new.count() > n

    fewest, most = ROUNDS

    def rank(label: str) -> Column:
        """Sets with the fewest shingles of their own come first; after the first rounds the order is random."""
        return F.col(label) if seed < fewest else F.xxhash64(label, F.lit(seed))

    seed, last = 0, False
    while not last:
        rows = labelled()
        last = seed >= most or seed >= fewest and not pays(rows)
        if not last:
            one = F.struct(F.col("node").alias("b"), F.col("label").alias("other"))
            pivot = rows.groupBy("shingle", band.alias("band")).agg(
                F.min_by(one, F.struct(rank("label"), F.xxhash64("node", F.lit(seed)))).alias("pivot"))
            tried = (rows.withColumn("band", band).join(pivot, ["shingle", "band"]).select("node", "label", "pivot.*").where("label <> other")
                     .groupBy("node", "b").count().groupBy(F.col("node").alias("a")).agg(F.max_by("b", F.struct("count", "b")).alias("b")))
        else:
            a, b = (rows.select("shingle", *[F.col(c).alias(f"{c}_{s}") for c in ("node", "n", "place", "label")]) for s in "ab")
            # Of a pair that links, the first shingle that both have leaves enough behind it on either side.
            behind = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
            tried = (a.join(b, "shingle").where("label_a < label_b").where(_may_link(behind, F.col("n_a"), F.col("n_b")))
                     .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())
        new = stored(linked(tried, sets, docs), "links")
        links = new if links is None else links.unionByName(new)
        labels = labels if last else merged(labels, new, rank)
        seed += 1

    groups = components(links)
    named = signed.select("doc_id", "row", "n_shingles", "node").join(groups, "node", "left").withColumn(
        "label", F.coalesce("component", "node"))
    first = named.where("label is not null").groupBy("label").agg(
        F.min("doc_id").alias("least"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("first"))
    return named.join(first, "label", "left").select("doc_id", "row", "n_shingles", "least", "first")


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links; one row for each row."""
    return _grouped(docs).select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest id, or any if none has an id.

    Of rows with the same id and text one stays.  Texts without words are in no group and all stay.
    """
    rows = _grouped(docs).where("first is not null").groupBy("row").agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("n"))
    key = free_name(docs, "row")
    copies = stored(rows.where("row <> first or n > 1").select(F.col("row").alias(key), (F.col("row") == F.col("first")).alias("stays")),
                    "copies")
    keyed = docs.withColumn(key, row_key())
    once = keyed.join(copies.where("stays").select(key), key, "left_semi").dropDuplicates([key])
    return keyed.join(copies.select(key), key, "left_anti").unionByName(once).select(*docs.columns)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similar_groups(read_table(spark, folder, "documents"))
