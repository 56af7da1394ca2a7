"""The best documents for many queries at once, ranked by the words they share.

Texts are read once: only the words that some query asks for are kept of each.
Then each task takes its documents a few at a time.  For every query it builds
a bit mask of the query's terms that a document has and groups the documents
by mask.  A mask bounds the score of all its documents from above, so masks
are taken from the highest bound down, and a query is done when no bound left
reaches its worst score kept so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseload.llm.common import one_array, read_table, stored

# Terms of queries that are searched for in one pass over the documents; more queries take more passes.
TERMS_AT_ONCE = 500_000

# Bytes of text, or words found, that a task works on at a time.
BYTES_AT_ONCE, WORDS_AT_ONCE = 8 * 2**20, 1_000_000

# Results of that many tasks are merged before all are.
MERGED_TASKS = 256

# ASCII letters in lower case, digits and all bytes of other characters stay; the rest separates terms.
_LETTERS = np.frombuffer(bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32
                               for b in range(256)), np.uint8)

NO_ID = np.iinfo(np.int64).max  # sorts documents without an id behind all others


def _slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Neighbouring rows whose sizes add up to about ``limit`` at most; a larger row comes alone."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + limit, side="right")))
        yield slice(start, end)
        start = end


def terms_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Number of the text and term, for each term of each text; NULL has none."""
    texts = pc.fill_null(one_array(texts), "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = _LETTERS[np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]]
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data))
    lists = pc.split_pattern(plain, " ")
    owner, terms = pc.list_parent_indices(lists), lists.flatten()
    real = pc.not_equal(terms, "")
    return owner.filter(real).to_numpy().astype(np.int64), terms.filter(real)


def _query_terms(batches):
    for batch in batches:
        owner, terms = terms_of(batch["text"])
        yield pa.RecordBatch.from_arrays([batch["item_id"].take(pa.array(owner)), terms.cast(pa.string())], ["item_id", "term"])


def _found(vocabulary):
    """For each document with a term: how many it has, and which ones of the vocabulary how often."""
    def found(batches):
        known = pa.array(vocabulary.value, pa.large_string())
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            for part in _slices(sizes, BYTES_AT_ONCE):
                rows = batch.slice(part.start, part.stop - part.start)
                owner, terms = terms_of(rows["text"])
                n = np.bincount(owner, minlength=len(rows))
                ids = pc.fill_null(pc.index_in(terms, known), -1).to_numpy()
                pairs, times = np.unique(owner[ids >= 0] * len(known) + ids[ids >= 0], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(len(rows) + 1) * len(known)).astype(np.int32))
                columns = [rows["doc_id"], pa.array(n), pa.ListArray.from_arrays(offsets, pa.array((pairs % len(known)).astype(np.int32))),
                           pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32)))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "times"]).filter(pa.array(n > 0))
    return found


class _Best:
    """The ``k`` best documents of one query so far, equal scores by smaller id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate((self.scores, scores)), np.concatenate((self.ids, ids))
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]

    @property
    def least(self) -> int:
        """A score below this cannot enter."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.k else 1


def _grouped(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows that puts equal masks together, and where each distinct one starts in it."""
    order = np.lexsort(masks.T)
    ordered = masks[order]
    new = np.ones(len(order), bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    return order, np.flatnonzero(new)


class _Documents:
    """Some documents and the parts that their words add to scores, by document and by term."""

    def __init__(self, ids, n, terms, times, n_docs: int, n_terms: int):
        self.ids = ids
        sizes = pc.list_value_length(terms).to_numpy(zero_copy_only=False).astype(np.int64)
        self.starts = np.concatenate(([0], np.cumsum(sizes)))
        self.term, times = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(len(ids)), sizes)
        length = 50 + 50 * n.astype(np.int64) * n_docs // n_terms
        self.part = 1_000_000_000 * times // (1000 * times + 20 * length[owner])
        order = np.argsort(self.term, kind="stable")
        self.by_term = owner[order]
        self.present, firsts = np.unique(self.term[order], return_index=True)
        self.bounds = np.append(firsts, len(order))
        self.most = np.maximum.reduceat(self.part[order], firsts) if len(firsts) else firsts

    def scores(self, docs: np.ndarray, weight: np.ndarray) -> np.ndarray:
        sizes = self.starts[docs + 1] - self.starts[docs]
        begins = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.starts[docs] - begins, sizes)
        return np.add.reduceat(weight[self.term[at]] * self.part[at], begins)

    def search(self, terms: np.ndarray, weight: np.ndarray, best: _Best) -> None:
        """Enter the documents that belong among the best for ``terms``; ``weight`` is 0 for all others."""
        places = np.searchsorted(self.present, terms)
        places = places[(places < len(self.present)) & (self.present[np.minimum(places, len(self.present) - 1)] == terms)]
        masks = np.zeros((len(self.ids), len(places) // 64 + 1), np.uint64)
        for bit, place in enumerate(places):
            masks[self.by_term[self.bounds[place]:self.bounds[place + 1]], bit // 64] |= np.uint64(1 << bit % 64)
        docs = np.flatnonzero(masks.any(axis=1))
        if not len(docs):
            return
        order, firsts = _grouped(masks[docs])
        distinct = masks[docs[order[firsts]]]
        most = np.zeros(len(distinct), np.int64)
        for bit, place in enumerate(places):
            has = distinct[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1)
            most += has.astype(np.int64) * (weight[self.present[place]] * self.most[place])
        ends, step, done = np.append(firsts[1:], len(order)), best.k, 0
        ranked = np.argsort(-most, kind="stable")
        while done < len(ranked) and most[ranked[done]] >= best.least:
            group = ranked[done:done + step]
            group = group[most[group] >= best.least]
            chosen = docs[np.concatenate([order[firsts[g]:ends[g]] for g in group])]
            scores = self.scores(chosen, weight)
            good = scores >= best.least
            best.add(scores[good], self.ids[chosen[good]])
            done, step = done + step, 2 * step


def _ranked(query, k: int):
    def ranked(batches):
        items, weights, n_docs, n_terms = query.value
        best, weight = [_Best(k) for _ in items], np.zeros(len(weights), np.int64)
        for batch in batches:
            for part in _slices(pc.list_value_length(batch["terms"]).to_numpy(zero_copy_only=False), WORDS_AT_ONCE):
                rows = batch.slice(part.start, part.stop - part.start)
                docs = _Documents(pc.fill_null(rows["doc_id"], NO_ID).to_numpy(), rows["n"].to_numpy(), rows["terms"], rows["times"],
                                  n_docs, n_terms)
                if len(docs.term):
                    for (_, terms), found in zip(items, best):
                        weight[terms] = weights[terms]
                        docs.search(terms, weight, found)
                        weight[terms] = 0
        for (item, _), found in zip(items, best):
            ids = pa.array(found.ids, mask=found.ids == NO_ID)
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), ids, pa.array(found.scores)],
                                             ["item_id", "doc_id", "score"])
    return ranked


def _best_rows(rows: DataFrame, k: int, *groups: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """For each item the ``k`` documents (doc_id, text) with the highest score above 0.

    ``items`` has item_id and text; rows that share an item_id are one item
    with the terms of all.  Terms are runs of letters and digits, and of any
    characters beyond ASCII; A-Z count as a-z.  A term weighs the more the
    fewer documents have it, and repeats count the less the longer a document
    is (all in integers, so results are exact).  Returns item_id, rank, doc_id
    and score; equal scores go by smaller doc_id, without one last.  NULL and
    empty texts are no documents and find none; each repeated row counts.
    """
    spark = docs.sparkSession
    asked = stored(items.select(F.col("item_id").cast("long"), "text").mapInArrow(_query_terms, "item_id long, term string").distinct(),
                   "search-terms")
    passes = asked.count() // TERMS_AT_ONCE + 1
    results = None
    for number in range(passes):
        wanted = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toArrow()
        coded = one_array(wanted["term"]).dictionary_encode()
        vocabulary = coded.dictionary.to_pylist()
        found = stored(docs.select("doc_id", "text").mapInArrow(
            _found(spark.sparkContext.broadcast(vocabulary)), "doc_id long, n long, terms array<int>, times array<int>"), "search-documents")
        n_docs, n_terms = found.agg(F.count(F.lit(1)), F.sum("n")).first()
        weights = np.zeros(len(vocabulary), np.int64)
        for term, holding in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
        terms: dict = {}
        for item, term in zip(wanted["item_id"].to_pylist(), coded.indices.to_pylist()):
            terms.setdefault(item, []).append(term)
        query = [(item, np.sort(np.array(ids))) for item, ids in terms.items()]
        best = found.mapInArrow(_ranked(spark.sparkContext.broadcast((query, weights, n_docs, n_terms)), k),
                                "item_id long, doc_id long, score long")
        some = _best_rows(best.withColumn("tasks", F.floor(F.spark_partition_id() / MERGED_TASKS)), k, "item_id", "tasks")
        rows = _best_rows(some.drop("rank"), k, "item_id").select("item_id", "rank", "doc_id", "score")
        results = rows if results is None else results.unionByName(rows)
    return results


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each item of ``benchmark``: where to look for leaked test questions."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
