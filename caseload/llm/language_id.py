"""Language of each word and text by a linear-chain conditional random field.

Features of a word are its byte n-grams with marked ends (so that prefixes
and suffixes count apart) and the whole word as a lexicon entry.  Learned
transitions tie neighbours together.  Forward-backward gives each word the
probability of each language; a text has the language with the largest
expected share of its words.

The field is fitted on a bounded sample of labelled texts, cut into pieces
that are strung together across languages, so that transitions are those of
code-switched text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from caseload.llm.common import free_name, one_array, read_table

#: Labelled texts of each language to learn from at most.
SAMPLE = 60
SLOTS = 1 << 16
_PIECE, _CHAIN, _ROUNDS = 20, 6, 20


class _Text:
    """Words of some texts: ``doc`` and ``code`` of each word, features of each distinct one."""

    def __init__(self, texts: pa.Array):
        lists = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
        flat, owner = lists.flatten(), pc.list_parent_indices(lists)
        real = pc.not_equal(flat, "")
        coded = flat.filter(real).dictionary_encode()
        self.doc, self.code = owner.filter(real).to_numpy().astype(np.int64), coded.indices.to_numpy()
        marked = pc.binary_join_element_wise("\x02", coded.dictionary, "\x03", "").cast(pa.large_binary())
        starts = np.frombuffer(marked.buffers()[1], np.int64)[marked.offset:][: len(marked) + 1]
        data = np.frombuffer(marked.buffers()[2] or b"", np.uint8)[starts[0]:starts[-1]].astype(np.uint32)
        self.starts = starts[:-1] - starts[0]
        self.sizes = np.diff(starts)
        left = np.repeat(self.starts + self.sizes, self.sizes) - np.arange(len(data))
        self.slots, rolling = [], np.zeros(len(data), np.uint32)
        for n in range(1, 5):  # slot 0 stays empty: n-grams that would leave the word
            rolling = rolling * np.uint32(0x01000193) ^ np.append(data[n - 1:], np.zeros(n - 1, np.uint32))[:len(data)]
            spread = (rolling + np.uint32(n)) * np.uint32(0x9E3779B1)
            self.slots.append(np.where(left >= n, 1 + (spread >> np.uint32(8)) % np.uint32(SLOTS - 1), 0).astype(np.int32))
        place = np.arange(len(data)) - np.repeat(self.starts, self.sizes)
        powers = (data + np.uint32(1)) * (place.astype(np.uint32) * np.uint32(0x85EBCA77) + np.uint32(0xC2B2AE3D))
        whole = np.add.reduceat(powers, self.starts) if len(self.starts) else powers
        self.word = (1 + ((whole * np.uint32(0x9E3779B1)) >> np.uint32(8)) % np.uint32(SLOTS - 1)).astype(np.int32)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Score of each language for each distinct word."""
        if not len(self.starts):
            return np.zeros((0, weights.shape[1]), weights.dtype)
        return weights[self.word] + np.add.reduceat(sum(weights[s] for s in self.slots), self.starts, axis=0)

    def known(self, weights: np.ndarray) -> np.ndarray:
        """Share of each distinct word's n-grams that have weights."""
        if not len(self.starts):
            return np.zeros(0)
        seen = weights.any(axis=1)
        found, every = (np.add.reduceat(sum(x.astype(np.int64) for x in each), self.starts)
                        for each in ([seen[s] for s in self.slots], [s > 0 for s in self.slots]))
        return found / every

    def gradient(self, by_word: np.ndarray) -> np.ndarray:
        spread = np.repeat(by_word, self.sizes, axis=0)
        columns = [np.bincount(self.word, by_word[:, k], SLOTS) + sum(np.bincount(s, spread[:, k], SLOTS) for s in self.slots)
                   for k in range(by_word.shape[1])]
        out = np.stack(columns, axis=1)
        out[0] = 0
        return out


def forward_backward(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label for each word, and the expected moves between labels.

    ``scores`` holds the words of all chains, one after another; chains
    advance together, longest first, and each drops out at its end.
    """
    order = np.argsort(-lengths, kind="stable")
    at = (np.cumsum(lengths) - lengths)[order]
    steps = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths[order], -np.arange(steps), side="left")  # chains longer than t
    local = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12
    step, forward = np.exp(moves), np.empty_like(local)
    now = np.ones((len(lengths), scores.shape[1]), local.dtype)
    for t in range(steps):
        n = active[t]
        now = local[at[:n] + t] * (now[:n] @ step if t else 1)
        now /= now.sum(axis=1, keepdims=True)
        forward[at[:n] + t] = now
    out, pairs = forward.copy(), np.zeros_like(step)
    back = np.ones((0, scores.shape[1]), local.dtype)
    for t in range(steps - 2, -1, -1):
        n = active[t + 1]
        full = np.ones((n, scores.shape[1]), local.dtype)
        full[:len(back)] = back
        ahead = local[at[:n] + t + 1] * full
        here = forward[at[:n] + t]
        back = ahead @ step.T
        scale = (here * back).sum(axis=1, keepdims=True)
        pairs += step * (here.T @ (ahead / scale))
        back /= back.max(axis=1, keepdims=True)
        joint = here * back
        out[at[:n] + t] = joint / joint.sum(axis=1, keepdims=True)
    return out, pairs


class LanguageField:
    """Weights of the features and moves for ``labels``."""

    def __init__(self, labels: list[str], weights: np.ndarray, moves: np.ndarray):
        self.labels, self.weights, self.moves = labels, weights, moves

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Expected share of each language among the words of each text, and how much of the words is known
        from any language, 0 to 1; all are 0 for texts without words."""
        text = _Text(texts)
        lengths = np.bincount(text.doc, minlength=len(texts))
        if not len(text.doc):
            return np.zeros((len(texts), len(self.labels))), np.zeros(len(texts))
        each, _ = forward_backward(text.scores(self.weights)[text.code], lengths, self.moves)
        sums = np.stack([np.bincount(text.doc, each[:, k], len(texts)) for k in range(len(self.labels))], axis=1)
        known = np.bincount(text.doc, text.known(self.weights)[text.code], len(texts))
        return sums / np.maximum(lengths, 1)[:, None], known / np.maximum(lengths, 1)


def fit(labelled: DataFrame, sample: int = SAMPLE) -> LanguageField:
    """Learn from ``text`` and ``lang``: ``sample`` texts of each language at most, taken by hash."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text", "doc_id"))
    rows = (labelled.where("text is not null and lang is not null").withColumn("_at", F.row_number().over(order))
            .where(F.col("_at") <= sample).select("lang", "text").toArrow().sort_by([("lang", "ascending"), ("text", "ascending")]))
    labels = sorted(set(rows["lang"].to_pylist()))
    if not labels:
        return LanguageField([], np.zeros((SLOTS, 0), np.float32), np.zeros((0, 0), np.float32))
    text, random = _Text(one_array(rows["text"])), np.random.default_rng(5)
    truth = np.array([labels.index(x) for x in rows["lang"].to_pylist()])[text.doc]
    first = np.searchsorted(text.doc, text.doc)  # where each word's text begins
    piece = np.unique(text.doc * (1 << 32) + (np.arange(len(text.doc)) - first) // _PIECE, return_inverse=True)[1]
    rank = random.permutation(piece.max(initial=-1) + 1)
    words = np.argsort(rank[piece], kind="stable")
    lengths = np.bincount(rank[piece] // _CHAIN)
    code, truth = text.code[words], truth[words]
    inner = np.ones(len(words), bool)
    inner[(np.cumsum(lengths) - lengths)[lengths > 0]] = False  # words that have one before them in their chain
    seen_moves = np.zeros((len(labels), len(labels)))
    np.add.at(seen_moves, (truth[np.flatnonzero(inner) - 1], truth[inner]), 1)
    # languages weigh alike, however much text each has
    rare = len(words) / (len(labels) * np.maximum(np.bincount(truth, minlength=len(labels)), 1))
    weights, moves = np.zeros((SLOTS, len(labels))), np.zeros((len(labels), len(labels)))
    past, past_moves = np.full(weights.shape, 1e-3), np.full(moves.shape, 1e-3)
    for _ in range(_ROUNDS):
        each, pairs = forward_backward(text.scores(weights)[code], lengths, moves)
        each[np.arange(len(words)), truth] -= 1
        each *= rare[truth][:, None]
        by_word = np.stack([np.bincount(code, each[:, k], len(text.starts)) for k in range(len(labels))], axis=1)
        slope = text.gradient(by_word) / len(words) + 1e-6 * weights
        past += slope ** 2
        weights -= 0.1 * slope / np.sqrt(past)
        slope = (pairs - seen_moves) / len(words) + 1e-4 * moves
        past_moves += slope ** 2
        moves -= 0.2 * slope / np.sqrt(past_moves)
    return LanguageField(labels, weights.astype(np.float32), moves.astype(np.float32))


def with_language(docs: DataFrame, field: LanguageField, texts_at_once: int = 1500) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score``, the expected share of its words in that language, and ``known``,
    how much of its words was seen in any language.

    Texts that are NULL or have no letter are ``und`` with score 0, and so
    is every text if nothing was learned.  ``known`` is NULL without letters,
    and 1 for lettered texts if nothing was learned.
    """
    columns = [c for c in docs.columns if c not in ("lang_pred", "score", "known")]
    read = free_name(docs, "read")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, texts_at_once) for k in range(0, batch.num_rows, texts_at_once)):
                texts = part[read]
                lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                shares, known = field.shares(texts) if field.labels else (np.zeros((len(texts), 1)), np.ones(len(texts)))
                known = pa.array(known, pa.float64(), mask=~lettered)
                lettered &= shares.any(axis=1)
                names = np.array(field.labels or ["und"], object)[shares.argmax(axis=1)]
                kept = [part[c] for c in columns]
                yield pa.RecordBatch.from_arrays(
                    kept + [pa.array(np.where(lettered, names, "und"), pa.string()),
                            pa.array(np.where(lettered, np.minimum(shares.max(axis=1), 1), 0.0), pa.float64()), known],
                    names=columns + ["lang_pred", "score", "known"])

    plain = docs.select(*columns).schema.add("lang_pred", "string").add("score", "double").add("known", "double")
    return docs.select(*columns, F.col("text").alias(read)).mapInArrow(predict, plain)


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from labelled documents outside the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    field = fit(docs.where(~held_out()))
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return with_language(rows, field).select("doc_id", "held_out", "lang_pred", "score")
