"""Encode texts into SentencePiece ids and decode them.

White space is marked and stays in front of its word, so a text is a list
of marked words, and few of them are distinct.  The distinct words of a
batch are sorted, which lays them out as a trie in depth-first order, and
the best segmentation is carried forward letter by letter: a word starts
from the states of the prefix that it shares with the word before.

The state of a prefix is the last piece of its segmentation.  In a merge
vocabulary (BPE) that piece is the one whose predecessor, the state at its
beginning, stays apart from it when both are merged from letters; exactly
one piece does, so the result is that of merging the whole word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType

from caseload.llm.common import read_table

MARK = "▁"
_BATCH = 7 << 20


class Pieces:
    """A vocabulary of merged pieces with byte fallback, read from a ``.model`` file."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback or proto.normalizer_spec.name != "identity":
            raise ValueError("the model has to be BPE with byte fallback and identity normalisation")
        self.ids = {p.piece: k for k, p in enumerate(proto.pieces) if p.type == 1}
        self.turn = {p.piece: -p.score for p in proto.pieces if p.type == 1}  # when a piece is merged
        self.byte_ids = {int(p.piece[3:5], 16): k for k, p in enumerate(proto.pieces) if p.type == 6}
        sizes = {}
        for piece in self.ids:
            sizes.setdefault(piece[-3:], set()).add(len(piece))
        self.sizes = {end: sorted(found | {1, 2}, reverse=True) for end, found in sizes.items()}  # by last letters
        values = [bytes([int(p.piece[3:5], 16)]) if p.type == 6 else p.piece.encode() if p.type == 1 else b"" for p in proto.pieces]
        self.values = pa.array(values, pa.large_binary())
        self.halves = lru_cache(None)(self._halves)
        self.whole = {piece for piece in self.ids if len(piece) == 1 or self.halves(piece)}
        self.apart = lru_cache(1 << 18)(self._apart)

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge gives ``piece``; None if merging its letters ends otherwise."""
        parts = list(piece)
        while len(parts) > 2:
            found = [(self.turn[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.turn]
            if not found:
                return None
            k = min(found)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return tuple(parts)

    def _apart(self, left: str, right: str) -> bool:
        """Whether both pieces still stand after merging the letters of both together.

        Goes back in time: undoes the later merge of the two, and looks
        whether the pieces at the seam would have been merged before it.
        """
        until = float("inf")
        while True:
            if self.turn.get(left + right, until) < until:
                return False
            a = self.turn[left] if len(left) > 1 else -1
            b = self.turn[right] if len(right) > 1 else -1
            if a == b == -1:
                return True
            if a > b:
                until, left = a, self.halves(left)[1]
            else:  # of equal pairs the left one goes first, so one at the seam comes before this merge
                until, right = b + 0.5, self.halves(right)[0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; ``words`` are distinct and sorted."""
        sizes, known, whole, apart, short = self.sizes.get, self.ids, self.whole, self.apart, (2, 1)
        out, before, last = [], "", [""]  # last[i]: last piece of the first i letters
        for word in words:
            same = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                same += 1
            del last[same + 1:]
            for end in range(same + 1, len(word) + 1):
                for size in sizes(word[end - 3:end] if end > 3 else word[:end], short):
                    start = end - size
                    if start < 0:
                        continue
                    piece = word[start:end]
                    if (size == 1 or piece in whole) and (not start or apart(last[start], piece)):
                        last.append(piece)
                        break
            before, end, ids = word, len(word), []
            while end:
                piece = last[end]
                if piece in known:
                    ids.append(known[piece])
                else:
                    ids += self.spelled(piece)[::-1]
                end -= len(piece)
            ids.reverse()
            out.append(ids)
        return out

    def spelled(self, letter: str) -> tuple[int, ...]:
        """Ids of the bytes of a letter that is no piece."""
        return tuple(self.byte_ids[b] for b in letter.encode())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text; NULL stays NULL and an empty text has none."""
        filled = pc.fill_null(texts, "")
        blank = pc.if_else(pc.equal(filled, ""), "", " ")
        words, sizes = split_marked(pc.replace_substring(pc.binary_join_element_wise(blank, filled, ""), " ", MARK))
        coded = words.dictionary_encode()
        words = coded.dictionary.to_pylist()
        order = sorted(range(len(words)), key=words.__getitem__)
        encoded = [None] * len(words)
        for k, ids in zip(order, self.encode_words([words[k] for k in order])):
            encoded[k] = ids
        ids = pa.array(encoded, pa.large_list(pa.int32())).take(coded.indices)
        lengths = np.concatenate(([0], np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False).astype(np.int64))))
        offsets = lengths[np.concatenate(([0], np.cumsum(sizes)))].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), ids.flatten(), mask=pc.is_null(texts))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of lists of ids; marks become blanks and the first one is dropped."""
        flat = ids.flatten()
        values = self.values.take(flat)
        ends = np.frombuffer(values.buffers()[1], np.int64)[values.offset:][:len(values) + 1] if len(values) else np.zeros(1, np.int64)
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        offsets = ends[np.concatenate(([0], np.cumsum(sizes)))]
        joined = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(offsets.tobytes()), values.buffers()[2] or pa.py_buffer(b""))
        text = pc.utf8_slice_codeunits(pc.replace_substring(joined, MARK, " "), 1)
        return pc.if_else(pc.is_null(ids), None, text).cast(pa.string())


def split_marked(texts: pa.StringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Words of all texts, and how many each text has.

    A word starts with its marks; a line end is a word.  The words lie in the
    memory of ``texts``, one after the other.
    """
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:ends[-1]]
    begins = np.zeros(len(data) + 3, bool)
    first, second, third = MARK.encode()
    marks = np.flatnonzero(data[:-2] == first)
    marks = marks[(data[marks + 1] == second) & (data[marks + 2] == third)]
    begins[marks] = np.diff(marks, prepend=-9) != 3  # of several marks the first
    lines = np.flatnonzero(data == ord("\n"))
    begins[lines] = begins[lines + 1] = True
    begins[ends] = True
    begins[:ends[0]] = False
    starts = np.flatnonzero(begins[:len(data)])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, ends[-1])), texts.buffers()[2] or pa.py_buffer(b""))
    return words, np.diff(np.searchsorted(starts, ends))


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with a few megabytes of text each, or one row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    cuts = np.unique(np.concatenate(([0], np.flatnonzero(np.diff(sizes // _BATCH)) + 1, [batch.num_rows])))
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with ``piece_ids``, ``n_pieces`` and ``exact``: whether decoding gives the text again.

    ``model`` is the path of a SentencePiece model file, which Spark sends to
    the executors.  A text that holds the mark U+2581 itself reads as a blank
    when decoded, so it isn't exact.  NULL gives NULL, 0 pieces, and is exact.
    """
    name = model.rsplit("/", 1)[-1]
    docs.sparkSession.sparkContext.addFile(model)
    columns = [c for c in docs.columns if c not in ("piece_ids", "n_pieces", "exact")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(name), "rb") as file:
            pieces = Pieces(file.read())
        for batch in batches:
            for part in slices(batch, "text"):
                ids = pieces.encode(part["text"])
                exact = pc.fill_null(pc.equal(pieces.decode(ids), part["text"]), True)
                counts = pc.fill_null(pc.list_value_length(ids), 0)
                yield pa.RecordBatch.from_arrays([part[c] for c in columns] + [ids, counts, exact],
                                                 names=columns + ["piece_ids", "n_pieces", "exact"])

    schema = docs.select(*columns).schema.add("piece_ids", ArrayType(IntegerType())).add("n_pieces", "integer").add("exact", "boolean")
    return docs.select(*columns).mapInArrow(encode, schema)


def decode_texts(rows: DataFrame, model: str) -> DataFrame:
    """``rows`` with ``text`` decoded from ``piece_ids``."""
    name = model.rsplit("/", 1)[-1]
    rows.sparkSession.sparkContext.addFile(model)
    columns = [c for c in rows.columns if c != "text"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(name), "rb") as file:
            pieces = Pieces(file.read())
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch[c] for c in columns] + [pieces.decode(batch["piece_ids"])], names=columns + ["text"])

    return rows.select(*columns).mapInArrow(decode, rows.select(*columns).schema.add("text", "string"))


def encoded_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Every document as ids of the vocabulary in ``model`` (default: the one in ``TOKENIZER_DIR``)."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), model).drop("text")
