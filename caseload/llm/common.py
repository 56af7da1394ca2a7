"""Pieces the text operators share: word arrays, hashing, blocks of documents, stored steps."""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from caseload.session import work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in shared storage and read it back.

    Cuts lineage; a lost executor costs a reread, not a recomputation.
    """
    path = f"{work_dir(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_blocks(docs: DataFrame, *columns: str, megabytes: float = 8) -> DataFrame:
    """``columns`` plus ``block``: documents dealt by hash to blocks of about that much text.

    The number of blocks follows the total size of the text, so one block
    always fits a task however large the table is.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / (megabytes * 2**20)))
    return docs.select(F.pmod(F.xxhash64(*columns), F.lit(blocks)).cast("int").alias("block"), *columns)


def broadcast_if_small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``df``, stored rows of a few numbers, marked for broadcast if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.count() <= rows else df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it: for a working column beside the caller's own."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def one_array(column: pa.ChunkedArray | pa.Array) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def split_words(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space, A-Z lower-cased; NULL is an empty text.

    Returns each word's text number, each word's code, and the 64-bit hash
    of each code.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(one_array(texts), "")))
    owner, flat = pc.list_parent_indices(lists), lists.flatten()
    real = pc.not_equal(flat, "")
    coded = flat.filter(real).dictionary_encode()
    hashes = hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    return owner.filter(real).to_numpy().astype(np.int64), coded.indices.to_numpy().astype(np.int64), hashes


def mix(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """Order-sensitive 64-bit combination of two hash arrays."""
    x = (a * np.uint64(0x9E3779B97F4A7C15)) ^ (b + np.uint64(0x632BE59BD9B4E019))
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))

