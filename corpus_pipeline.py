"""From raw documents to token ids: keep readable text once, redact it, mix sources and encode.

``STAGES`` are applied in order.  Each takes (spark, docs, folder of tables)
and its result is stored before the next one reads it.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from caseload.llm import language_id, mixing, personal_data, pieces, similarity_join
from caseload.llm.common import read_table, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters, and those mostly made of letter groups that no learned language has.

    Texts in several languages stay, and so do all lettered texts if no language is given to learn from.
    """
    read = language_id.with_language(docs, language_id.fit(docs))
    return read.where("known >= 0.5").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop near copies: of each group of similar texts the row with the smallest id stays."""
    return similarity_join.without_copies(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace mail and IP addresses, card and phone numbers by their kind."""
    return personal_data.redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that sources get their target weights; some leave, others come several times."""
    return mixing.mix_sources(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, by the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return pieces.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).drop("text")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-copy removal", keep_one_of_each_group),
    ("personal-data redaction", redact_personal_data),
    ("source mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the table ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
