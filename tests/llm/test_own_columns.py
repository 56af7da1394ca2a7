"""Columns of the caller that are named like working columns come through unchanged. All texts are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from caseload.llm import language_id, mixing, personal_data, pieces, repeats, similarity_join

OWN = ["row", "_row", "read", "_read", "_source", "plan", "spans", "cuts", "begins", "node", "stays", "kind_no", "tokens", "Block", "component", "first"]
TEXTS = ["write to ann.lee@example.org about the garden and the old house", "the rain fell on the hills all day and the river rose", "",
         None, "call +44 20 7946 0958 before noon", "x" * 300 + " and so on"]


def encoded(docs):
    return pieces.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.mark.parametrize("job", [
    personal_data.redacted, similarity_join.without_copies, repeats.without_repeats, mixing.mix_sources, encoded,
    lambda docs: language_id.with_language(docs, language_id.fit(docs))],
    ids=["redaction", "near copies", "repeats", "mixing", "encoding", "language"])
def test_own_columns_stay(spark, job):
    rows = [(k, text, "en" if k % 2 else "de", "a") for k, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").select(
        "*", *[F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in OWN])
    found = job(docs).select("doc_id", *OWN).distinct().collect()
    assert len(found) >= 4
    assert all(r[name] == f"{name}{r.doc_id}" for r in found for name in OWN)


def test_redaction_is_the_same_with_spans_sent_or_joined(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    sent = sorted(personal_data.redacted(docs).collect())
    monkeypatch.setattr(personal_data, "_SPANS_TO_SEND", 0)
    assert sorted(personal_data.redacted(docs).collect()) == sent
    assert sent[0].text == "write to <EMAIL> about the garden and the old house" and sent[4].text == "call <PHONE> before noon"
