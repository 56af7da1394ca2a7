"""Ranked search and the dataset manifest against brute force. All texts are made up for the test."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseload.llm import manifest, ranked_search

RANDOM = random.Random(5)
WORDS = [f"w{i}" for i in range(90)] + ["Été", "ÀB", "naïve", "日本"]
LONG = " ".join(RANDOM.choices(WORDS, k=20_000))
TEXTS = [None, "", " .,\x00\t", "w1", "W1,w1", LONG, LONG,
         *[RANDOM.choice([" ", "-", "\n"]).join(RANDOM.choices(WORDS, k=RANDOM.randint(1, 60))) for _ in range(300)]]
DOCS = [(i * 3, t) for i, t in enumerate(TEXTS)] + [(6, "w2 w3 w4"), (None, "w1 w2 w3"), (None, "w5 été")]
ITEMS = [(1, "w1 w2 w3"), (2, " ".join(WORDS[:80])), (3, None), (4, "absent"), (5, "w1"), (5, "W2"), (6, "ÉTÉ été w5"), (7, "w1 w1 w1 absent")]


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute_search(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    for item, wanted in asked.items():
        scores = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in wanted if c[t])
            if score > 0:
                scores.append((-score, i is None, i))
        for rank, (score, _, i) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k], 1):
            yield item, rank, i, -score


@pytest.mark.parametrize("k, at_once", [(5, 10**6), (50, 700)])
def test_search_equals_brute_force(spark, documents, monkeypatch, k, at_once):
    monkeypatch.setattr(ranked_search, "WORDS_AT_ONCE", at_once)
    docs = documents(DOCS).repartition(3).withColumn("item_id", F.lit(1)).withColumn("terms", F.lit("own"))
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = [tuple(r) for r in ranked_search.search(docs, items, k).collect()]
    assert sorted(got, key=str) == sorted(brute_search(DOCS, ITEMS, k), key=str)


def test_search_in_several_passes_and_over_nothing(spark, documents, monkeypatch):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", 40)
    got = [tuple(r) for r in ranked_search.search(documents(DOCS), items, 3).collect()]
    assert sorted(got, key=str) == sorted(brute_search(DOCS, ITEMS, 3), key=str)
    assert ranked_search.search(documents([]), items).count() == 0
    assert ranked_search.search(documents(DOCS), items.limit(0)).count() == 0


def test_masks_leave_most_documents_out():
    """A rare term among common ones: documents without it are bounded below those with it."""
    import pyarrow as pa
    n = 5000
    lists = pa.array([[0, 1] if i % 100 == 0 else [0] for i in range(n)], pa.list_(pa.int32()))
    docs = ranked_search._Documents(np.arange(n), np.full(n, 10), lists, pa.array([[1] * len(x) for x in lists], pa.list_(pa.int32())), n, 10 * n)
    scored, plain = [], docs.scores
    docs.scores = lambda chosen, weight: scored.append(len(chosen)) or plain(chosen, weight)
    best = ranked_search._Best(10)
    docs.search(np.array([0, 1]), np.array([10, 4000]), best)
    first = sum(scored)
    docs.search(np.array([0]), np.array([10, 0]), best)
    assert best.ids.tolist() == list(range(0, 1000, 100)) and sum(scored) == first


def joined(*digests):
    return sha256("".join(digests).encode()).hexdigest()


def levels(digests):
    out = [digests]
    while len(out[-1]) > 1:
        out.append([joined(*out[-1][i:i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def siblings(tree, place):
    for nodes in tree[:-1]:
        if place ^ 1 < len(nodes):
            yield nodes[place ^ 1]
        place >>= 1


def brute_manifest(rows):
    def leaf(row):
        return joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(row), row))
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: levels([g[2] for g in sorted(groups[lang], key=lambda g: g[:3])]) for lang in names}
    top = levels([trees[lang][-1][0] for lang in names])
    for at, lang in enumerate(names):
        for place, (_, _, digest, row) in enumerate(sorted(groups[lang], key=lambda g: g[:3])):
            proof = [*siblings(trees[lang], place), *siblings(top, at)]
            changed = row[0] is not None and row[3] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0
            yield row[0], digest, trees[lang][-1][0], top[-1][0], joined(*proof), not changed


@pytest.mark.parametrize("block", [2, 13])
def test_manifest_equals_brute_force(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block)
    monkeypatch.setattr(manifest, "RANGE_ROWS", 40)
    rows = [(i, RANDOM.choice(["web", "é", None]), lang, RANDOM.choice([None, i]), RANDOM.choice([None, "", f"text {i} é"]))
            for lang, ids in (("en", range(130)), (None, range(200, 213)), ("", [300]), ("Z", [301, 302]), ("é", range(310, 317)))
            for i in ids]
    rows += [(5, "web", "en", 5, "same"), (5, "web", "en", 5, "same"), (None, None, None, None, None)]
    columns = "doc_id long, source string, lang string, n_chars long, text string"
    docs = spark.createDataFrame(rows, columns).withColumn("tree", F.lit("own")).withColumn("digest", F.lit("own"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = manifest.document_proofs(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got) == Counter(brute_manifest(rows))
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_some_leaves_are_proved_alone(spark, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", 3)
    leaves = spark.range(100).select("id", (F.col("id") % 3 == 0).cast("string").alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    placed, nodes = manifest.manifest(leaves, ["id"])
    few = manifest.prove(placed.where("id in (3, 4, 6, 99)").withColumn("claimed", F.col("digest")), nodes).collect()
    assert len(few) == 4
    for r in few:
        assert r.folded_root == r.root and r.proof_sha256 == joined(*r.proof)
    with pytest.raises(ValueError, match="size"):
        manifest.manifest(leaves.withColumn("size", F.lit(1)), ["id"])


def test_missing_nodes_are_the_fewest():
    assert manifest.missing_nodes(np.arange(8), 8) == []
    assert manifest.missing_nodes(np.array([4]), 5) == [(2, 0)]
    assert manifest.missing_nodes(np.array([0, 1, 2]), 8) == [(0, 3), (2, 1)]
    assert manifest.missing_nodes(np.array([0]), 1) == []


def test_manifest_of_nothing(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert manifest.document_proofs(spark, str(tmp_path)).count() == 0
