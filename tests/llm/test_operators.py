"""Text and vector operators against brute force, round trips and held-out rows. All texts are made up for the test."""

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from caseload.llm import (fingerprints, language_id, lm_scoring, mixing, pieces, quality, repeats, similarity_join, vector_search)
from tests.conftest import data_dir

RANDOM = random.Random(3)
WORDS = ["".join(RANDOM.choices("abdeilmnorst", k=RANDOM.randint(1, 9))) for _ in range(400)]


def text(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


def edited(words, share):
    return " ".join(w if RANDOM.random() > share else RANDOM.choice(WORDS) for w in words.split())


BASE, PASSAGE = text(300), text(80)
ROWS = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "ONE"), (5, "two words"), (6, BASE), (6, BASE), (7, BASE.upper()),
        *[(10 + k, edited(BASE, k / 400)) for k in range(30)], *[(50 + k, f"{text(60)}\n{PASSAGE} é {text(40)}") for k in range(12)],
        *[(70 + k, text(RANDOM.randint(1, 200))) for k in range(30)], (200, text(8000)), (201, "ab " * 400), (None, text(50))]


def words(t):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w]


def test_base_scores_and_gain(documents):
    got = lm_scoring.score_texts(documents(ROWS), F.col("doc_id") % 5 != 1).collect()
    count = Counter(w for i, t in ROWS if i is not None and i % 5 != 1 for w in [*words(t), None])
    total = sum(count.values())
    expected = Counter()
    for i, t in ROWS:
        tokens = [*words(t), None]
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in tokens)
        expected[i, len(tokens), sum(count[w] > 0 for w in tokens), total, round(base, 6)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == expected
    held = [r for r in got if not r.training]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_similar_groups_equal_brute_force(documents):
    sets = {}
    for i, t in ROWS:
        w = words(t)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    least = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if None not in (a, b) and a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    got = similarity_join.similar_groups(documents(ROWS)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == Counter((i, len(sets[i]), least[i]) for i, _ in ROWS)


def test_copies_without_id_keep_links(documents):
    near = BASE.rsplit(" ", 3)[0]
    rows = [(1, BASE), (None, BASE), (None, BASE), (2, near), (None, near), (3, text(90))]
    got = similarity_join.similar_groups(documents(rows)).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == Counter({(1, 1): 1, (2, 1): 1, (None, 1): 3, (3, 3): 1})


def test_few_pairs_are_compared_in_a_large_group(documents, monkeypatch):
    draw, base = random.Random(5), BASE.split()[:150]
    rows = []
    for k in range(240):  # up to five edits each, so many copies are linked only with those that have few
        copy = list(base)
        for place in draw.sample(range(5, 145), k % 6):
            copy[place] = f"edit{k}x{place}"
        rows.append((k, " ".join(copy)))
    compared, linked = [], similarity_join.linked
    monkeypatch.setattr(similarity_join, "linked", lambda pairs, *more: compared.append(pairs.count()) or linked(pairs, *more))
    got = similarity_join.similar_groups(documents(rows)).collect()
    assert Counter(r.component_id for r in got)[0] >= 160
    assert sum(compared) <= 4 * len(rows)


def test_one_row_of_each_group_stays(documents):
    clean, near = text(90), BASE.rsplit(" ", 3)[0]
    rows = [(1, BASE), (1, BASE), (None, BASE), (2, near), (2, clean), (4, ""), (None, PASSAGE), (None, PASSAGE)]
    got = similarity_join.without_copies(documents(rows)).collect()
    assert Counter(map(tuple, got)) == Counter([(1, BASE), (2, clean), (4, ""), (None, PASSAGE)])


def test_repeats_equal_brute_force(documents):
    data = [(i, (t or "").encode()) for i, t in ROWS]
    seen = Counter(d[k:k + 200] for _, d in data for k in range(len(d) - 199))
    expected = Counter()
    for i, d in data:
        gone = bytearray(len(d) + 1)
        for k in range(len(d) - 199):
            if seen[d[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        kept = bytes(x for x, g in zip(d, gone) if not g)
        expected[i, len(d), len(d) - len(kept), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()] += 1
    got = repeats.without_repeats(documents(ROWS)).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got) == expected


def test_crowded_anchors_give_the_same_spans(documents):
    rows = documents(ROWS).where("text is not null").select(F.xxhash64("doc_id", "text").alias("row"), "text")
    plain, split = (sorted(map(tuple, repeats.repeated_spans(rows, n).collect())) for n in (4096, 2))
    assert plain == split


def test_fingerprints(documents):
    rows = [(i, t) for i, t in ROWS if i is not None]
    got = fingerprints.compare_with_edits(documents(rows)).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in rows)
    order = sorted(rows, key=lambda r: (r[0], r[1] or ""))
    expected = Counter()
    for (i, t), (_, following) in zip(order, order[1:] + order[:1]):
        t, half = t or "", len(t or "") // 2
        new = t[:len(t) - half] + (following or "")[:half]
        expected[i, len(t), hashlib.sha256(new.encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in got) == expected
    assert len({r.fingerprint for r in got if r.doc_id == 6}) == 1


def test_each_term_counts_in_fingerprints(documents):
    names = [f"w{k}" for k in range(300)]
    rows = [(0, " ".join(names)), (1, " ".join(reversed(names * 2)))] + [(2 + k, " ".join(names[:k] + names[k + 1:])) for k in range(300)]
    terms = fingerprints.lexicon(documents(rows), most=1)
    got = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(documents(rows), "text", terms).collect()}
    assert got[0] == got[1]
    assert len(set(got.values())) == 301
    alike = [sum(a == b for a, b in zip(*(re.findall("....", x) for x in (got[0], got[k])))) for k in range(2, 302)]
    assert min(alike) > 0 and sum(alike) > 20 * 300


def test_top_matches_equal_brute_force(spark):
    rows = [(i, [float(RANDOM.randint(-9, 9)) for _ in range(4)]) for i in range(300)] + [(i, [1.0, 2.0, 3.0, 4.0]) for i in range(300, 330)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in vector_search.top_matches(vectors, F.col("vec_id") % 50 == 0, 5).collect())
    expected = []
    for i, q in rows[::50]:
        best = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in rows if j != i)[:5]
        expected += [(i, k + 1, j, int(-s)) for k, (s, j) in enumerate(best)]
    assert got == expected
    assert vector_search.top_matches(vectors.limit(0), F.lit(True), 5).count() == 0


def test_pieces_equal_the_library_and_decode(documents):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = documents(ROWS + [(300, "  a  b\n\nc 日本 😀 "), (301, "x" * 5000)])
    encoded = pieces.encode_texts(rows, model)
    got = encoded.collect()
    assert all(r.exact and r.piece_ids == (None if r.text is None else library.encode(r.text)) for r in got)
    back = pieces.decode_texts(encoded.drop("text"), model).collect()
    assert Counter((r.doc_id, r.text) for r in back) == Counter((r.doc_id, r.text) for r in got)


def test_memory_for_pieces_does_not_hold_each_word():
    pytest.importorskip("sentencepiece")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        vocabulary = pieces.Pieces(file.read())
    texts = pa.array(["some words again\n" * 200] * 300)
    vocabulary.encode(texts[:1])
    tracemalloc.start()
    vocabulary.encode(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 10 * texts.nbytes


def test_memory_for_pieces_follows_the_length_of_a_word():
    pytest.importorskip("sentencepiece")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        vocabulary = pieces.Pieces(file.read())
    word = "".join(RANDOM.choices("abcXYZ019+/", k=20_000))
    tracemalloc.start()
    ids = vocabulary.encode_words([word])[0]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert b"".join(vocabulary.values[k].as_py() for k in ids).decode() == word
    assert most < 100 << 20


def test_languages_of_held_out_texts(spark, small_dir, documents):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    field = language_id.fit(docs.where(~language_id.held_out()))
    got = language_id.with_language(docs.where(language_id.held_out()), field).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.95 * len(got)
    odd = language_id.with_language(documents([(1, None), (2, ""), (3, "12 34!")]), field).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    assert language_id.fit(docs.limit(0)).labels == []


def test_mixed_languages_stay_in_the_corpus(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    parts = [r.part for r in docs.where("lang is not null and length(text) > 400").groupBy("lang").agg(
        F.min(F.substring("text", 1, 400)).alias("part")).collect()]
    assert len(parts) > 2
    odd = spark.createDataFrame([(-1, " ".join(parts), None), (-2, "12 34!", None), (-3, "съешь ещё этих мягких булок", None)], docs.schema)
    for given, expected in ((docs, {-1}), (docs.withColumn("lang", F.lit(None).cast("string")), {-1, -3})):
        kept = corpus_pipeline.keep_known_languages(spark, given.unionByName(odd), small_dir)
        assert {r.doc_id for r in kept.where("doc_id < 0").collect()} == expected
        assert kept.count() >= 0.9 * docs.count()


def test_mix_meets_its_budget(spark):
    rows = [(i, text(20), "big" if i % 10 else "small") for i in range(500)] + [(900, text(20), None), (901, None, "small")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, entropy=0.9, repeats=4).collect()
    spent, weight = Counter(), {r.source: r.weight for r in got}
    for r in got:
        spent[r.source] += r.n_tokens
    for source, share in weight.items():
        assert share * 10020 - 20 <= spent[source] <= share * 10020 + 1e-6
    assert max(Counter((r.doc_id, r.epoch) for r in got).values()) == 1
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_quality_tells_text_from_junk(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.01')}/{t}.parquet") for t in ("documents", "labels"))
    rated = quality.rate_quality(docs, labels.where("quality = 1 and toxic = 0 and doc_id % 3 > 0"))
    held = rated.join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    good, bad = ([r.keep for r in held if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.95 * len(good) and sum(bad) <= 0.3 * len(bad)


def test_quality_never_shuffles_texts_and_is_the_same_however_few_letter_groups_a_task_holds(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").where("doc_id is not null")
    model = quality.TrustedModel(docs.where("doc_id % 2 = 0"))
    most, few, none = ({r.doc_id: r.perplexity for r in quality.perplexities(docs, model, n).collect()} for n in (quality.FREQUENT, 500, 0))
    assert len(most) == docs.count() and few == pytest.approx(most, rel=1e-9) and none == pytest.approx(most, rel=1e-9)
    plan = quality.perplexities(docs, model)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"\btext#", plan)
