"""Personal data against plain Python patterns. All names, numbers and addresses are made up for the test."""

import hashlib
import re

from pyspark.sql import functions as F

from caseload.llm import personal_data as pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None, "", "plain words only", "write to ann@example.org or a@b.c_d@e.f.g and .@x.y", "é ü 😀 bob.x+y@mail-1.example.co.uk!",
    "at 10.0.0.1 and 1.2.3.4.5.6.7.8 not 256.1.1.1 or 1.2.3 but 010.020.030.040", "card 4111 1111 1111 1111 bad 4111 1111 1111 1112",
    "4111-1111-1111-1111 1", "call +44 (20) 7946-0018 or +1 23 or +123456789012345678", "+1 202 555 0143 10.1.2.3 x@y.zz",
    "9" * 30_000, "a" * 30_000 + "@", "1." * 5000, "ann (at) example (dot) org, 10[.]2[.]3[.]4, (030) 1234 5678",
    "x@y.z " * 3000,
]


def passes(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(x) <= 255 for x in match.split("."))
    if kind == "card":
        double = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in double) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def expected(text):
    return [f"{kind}:{m.start()}:{m.end()}" for kind, regex in PLAIN.items()
            for m in re.finditer(regex, text or "") if passes(kind, m[0])]


def test_base_spans_equal_plain_patterns(spark, documents, tmp_path, small_dir, odd_dir):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3]), (None, TEXTS[5])]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    for folder in (str(tmp_path), small_dir, odd_dir):
        texts = {(r.doc_id, hashlib.sha256(",".join(expected(r.text)).encode()).hexdigest())
                 for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        found = pii.personal_data_by_document(spark, folder).collect()
        assert {(r.doc_id, r.base_sha256) for r in found} == texts
        assert len(found) == spark.read.parquet(f"{folder}/documents.parquet").count()


def test_redaction_keeps_the_rest(documents):
    rows = documents([(1, "ask ann@example.org, now", 5), (2, None, 6), (3, "nothing here", 7)], ", row int")
    got = {r.doc_id: (r.text, r["row"]) for r in pii.redacted(rows).collect()}
    assert got == {1: ("ask <EMAIL>, now", 5), 2: (None, 6), 3: ("nothing here", 7)}


def test_rare_kinds_get_thresholds_from_all_candidates(documents, monkeypatch):
    monkeypatch.setattr(pii, "SAMPLE", 160)
    phones = [(k, f"call +44 20 7946 {1000 + k} or +1 {k % 90 + 10}") for k in range(3000)]
    addresses = [(5000 + k, f"at 10.20.{k}.{k + 1} not 10.20.{k + 300}.{k + 1}") for k in range(100)]
    spans = pii.personal_spans(documents(phones + addresses + [(9000, "at 10[.]20[.]33[.]44 now")]), F.col("doc_id"))
    assert [(r.kind_no, r.start, r.end) for r in spans.where("not base and row = 9000").collect()] == [(1, 3, 20)]


def test_no_documents(documents):
    assert pii.redacted(documents([])).count() == 0


def test_plain_signs_are_no_addresses(spark, small_dir):
    """Sentences with "@" and "(at)" stay as they are; addresses written to escape filters go."""
    plain = ["We meet @ home. Then we eat.", "Lunch (at) noon. Bring bread.", "Two @ 5 each. Done.", "me @ www. then"]
    hidden = ["write ann (at) example (dot) org now", "or bob[at]example.org now", "or cy@example[dot]org now"]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    more = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(plain + hidden)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in pii.redacted(docs.unionByName(more)).where("doc_id < 0").collect()}
    assert [got[-1 - i] for i in range(len(plain))] == plain
    assert [got[-1 - len(plain) - i] for i in range(len(hidden))] == ["write <EMAIL> now", "or <EMAIL> now", "or <EMAIL> now"]


def test_a_dropped_span_blocks_no_other(spark, documents, monkeypatch):
    """Of three added spans in a chain the first and third stay; one that overlaps a base span goes."""
    spans = [(False, 0, 10), (False, 5, 15), (False, 12, 20), (True, 30, 40), (False, 35, 45), (False, 38, 50), (False, 44, 60)]
    found = spark.createDataFrame([(1, 0, *s) for s in spans], "row long, kind_no int, strict boolean, start long, end long").withColumn("valid", F.lit(True))
    monkeypatch.setattr(pii, "candidates", lambda docs, key: found)
    monkeypatch.setattr(pii, "_with_features", lambda found: found)
    monkeypatch.setattr(pii, "_rated", lambda found: found.where("not strict"))
    got = pii.personal_spans(documents([]), F.col("doc_id")).collect()
    assert sorted((r.start, r.end, r.base) for r in got) == [(0, 10, False), (12, 20, False), (30, 40, True), (44, 60, False)]


def test_added_spans_overlap_nothing(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    spans = pii.personal_spans(docs, pii.row_key()).collect()
    by_row = {}
    for r in spans:
        assert r.end > r.start
        by_row.setdefault(r["row"], []).append(r)
    for rows in by_row.values():
        for a in rows:
            assert a.base or not any(b is not a and b.start < a.end and a.start < b.end for b in rows)
