"""Near-duplicate fingerprints from terms of middling rarity (I-Match).

The lexicon holds the terms that occur in a chosen share of all documents:
neither the commonest words, which every text has, nor the rarest, which
one edit changes.  Each of several seeds has a fixed random subset of the
lexicon, from all of it down to one term in 128.  All distinct terms that a
text has in a subset are hashed into one part of the fingerprint.  A dense
subset tells apart texts that differ in any term; a sparse one outlasts
edits of long texts.  The share of equal parts says how alike two texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from caseload.llm.common import broadcast_if_small, read_table, stored

SUBSETS, _OF_ONE_SIZE = 32, 4
#: Shares of documents between which a term counts.  At most (terms of an average text) / LEAST terms qualify.
LEAST, MOST = 1 / 2000, 1 / 2
_DIGITS = 4


def _terms(text: Column) -> Column:
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def lexicon(docs: DataFrame, least: float = LEAST, most: float = MOST) -> DataFrame:
    """Hashes (``term``) of the terms whose share of documents lies between ``least`` and ``most``."""
    n = docs.count()
    seen = docs.select(F.explode(F.array_distinct(_terms("text"))).alias("word")).where("word <> ''")
    return (seen.groupBy(F.xxhash64("word").alias("term")).count()
            .where(F.col("count").between(least * n, most * n)).select("term", F.lit(True).alias("kept")))


def fingerprints(texts: DataFrame, text: str, terms: DataFrame) -> DataFrame:
    """The columns of ``texts`` but for ``text``, which tell its rows apart, and ``fingerprint``.

    ``terms`` comes from ``lexicon``: it is broadcast, as its size is bounded
    by the terms of an average text over the least share.  A part without
    terms takes those of the whole lexicon, and a text without any (empty and
    NULL ones too) its own hash.
    The hashes of the terms are joined by exclusive or, so a set of terms has
    one hash in whatever order they come, and nothing has to be sorted.
    """
    keys = [c for c in texts.columns if c != text]
    whole = F.xxhash64(F.coalesce(text, F.lit("")))
    words = (texts.select(*keys, whole.alias("_whole"), F.explode_outer(F.array_distinct(_terms(text))).alias("_word"))
             .withColumn("term", F.xxhash64("_word")).join(F.broadcast(terms), "term", "left"))

    def joined(seed: int) -> Column:
        value = F.xxhash64("term", F.lit(seed))
        return F.bit_xor(F.when(F.col("kept") & (value.bitwiseAND((1 << seed // _OF_ONE_SIZE) - 1) == 0), value))

    parts = [F.substring(F.lpad(F.hex(F.xxhash64(F.coalesce(f"_{seed}", "_0", "_whole"), F.lit(seed))), 16, "0"), 17 - _DIGITS, _DIGITS)
             for seed in range(SUBSETS)]
    return (words.groupBy(*keys, "_whole").agg(*[joined(seed).alias(f"_{seed}") for seed in range(SUBSETS)])
            .select(*keys, F.concat(*parts).alias("fingerprint")))


def likeness(a: str, b: str) -> Column:
    """Share of equal parts of two fingerprints, 0 to 1."""
    same = [(F.substring(a, k * _DIGITS + 1, _DIGITS) == F.substring(b, k * _DIGITS + 1, _DIGITS)).cast("int")
            for k in range(SUBSETS)]
    return sum(same[1:], same[0]) / F.lit(float(SUBSETS))


def with_next_text(docs: DataFrame, rows_in_range: int = 2000) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, the text of the next higher id (after the last: the first).

    ``range`` and ``place`` number the rows.  Ids are cut into ranges that
    are ordered apart; each range also gets the first document of the one
    after it.  Rows that share an id are ordered by text, a NULL id comes
    first, a NULL text is empty.  The first ids of the ranges are stored and
    counted, so that finding their documents moves texts only if the ranges
    are too many to broadcast.
    """
    low, high, n = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).first()
    low, high = (low or 0) - 1, high or 0
    width = max(1, (high - low + 1) * rows_in_range // max(n, 1))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("doc_id", F.lit(low)).alias("at"))
    cut = rows.withColumn("range", F.floor((F.col("at") - low) / width))
    firsts = cut.groupBy("range").agg(F.min("at").alias("at"))
    last = F.lit((high - low) // width)
    before = firsts.select("at", F.coalesce(F.lag("range").over(Window.orderBy("range")), last).alias("range"))
    starts = broadcast_if_small(stored(before, "range-starts"))
    both = (cut.withColumn("copied", F.lit(False))
            .unionByName(rows.join(starts, "at").withColumn("copied", F.lit(True))))
    order = Window.partitionBy("range").orderBy("copied", "at", "text")
    return (both.withColumn("next_text", F.lead("text").over(order)).withColumn("place", F.row_number().over(order))
            .where(~F.col("copied")).select("doc_id", "text", "next_text", "range", "place"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, its edited text and compare them; one row for each row of ``docs``.

    The edited text has its last half replaced by the beginning of the next
    document.  ``near_edited`` and ``near_next`` are the likeness of the
    text's fingerprint to those of the edited text and of the next document.
    """
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = (with_next_text(docs).withColumn("edited", edited)
            .select("range", "place", "doc_id", n.cast("long").alias("n_chars"),
                    F.sha2("edited", 256).alias("edited_sha256"), F.md5("text").alias("own"),
                    F.md5("next_text").alias("next"),
                    F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), F.col("text")),
                                      F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text"))))
                    .alias("_one"))
            .select("*", "_one.*").drop("_one"))
    found = stored(fingerprints(rows, "text", lexicon(docs)), "fingerprints")
    pairs = found.groupBy("range", "place", "doc_id", "n_chars", "edited_sha256", "next").agg(
        F.max(F.when(~F.col("is_edited"), F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("is_edited"), F.col("fingerprint"))).alias("edited_fingerprint"))
    texts = found.where(~F.col("is_edited")).groupBy(F.col("own").alias("next")).agg(
        F.max("fingerprint").alias("next_fingerprint"))
    return pairs.join(texts, "next").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and how well they survive an edit of half the text."""
    return compare_with_edits(read_table(spark, folder, "documents"))
