"""Rate texts by their perplexity under a model of trusted text.

The model is an interpolated, modified Kneser-Ney model of letter 4-grams:
letters, unlike words, are few, so every text is measured by what trusted
text taught rather than by its unknown words.  Counts, continuation counts
and discounts are aggregates over tables of n-grams.  Texts are rated where
they are read, by the most frequent 4-grams, which every task holds; only the
other 4-grams are sent to the tables, so texts are never shuffled.  A text is
kept if its perplexity is within a quantile of the trusted texts of its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, LongType

from caseload.llm.common import broadcast_if_small, one_array, read_table, stored

ORDER, BITS = 4, 15
#: Quantile of the trusted texts' perplexity up to which a text counts as good, and how far beyond it may lie.
QUANTILE, MARGIN = 0.99, 1.5
#: How many of the most frequent 4-grams every task may hold, with their probabilities.
FREQUENT = 1 << 19
_START, _END = 2, 3


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and packed letter 4-gram at each letter and each text's end; lower case, digits are one letter."""
    texts = pc.utf8_lower(pc.fill_null(one_array(texts), ""))
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    letters = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    letters[(letters >= 48) & (letters < 58)] = 48
    # alphabets keep their codes; ideographs and what comes after them share the rest, each block apart within itself
    letters = np.where(letters < 8192, letters, 8192 + letters % 24575)
    owner = np.repeat(np.arange(len(sizes)), sizes + ORDER)  # each text after its starts and before its end
    line = np.full(len(owner), _START, np.int64)
    begins = np.cumsum(sizes + ORDER) - sizes - ORDER
    line[np.arange(len(letters)) + np.repeat(begins + ORDER - 1 - (np.cumsum(sizes) - sizes), sizes)] = letters
    line[begins + sizes + ORDER - 1] = _END
    packed = line.copy()
    for back in range(1, ORDER):
        packed[back:] |= line[:-back] << (BITS * back)
    real = np.arange(len(line)) - np.repeat(begins, sizes + ORDER) >= ORDER - 1
    return owner[real], packed[real]


def _suffix(order: int) -> Column:
    return F.col("gram").bitwiseAND(F.lit((1 << (BITS * order)) - 1))


class TrustedModel:
    """``grams[k]``: gram, p; ``contexts[k]``: context, rest (the share that is left to shorter contexts)."""

    def __init__(self, trusted: DataFrame):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in (batch.slice(k, 2000) for k in range(0, batch.num_rows, 2000)):
                    grams, n = np.unique(_grams(part["text"])[1], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n.astype(np.int64))], names=["gram", "n"])

        counts = {ORDER: stored(trusted.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(
            F.sum("n").alias("n")), "trusted-grams")}
        for order in range(ORDER - 1, 0, -1):  # how many letters come before each shorter gram
            counts[order] = counts[order + 1].groupBy(_suffix(order).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
        self.grams, self.contexts = {}, {}
        shorter = None
        for order in range(1, ORDER + 1):
            n1, n2, n3, n4 = counts[order].agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
            y = n1 / max(n1 + 2 * n2, 1)
            cuts = [min(max(k - (k + 1) * y * b / a, 0.1), k - 0.05) if a else 0.5
                    for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
            cut = F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])
            rows = counts[order].select("gram", "n", F.shiftright("gram", BITS).alias("context"), cut.alias("cut"))
            contexts = rows.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("rest"))
            rows = rows.join(contexts, "context").withColumn("suffix", _suffix(order - 1))
            if shorter is None:
                rows = rows.withColumn("below", F.lit(2.0 ** -BITS))
            else:
                rows = rows.join(shorter.select(F.col("gram").alias("suffix"), F.col("p").alias("below")), "suffix")
            share = (F.col("n") - F.col("cut")) / F.col("total") + F.col("rest") * F.col("below")
            shorter = self.grams[order] = stored(rows.select("gram", "n", share.alias("p")), f"model-{order}")
            self.contexts[order] = contexts.select("context", "rest")

    def frequent(self, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The most frequent 4-grams, ``most`` at most, and the natural logarithms of their probabilities."""
        power = F.floor(F.log2("n"))
        least, held = 64, 0
        for row in self.grams[ORDER].groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():
            held += row["count"]
            if held > most:
                break
            least = row["power"]
        found = self.grams[ORDER].where(power >= least).select("gram", F.log("p").alias("logp")).toArrow()
        return found["gram"].to_numpy(), found["logp"].to_numpy()

    def look_up(self, grams: DataFrame) -> DataFrame:
        """``gram`` and ``logp`` (natural) for distinct 4-grams: the longest known end counts, after its failures."""
        found, logp = grams, F.lit(-BITS * float(np.log(2)))
        for order in range(1, ORDER + 1):
            seen, context = self.grams[order], self.contexts[order]
            found = found.join(seen.select(F.col("gram").alias(f"g{order}"), F.col("p").alias(f"p{order}")),
                               _suffix(order) == F.col(f"g{order}"), "left")
            found = found.join(context.select(F.col("context").alias(f"c{order}"), F.col("rest").alias(f"r{order}")),
                               F.shiftright(_suffix(order), BITS) == F.col(f"c{order}"), "left")
            logp = F.when(F.col(f"p{order}").isNotNull(), F.log(f"p{order}")).otherwise(
                F.log(F.coalesce(f"r{order}", F.lit(1.0))) + logp)
        return found.select("gram", logp.alias("logp"))


def perplexities(docs: DataFrame, model: TrustedModel, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id``, ``lang`` and ``perplexity`` by letter; NULL for NULL and empty texts."""
    held, logp = model.frequent(frequent)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(held)
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                owner, grams = _grams(part["text"])
                at = index.get_indexer(grams)
                known = at >= 0
                asked = np.bincount(owner[~known], minlength=part.num_rows)
                others = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(asked))).astype(np.int32)), pa.array(grams[~known]))
                yield pa.RecordBatch.from_arrays(
                    [part["row"], part["doc_id"], part["lang"], pa.array(np.bincount(owner, minlength=part.num_rows)),
                     pa.array(np.bincount(owner[known], logp[at[known]], part.num_rows).astype(float)), others],
                    names=["row", "doc_id", "lang", "n", "logp", "others"])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "lang", "text")
    kept = numbered.select("row", "doc_id", "lang").schema.add("n", "long").add("logp", "double").add("others", ArrayType(LongType()))
    rated = stored(numbered.mapInArrow(rate, kept), "rated-texts")
    asked = rated.select("row", F.explode("others").alias("gram")).groupBy("row", "gram").agg(F.count(F.lit(1)).alias("times"))
    answers = model.look_up(rated.select(F.explode("others").alias("gram")).distinct())
    rest = asked.join(answers, "gram").groupBy("row").agg(F.sum(F.col("times") * F.col("logp")).alias("rest"))
    mean = (F.col("logp") + F.coalesce("rest", F.lit(0.0))) / F.col("n")
    return rated.join(rest, "row", "left").select("doc_id", "lang", F.when(F.col("n") > 1, F.exp(-mean)).alias("perplexity"))


def rate_quality(docs: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE, margin: float = MARGIN) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``keep`` for each document.

    ``trusted_ids`` (``doc_id``) names the documents to learn from.  A
    language without trusted texts, NULL too, gets the threshold of all.
    Texts that are NULL or empty aren't kept; without trusted texts nothing
    can be judged and every other text is.
    """
    ids = stored(trusted_ids.select("doc_id").distinct(), "trusted-ids")
    model = TrustedModel(docs.select("doc_id", "text").join(broadcast_if_small(ids), "doc_id", "left_semi"))
    rated = stored(perplexities(docs, model).join(ids.withColumn("trusted", F.lit(True)), "doc_id", "left"), "perplexities")
    limit = F.percentile_approx("perplexity", quantile, 10_000) * margin
    good = rated.where("trusted")
    overall = good.agg(limit).first()[0]
    by_language = good.where("lang is not null").groupBy("lang").agg(limit.alias("threshold"))
    threshold = F.coalesce("threshold", F.lit(overall).cast("double"))
    return rated.join(by_language, "lang", "left").select(
        "doc_id", "lang", "perplexity", threshold.alias("threshold"),
        (F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= threshold, F.lit(True))).alias("keep"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, with those labelled good and not toxic as the trusted text."""
    good = read_table(spark, folder, "labels").where("quality = 1 and coalesce(toxic, 0) = 0")
    return rate_quality(read_table(spark, folder, "documents"), good)
