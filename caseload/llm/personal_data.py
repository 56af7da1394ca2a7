"""Find personal data: mail and IP addresses, card and phone numbers.

Strict patterns with their checks (number ranges, check digit, length) give
the base spans, which always count.  Wide patterns propose more: unusual
separators, missing country codes, addresses written to escape filters.
Gradient-boosted trees, trained on how strict candidates fared in their
checks, rate every wide candidate by format and context.  Those above the
threshold of their kind, calibrated on all candidates kept from the trees,
are added where they overlap no base span.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from caseload.llm.common import free_name, read_table, stored

KINDS = ["email", "ip", "card", "phone"]
#: Up to so many spans (some 50 MB) go to all executors for redaction; more are joined by a shuffle.
_SPANS_TO_SEND = 1_000_000
#: Runs are matched possessively and only from their beginning, or from the end of the last match,
#: which finds the same spans as the plain pattern in linear time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WIDE = {
    # "@" and "(at)" also stand between plain words, and a point with a blank ends a sentence: an address has
    # its points spelled out too, or all its parts joined.
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+(?: ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}+"
             r"(?:\.[A-Za-z0-9-]{2,63}+)*+(?: ?(?:\(dot\)|\[dot\]) ?[A-Za-z0-9-]{2,63}+){1,6}+"
             r"|(?:\(at\)|\[at\])[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{2,63}+){1,6}+)",
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?:(?:\[\.\]|\(dot\)| \. |\.)[0-9]{1,3}+){3}+(?![0-9.])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ ._/-]{1,3}+[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9.(+])(?:\(0[0-9]{1,4}\)|00?[1-9][0-9]{1,4})[ ./-]{1,2}+[0-9](?:[ -]?[0-9]){4,9}+(?![0-9.])",
}
#: Candidates for training, about as many at most, and the precision that a threshold must reach.
SAMPLE, PRECISION = 20_000, 0.98
_FEATURES = ["kind_no", "n_chars", "n_digits", "n_letters", "n_groups", "n_signs", "longest_part", "luhn", "octets",
             "digit_near", "letter_near", "contact_word", "card_word"]


def _luhn(digits: Column) -> Column:
    """Whether a number of at most 19 digits has a right check digit."""
    padded, total = F.lpad(digits, 19, "0"), F.lit(0)
    for place in range(19):
        digit = F.substring(padded, place + 1, 1).cast("int")
        total += digit if place % 2 == 0 else F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
    return total % 10 == 0


def _octets(match: Column) -> Column:
    """Whether the numbers in ``match`` are at most 255."""
    return F.regexp_replace(match, r"(?<![0-9])0+(?=[0-9])", "").rlike(
        r"^(?:[^0-9]*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?![0-9]))+$")


def candidates(docs: DataFrame, key: Column) -> DataFrame:
    """One row for each match of each pattern: ``row`` (``key``), ``kind_no``, ``strict``, ``match``, ``left``,
    ``right`` (16 characters on either side), ``start`` and ``end`` in code points."""
    every = []
    for strict, patterns in ((True, STRICT), (False, WIDE)):
        for kind_no, kind in enumerate(KINDS):
            regex = patterns[kind]
            between = F.transform(F.split("text", regex, -1), lambda p: F.struct(
                F.length(p).alias("length"), F.right(p, F.lit(16)).alias("left"), F.left(p, F.lit(16)).alias("right")))
            every.append(F.when(F.col("text").rlike(regex), F.struct(
                F.lit(kind_no).alias("kind_no"), F.lit(strict).alias("strict"),
                F.regexp_extract_all("text", F.lit(regex), F.lit(0)).alias("matches"), between.alias("between"))))
    found = (docs.where("text is not null").select(key.alias("row"), F.explode(F.array(*every)).alias("of"))
             .where("of is not null").select("row", "of.*"))
    one = F.transform("matches", lambda m, i: F.struct(
        m.alias("match"), F.get("between", i)["length"].alias("gap"), F.get("between", i)["left"].alias("left"),
        F.get("between", i + 1)["right"].alias("right")))
    order = Window.partitionBy("row", "kind_no", "strict").orderBy("at")
    return (found.select("row", "kind_no", "strict", F.posexplode(one).alias("at", "one"))
            .select("row", "kind_no", "strict", "at", "one.*").dropDuplicates(["row", "kind_no", "strict", "at"])
            .withColumn("end", F.sum(F.col("gap") + F.length("match")).over(order))
            .withColumn("start", F.col("end") - F.length("match")).drop("at", "gap"))


def _with_features(found: DataFrame) -> DataFrame:
    match, near = F.col("match"), F.lower(F.concat("left", F.lit(" "), "right"))
    digits = F.regexp_replace(match, "[^0-9]", "")
    n = F.length(digits)
    valid = (F.when(F.col("kind_no") == 1, _octets(match)).when(F.col("kind_no") == 2, n.between(16, 19) & _luhn(digits))
             .when(F.col("kind_no") == 3, n.between(8, 15)).otherwise(True))
    numbers = {
        "n_chars": F.length(match), "n_digits": n, "n_letters": F.length(F.regexp_replace(match, "[^A-Za-z]", "")),
        "n_groups": F.size(F.split(match, "[^A-Za-z0-9]+")), "n_signs": F.length(F.regexp_replace(match, "[A-Za-z0-9]", "")),
        "longest_part": F.array_max(F.transform(F.split(match, "[^A-Za-z0-9]+"), F.length)),
        "luhn": (n <= 19) & _luhn(digits), "octets": _octets(match),
        "digit_near": F.col("left").rlike("[0-9]$") | F.col("right").rlike("^[0-9]"),
        "letter_near": F.col("left").rlike("[A-Za-z]$") | F.col("right").rlike("^[A-Za-z]"),
        "contact_word": near.rlike("tel|phone|call|fax|mail|contact|mobil"), "card_word": near.rlike("card|visa|iban|konto|pay"),
    }
    return found.withColumns({"valid": valid} | {k: v.cast("double") for k, v in numbers.items()})


def _rated(found: DataFrame) -> DataFrame:
    """Wide candidates that the trees accept, judged by thresholds of their kinds.

    The trees learn from a sample in which each kind has valid and invalid
    candidates, if there are any; the thresholds count every held-out one.
    """
    held = F.pmod(F.xxhash64("match"), F.lit(3)) == 0  # equal matches stay on one side
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    known = found.where("strict").withColumns({"held": held, "label": F.col("valid").cast("double")})
    rest = known.where("not held")
    sizes = rest.groupBy("kind_no", "label").agg(F.count(F.lit(1)).alias("n"))
    drawn = F.pmod(F.xxhash64("row", "start", "match"), F.col("n")) < SAMPLE // (2 * len(KINDS))
    train = stored(assembler.transform(rest.join(F.broadcast(sizes), ["kind_no", "label"]).where(drawn)).select("label", "features"),
                   "labelled-spans")
    if train.select("label").distinct().count() < 2:
        return found.where("false")
    trees = GBTClassifier(maxIter=8, maxDepth=4, maxBins=16, seed=7).fit(train)

    def rate(rows: DataFrame) -> DataFrame:
        return trees.transform(assembler.transform(rows)).withColumn("rate", F.floor(vector_to_array("probability")[1] * 50))

    bins = rate(known.where("held")).groupBy("kind_no", "rate").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("good"))
    above = Window.partitionBy("kind_no").orderBy(F.desc("rate"))
    limits = (bins.withColumn("precision", F.sum("good").over(above) / F.sum("n").over(above))
              .where(F.col("precision") >= PRECISION).groupBy("kind_no").agg(F.min("rate").alias("limit")))
    return rate(found.where("not strict")).join(F.broadcast(limits), "kind_no").where("rate >= limit").select(*found.columns)


def personal_spans(docs: DataFrame, key: Column) -> DataFrame:
    """``row``, ``kind_no``, ``start``, ``end`` and ``base``: all personal data in ``text``.

    ``key`` names a row; rows with one key must have one text, and are read
    once.  NULL and empty texts have no spans.  Added spans overlap no base
    span and, among themselves, each that begins after the last one kept.
    """
    found = stored(_with_features(candidates(docs, key)), "span-candidates")
    base = found.where("strict and valid").select("row", "kind_no", "start", "end", F.lit(True).alias("base"))
    more = _rated(found).select("row", "kind_no", "start", "end", F.lit(False).alias("base"))
    order = Window.partitionBy("row").orderBy("start", F.desc("base"), F.desc("end"), "kind_no")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)

    def base_only(column: str) -> Column:
        return F.when(F.col("base"), F.col(column))

    free = ((F.coalesce(F.max(base_only("end")).over(earlier), F.lit(0)) <= F.col("start"))
            & (F.coalesce(F.min(base_only("start")).over(later), F.col("end")) >= F.col("end")))
    rivals = base.unionByName(more).withColumn("free", free).where("free and not base")
    # In the order of their starts, each span stays that begins after the last one that stayed.
    span = F.struct("start", (-F.col("end")).alias("until"), "kind_no")
    chosen = F.aggregate(F.array_sort(F.collect_list(span)), F.expr("CAST(array() AS ARRAY<STRUCT<start: INT, until: INT, kind_no: INT>>)"),
                         lambda kept, s: F.when((F.size(kept) > 0) & (-F.element_at(kept, -1)["until"] > s["start"]), kept)
                         .otherwise(F.concat(kept, F.array(s))))
    added = (rivals.withColumns({c: F.col(c).cast("int") for c in ("start", "end", "kind_no")}).groupBy("row").agg(chosen.alias("spans"))
             .select("row", F.inline("spans"))
             .select("row", "kind_no", F.col("start").cast(base.schema["start"].dataType).alias("start"),
                     (-F.col("until")).cast(base.schema["end"].dataType).alias("end"), F.lit(False).alias("base")))
    return base.unionByName(added)


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def span_digest(spans: Column) -> Column:
    """``kind:start:end`` of an array of spans, by kind and start, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind_no"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the personal data in each document."""
    docs = read_table(spark, folder, "documents")
    span = F.struct("kind_no", "start", "end")
    found = personal_spans(docs, row_key()).groupBy("row").agg(
        *[F.count_if(F.col("base") & (F.col("kind_no") == k)).alias(f"n_{kind}") for k, kind in enumerate(KINDS)],
        F.collect_list(F.when(F.col("base"), span)).alias("base"), F.collect_list(span).alias("every"))
    empty = F.lit("")
    return docs.select("doc_id", row_key().alias("row")).join(found, "row", "left").select(
        "doc_id", *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.coalesce(span_digest(F.col("base")), empty), 256).alias("base_sha256"),
        F.coalesce(span_digest(F.col("every")), empty).alias("spans"))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in angle brackets.

    All columns stay; ``n_chars``, where there is one, follows the new text.
    """
    spans = personal_spans(docs, row_key())
    # base spans of different kinds may overlap: of such a group the earliest names the whole
    order = Window.partitionBy("row").orderBy("start", F.desc("end"), "kind_no")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = spans.select("row", "kind_no", "start", "end", reach.alias("reach")).withColumn(
        "run", F.sum((F.coalesce("reach", F.lit(0)) <= F.col("start")).cast("int")).over(order))
    merged = runs.groupBy("row", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                            F.min_by("kind_no", "start").alias("kind_no"))
    row, listed = free_name(docs, "row"), free_name(docs, "spans")
    lists = stored(merged.groupBy(F.col("row").alias(row)).agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind_no"))).alias(listed)),
                   "personal-spans")
    if (lists.agg(F.sum(F.size(listed))).first()[0] or 0) <= _SPANS_TO_SEND:
        lists = F.broadcast(lists)  # texts stay where they are
    names = F.array(*[F.lit(f"<{kind.upper()}>") for kind in KINDS])
    kept = F.transform(listed, lambda s, i: F.concat(
        F.substring("text", F.when(i == 0, 0).otherwise(F.get(listed, i - 1)["end"]).cast("int") + 1,
                    (s["start"] - F.when(i == 0, 0).otherwise(F.get(listed, i - 1)["end"])).cast("int")),
        F.get(names, s["kind_no"])))
    rest = F.substring("text", F.element_at(listed, -1)["end"].cast("int") + 1, F.length("text"))
    text = F.when(F.col(listed).isNull(), F.col("text")).otherwise(F.concat(F.array_join(kept, ""), rest))
    out = docs.withColumn(row, row_key()).join(lists, row, "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
