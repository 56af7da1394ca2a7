"""Web pages as WARC archives: writing them, and reading archives back whole.

A WARC file is a row of records, each with named fields, a block of the length
they state, and a blank line.  Spark's text source streams gzipped archives of
any size in pieces between blank lines; a small parser puts the pieces of a
record together again by its stated length.  A long record may be written in
segments: these are gathered by the identifier of the first one, put in order
by number and checked against the total length.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm.common import broadcast_if_small, read_table, stored
from caseload.session import work_dir

END = b"\r\n\r\n"

# A response longer than this is written as several records.
SEGMENT_BYTES = 2**20

# Payload bytes in a chunk of a response.
CHUNK_BYTES = 2**14

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"


def digest_of(payload: bytes) -> str:
    """SHA-1 in base 32, as archives name it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join([b"%x\r\n%b\r\n" % (len(p), p) for p in parts] + [b"0" + END])


def unchunked(body: bytes) -> bytes:
    """The payload of chunked transfer framing; ValueError if it is cut or malformed."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        at = line + 2 + size
        if not size:
            return b"".join(parts)
        if body[at:at + 2] != b"\r\n":
            raise ValueError("a chunk is not as long as stated")
        parts.append(body[line + 2:at])
        at += 2


def record(fields: dict[str, str | None], block: bytes) -> bytes:
    """One record without its closing blank line; fields without a value are left out."""
    lines = ["WARC/1.1", *[f"{k}: {v}" for k, v in fields.items() if v is not None], f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + END + block


def page_records(name: str, url: str | None, payload: bytes, refers_to: str | None, date: str, segment: int) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response in as many segments as its length needs."""
    block = _HTTP + END + (b"" if refers_to else chunked(payload))
    parts = [block[i:i + segment] for i in range(0, len(block), segment)]
    clean = None if url is None else re.sub(r"[\s\x00-\x1f]", lambda m: f"%{ord(m[0]):02X}", url)
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{name}>", "WARC-Date": date,
              "WARC-Target-URI": clean, "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
              "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
              "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
              "WARC-Segment-Number": "1" if len(parts) > 1 else None, "Content-Type": "application/http; msgtype=response"}
    yield record(fields, parts[0])
    for number, part in enumerate(parts[1:], 2):
        yield record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{name}:{number}>", "WARC-Date": date,
                      "WARC-Segment-Origin-ID": f"<{name}>", "WARC-Segment-Number": str(number),
                      "WARC-Segment-Total-Length": str(len(block)) if number == len(parts) else None}, part)


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of about a few megabytes."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += 500 + sum(len(v) for v in row.values() if isinstance(v, bytes))
        if size > 2**22:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, size = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write pages (name, url, payload, refers_to) as gzipped archives, one for each task, to the new folder ``path``.

    ``name`` identifies a page's record and holds neither blanks nor brackets;
    a page with ``refers_to``, the name of another, is written as a revisit of it,
    without its payload.  A NULL payload is empty, a NULL url left out.
    """
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        records = (r for row in rows for r in page_records(row["name"], row["url"], row["payload"] or b"", row["refers_to"], date, segment_bytes))
        yield from _batches(({"record": r} for r in records), pa.schema([("record", pa.binary())]))

    (pages.select("name", "url", F.col("payload").cast("binary").alias("payload"), "refers_to").mapInArrow(written, "record binary")
     .select(F.col("record").cast("string")).write.option("lineSep", END.decode()).option("compression", "gzip").text(path))


def parsed(pieces: Iterator[tuple[int, bytes]]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields (names in lower case) and block of each record, from (file, bytes between blank lines) in order."""
    buffer, fields, length, reading = bytearray(), None, 0, None
    for file, piece in pieces:
        if buffer and file != reading:
            raise ValueError("an archive ends within a record")
        reading = file
        buffer += piece
        buffer += END
        while True:
            if fields is None:
                end = buffer.find(END)
                if end < 0:
                    break
                version, *lines = buffer[:end].decode("utf-8", "replace").strip("\r\n").split("\r\n")
                if not version.startswith("WARC/"):
                    raise ValueError(f"no record starts with {version[:40]!r}")
                pairs = [line.partition(":") for line in re.sub("\r\n[ \t]+", " ", "\r\n".join(lines)).split("\r\n")]
                fields = {k.strip().lower(): v.strip() for k, _, v in pairs}
                length = int(fields["content-length"])
                del buffer[:end + len(END)]
            if len(buffer) < length + len(END):
                break
            yield fields, bytes(buffer[:length])
            del buffer[:length + len(END)]
            fields = None
    if buffer or fields is not None:
        raise ValueError("an archive ends within a record")


RECORD = ("name string, type string, url string, refers_to string, payload_digest string, payload_bytes long, problem string, "
          "payload binary")
_RECORD_TYPES = pa.schema([(n, pa.int64() if t == "long" else pa.binary() if t == "binary" else pa.string())
                           for n, t in (c.split() for c in RECORD.split(", "))])


def _bare(value: str | None) -> str | None:
    return value.strip("<>") if value else None


def _page(fields: dict[str, str], block: bytes | None, with_payload: bool) -> dict:
    """A record as a row of ``RECORD``; ``block`` is None if segments are missing."""
    row = {"name": _bare(fields.get("warc-record-id")), "type": fields.get("warc-type"), "url": fields.get("warc-target-uri"),
           "refers_to": _bare(fields.get("warc-refers-to")), "payload_digest": fields.get("warc-payload-digest", "").partition(":")[2] or None}
    if block is None:
        return row | {"problem": "segments"}
    if row["type"] == "revisit":
        return row
    payload = block
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(END)
        if re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head):
            try:
                payload = unchunked(payload)
            except ValueError:
                return row | {"problem": "chunks"}
    digest = digest_of(payload)
    wrong = row["payload_digest"] not in (None, digest)
    return row | {"payload_digest": digest, "payload_bytes": len(payload), "problem": "digest" if wrong else None,
                  "payload": payload if with_payload else None}


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the gzipped archives at ``path``, long ones joined from their segments.

    Returns name (the record's identifier), type, url, refers_to (of
    revisits), payload_digest, payload_bytes, problem and payload (NULL unless
    ``with_payload``).  The payload of a revisit is that of the record it refers
    to, so it is NULL here.  ``problem`` is NULL or tells what is wrong:
    "segments" (some missing, or not of the stated total length), "chunks" or
    "digest".  An archive that ends within a record, or holds something else,
    is an error.
    """
    pieces = (spark.read.option("lineSep", END.decode()).text(path)
              .select(F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece")))

    def records(batches):
        return parsed(pair for batch in batches for pair in zip(batch["file"].to_pylist(), batch["piece"].to_pylist()))

    def whole(batches):
        yield from _batches((_page(fields, block, with_payload) for fields, block in records(batches) if "warc-segment-number" not in fields),
                            _RECORD_TYPES)

    def segments(batches):
        yield from _batches(({"origin": fields.get("warc-segment-origin-id", fields.get("warc-record-id")),
                              "number": int(fields["warc-segment-number"]), "total": int(fields.get("warc-segment-total-length", -1)),
                              "fields": list(fields.items()), "block": block}
                             for fields, block in records(batches) if "warc-segment-number" in fields), schema)

    schema = pa.schema([("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()),
                        ("fields", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])

    def joined(record: pa.Table) -> pa.Table:
        rows = record.sort_by("number")
        numbers, blocks, totals = (rows[c].to_pylist() for c in ("number", "block", "total"))
        parts = dict(zip(numbers, blocks))  # a page written twice has every segment twice
        block = b"".join(parts.values())
        complete = sorted(parts) == list(range(1, len(parts) + 1)) and max(totals) == totals[-1] == len(block)
        heads = [dict(f) for n, f in zip(numbers, rows["fields"].to_pylist()) if n == 1] or [{"warc-record-id": rows["origin"][0].as_py()}]
        return pa.Table.from_pylist([_page(f, block if complete else None, with_payload) for f in heads], _RECORD_TYPES)

    long = pieces.mapInArrow(segments, "origin string, number int, total long, fields map<string,string>, block binary")
    return pieces.mapInArrow(whole, RECORD).unionByName(long.groupBy("origin").applyInArrow(joined, RECORD))


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``refers_to`` for pages (page_id, url, payload): of equal payloads only that of the smallest page_id is kept.

    Payloads shorter than ``least_bytes`` are all kept.  Pages without an id
    refer to the one that has the smallest; if none of a group has one, and
    where an id and its payload repeat, all are kept.  Adds ``name``.
    """
    digest = F.sha1(F.coalesce(F.col("payload").cast("binary"), F.lit(b"")))
    named = pages.withColumn("digest", digest)
    groups = (named.where(F.coalesce(F.octet_length("payload"), F.lit(0)) >= least_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1 and first is not null"))
    firsts = broadcast_if_small(stored(groups.drop("pages"), "archive-copies"))

    def name(page_id: str) -> F.Column:
        return F.concat(F.lit("urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(":"), F.col("digest"))

    return (named.join(firsts, "digest", "left")
            .select("page_id", "url", "payload", name("page_id").alias("name"),
                    F.when(F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id")), name("first")).alias("refers_to")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the table ``pages``, each payload once, and read the archives back.

    Returns page_id, payload_bytes, payload_digest, record_type (response or
    revisit) and refers_to, the page that holds a revisit's payload.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url", F.col("html").alias("payload"))
    path = f"{work_dir(spark)}/llm/archives-{uuid.uuid4().hex}"
    write_archives(with_revisits(pages), path)
    records = stored(read_archives(spark, path, with_payload=False).drop("payload"), "archive-records")
    wrong = records.where("problem is not null").first()
    if wrong:
        raise ValueError(f"{path}: {wrong['name']} was not read back whole: {wrong['problem']}")
    visited = (records.join(records.where("refers_to is not null").select(F.col("refers_to").alias("name")).distinct(), "name", "left_semi")
               .groupBy("name").agg(F.max("payload_bytes").alias("bytes")))
    visited = broadcast_if_small(stored(visited, "archive-visited")).withColumnRenamed("name", "refers_to")

    def page_id(name: str) -> F.Column:
        return F.split_part(name, F.lit(":"), F.lit(3)).try_cast("long")

    return (records.join(visited, "refers_to", "left")
            .select(page_id(F.col("name")).alias("page_id"), F.coalesce("payload_bytes", "bytes").alias("payload_bytes"), "payload_digest",
                    F.col("type").alias("record_type"), page_id(F.col("refers_to")).alias("refers_to")))
