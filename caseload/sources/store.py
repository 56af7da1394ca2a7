"""Stored tables on shared storage, written once and never overwritten.

Without a table format, tables are kept as numbered *versions*.  Every
write goes to a new, uniquely named folder ``<prefix><number>-<attempt>``
below the table; Spark's committer writes ``_SUCCESS`` only when the whole
job has committed.  Readers take, per number, the first committed attempt,
so a write that died midway is invisible, and a number that is already
committed is not written again (a rerun or a replayed stream batch adds
nothing twice).  Nothing is ever deleted or overwritten; old versions stay
until an operator removes them.

Three shapes are built on that:

* **Snapshots** (``write_snapshot`` / ``read_latest``): each version is the
  whole table; readers take the newest.
* **Bucketed tables** (``BucketedStore``): rows carry a ``bucket`` column, a
  hash of their key; a version holds only the buckets a change touches, and
  readers take the newest version of every bucket.
* **Append logs** (``AppendLog``): each numbered step adds rows; readers
  take every committed step, optionally only some buckets.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.session import table_path

BUCKETS = 64

# Layout tag of stored tables; a change of layout starts new tables rather
# than reading ones written in an older layout.
LAYOUT = "l6"


def source_key(root: str) -> str:
    """Short stable tag of a source folder, to keep stores of sources apart."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10]


def store_path(spark: SparkSession, name: str, root: str) -> str:
    """Location of the stored table ``name`` built from source folder ``root``."""
    return table_path(spark, f"{LAYOUT}/{name}/{source_key(root)}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a fully committed Spark write."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def _subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def versions(spark: SparkSession, path: str, prefix: str = "v") -> dict[int, str]:
    """Committed versions below ``path``: number -> folder of its first committed attempt."""
    out: dict[int, str] = {}
    for name in _subfolders(spark, path):
        if not name.startswith(prefix):
            continue
        number = name[len(prefix):].split("-", 1)[0]
        if not number.isdigit() or int(number) in out:
            continue
        folder = f"{path.rstrip('/')}/{name}"
        if committed(spark, folder):
            out[int(number)] = folder
    return dict(sorted(out.items()))


def write_version(df: DataFrame, path: str, number: int, prefix: str = "v",
                  partition_by: list[str] | None = None, tag: str = "",
                  fmt: str = "parquet", options: dict | None = None) -> str:
    """Write ``df`` as version ``number`` unless that version is committed.

    The rows go to a fresh attempt folder (never an existing one), whose
    name ends in ``tag``; returns the committed folder of the version.
    """
    spark = df.sparkSession
    done = versions(spark, path, prefix).get(number)
    if done:
        return done
    folder = f"{path.rstrip('/')}/{prefix}{number:020d}-{uuid.uuid4().hex[:12]}{tag}"
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)
    return folder


def write_snapshot(df: DataFrame, path: str, version: int | None = None,
                   partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a snapshot of the table (the newest one by default)."""
    number = time.time_ns() if version is None else version
    return write_version(df, path, number, "v", partition_by)


def latest(spark: SparkSession, path: str, before: int | None = None) -> str | None:
    found = [f for n, f in versions(spark, path).items() if before is None or n < before]
    return found[-1] if found else None


def read_latest(spark: SparkSession, path: str, schema=None,
                before: int | None = None) -> DataFrame | None:
    """Newest committed snapshot (older than ``before``), or an empty frame / None."""
    folder = latest(spark, path, before)
    if folder:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(folder)
    return spark.createDataFrame([], schema) if schema is not None else None


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Make ``df`` the table's content (a new snapshot) and read it back."""
    folder = write_snapshot(df, path, partition_by=partition_by)
    reader = df.sparkSession.read
    return (reader.schema(df.schema) if not partition_by else reader).parquet(folder)


def key_marks(rows: DataFrame, key: str) -> DataFrame:
    """Per key, how many rows it has and the sum of their hashes: another mark means other rows."""
    hashed = F.xxhash64(*rows.columns).cast("decimal(20,0)")
    return (rows.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(hashed).alias("hashes")))


def changed_keys(marks: DataFrame, key: str, path: str) -> DataFrame:
    """Keys whose source rows were added, changed or removed since marks were last stored at ``path``."""
    seen = read_latest(marks.sparkSession, path, marks.schema)
    mark = F.struct("rows", "hashes")
    both = marks.select(key, mark.alias("now")).join(seen.select(key, mark.alias("then")), key, "full")  # by key alone: marks stay where they were summed
    return both.where(~F.col("now").eqNullSafe(F.col("then"))).select(key)


def with_bucket(df: DataFrame, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Add the ``bucket`` column used to split a table by a key."""
    return df.withColumn("bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))


def _bucket_folders(spark: SparkSession, folder: str) -> dict[int, str]:
    return {int(n.split("=", 1)[1]): f"{folder}/{n}"
            for n in _subfolders(spark, folder) if n.startswith("bucket=")}


def _bucket_tag(buckets: list[int]) -> str:
    """The set of buckets a version replaces, as the end of its folder's name."""
    return f"-{sum(1 << b for b in set(buckets)):x}"


def _replaced_buckets(folder: str) -> list[int]:
    parts = folder.rsplit("/", 1)[-1].split("-")
    mask = int(parts[2], 16) if len(parts) > 2 else 0
    return [b for b in range(mask.bit_length()) if mask >> b & 1]


def _read_folders(spark: SparkSession, folders: list[str], schema) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*folders)


class BucketedStore:
    """A table kept as versions of hash buckets of a key column.

    A change rewrites only the buckets it touches, as a new version;
    reading takes, per bucket, the newest committed version that has it.
    The name of a version's folder says which buckets it replaces, so one
    that lost its last row is empty from then on.
    ``before`` reads the table as it was before a version, which lets a
    replayed step see exactly the input it saw the first time.
    """

    def __init__(self, path: str, key: str, buckets: int = BUCKETS):
        self.path = path.rstrip("/")
        self.key = key
        self.buckets = buckets

    def bucketed(self, df: DataFrame) -> DataFrame:
        return with_bucket(df, self.key, self.buckets)

    def versions(self, spark: SparkSession) -> list[int]:
        return list(versions(spark, self.path))

    def bucket_dirs(self, spark: SparkSession, before: int | None = None) -> dict[int, str]:
        newest: dict[int, str] = {}
        for number, folder in versions(spark, self.path).items():
            if before is not None and number >= before:
                break
            for bucket in _replaced_buckets(folder):
                newest.pop(bucket, None)
            newest.update(_bucket_folders(spark, folder))
        return newest

    def touched_buckets(self, keys: DataFrame) -> list[int]:
        """Buckets of the given keys (at most ``buckets`` values reach the driver)."""
        return [r[0] for r in self.bucketed(keys.select(self.key)).select("bucket")
                .distinct().collect()]

    def read(self, spark: SparkSession, schema, before: int | None = None,
             buckets: list[int] | None = None) -> DataFrame:
        """Current rows (without the bucket column), optionally as of before a
        version and only from some buckets."""
        wanted = None if buckets is None else set(buckets)
        dirs = sorted(d for b, d in self.bucket_dirs(spark, before).items()
                      if wanted is None or b in wanted)
        return _read_folders(spark, dirs, schema)

    def write(self, rows: DataFrame, version: int | None = None, replaced: list[int] = ()) -> int:
        """Commit ``rows`` (complete content of each bucket they touch) as a version.

        ``rows`` must carry the ``bucket`` column; buckets in ``replaced``
        that they lack become empty.  A committed version is left as it is.
        """
        version = time.time_ns() if version is None else version
        write_version(rows, self.path, version, "v", ["bucket"], _bucket_tag(replaced))
        return version

    def replace_keys(self, spark: SparkSession, new_rows: DataFrame, touched: DataFrame,
                     schema, version: int | None = None, before: int | None = None) -> int:
        """Replace all rows of the ``touched`` keys by ``new_rows``.

        Other rows of the affected buckets are carried over from the
        current content, so every written bucket is complete.
        """
        keys = touched.select(self.key).distinct()
        buckets = self.touched_buckets(keys)
        current = self.read(spark, schema, before, buckets)
        kept = self.bucketed(current.join(keys, self.key, "left_anti"))
        content = self.bucketed(new_rows.select(*schema.fieldNames())).unionByName(kept)
        return self.write(content, version, buckets)


class AppendLog:
    """A table appended to in numbered steps (stream batches).

    Step ``n`` is written once; a step already committed is not written
    again, so a replayed batch adds nothing twice.  With a ``key``, each
    step is split into hash buckets of it, and reads can be limited to the
    buckets of the keys a batch touches instead of the whole log.
    """

    def __init__(self, path: str, key: str | None = None, buckets: int = BUCKETS):
        self.path = path.rstrip("/")
        self.key = key
        self.buckets = buckets

    def append(self, rows: DataFrame, step: int) -> None:
        if self.key:
            write_version(with_bucket(rows, self.key, self.buckets), self.path, step, "e",
                          ["bucket"])
        else:
            write_version(rows, self.path, step, "e")

    def touched_buckets(self, keys: DataFrame) -> list[int]:
        """Buckets of the given keys (at most ``buckets`` values reach the driver)."""
        return [r[0] for r in with_bucket(keys, self.key, self.buckets)
                .select("bucket").distinct().collect()]

    def read(self, spark: SparkSession, schema, upto: int | None = None,
             buckets: list[int] | None = None) -> DataFrame:
        """Committed steps (up to and including ``upto``), optionally only some buckets."""
        folders = [f for n, f in versions(spark, self.path, "e").items()
                   if upto is None or n <= upto]
        if self.key:
            wanted = None if buckets is None else set(buckets)
            folders = [d for f in folders for b, d in _bucket_folders(spark, f).items()
                       if wanted is None or b in wanted]
        return _read_folders(spark, folders, schema)
