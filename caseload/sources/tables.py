"""Readers and writers for the stored tables.

Every reader applies the declared schema, so Spark never samples files to
guess types, and projection / filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseload.sources import schemas


class SchemaMismatch(ValueError):
    """A file's columns do not match the declared schema."""


def table_location(root: str, name: str) -> str:
    """Path of table ``name`` below a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return dimension_scan(spark, table_location(root, name), schemas.TABLES[name])


def dimension_scan(spark: SparkSession, path: str, schema: T.StructType,
                   fmt: str = "parquet") -> DataFrame:
    """Read persons, units, sheet lines, holidays ... with a fixed schema."""
    return spark.read.schema(schema).format(fmt).load(path)


def check_schema(spark: SparkSession, path: str, schema: T.StructType,
                 fmt: str = "parquet") -> None:
    """Reject files whose own schema differs from ``schema``.

    Only the file footers are read.  Column names, order and types must
    match exactly; a narrower integer or a zoned timestamp is a mismatch,
    not something to coerce.
    """
    found = spark.read.format(fmt).load(path).schema
    want = [(f.name, f.dataType) for f in schema.fields]
    got = [(f.name, f.dataType) for f in found.fields]
    if want != got:
        missing = [w for w in want if w not in got]
        extra = [g for g in got if g not in want]
        raise SchemaMismatch(
            f"{path}: schema differs from the declared one; "
            f"expected but absent {missing}, unexpected {extra}")


def history_scan(spark: SparkSession, path: str, fmt: str = "parquet",
                 verify: bool = True) -> DataFrame:
    """Read raw state-change log files with the declared 14-column schema."""
    if verify:
        check_schema(spark, path, schemas.STATUS_HISTORY, fmt)
    return dimension_scan(spark, path, schemas.STATUS_HISTORY, fmt)


def project_history(raw: DataFrame) -> DataFrame:
    """Keep the analysis columns of the log under stable names.

    ``date`` becomes ``ts``; values pass through unchanged.
    """
    return raw.select(
        F.col("id"), F.col("seeker_id"), F.col("date").alias("ts"),
        F.col("old_state"), F.col("new_state"), F.col("company_id"))


def history(spark: SparkSession, root: str) -> DataFrame:
    """Typed history (id, seeker_id, ts, old_state, new_state, company_id)."""
    return project_history(read_table(spark, root, "status_history"))


def seekers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "seekers")


def units(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "units")
