"""Writing results for people: the flat daily report as CSV under display headers."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseload.sources import store

# Display headers of the nine report columns, in column order, as the readers of the report know them.
REPORT_LABELS = [
    "Data ne dite", "Drejtoria Rajonale", "Zyra Vendore",
    "Regjistruar per here te pare ne AKPA", "Nr PuPa te rinj", "Nr Punekerkues te rinj",
    "Nr PuPa", "Nr Pasiv", "Nr Pezull",
]

# Everything is quoted and nothing trimmed, so spaces, quotes, commas and line breaks in names survive.
CSV_OPTIONS = {"header": True, "quoteAll": True, "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def report_export(report: DataFrame, path: str, labels: list[str] | None = None,
                  order_by: list[str] = ()) -> str:
    """Make ``report`` the export at ``path``: one CSV file whose first line holds the display headers.

    ``labels`` replaces the column names in order (default
    ``REPORT_LABELS``).  An export already there is replaced: the new one is
    written beside it and readers take it once it is complete.  The report is
    aggregated to days and offices, so one file holds it; its lines are in
    the order of ``order_by``.  Returns the folder of the file.
    """
    labels = labels or REPORT_LABELS
    if len(labels) != len(report.columns):
        raise ValueError(f"{len(labels)} labels for {len(report.columns)} columns")
    lines = report.repartition(1)
    if order_by:
        lines = lines.sortWithinPartitions(*order_by)
    return store.write_version(lines.toDF(*labels), path, time.time_ns(), fmt="csv", options=CSV_OPTIONS)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current export at ``path``, its columns named and typed by ``schema``; empty names stay ''."""
    folder = store.latest(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no export at {path}")
    rows = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True, enforceSchema=True).csv(folder)
    return rows.select(*[F.coalesce(f.name, F.lit("")).alias(f.name) if f.dataType == T.StringType()
                         else F.col(f.name) for f in schema])
