"""Organisation tree: offices, their directorates, and seekers' offices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def parent_join(units: DataFrame) -> DataFrame:
    """Each unit with its parent's id and name, one hop up.

    Output: unit_id, name, parent_id, parent_name (NULL when the parent is
    missing or unknown).
    """
    u = units.select("unit_id", "name", "parent_id").alias("u")
    p = units.select("unit_id", "name").alias("p")
    return (u.join(p, F.col("u.parent_id") == F.col("p.unit_id"), "left")
            .select(F.col("u.unit_id"), F.col("u.name"), F.col("u.parent_id"),
                    F.col("p.name").alias("parent_name")))


def office_names(units: DataFrame) -> DataFrame:
    """unit_id -> office name, directorate id and directorate name."""
    return (parent_join(units)
            .select(F.col("unit_id"), F.col("name").alias("office"),
                    F.col("parent_id").alias("directorate_id"),
                    F.col("parent_name").alias("directorate")))


def office_join(df: DataFrame, units: DataFrame, unit_col: str = "unit_id") -> DataFrame:
    """Left-join office and directorate names onto ``df`` by unit id.

    Rows whose unit is NULL or unknown keep NULL names.  The unit tree is a
    small dimension: the planner broadcasts it when its size estimate is
    under ``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-checks the
    real size), and joins it by shuffle otherwise.  Callers join it after
    aggregating per unit, so the other side is small as well.
    """
    names = office_names(units).withColumnRenamed("unit_id", "__unit")
    return (df.join(names, F.col(unit_col) == F.col("__unit"), "left").drop("__unit"))


def entity_join(intervals: DataFrame, seekers: DataFrame) -> DataFrame:
    """Inner join on seeker id; drops history of NULL or unknown seekers."""
    return intervals.join(seekers, "seeker_id", "inner")


def office_filter(df: DataFrame, names) -> DataFrame:
    """Keep rows of the named offices (exact names)."""
    return df.where(F.col("office").isin(list(names)))


def directorate_filter(df: DataFrame, names) -> DataFrame:
    """Keep rows whose directorate (the office's parent) is named."""
    return df.where(F.col("directorate").isin(list(names)))


def scope_filter(df: DataFrame, offices=None, directorates=None) -> DataFrame:
    """A non-empty office list wins; else a non-empty directorate list; else all."""
    if offices:
        return office_filter(df, offices)
    if directorates:
        return directorate_filter(df, directorates)
    return df
