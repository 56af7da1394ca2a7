"""Session helpers: building a session and finding the shared work folder.

Jobs that store tables or cut lineage write below the folder the cluster
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "caseload", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    AQE stays on so skewed joins are split at run time and small shuffle
    partitions are coalesced; the session time zone is UTC so day
    boundaries never move with the machine's zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for stored tables and checkpoints of this session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder) and
    fails when neither is set: a folder of one machine would lose tables.
    The context's checkpoint folder is set to the result when it was unset,
    so ``DataFrame.checkpoint()`` works afterwards.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not path:
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines share")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """Stable location of a stored table called ``name``."""
    return f"{work_dir(spark)}/tables/{name}"
