"""Session set-up and scratch locations for the command-line jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app: str = "ratecraft", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Gets or creates a session with adaptive execution and a UTC session time zone.

    ``master`` is left to the launcher (spark-submit) unless given.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the cluster's shared checkpoint folder.

    The location comes from ``spark.checkpoint.dir`` (the shared folder a
    cluster names for checkpoints); every call returns a new sub-folder, so
    concurrent or repeated runs never share state by accident.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return f"{root.rstrip('/')}/ratecraft/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` once to the shared checkpoint folder and returns a DataFrame reading it back.

    Used where one intermediate feeds several branches of a plan (for example
    the current ratings feeding item moments, per-user counts and both sides
    of the pair self-join): without it each branch would rescan and re-reduce
    the input.  A reliable checkpoint also cuts the lineage, so a lost
    executor costs a re-read of the written files rather than a recompute.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        root = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        sc.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def save(df: DataFrame, path: str) -> None:
    """Writes ``df`` as Parquet and drops the shuffle files of that write at once.

    Spark else keeps them until the driver collects its garbage, so the disks
    of a job of many steps would hold the shuffles of all of them together.
    """
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(name, before)


def write_once(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` as Parquet below the shared checkpoint folder and returns a DataFrame reading it.

    For one side of a join whose key may be hot.  Unlike :func:`materialize`,
    the result does not keep the partitioning that an aggregate gave it, so
    both sides of the join are shuffled anew, and adaptive execution can split
    the partition of the hot key.
    """
    path = scratch_dir(df.sparkSession, purpose)
    save(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
