"""Session helpers shared by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Record times, windows and partition dates are all defined in UTC.
UTC = "UTC"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "logferry") -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone so dates derived from timestamps are UTC dates."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder: the cluster's ``spark.checkpoint.dir``, or one set on the context."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in shared storage to cut its lineage.

    Iterative jobs (pointer jumping over snapshot chains) join each round's
    result with itself, so without a cut the plan would double every round.
    The frame is checkpointed into the cluster's checkpoint folder; when the
    session names none, it is written as a Parquet table under the session's
    warehouse folder and read back.
    """
    spark = df.sparkSession
    if checkpoint_root(spark):
        return df.checkpoint(eager=True)
    path = scratch_root(spark) + "/lineage"
    df.write.parquet(path)
    return spark.read.parquet(path)


def scratch_root(spark: SparkSession) -> str:
    """A fresh folder for tables a job writes when the caller names none.

    Taken from ``logferry.warehouse`` if set, else from the session's warehouse
    folder; every call gets its own sub-folder so concurrent jobs never meet.
    """
    base = spark.conf.get("logferry.warehouse", None) or spark.conf.get(
        "spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/logferry-{uuid.uuid4().hex[:12]}"
