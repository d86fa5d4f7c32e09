"""Tables that a job writes for its own later steps, kept where every machine of the cluster can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from logferry.session import checkpoint_root, scratch_root


def written(df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage, survives lost executors, and gives the table a known size, by which
    Spark decides whether a join may broadcast it.  Where the session names no checkpoint folder,
    the warehouse takes the table.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/tables-{uuid.uuid4().hex}" if root else f"{scratch_root(spark)}/{uuid.uuid4().hex}"
    df.write.partitionBy(*(partition_by or [])).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
