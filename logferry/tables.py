"""The input tables of the jobs, read from one folder of Parquet files.

``<folder>/log_records.parquet`` (the archived message log),
``topic_specs.parquet`` (versioned job specs), ``load_runs.parquet``
(scheduler attempts), ``table_snapshots.parquet`` and
``snapshot_entries.parquet`` (lake table metadata) and
``storage_objects.parquet`` (object store listing).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from logferry.session import use_utc
from logferry.specs import JobSpec, collect_specs


class Tables:
    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def log(self) -> DataFrame:
        return self.read("log_records")

    @property
    def specs_table(self) -> DataFrame:
        return self.read("topic_specs")

    @cached_property
    def specs(self) -> list[JobSpec]:
        return collect_specs(self.specs_table)

    @property
    def runs(self) -> DataFrame:
        return self.read("load_runs")

    @property
    def snapshots(self) -> DataFrame:
        return self.read("table_snapshots")

    @property
    def entries(self) -> DataFrame:
        return self.read("snapshot_entries")

    @property
    def objects(self) -> DataFrame:
        return self.read("storage_objects")
