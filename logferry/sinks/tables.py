"""Date-partitioned lake tables: create, append, evolve, merge.

Table names are written as ``<catalog>.<namespace>.<name>`` (``lake.raw.shop_orders``).
When the session has a catalog of that name (an Iceberg catalog, say), the
name is used as it is.  Otherwise the table becomes a Parquet table of the
session catalog, in database ``<namespace>`` (optionally suffixed to isolate
one job run from another) at ``<root>/<namespace>/<name>``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logferry.operators.cleaning import first_per_key
from logferry.session import cut_lineage

PARTITION_COLUMN = "event_date"
TARGET_FILE_BYTES = 134_217_728
SNAPSHOT_MAX_AGE_MS = 604_800_000

# Properties recorded on every created table: format, codec, file size, snapshot age.
TABLE_PROPERTIES = {
    "write.format.default": "parquet",
    "write.parquet.compression-codec": "snappy",
    "write.target-file-size-bytes": str(TARGET_FILE_BYTES),
    "history.expire.max-snapshot-age-ms": str(SNAPSHOT_MAX_AGE_MS),
}


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class Lake:
    """Where the lake's tables live for this session."""

    spark: SparkSession
    root: str | None = None
    database_suffix: str = ""

    def _has_catalog(self, catalog: str) -> bool:
        return self.spark.conf.get(f"spark.sql.catalog.{catalog}", None) is not None

    def identifier(self, name: str) -> str:
        parts = name.split(".")
        if len(parts) == 3 and self._has_catalog(parts[0]):
            return ".".join(quote(p) for p in parts)
        db, tbl = self._local_parts(name)
        return f"{quote(db)}.{quote(tbl)}"

    def _local_parts(self, name: str) -> tuple[str, str]:
        parts = name.split(".")
        tbl = parts[-1]
        ns = parts[-2] if len(parts) >= 2 else "default"
        return ns + self.database_suffix, tbl

    def location(self, name: str) -> str | None:
        if self.root is None:
            return None
        parts = name.split(".")
        ns = parts[-2] if len(parts) >= 2 else "default"
        return f"{self.root.rstrip('/')}/{ns}/{parts[-1]}"

    def is_native(self, name: str) -> bool:
        parts = name.split(".")
        return len(parts) == 3 and self._has_catalog(parts[0])

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.identifier(name))

    def read(self, name: str) -> DataFrame:
        """The table as it is now.

        Writes may come from another session over the same catalog (a
        streaming query's micro-batches run in a clone of the session), so the
        cached file listing is refreshed first.
        """
        ident = self.identifier(name)
        self.spark.catalog.refreshTable(ident)
        return self.spark.table(ident)


def create_table_sql(lake: Lake, name: str, schema: T.StructType,
                     partition_column: str = PARTITION_COLUMN) -> str:
    """DDL that creates ``name`` from a batch schema if it is absent.

    Every identifier is quoted, so any character is allowed in column names.
    """
    cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    props = ", ".join(f"'{k}' = '{v}'" for k, v in TABLE_PROPERTIES.items())
    ident = lake.identifier(name)
    if lake.is_native(name):
        return (f"CREATE TABLE IF NOT EXISTS {ident} ({cols}) USING iceberg "
                f"PARTITIONED BY ({quote(partition_column)}) TBLPROPERTIES ({props})")
    loc = lake.location(name)
    location = f" LOCATION '{loc}'" if loc else ""
    return (f"CREATE TABLE IF NOT EXISTS {ident} ({cols}) USING parquet "
            f"OPTIONS ('compression' = 'snappy') PARTITIONED BY ({quote(partition_column)})"
            f"{location} TBLPROPERTIES ({props})")


def ensure_table(lake: Lake, name: str, batch: DataFrame,
                 partition_column: str = PARTITION_COLUMN) -> bool:
    """Create the table from the batch's schema when absent; return whether it was created."""
    if lake.exists(name):
        return False
    if not lake.is_native(name):
        db = lake.identifier(name).rsplit(".", 1)[0]
        lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    lake.spark.sql(create_table_sql(lake, name, batch.schema, partition_column))
    return True


def describe_columns(lake: Lake, name: str, batch_order: list[str],
                     partition_column: str = PARTITION_COLUMN) -> DataFrame:
    """One row per table column: name, Spark type, 1-based position in batch order, partition flag."""
    table = lake.read(name)
    order = {c: i + 1 for i, c in enumerate(batch_order)}
    extra = len(batch_order)
    rows = []
    for f in table.schema.fields:
        if f.name not in order:
            extra += 1
            order[f.name] = extra
        rows.append((f.name, f.dataType.simpleString(), order[f.name], f.name == partition_column))
    schema = "column_name string, data_type string, ordinal int, is_partition boolean"
    return lake.spark.createDataFrame(rows, schema)


class SchemaChangeRefused(ValueError):
    pass


def add_new_columns(lake: Lake, name: str, batch: DataFrame) -> list[str]:
    """Add the batch's columns the table lacks; refuse any change of an existing column's type."""
    table_schema = {f.name: f.dataType for f in lake.read(name).schema.fields}
    changed = [f"{f.name}: {table_schema[f.name].simpleString()} -> {f.dataType.simpleString()}"
               for f in batch.schema.fields
               if f.name in table_schema and table_schema[f.name] != f.dataType
               and not isinstance(f.dataType, T.NullType)]
    if changed:
        raise SchemaChangeRefused(f"type changes are not allowed: {changed}")
    new = [f for f in batch.schema.fields if f.name not in table_schema]
    if new:
        cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in new)
        lake.spark.sql(f"ALTER TABLE {lake.identifier(name)} ADD COLUMNS ({cols})")
    return [f.name for f in new]


def align_to_table(lake: Lake, name: str, batch: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project the batch onto the table's columns by name; missing ones become typed NULLs.

    ``keep`` names helper columns of the batch carried along after the table's.
    """
    cols = []
    for f in lake.read(name).schema.fields:
        if f.name in batch.columns:
            cols.append(F.col(quote(f.name)).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return batch.select(*cols, *[F.col(quote(c)) for c in keep])


def append(lake: Lake, name: str, batch: DataFrame, evolve: bool = True,
           partition_column: str = PARTITION_COLUMN, observe=None, keep: tuple[str, ...] = (),
           where=None) -> None:
    """Append the batch, leaving existing rows alone (at-least-once: a rerun appends again).

    New columns are added first when ``evolve`` is set; columns are matched by
    name.  The rebalance hint lets adaptive execution size the written files
    per partition date instead of writing one file per input split.
    ``observe`` (an observation and its metric columns) is evaluated after the
    rebalance, in the writing stage, over the rows before ``where`` filters
    them; ``keep`` names helper columns those need, dropped before writing.
    """
    data = batch.drop(*keep) if keep else batch
    if evolve:
        add_new_columns(lake, name, data)
    else:
        table_cols = set(lake.read(name).columns)
        extra = [c for c in data.columns if c not in table_cols]
        if extra:
            raise SchemaChangeRefused(f"batch has columns the table lacks: {extra}")
    if lake.is_native(name):
        out = batch
        if observe is not None:
            out = out.observe(observe[0], *observe[1])
        if where is not None:
            out = out.where(where)
        out.drop(*keep).writeTo(lake.identifier(name)).option("merge-schema", "true").append()
        return
    aligned = align_to_table(lake, name, batch, keep)
    out = aligned.hint("rebalance", partition_column)
    if observe is not None:
        out = out.observe(observe[0], *observe[1])
    if where is not None:
        out = out.where(where)
    out.drop(*keep).write.insertInto(lake.identifier(name))


class session_conf:
    """Set session options for the duration of one write, then restore them."""

    def __init__(self, spark: SparkSession, **options: str):
        self.spark = spark
        self.options = {k.replace("__", "."): v for k, v in options.items()}
        self.saved: dict[str, str | None] = {}

    def __enter__(self):
        for k, v in self.options.items():
            self.saved[k] = self.spark.conf.get(k, None)
            self.spark.conf.set(k, v)
        return self

    def __exit__(self, *exc):
        for k, v in self.saved.items():
            if v is None:
                self.spark.conf.unset(k)
            else:
                self.spark.conf.set(k, v)
        return False


def staging_path(lake: Lake, name: str, purpose: str) -> str:
    """A new folder beside the table for rows staged before they replace partitions."""
    base = lake.location(name) or lake.spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}_{purpose}/{uuid.uuid4().hex[:12]}"


def replace_partitions(lake: Lake, name: str, rows: DataFrame, purpose: str = "staged",
                       target_bytes: int = TARGET_FILE_BYTES,
                       partition_column: str = PARTITION_COLUMN) -> None:
    """Replace exactly the partitions present in ``rows`` with ``rows``.

    The rows are first written to a new staging folder (Parquet, Snappy), so
    they are durable before any table file is replaced and a failed commit
    loses nothing; the table then takes them through a dynamic partition
    overwrite, which leaves every other partition untouched.  The rebalance
    hint with an advisory size of ``target_bytes`` sizes the files.  Once the
    swap is committed, the staging folder is removed again.  A table of an
    Iceberg catalog needs no staging: its overwrite is one atomic commit, and
    ``rows`` keep reading the snapshot they began with.
    """
    if lake.is_native(name):
        align_to_table(lake, name, rows).writeTo(lake.identifier(name)).overwritePartitions()
        return
    stage = staging_path(lake, name, purpose)
    aligned = align_to_table(lake, name, rows)
    if partition_column != PARTITION_COLUMN:
        aligned = aligned.select(*[c for c in aligned.columns if c != partition_column], partition_column)
    with session_conf(lake.spark, spark__sql__adaptive__advisoryPartitionSizeInBytes=str(target_bytes)):
        aligned.hint("rebalance", partition_column).write.option("compression", "snappy") \
            .parquet(stage)
    staged = lake.spark.read.parquet(stage).select(*aligned.columns)
    with session_conf(lake.spark, spark__sql__sources__partitionOverwriteMode="dynamic"):
        staged.write.insertInto(lake.identifier(name), overwrite=True)
    folder = lake.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(stage)
    folder.getFileSystem(lake.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def rewrite_dates(lake: Lake, name: str, dates: list, rows: DataFrame,
                  partition_column: str = PARTITION_COLUMN) -> None:
    """Let ``rows`` be all that the table holds for ``dates``; dates without rows are dropped."""
    filled = {r[0] for r in rows.select(partition_column).distinct().collect()}
    if filled:
        replace_partitions(lake, name, rows, purpose="merge", partition_column=partition_column)
    for date in set(dates) - filled:
        empty_partition(lake, name, partition_column, "NULL" if date is None else f"DATE '{date}'")


def empty_partition(lake: Lake, name: str, partition_column: str, value: str) -> None:
    """Remove a partition, given by the SQL literal of its value, together with its files.

    Dropping a partition of a table with its own location leaves the files, so
    that an overwrite without rows removes them first.
    """
    ident, column = lake.identifier(name), quote(partition_column)
    if lake.is_native(name):
        lake.spark.sql(f"DELETE FROM {ident} WHERE {column} <=> {value}")
        return
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in lake.read(name).schema.fields
                        if f.name != partition_column)
    with session_conf(lake.spark, spark__sql__sources__partitionOverwriteMode="static"):
        lake.spark.sql(f"INSERT OVERWRITE {ident} PARTITION ({column} = {value}) SELECT {nothing} WHERE false")
    lake.spark.sql(f"ALTER TABLE {ident} DROP IF EXISTS PARTITION ({column} = {value})")


def on_dates(table: DataFrame, dates: list, partition_column: str = PARTITION_COLUMN) -> DataFrame:
    """The rows of some partitions, chosen by literal values so that only their files are read."""
    column = F.col(partition_column)
    chosen = column.isin([d for d in dates if d is not None])
    return table.where(chosen | column.isNull() if None in dates else chosen)


def merge_by_coordinates(lake: Lake, name: str, batch: DataFrame,
                         keys: tuple[str, ...] = ("kafka_partition", "kafka_offset"),
                         partition_column: str = PARTITION_COLUMN,
                         removed: DataFrame | None = None) -> None:
    """Upsert a batch on record coordinates: a table row with the same keys is replaced.

    ``removed`` may list further keys whose table rows go without replacement.

    Only the partitions the batch touches (its own dates and the dates of the
    rows it replaces) are rewritten.  Table rows repeating a batch key - left
    by an earlier double append - are replaced by the single batch row, so a
    rerun never duplicates rows.
    """
    add_new_columns(lake, name, batch)
    table = lake.read(name)
    batch = cut_lineage(align_to_table(lake, name, batch))  # read several times below, but computed once
    batch_keys = batch.select(*keys)
    if removed is not None:
        batch_keys = batch_keys.unionByName(removed.select(*keys))
    batch_keys = batch_keys.distinct()
    replaced = table.join(batch_keys, list(keys), "left_semi")
    dates = [r[0] for r in batch.select(partition_column).unionByName(replaced.select(partition_column))
             .distinct().collect()]
    kept = on_dates(table, dates, partition_column).join(batch_keys, list(keys), "left_anti")
    rewrite_dates(lake, name, dates, kept.unionByName(batch), partition_column)


def compact(lake: Lake, name: str, target_bytes: int = TARGET_FILE_BYTES,
            partition_column: str = PARTITION_COLUMN) -> DataFrame:
    """Rewrite partitions that hold more files than their bytes need into files near ``target_bytes``.

    A partition may have one file more than that, so compacting again changes nothing.

    Rows are unchanged: the candidate partitions are read whole, staged in a
    new folder and swapped in by a dynamic partition overwrite.  Returns, per
    rewritten partition, its rows and file counts before the rewrite.
    """
    table = lake.read(name)
    files = (table.select(partition_column, F.col("_metadata.file_path").alias("_file"),
                          F.col("_metadata.file_size").alias("_size"))
             .groupBy(partition_column, "_file").agg(F.max("_size").alias("_size"),
                                                     F.count(F.lit(1)).alias("_rows")))
    per_part = files.groupBy(partition_column).agg(
        F.count(F.lit(1)).alias("files_before"),
        F.sum("_size").alias("_bytes"),
        F.sum("_rows").alias("rows"))
    candidates = per_part.where(F.col("files_before") > F.ceil(F.col("_bytes") / target_bytes) + 1) \
        .select(partition_column, "rows", "files_before")
    # Per-partition statistics (one row per rewritten date) are kept before the
    # table changes underneath them.
    before = lake.spark.createDataFrame(candidates.collect(), candidates.schema)
    chosen = table.join(candidates.select(partition_column),
                        table[partition_column].eqNullSafe(candidates[partition_column]), "left_semi")
    if not before.isEmpty():
        replace_partitions(lake, name, chosen, purpose="compact", target_bytes=target_bytes)
    return before


def catalog_maintenance(name: str, now: datetime, target_bytes: int = TARGET_FILE_BYTES,
                        max_age_ms: int = SNAPSHOT_MAX_AGE_MS) -> list[str]:
    """The nightly procedure calls for a table of an Iceberg catalog, in the order to run them.

    Small files are merged towards ``target_bytes``, snapshots older than
    ``max_age_ms`` expire, and files that no snapshot references are removed
    once they are as old (younger ones may belong to a running write).
    """
    catalog, table = name.split(".", 1)
    oldest = (now - timedelta(milliseconds=max_age_ms)).strftime("%Y-%m-%d %H:%M:%S")
    system, literal = f"CALL {quote(catalog)}.system", "'" + table.replace("'", "\\'") + "'"
    return [
        f"{system}.rewrite_data_files(table => {literal}, "
        f"options => map('target-file-size-bytes', '{target_bytes}'))",
        f"{system}.expire_snapshots(table => {literal}, older_than => TIMESTAMP '{oldest}')",
        f"{system}.remove_orphan_files(table => {literal}, older_than => TIMESTAMP '{oldest}')"]


def maintain(lake: Lake, name: str, now: datetime | None = None) -> None:
    """Nightly upkeep: all three procedures on an Iceberg catalog, compaction alone on a Parquet table."""
    if not lake.is_native(name):
        compact(lake, name)
        return
    for call in catalog_maintenance(name, now or datetime.now(timezone.utc)):
        lake.spark.sql(call)


def files_per_partition(lake: Lake, name: str, partition_column: str = PARTITION_COLUMN) -> DataFrame:
    """Rows and data files per partition of a table, from the files' own metadata."""
    table = lake.read(name)
    return table.groupBy(partition_column).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.col("_metadata.file_path")).alias("files"))


def merge_first_by_keys(lake: Lake, name: str, batch: DataFrame, keys: list[str],
                        partition_column: str = PARTITION_COLUMN) -> None:
    """Keep one row per key tuple across the table and the batch: the first by log order.

    Table rows whose keys the batch carries compete with the batch rows; the
    winner replaces them.  A batch of new key tuples only is appended; else
    only the partitions holding rivals or winners are rewritten, so repeated
    merges of the same batch change nothing.
    NULLs in a key equal each other.
    """
    ensure_table(lake, name, batch)
    add_new_columns(lake, name, batch)
    table = lake.read(name)
    best = cut_lineage(first_per_key(align_to_table(lake, name, batch), keys))
    bkeys = best.select(*[F.col(quote(k)).alias("_k_" + k) for k in keys]).distinct()
    match = [table[quote(k)].eqNullSafe(bkeys["_k_" + k]) for k in keys]
    rivals = table.join(bkeys, match, "left_semi")
    if rivals.isEmpty():
        # Only new key tuples: an append is enough.  A replayed batch finds its
        # own rows as rivals and takes the merge below.
        append(lake, name, best, partition_column=partition_column)
        return
    winners = first_per_key(rivals.unionByName(best), keys)
    dates = [r[0] for r in rivals.select(partition_column).unionByName(winners.select(partition_column))
             .distinct().collect()]
    in_scope = on_dates(table, dates, partition_column)
    kept = in_scope.join(bkeys, [in_scope[quote(k)].eqNullSafe(bkeys["_k_" + k]) for k in keys],
                         "left_anti")
    rewrite_dates(lake, name, dates, kept.unionByName(winners), partition_column)


STATE_BUCKET = "key_bucket"


def upsert_latest(lake: Lake, name: str, changes: DataFrame, keys: list[str], order: list[str],
                  deleted: str, buckets: int = 64) -> None:
    """Merge changes into a current-state table: update, insert, delete by key.

    ``changes`` holds candidate rows per key with ordering columns ``order``
    and a flag column ``deleted`` (a tombstone).  For every key the latest row
    of table and changes wins; keys whose latest row is a tombstone are
    removed.  The table is partitioned by a hash bucket of the key, so a merge
    rewrites only the buckets its keys fall in, and rerunning it changes
    nothing.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(quote(k)) for k in keys]), F.lit(buckets)).cast("int")
    changes = changes.withColumn(STATE_BUCKET, bucket)
    latest_change = changes.groupBy(*keys).agg(
        F.max(F.struct(*[F.col(c) for c in order],
                       *[F.col(c) for c in changes.columns if c not in keys and c not in order]))
        .alias("_l")).select(*keys, "_l.*")
    rows = latest_change.where(~F.col(deleted)).drop(deleted)
    ensure_table(lake, name, rows, partition_column=STATE_BUCKET)
    table = lake.read(name)
    touched = latest_change.select(STATE_BUCKET).distinct()
    current = table.join(F.broadcast(touched), STATE_BUCKET, "left_semi")
    candidates = current.withColumn(deleted, F.lit(False)).unionByName(
        latest_change.select(*current.columns, deleted))
    winners = candidates.groupBy(*keys).agg(
        F.max(F.struct(*[F.col(c) for c in order],
                       *[F.col(c) for c in candidates.columns if c not in keys and c not in order]))
        .alias("_l")).select(*keys, "_l.*")
    alive = winners.where(~F.col(deleted)).drop(deleted)
    # Buckets whose every key is now deleted have no rows to overwrite them with.
    kept = alive.select(STATE_BUCKET).distinct()
    emptied = [r[STATE_BUCKET] for r in touched.join(kept, STATE_BUCKET, "left_anti").collect()]
    if not alive.isEmpty():
        replace_partitions(lake, name, alive, purpose="upsert", partition_column=STATE_BUCKET)
    for b in emptied:
        empty_partition(lake, name, STATE_BUCKET, str(int(b)))


def replace_buckets(lake: Lake, name: str, rows: DataFrame) -> list[int]:
    """Let ``rows`` be all that a table partitioned by key buckets holds; return the buckets that changed.

    Buckets are compared by the number and a checksum of their rows, and equal ones are left alone.
    """
    def contents(df: DataFrame) -> DataFrame:
        row = F.xxhash64(*[F.col(quote(c)) for c in sorted(rows.columns)])
        return df.groupBy(STATE_BUCKET).agg(F.struct(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)"))).alias("_contents"))

    held = contents(lake.read(name)).withColumnRenamed("_contents", "_held")
    changed = contents(rows).join(held, STATE_BUCKET, "full").where(~F.col("_contents").eqNullSafe(F.col("_held"))) \
        .select(STATE_BUCKET, F.col("_contents").isNull().alias("emptied")).collect()
    filled = [r[STATE_BUCKET] for r in changed if not r["emptied"]]
    if filled:
        replace_partitions(lake, name, rows.where(F.col(STATE_BUCKET).isin(filled)), purpose="upsert", partition_column=STATE_BUCKET)
    for r in changed:
        if r["emptied"]:
            empty_partition(lake, name, STATE_BUCKET, str(r[STATE_BUCKET]))
    return sorted(r[STATE_BUCKET] for r in changed)
