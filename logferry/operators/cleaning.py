"""Cleaning steps of a load: drop keyless rows, keep one row per key tuple."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A repeatable survivor: the first record by log time, then partition, then offset.
SURVIVOR_ORDER = ("kafka_timestamp", "kafka_partition", "kafka_offset")


def drop_null_key(df: DataFrame, primary_key: str | None) -> DataFrame:
    """Drop rows whose primary key is NULL; without a key nothing is dropped.

    An empty or blank string is a value and is kept.
    """
    if not primary_key:
        return df
    return df.where(F.col(primary_key).isNotNull())


def first_per_key(df: DataFrame, keys: Sequence[str], scope: Sequence[str] = (),
                  order: Sequence[str] = SURVIVOR_ORDER, with_copies: bool = False) -> DataFrame:
    """One row per (scope, keys) tuple: the least by ``order``.

    Implemented as ``min(struct(order..., rest...))`` per group rather than a
    ranking window: the aggregate combines map-side, so a hot key holding a
    large share of the rows never lands whole in one task.  NULL keys group
    together; strings compare exactly.  ``with_copies`` adds the group size as
    ``_copies``.
    """
    group = list(scope) + [k for k in keys if k not in scope]
    rest = [c for c in df.columns if c not in group]
    ordered = [c for c in order if c in rest] + [c for c in rest if c not in order]
    aggs = [F.min(F.struct(*[F.col(c) for c in ordered])).alias("_first")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("_copies"))
    out = df.groupBy(*group).agg(*aggs)
    cols = [F.col(c) for c in group] + [F.col("_first").getField(c).alias(c) for c in rest]
    if with_copies:
        cols.append(F.col("_copies"))
    out = out.select(*cols)
    return out.select(*df.columns, *(["_copies"] if with_copies else []))


def dedup_by_keys(df: DataFrame, dedup_keys: Sequence[str], scope: Sequence[str] = ()) -> DataFrame:
    """Keep one row per key tuple within each ``scope`` group (e.g. a load window).

    An empty key list keeps every row: deduplicating on nothing would collapse
    the batch to a single row.
    """
    if not dedup_keys:
        return df
    missing = [k for k in dedup_keys if k not in df.columns]
    if missing:
        raise ValueError(f"dedup keys {missing} are not columns of the batch")
    return first_per_key(df, dedup_keys, scope)
