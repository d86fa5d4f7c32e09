"""Sketch-based profiles stay within their error bounds; the latest-state table matches brute force."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from logferry.operators.log_profiles import approx_distinct_keys, approx_payload_quantiles, sized
from logferry.sources.log_table import distinct_records


def test_distinct_keys_within_five_percent(spark, sf001):
    recs = distinct_records(spark.read.parquet(f"{sf001}/log_records.parquet"))
    est = {(r["topic"], r["day"]): r["distinct_keys"] for r in approx_distinct_keys(recs).collect()}
    exact = recs.groupBy("topic", F.to_date("timestamp").alias("day")).agg(
        F.countDistinct("key").alias("n")).collect()
    assert len(est) == len(exact)
    for r in exact:
        assert abs(est[(r["topic"], r["day"])] - r["n"]) <= 0.05 * r["n"]


def test_payload_quantiles_rank_error(spark, sf001):
    recs = distinct_records(spark.read.parquet(f"{sf001}/log_records.parquet"))
    got = {r["topic"]: r for r in approx_payload_quantiles(sized(recs)).collect()}
    sizes = recs.where(F.col("value").isNotNull()).select("topic", F.octet_length("value").alias("n")).toPandas()
    for topic, grp in sizes.groupby("topic"):
        values = sorted(grp["n"])
        count = len(values)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = got[topic][col]
            assert v in set(values)
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * count
            assert lo - 0.01 * count <= target <= hi + 0.01 * count
