"""Near-duplicate embeddings by counting collisions in many one-dimensional projections.

All vectors are projected on random directions and sorted along each.  Around every vector lies a
window on each line; near vectors fall into it on most lines, others only on some.  Pairs that
collide often enough are verified by their exact cosine.  The count is calibrated: it is the
highest that pairs right at the cosine limit still reach with the wanted probability.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.llm.components import connected_components, matrix_groups
from logferry.llm.shared import written
from logferry.llm.vectors import block_count, finite, matrix

BLOCK = 4096
PROJECTIONS = 24
RECALL = 0.99


@lru_cache
def calibrated(cosine: float, recall: float = RECALL) -> tuple[float, int]:
    """Half the width of the windows, and in how many of them a pair at the limit lies with probability ``recall``.

    On a normal random direction, two unit vectors differ by a normal variable whose deviation is
    their distance.
    """
    distance = math.sqrt(2 - 2 * cosine)
    width = 1.35 * distance
    hit = math.erf(1.35 / math.sqrt(2))
    reached, count = 0.0, PROJECTIONS + 1
    while reached < recall and count > 0:
        count -= 1
        reached += math.comb(PROJECTIONS, count) * hit**count * (1 - hit) ** (PROJECTIONS - count)
    return width, count


def collisions(left: np.ndarray, right: np.ndarray, width: float) -> np.ndarray:
    """On how many lines each right vector lies in the window around each left one."""
    lines = np.random.default_rng(11).normal(size=(left.shape[1], PROJECTIONS))
    at, to = left @ lines, right @ lines
    order = np.argsort(to, axis=0, kind="stable")
    rank = np.empty((PROJECTIONS, len(right)), np.uint16)
    begin, size = np.empty((2, PROJECTIONS, len(left), 1), np.uint16)
    for line in range(PROJECTIONS):
        rank[line, order[:, line]] = np.arange(len(right))
        ends = [np.searchsorted(to[order[:, line], line], at[:, line] + x, side)
                for x, side in ((-width, "left"), (width, "right"))]
        begin[line, :, 0], size[line, :, 0] = ends[0], ends[1] - ends[0]
    counts = np.zeros((len(left), len(right)), np.uint8)
    for low in range(0, len(left), 16):
        rows = slice(low, low + 16)
        for line in range(PROJECTIONS):  # ranks before the window wrap around and are large
            counts[rows] += rank[line] - begin[line, rows] < size[line, rows]
    return counts


def similar_matrix(left: np.ndarray, right: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit vectors have at least this cosine, of those that collide often enough."""
    width, least = calibrated(cosine)
    linked = collisions(left, right, width) >= least
    rows, columns = np.nonzero(linked)
    for at in range(0, len(rows), 1 << 16):
        i, j = rows[at:at + (1 << 16)], columns[at:at + (1 << 16)]
        linked[i, j] = np.einsum("nd,nd->n", left[i], right[j]) >= cosine
    return linked


def _compare_cell(cell: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """For each vector of two blocks (or one): how many vectors it links to across them, and its group's first."""
    blocks = cell["block"].to_numpy()
    sides = [cell[blocks == b] for b in np.unique(blocks)]
    inside = len(sides) == 1
    sides = sides * 2 if inside else sides
    units, ids, copies = [], [], []
    for side in sides:
        rows = matrix(side["vector"], np.float64)
        units.append(rows / np.linalg.norm(rows, axis=1, keepdims=True))
        ids.append(side["first_id"].to_numpy())
        copies.append(side["copies"].to_numpy())
    linked = similar_matrix(*units, cosine)
    if inside:
        linked |= linked.T
        np.fill_diagonal(linked, False)
    roots = matrix_groups(linked, *ids)
    frames = [pd.DataFrame({"node": ids[0], "links": linked @ copies[1], "root": roots[0]})]
    if not inside:
        frames.append(pd.DataFrame({"node": ids[1], "links": copies[0] @ linked, "root": roots[1]}))
    return pd.concat(frames).query("links > 0")


def similar_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Links and components of near-duplicate vectors: one row for each row of ``vectors``.

    ``vectors`` has vec_id and embedding.  Returns vec_id, n_links (other vectors of at least this
    cosine), component_id (the smallest vec_id reachable by links) and kept (whether that is the
    vector itself).  Vectors that are null, empty, zero or hold null or non-finite components link
    with nothing, as do rows without a vec_id, whose component is null.  Only vectors of equal
    length are compared.  Other columns are ignored.

    Equal vectors are compared once.  Blocks of vectors meet in pairs, one pair of blocks in a
    task, which returns sums and one link for each vector, never the linked pairs.
    """
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(finite(F.col("embedding")), F.transform(
        "embedding", lambda x: x.cast("double"))).alias("vector"))
    rows = rows.withColumn("usable", F.coalesce((norm > 0) & F.col("vec_id").isNotNull(), F.lit(False))) \
        .withColumn("digest", F.when(F.col("usable"), F.struct(
            F.xxhash64(F.lit(1), "vector").alias("one"), F.xxhash64(F.lit(2), "vector").alias("two"))))
    distinct = written(rows.where("usable").groupBy("digest").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    blocks = block_count(distinct.count(), BLOCK)
    cells = distinct.select("first_id", "copies", "vector", F.pmod(F.xxhash64("first_id"), F.lit(blocks)).alias("block"),
                            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")) \
        .groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), F.size("vector"))
    found = written(cells.applyInPandas(lambda cell: _compare_cell(cell, cosine), "node long, links long, root long"))
    links = found.groupBy(F.col("node").alias("linked")).agg(F.sum("links").alias("links"))
    components = connected_components(found.select("node", "root"))
    known = distinct.join(links, F.col("first_id") == F.col("linked"), "left") \
        .join(components, F.col("first_id") == F.col("node"), "left") \
        .select(F.col("digest").alias("known"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("root", "first_id").alias("component_id"))
    return rows.select("vec_id", "digest").join(known, F.col("digest") == F.col("known"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all ``embeddings``."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
