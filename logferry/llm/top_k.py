"""Exact search for the highest inner products with an impact-ordered, score-at-a-time index.

Vectors are indexed by dimension.  The postings of a dimension are segments of vectors with equal
quantised impact, that is, with components of about the same size.  A query adds up whole segments
by descending impact.  It stops once its best vectors are proven: when no more than a few others
could still reach the k-th best score, whatever their remaining postings hold.  These are rescored
exactly.  If there is no proof, all segments are processed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logferry.llm.shared import written
from logferry.llm.vectors import block_count, finite, matrix

BLOCK, QUERY_BLOCK = 16384, 1024
#: Impacts are quantised to so many levels, and so many of them are processed between two tries at a proof.
_LEVELS, _BAND = 24, 4


class ImpactIndex:
    """Postings of a block of integer vectors, in segments of equal quantised impact.

    A query of mixed signs uses the components from below where it is positive and from above where
    it is negative, so that impacts are never negative and the lowest one adds nothing.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        impact = np.hstack([vectors - low, high - vectors])
        self.step = max(1, -(-int(impact.max() + 1) // _LEVELS))
        self.level = (impact // self.step).astype(np.int8)
        self.most = int((high - low).max())

    def segments(self, low: int, high: int, kind: type) -> tuple[np.ndarray, np.ndarray]:
        """Which vectors each dimension's segments of levels ``low`` to ``high`` hold, and their impacts."""
        inside = (self.level >= low) & (self.level < high)
        return inside.astype(kind), np.where(inside, self.level.astype(kind) * self.step, 0).astype(kind)

    def search(self, queries: np.ndarray, k: int, own: np.ndarray) -> list[np.ndarray]:
        """For each query the rows that may belong to its ``k`` best; no other row reaches the k-th best score.

        ``own[q, row]`` marks rows that take no part for a query.  Each step adds the segments of
        the next lower impacts to the scores of all queries that have no proof yet.
        """
        weight = np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)])
        bound = int(weight.sum(axis=1).max()) * (self.most + self.step)
        kind = np.float32 if bound < 2**24 else np.float64  # sums of whole numbers stay exact
        weight = weight.astype(kind)
        found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(queries)
        open_queries = np.arange(len(queries))
        score = np.zeros((len(queries), len(self.vectors)), kind)
        seen = np.zeros_like(score)
        few = max(4 * k, len(self.vectors) // 64)
        for low in range(_LEVELS - _BAND, -1, -_BAND):
            inside, impact = self.segments(low, low + _BAND, kind)
            score += weight @ impact.T
            seen += weight @ inside.T
            least = np.where(own[open_queries], -1, score)
            place = max(0, len(self.vectors) - k)
            threshold = np.partition(least, place, axis=1)[:, place, None]
            unseen = weight.sum(axis=1, keepdims=True) - seen
            possible = score + seen * (self.step - 1) + unseen * max(0, low * self.step - 1) >= threshold
            possible &= ~own[open_queries]
            proven = (possible.sum(axis=1) <= few) | (low == 0)
            for query in np.flatnonzero(proven):
                found[open_queries[query]] = np.flatnonzero(possible[query])
            score, seen, weight, open_queries = (x[~proven] for x in (score, seen, weight, open_queries))
            if not len(open_queries):
                break
        return found


def _best_of_cell(cell: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` of one block of vectors for each query of one block."""
    asked = cell["is_query"].to_numpy(bool)
    ids, queries = cell["vec_id"].to_numpy()[~asked], cell["vec_id"].to_numpy()[asked]
    out = []
    if len(ids) and len(queries):
        index = ImpactIndex(matrix(cell["vector"][~asked], np.int64))
        wanted = matrix(cell["vector"][asked], np.int64)
        for at in range(0, len(queries), 64):
            some = slice(at, at + 64)
            possible = index.search(wanted[some], k, ids == queries[some, None])
            for query_id, query, rows in zip(queries[some], wanted[some], possible, strict=True):
                scores = index.vectors[rows] @ query
                best = np.lexsort((ids[rows], -scores))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows[best]], "score": scores[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; components become ``floor(scale * x)``.  The rows where
    ``is_query`` holds are the queries; a query is not compared with rows of its own vec_id.  Ties
    go to the smaller vec_id, and a query with fewer candidates gets them all.  Vectors that are
    null, empty or hold null or non-finite components take no part, nor do rows without a vec_id;
    only vectors of equal length are compared.

    Vectors and queries are cut into blocks, and each task compares one block with one other.
    """
    usable = written(vectors.where(finite(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.coalesce(is_query, F.lit(False)).alias("asks"), F.transform(
            "embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")))
    rows, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = block_count(rows, BLOCK), block_count(asking, QUERY_BLOCK)
    place = F.xxhash64("vec_id")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = usable.select("vec_id", "vector", F.lit(False).alias("is_query"),
                           F.pmod(place, F.lit(blocks)).cast("int").alias("block"), every(query_blocks).alias("part"))
    asked = usable.where("asks").select("vec_id", "vector", F.lit(True).alias("is_query"), every(blocks).alias("block"),
                                        F.pmod(place, F.lit(query_blocks)).cast("int").alias("part"))
    found = stored.unionByName(asked).groupBy("block", "part", F.size("vector")).applyInPandas(
        lambda cell: _best_of_cell(cell, k), "query_id long, vec_id long, score long")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of all ``embeddings`` for every fiftieth of them."""
    return top_k(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
