"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.llm.shared import written


def _follow(parents: DataFrame) -> DataFrame:
    """Point every node at the root of its tree, halving the depth with each join."""
    while True:
        above = parents.select(F.col("node").alias("via"), F.col("root").alias("top"))
        parents = written(parents.join(above, F.col("root") == F.col("via"), "left").select(
            "node", F.coalesce("top", "root").alias("root"), F.col("top").isNotNull().alias("moved")))
        if parents.where("moved").isEmpty():
            return parents.select("node", "root")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node is connected to: node, root.

    ``links`` has two columns of node ids; order, repeats and self-links don't matter.  Only nodes
    that are not the smallest of their component are listed, every other node is its own root.

    Every node points at its smallest smaller neighbour.  The trees that result become single
    nodes, and what links them is treated the same way until nothing does; each round leaves at
    most half of the linked nodes.  No node's neighbours are ever gathered in one place.
    """
    a, b = (F.col(c) for c in links.columns)
    links = written(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    rounds = []
    while not links.isEmpty():
        trees = _follow(links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root")))
        rounds.append(trees)
        high, low = (trees.select(F.col("node").alias(f"{c}_node"), F.col("root").alias(f"{c}_root")) for c in ("h", "l"))
        a, b = F.col("h_root"), F.coalesce("l_root", "low")
        links = written(links.join(high, F.col("high") == F.col("h_node")).join(low, F.col("low") == F.col("l_node"), "left")
                        .where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    if not rounds:
        return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
    found = rounds.pop()
    while rounds:
        above = found.select(F.col("node").alias("via"), F.col("root").alias("top"))
        found = rounds.pop().join(above, F.col("root") == F.col("via"), "left") \
            .select("node", F.coalesce("top", "root").alias("root")).unionByName(found)
    return found


def matrix_groups(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups inside one small piece of the graph: for each left and right node the smallest id of its group.

    ``linked[i, j]`` says whether ``left[i]`` and ``right[j]`` are linked; unlinked nodes keep their id.
    """
    left_root, right_root = left.copy(), right.copy()
    open_rows = linked.any(axis=1)
    while open_rows.any():
        rows, columns = np.zeros(len(left), bool), np.zeros(len(right), bool)
        rows[open_rows.argmax()] = True
        edge = rows.copy()
        while edge.any():
            columns |= linked[edge].any(axis=0)
            grown = linked[:, columns].any(axis=1)
            edge, rows = grown & ~rows, rows | grown
        first = min(left[rows].min(), right[columns].min())
        left_root[rows], right_root[columns] = first, first
        open_rows &= ~rows
    return left_root, right_root
