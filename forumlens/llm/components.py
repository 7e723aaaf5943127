"""Connected components of a graph given as links.

``component_labels`` works on one task's arrays.  ``connected_components``
works on a table of links of any size: each round points every node at the
lowest neighbour of its neighbours (alternating large and small stars), which
takes a logarithmic number of rounds and moves one row per link.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.staging import stage_table


def component_labels(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Lowest reachable position for each of ``size`` nodes."""
    label = np.arange(size)
    while True:
        a, b = label[left], label[right]
        open_links = a != b
        if not open_links.any():
            return label
        a, b = a[open_links], b[open_links]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (two long columns).

    The component is the lowest node reachable.  Self-links and repeated links
    are harmless; nodes that only link to themselves do not appear.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = stage_table(
        links.where(a != b)
        .select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")).distinct(),
        "links")
    while not _all_stars(edges):
        lowest = stage_table(_lowest_parent(edges), "lowest")
        raised = stage_table(
            edges.join(lowest.select(F.col("child").alias("parent"), "lowest"), "parent", "left")
            .select("child", F.coalesce("lowest", "parent").alias("parent")).distinct(),
            "raised")
        lowest = stage_table(_lowest_parent(raised), "lowest")
        joined = raised.join(lowest, "child")
        edges = stage_table(
            joined.select(F.explode(F.array(
                F.struct("child", F.col("lowest").alias("parent")),
                F.struct(F.col("parent").alias("child"), F.col("lowest").alias("parent")))
            ).alias("e")).select("e.*").where("child != parent").distinct(),
            "links")
    roots = edges.select(F.col("parent").alias("node"), F.col("parent").alias("component"))
    return edges.toDF("node", "component").unionByName(roots.distinct())


def _lowest_parent(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("lowest"))


def _all_stars(edges: DataFrame) -> bool:
    """Every child has one parent, and no parent has a parent itself."""
    roles = edges.select(F.explode(F.array(
        F.struct(F.col("child").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("parent").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    ).alias("r")).select("r.*")
    return roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")) \
        .where("up > 1 or (up = 1 and down = 1)").isEmpty()
