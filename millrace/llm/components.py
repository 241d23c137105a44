"""In-memory and distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from millrace.session import checkpoint_dataframe


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of index pairs in place. ``roots`` maps each index to its set's minimum."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edge list with its ``root``, the smallest node in its component.

    ``edges`` must be materialized, with columns ``high > low``, and may contain duplicates.
    Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a
    star, which takes a number of iterations logarithmic in its size. No step adds edges or
    collects a node's neighbours: minima are aggregated map-side and joined back from storage so
    that Spark can split the skewed partitions of high-degree nodes.
    """
    while True:
        endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
        nodes = endpoints.groupBy("node").agg(
            F.min("low").alias("root"), count("*").alias("degree")
        )
        nodes = checkpoint_dataframe(nodes)
        if nodes.where("root < node AND degree > 1").count() == 0:
            return nodes.select("node", "root")
        large_star = edges.join(nodes, col("low") == col("node")).selectExpr(
            "high", "root AS low"
        )
        edges = checkpoint_dataframe(_small_star(large_star.distinct()))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = edges.join(min_neighbours, "high")
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()
