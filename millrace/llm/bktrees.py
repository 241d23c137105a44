"""Cluster 64-bit values by Hamming distance using sharded BK-trees.

When the bits are split into blocks, two values within distance ``radius`` differ in at most
``radius`` blocks. Each combination of matching blocks defines a mask, and values that are equal
under a mask form a shard, so every pair within the radius shares a shard. Larger inputs use more
blocks to keep shards small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from millrace.llm.batches import Batches, bounded_slices, repartition_for_compute
from millrace.llm.components import connected_components, union_sets
from millrace.operators.skew import join_keys
from millrace.session import checkpoint_dataframe

TREE_SIZE = 2048
TREE_SCHEMA = """shard long, pieces long, piece long,
    values array<long>, parents array<int>, edges array<tinyint>"""
NODE_BYTES, TREE_BYTES = 13, 80
# Shuffling a value into one more shard costs about as much as visiting this many nodes.
VISITS_PER_SHUFFLE = 64
VISITS_PER_BATCH = 2**20


class BKForest(NamedTuple):
    """BK-trees concatenated into flat arrays, each starting with its root.

    Attributes:
        sizes: The number of nodes in each tree.
        parents: The index of each node's parent, relative to the root of its tree.
        edges: Each node's Hamming distance to its parent, unique among siblings; 0 for a root.
    """

    sizes: np.ndarray
    values: np.ndarray
    parents: np.ndarray
    edges: np.ndarray


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _child_key(node: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Encode a parent node and edge distance as a key that sorts siblings by distance."""
    return node * 256 + distance


def build_forest(values: np.ndarray, sizes: np.ndarray) -> BKForest:
    """Build one BK-tree per segment of distinct values, processing all trees level by level."""
    roots = np.repeat(_start_offsets(sizes), sizes)
    parents = roots.copy()
    edges = np.zeros(len(values), np.int8)
    pending = np.flatnonzero(roots != np.arange(len(values)))
    while len(pending):
        edges[pending] = _hamming_distance(values[pending], values[parents[pending]])
        keys = _child_key(parents[pending], edges[pending])
        _, first_indices, inverse = np.unique(
            keys, return_index=True, return_inverse=True
        )
        children = pending[first_indices][inverse]
        has_collision = children != pending
        pending = pending[has_collision]
        parents[pending] = children[has_collision]
    return BKForest(sizes, values, (parents - roots).astype(np.int32), edges)


def search(
    forest: BKForest, probes: np.ndarray, tree_indices: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each probe's tree and yield the probe and node indices of matches within the radius.

    At a node with distance d, the triangle inequality prunes all edges outside
    [d - radius, d + radius].
    """
    roots = _start_offsets(forest.sizes)
    keys = _child_key(forest.parents + np.repeat(roots, forest.sizes), forest.edges)
    children = np.argsort(keys)
    keys = keys[children]
    for chunk in bounded_slices(forest.sizes[tree_indices], VISITS_PER_BATCH):
        probe = np.arange(chunk.start, chunk.stop)
        node = roots[tree_indices[chunk]]
        while len(probe):
            distance = _hamming_distance(probes[probe], forest.values[node])
            yield probe[distance <= radius], node[distance <= radius]
            first = np.searchsorted(
                keys, _child_key(node, np.maximum(distance - radius, 1))
            )
            counts = (
                np.searchsorted(keys, _child_key(node, distance + radius), "right")
                - first
            )
            probe = np.repeat(probe, counts)
            node = children[
                np.repeat(first - _start_offsets(counts), counts)
                + np.arange(len(probe))
            ]


def shard_masks(num_values: int, radius: int) -> list[int]:
    """Return the shard masks, as signed integers, that minimize the estimated search cost."""

    def estimate_cost(blocks: int) -> float:
        shard_size = num_values / 2 ** (64 * (blocks - radius) / blocks)
        return comb(blocks, radius) * (VISITS_PER_SHUFFLE + shard_size)

    blocks = min(range(radius + 1, 65), key=estimate_cost)
    block_masks = [
        2 ** (64 * (i + 1) // blocks) - 2 ** (64 * i // blocks) for i in range(blocks)
    ]
    masks = [sum(selected) for selected in combinations(block_masks, blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def hamming_components(
    values: DataFrame, radius: int, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return ``node`` and ``root`` for the components formed by linking values within the radius.

    Each shard is indexed as one tree, or as several of about ``tree_size`` values if it is
    oversized, and every value probes its own tree. After this pass, most values in an oversized
    shard belong to one component. Only values outside the shard's largest component then probe
    all of its trees, which is sufficient because an edge can be found from either endpoint.

    The trees are broadcast if their measured size allows, and are otherwise joined to the probes
    by shard. Each task returns a spanning forest of its matches rather than all matching pairs.

    Args:
        values: Distinct integers in a ``value`` column. Must be materialized, since it is read
            repeatedly.
    """
    trees = checkpoint_dataframe(
        _partition_shards(values, radius, tree_size).mapInArrow(
            _build_trees, TREE_SCHEMA
        )
    )
    self_probes = trees.selectExpr("shard", "piece", "values AS probes")
    roots = connected_components(_probe_trees(self_probes, trees, radius))
    split_trees = trees.where("pieces > 1")
    if not split_trees.count():
        return roots
    extra_edges = _probe_trees(
        _probes_outside_largest_component(split_trees, roots, tree_size),
        split_trees,
        radius,
    )
    return connected_components(extra_edges.union(roots.where("node > root")))


def _probe_trees(probes: DataFrame, trees: DataFrame, radius: int) -> DataFrame:
    """Join probe lists to trees on ``shard`` and ``piece``, and return the spanning edges found."""
    size_bytes = (
        trees.agg(F.sum(size("values") * NODE_BYTES + TREE_BYTES)).first()[0] or 0
    )
    joined = join_keys(probes, trees, "inner", ["probes"], key_bytes=size_bytes)
    edges = joined.mapInArrow(
        partial(_find_spanning_edges, radius=radius), "high long, low long"
    )
    # A retried task may find a different forest. Checkpoint so a shuffle never mixes the two.
    return checkpoint_dataframe(edges)


def _probes_outside_largest_component(
    split_trees: DataFrame, roots: DataFrame, tree_size: int
) -> DataFrame:
    """Build probe lists for each tree from the values outside its shard's largest component."""
    members = split_trees.selectExpr("shard", "pieces", "explode(values) AS node")
    members = members.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    members = checkpoint_dataframe(members)
    component_sizes = members.groupBy("shard", "root").count()
    shards = component_sizes.groupBy("shard").agg(
        F.max(struct("count", "root"))["root"].alias("largest"),
        ceil((F.sum("count") - F.max("count")) / tree_size).alias("lists"),
    )
    members = join_keys(
        members, checkpoint_dataframe(shards.where("lists > 0")), "inner", ["node"]
    )
    remaining = members.where("root != largest")
    remaining = remaining.groupBy("shard", "pieces", pmod(xxhash64("node"), "lists"))
    remaining = remaining.agg(sort_array(collect_list("node")).alias("probes"))
    probes = remaining.selectExpr(
        "shard", "probes", "explode(sequence(0L, pieces - 1)) AS piece"
    )
    return repartition_for_compute(probes, "shard", "piece", "probes")


def _partition_shards(values: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Group values by shard, splitting oversized shards into pieces and dropping singletons."""
    masks = [lit(mask).cast("long") for mask in shard_masks(values.count(), radius)]
    members = values.select("value", explode(array(*masks)).alias("mask"))
    members = members.selectExpr("value", "xxhash64(mask, value & mask) AS shard")
    piece_counts = members.groupBy("shard").agg(
        ceil(count("*") / tree_size).alias("pieces")
    )
    members = join_keys(
        members,
        checkpoint_dataframe(piece_counts.where("pieces > 1")),
        "left",
        ["value"],
    )
    piece = pmod(xxhash64("shard", "value"), coalesce("pieces", lit(1))).alias("piece")
    members = repartition_for_compute(members.select("*", piece), "shard", "piece")
    sorted_values = sort_array(collect_list("value"))
    grouped = members.groupBy("shard", "pieces", "piece").agg(
        sorted_values.alias("values")
    )
    return grouped.where("pieces > 1 OR size(values) > 1")


def _flatten_to_numpy(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy()


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().to_numpy()


def _build_trees(batches: Batches) -> Batches:
    for batch in batches:
        forest = build_forest(
            _flatten_to_numpy(batch["values"]), _list_lengths(batch["values"])
        )
        offsets = np.append(0, np.cumsum(forest.sizes))
        batch = batch.append_column(
            "parents", pa.ListArray.from_arrays(offsets, forest.parents)
        )
        yield batch.append_column(
            "edges", pa.ListArray.from_arrays(offsets, forest.edges)
        )


def _find_spanning_edges(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        node_arrays = (
            _flatten_to_numpy(batch[name]) for name in ("values", "parents", "edges")
        )
        forest = BKForest(_list_lengths(batch["values"]), *node_arrays)
        probes = _flatten_to_numpy(batch["probes"])
        tree_indices = np.repeat(np.arange(len(batch)), _list_lengths(batch["probes"]))
        values, ranks = np.unique(
            np.concatenate([probes, forest.values]), return_inverse=True
        )
        roots = np.arange(len(values))
        for probe, node in search(forest, probes, tree_indices, radius):
            union_sets(roots, ranks[probe], ranks[len(probes) + node])
        is_non_root = roots != np.arange(len(values))
        yield pa.record_batch(
            {"high": values[is_non_root], "low": values[roots[is_non_root]]}
        )
