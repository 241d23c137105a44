import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from millrace import DefinitionError
from millrace.llm import bktrees
from millrace.llm.components import connected_components
from millrace.llm.simhash import NearDuplicates
from millrace.operators import skew
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    whitespace_tokens,
    brute_force_components,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows


def fingerprint(text):
    words = whitespace_tokens(text)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def within(radius):
    return lambda left, right: ((left ^ right) % 2**64).bit_count() <= radius


def generate_clustered_fingerprints(seed, size):
    """Generate distinct int64 fingerprints, most within a small Hamming distance of another."""
    rng, values = random.Random(seed), [0]
    while len(values) < size:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 4, 5, 30]))
        )
        values.append(rng.choice(values) ^ flip_mask)
    return np.unique(np.array(values, np.uint64)).view(np.int64)


@pytest.fixture(scope="module")
def corpus():
    originals = [generate_prose(seed, 300) for seed in range(12)]
    variants = [
        f"{text} {generate_prose(n, n)}"
        for text in originals[:4]
        for n in (1, 2, 4, 8, 16, 32)
    ]
    texts = [
        *variants,
        *originals,
        originals[5].upper(),
        *[originals[6]] * 20,
        generate_prose(0, 40_000),
    ]
    return [*enumerate(texts), *EDGE_CASE_DOCUMENTS]


@pytest.fixture(scope="module")
def groups(corpus):
    """Map each row to the rows in its near-duplicate group."""
    fingerprints = {row: fingerprint(row[1]) for row in corpus}
    return brute_force_components(
        corpus, lambda left, right: within(4)(fingerprints[left], fingerprints[right])
    )


def min_doc_id(rows):
    return min((doc_id for doc_id, _ in rows if doc_id is not None), default=None)


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_bktree_search_matches_brute_force(radius):
    values = np.random.default_rng(0).permutation(
        generate_clustered_fingerprints(radius, 400)
    )
    tree_sizes = np.array([1, 99, len(values) - 100])
    tree_ids = np.repeat(np.arange(3), tree_sizes)
    match_batches = bktrees.search(
        bktrees.build_forest(values, tree_sizes), values, tree_ids, radius
    )
    actual_pairs = sorted(
        pair for probes, nodes in match_batches for pair in zip(probes, nodes)
    )
    indexed_values = list(enumerate(values.tolist()))
    neighbor_pairs = [
        (i, j)
        for i, a in indexed_values
        for j, b in indexed_values
        if within(radius)(a, b)
    ]
    assert actual_pairs == [
        (i, j) for i, j in neighbor_pairs if tree_ids[i] == tree_ids[j]
    ]


def test_bktree_children_are_keyed_by_distance_to_parent():
    values = generate_clustered_fingerprints(1, 300)
    forest = bktrees.build_forest(values, np.array([len(values)]))
    keys = list(zip(forest.parents[1:], forest.edges[1:]))
    assert len(set(keys)) == len(keys)
    differing_bits = (values ^ values[forest.parents]).view(np.uint64)
    assert (np.bitwise_count(differing_bits) == forest.edges).all()


@pytest.mark.parametrize("count", [0, 10**7, 10**11])
def test_values_within_radius_share_a_shard_at_any_scale(count):
    masks = bktrees.shard_masks(count, 4)
    for bits in combinations(range(0, 64, 3), 4):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)
    assert count / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 100


def test_oversized_shards_preserve_components_without_broadcast(table, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    values = generate_clustered_fingerprints(2, 400).tolist()
    components_df = bktrees.hamming_components(
        table(list(zip(values)), "value long"), 4, tree_size=16
    )
    expected = brute_force_components(values, within(4)).items()
    assert_rows(
        components_df,
        [(value, min(group)) for value, group in expected if len(group) > 1],
    )


def test_connected_components_of_path_and_star_graphs(table):
    path_nodes = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((150, leaf) for leaf in range(100, 200) if leaf != 150),
    ]
    components_df = connected_components(
        table([(max(edge), min(edge)) for edge in edges], "high long, low long")
    )
    assert_rows(
        components_df,
        [
            *((node, 0) for node in path_nodes),
            *((node, 100) for node in range(100, 200)),
        ],
    )


def test_near_duplicate_groups_match_brute_force(table, corpus, groups):
    assert any(
        len({fingerprint(text) for _, text in group}) > 2 for group in groups.values()
    )
    expected = [
        (row[0], f"{fingerprint(row[1]):016x}", min_doc_id(groups[row]))
        for row in corpus
    ]
    assert_rows(
        NearDuplicates().groups(with_conflicting_columns(table(corpus))), expected
    )


def test_deduplication_keeps_one_row_per_group(table, corpus, groups):
    deduplicated_df = NearDuplicates().drop(with_conflicting_columns(table(corpus)))
    rows = collect_rows(deduplicated_df.select("doc_id", "text"))
    assert (
        len({id(groups[row]) for row in rows})
        == len(rows)
        == len(set(map(id, groups.values())))
    )
    assert all(row[0] == min_doc_id(groups[row]) for row in rows)
    assert preserves_conflicting_columns(deduplicated_df)


def test_deduplication_handles_empty_input(table):
    assert collect_rows(NearDuplicates().drop(table([]))) == []


def test_rejects_invalid_max_distance():
    with pytest.raises(DefinitionError, match="max_distance"):
        NearDuplicates(max_distance=64)
