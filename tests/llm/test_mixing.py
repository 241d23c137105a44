import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from millrace import DefinitionError
from millrace.llm.mixing import Mixture, word_count
from millrace.operators import skew
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    whitespace_tokens,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan, collect_rows

WORD_COUNT_SCHEMA = "doc_id long, source string, words long"
DOCUMENTS_PER_SOURCE = {
    "Z": 700,
    "a": 6000,
    "b": 1500,
    "é": 2500,
    "🙂": 100,
    None: 3000,
}
ROWS = [
    (n, source, n % 20)
    for source, size in DOCUMENTS_PER_SOURCE.items()
    for n in range(size)
]
ROWS += [(1, "empty", 0), (2, "empty", None), (None, "a", 5), (None, "a", 5)]


def reference_targets(sizes, weights, budget, max_rate):
    """Compute per-source targets, redistributing the excess until no source exceeds its cap."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * w / (sum(uncapped.values()) or 1)
            for source, w in uncapped.items()
        }
        newly_capped = {
            s: max_rate * sizes[s] for s in shares if shares[s] > max_rate * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@pytest.fixture(scope="module")
def docs(table):
    return table(ROWS, WORD_COUNT_SCHEMA)


@pytest.mark.parametrize(
    "mixture",
    [
        Mixture((3, 1, 2), budget=1.5, max_rate=2),
        Mixture({"a": 1, "b": 5, None: 2, "absent": 9}, budget=0.5, max_rate=3),
        Mixture((1,), budget=9, max_rate=2.5),
    ],
)
def test_sampled_source_sizes_approximate_targets(docs, mixture):
    sizes = Counter()
    for _, source, words in ROWS:
        sizes[source] += words or 0
    names = sorted(sizes, key=lambda name: (name is None, name))
    if isinstance(mixture.weights, dict):
        weights = {name: mixture.weights.get(name, 0) for name in names}
    else:
        weights = dict(zip(names, mixture.weights * len(names)))
    targets = reference_targets(sizes, weights, mixture.budget, mixture.max_rate)

    sampled_sizes = Counter()
    plan_rows = mixture.plan(docs, col("words")).collect()
    for row in plan_rows:
        rate = row.target / (row.source_size or 1)
        assert row.source_size == sizes[row.source]
        assert math.isclose(row.target, targets[row.source])
        assert math.floor(rate) <= row.copies <= math.ceil(rate)
        sampled_sizes[row.source] += row.copies * row.size
    assert len(plan_rows) == len(ROWS)
    assert sampled_sizes == pytest.approx(targets, rel=0.1)


def test_computes_targets_for_many_sources_without_broadcast(table, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    sizes = {f"{'aZé🙂'[n % 4]}{n}": 100_000 // n for n in range(1, 3000)} | {None: 40}
    names = sorted(sizes, key=lambda name: (name is None, name))
    targets = reference_targets(sizes, dict(zip(names, (3, 1, 2) * 1000)), 1.5, 2)
    docs = table(
        [(n, *source) for n, source in enumerate(sizes.items())], WORD_COUNT_SCHEMA
    )
    plan_df = Mixture((3, 1, 2), budget=1.5, max_rate=2).plan(docs, col("words"))
    assert dict(collect_rows(plan_df.select("source", "target"))) == pytest.approx(
        targets
    )


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(docs):
    mixture = Mixture((3, 1, 2), budget=1.5)
    plan_rows = mixture.plan(docs, col("words")).collect()
    mixed_df = mixture.mix(docs.repartition(5), col("words"))
    assert_rows(
        mixed_df, [(*row[:3], copy) for row in plan_rows for copy in range(row.copies)]
    )


def test_mix_avoids_shuffling_documents_and_preserves_extra_columns(docs):
    mixed_df = Mixture((1,)).mix(with_conflicting_columns(docs), col("words"))
    assert "Exchange hash" not in get_physical_plan(
        mixed_df
    ) and "Python" not in get_physical_plan(mixed_df)
    assert preserves_conflicting_columns(mixed_df, "words", "copy")


def test_word_count_splits_on_ascii_whitespace(table):
    rows = [*EDGE_CASE_DOCUMENTS, (0, generate_prose(0, 100_000))]
    counts_df = table(rows).select("doc_id", word_count())
    assert_rows(
        counts_df, [(doc_id, len(whitespace_tokens(text))) for doc_id, text in rows]
    )


def test_mix_handles_empty_input(table):
    assert (
        collect_rows(Mixture((1,)).mix(table([], WORD_COUNT_SCHEMA), col("words")))
        == []
    )


@pytest.mark.parametrize("weights", [(), {}, (1, -1)])
def test_rejects_invalid_weights(weights):
    with pytest.raises(DefinitionError, match="needs weights"):
        Mixture(weights)
