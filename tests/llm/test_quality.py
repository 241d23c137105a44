import numpy as np
import pytest

from millrace.llm.quality import (
    FourierFeatures,
    fit_quality_classifier,
    fit_isotonic_curve,
    statistics,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan, collect_rows

LABEL_SCHEMA = "doc_id long, quality int"
# Text corruptions used to generate low-quality examples.
JUNK_GENERATORS = [
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(words[:1] * len(words)),
]


def example(n):
    """Return a (doc_id, text, label) tuple. Every fourth example is low quality."""
    text = generate_prose(n, 20 + n % 170)
    return (n, text, 1) if n % 4 else (n, JUNK_GENERATORS[n % 3](text.split()), 0)


EXAMPLES = [example(n) for n in range(240)]


@pytest.fixture(scope="module")
def classifier(table):
    docs = table([*((n, text) for n, text, _ in EXAMPLES), *EDGE_CASE_DOCUMENTS])
    ignored_labels = [
        (None, 0),
        (904, None),
        (903, 7),
        (900, 1),
        (901, 0),
        (5000, 1),
        (1, 1),
    ]
    labels = table(
        [*((n, label) for n, _, label in EXAMPLES), *ignored_labels], LABEL_SCHEMA
    )
    return fit_quality_classifier(
        with_conflicting_columns(docs), with_conflicting_columns(labels)
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=1)(points)
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


def test_isotonic_fit_pools_adjacent_violators():
    bins = np.array([[2, 0, 0], [0, 0, 0], [1, 1, 1], [3, 6, 1], [2, 6, 2]], float)
    responses, rates = fit_isotonic_curve(bins)
    assert (responses.tolist(), rates.tolist()) == ([0, 1.75, 3], [0, 0.5, 1])


def test_aggregated_normal_equations_match_ridge_solution(classifier):
    model = classifier.chances
    labels = np.array([label for *_, label in EXAMPLES])
    design_matrix = model.features(
        np.array([statistics(text.encode()) for _, text, _ in EXAMPLES])
    )
    augmented_matrix = np.vstack([design_matrix, np.sqrt(0.05) * np.eye(256)])
    expected = np.linalg.lstsq(augmented_matrix, np.append(labels, np.zeros(256)))[0]
    assert model.weights == pytest.approx(expected, abs=1e-8)


def test_classifies_held_out_documents_correctly(table, classifier):
    rows = [*map(example, range(1000, 1100)), (0, generate_prose(0, 50_000), 1)]
    classified_df = classifier.classify(
        table(rows, "doc_id long, text string, truth int")
    )
    assert (
        "Exchange" not in get_physical_plan(classified_df)
        and get_physical_plan(classified_df).count("EvalPython") == 1
    )
    for label, score, predicted in collect_rows(classified_df.drop("doc_id", "text")):
        assert label == predicted and 0 <= score <= 1


def test_texts_without_words_score_zero(table, classifier):
    docs = with_conflicting_columns(table([*EDGE_CASE_DOCUMENTS, EXAMPLES[1][:2]]))
    classified_df = classifier.classify(docs)
    rows = collect_rows(classified_df.select("doc_id", "score", "predicted"))
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) + 1
    assert set(rows) >= {(900, 0, 0), (901, 0, 0), (902, 0, 0)}
    assert preserves_conflicting_columns(
        classified_df, "score"
    ) and preserves_conflicting_columns(classifier.keep(docs))


def test_untrained_classifier_scores_one_half_and_threshold_is_inclusive(
    table, classifier
):
    untrained = fit_quality_classifier(table([]), table([], LABEL_SCHEMA))
    assert_rows(
        untrained.classify(table([(1, "a"), (2, "")])),
        [(1, "a", 0.5, 1), (2, "", 0.0, 0)],
    )
    assert collect_rows(classifier.classify(table([]))) == []
