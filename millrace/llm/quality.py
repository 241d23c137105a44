"""Score document quality with a Gaussian-kernel model over text statistics.

The kernel is approximated with random Fourier features (Rahimi and Recht, 2007). Ridge regression
is solved from normal equations summed across partitions, and isotonic regression calibrates its
raw scores into probabilities.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, count, stddev_pop

from millrace.llm.batches import Batches, map_texts, sum_partition_arrays
from millrace.llm.columns import named, packed, text_of, uniform, unpack_columns
from millrace.llm.ridge import ridge_inverse
from millrace.session import checkpoint_dataframe

# Byte classes whose relative frequencies in a text are used as features.
BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+=@^_~`",
    b"|/\\<>[]{}",
    b"\n",
    b" \t",
)
BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in BYTE_CLASSES], float
)
NUM_TEXT_STATISTICS = len(BYTE_CLASSES) + 7
SHORT_WORD_BYTES = 3
WINDOW_WORDS = 100
TEXTS_PER_BATCH = 1024
# Raw scores are calibrated in bins of width 1/512. Out-of-range scores fall in the outermost bins.
CALIBRATION_BINS = np.linspace(-0.5, 1.5, 1025)


def statistics(text: bytes) -> np.ndarray:
    """Compute language-agnostic statistics over the full text, or zeros if it has no words.

    Every statistic levels off as the text grows, so a text longer than all training examples is
    not out of distribution.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(NUM_TEXT_STATISTICS)
    word_counts = Counter(words)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    windows = (
        words[start : start + WINDOW_WORDS]
        for start in range(0, len(words), WINDOW_WORDS)
    )
    ratios = [
        *BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / len(text),
        1 / len(words),
        sum(len(set(window)) for window in windows) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        sum(n for word, n in word_counts.items() if len(word) <= SHORT_WORD_BYTES)
        / len(words),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / len(lines),
    ]
    return np.sqrt(ratios)


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, num_features: int, seed: int
    ) -> FourierFeatures:
        """Sample features for a kernel with the given bandwidth per input dimension."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), num_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * math.pi, num_features))

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        return math.sqrt(2 / len(self.phases)) * np.cos(
            inputs @ self.frequencies + self.phases
        )


def fit_isotonic_curve(bin_totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression from raw scores to positive rates and return its knots.

    Each row of ``bin_totals`` holds an example count, a sum of raw scores and a sum of labels, in
    ascending score order. Uses the pool adjacent violators algorithm.
    """
    pools: list[np.ndarray] = []
    for pool in bin_totals[bin_totals[:, 0] > 0]:
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools).T
    return score_sums / counts, label_sums / counts


@dataclass(frozen=True)
class CalibratedRidge:
    """A ridge regression with a calibration curve that maps raw scores to probabilities.

    The model has no intercept, so an out-of-distribution text is not scored as high quality.
    """

    features: FourierFeatures
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def __call__(self, texts: Iterable[bytes]) -> Iterator[float]:
        for batch in batched(map(statistics, texts), TEXTS_PER_BATCH):
            text_stats = np.array(batch)
            raw_scores = self.features(text_stats) @ self.weights
            yield from np.interp(raw_scores, *self.curve).clip(0, 1) * text_stats.any(
                axis=1
            )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted document quality classifier; see ``fit_quality_classifier``."""

    chances: CalibratedRidge

    def classify(
        self, docs: DataFrame, threshold: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Add ``score`` (probability of label 1) and ``predicted`` (1 if >= threshold, else 0).

        Only the text column is used, and it is never truncated. Null texts and texts without words
        score 0. Duplicate rows are each scored, empty input gives empty output, and existing
        columns with the same names are replaced. No shuffle is needed.
        """
        scored_df = packed(docs, score=self._score(text_column))
        predicted = (col("score") >= threshold).cast("int")
        return unpack_columns(
            scored_df.withColumn("predicted", predicted), "score", "predicted"
        )

    def keep(
        self, docs: DataFrame, threshold: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Filter to rows that score at or above the threshold, leaving their columns unchanged."""
        return docs.where(self._score(text_column) >= threshold)

    def _score(self, text_column: str) -> Column:
        return map_texts(self.chances, "double", text_of(text_column))


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    num_features: int = 256,
    kernel_width: float = 10.0,
    ridge: float = 0.05,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityClassifier:
    """Fit a classifier on the documents labelled 1 (high quality) or 0 in ``labels``.

    Other labels, null ids and texts without words are ignored. Multiple labels for one id are
    averaged. If there are no training examples, every text with words scores 0.5.

    Args:
        max_examples: The maximum number of labelled ids to train on, sampled by hash.
            The sample is broadcast to avoid shuffling the texts.
        num_features: The number of random Fourier features.
        kernel_width: The kernel bandwidth, in standard deviations of each statistic.
    """
    label_df = labels.select(
        named(id_column).alias("id"), named(label_column).alias("label")
    )
    label_df = label_df.where(
        col("id").isNotNull() & col("label").cast("double").isin(0, 1)
    )
    label_df = label_df.groupBy("id").agg(
        avg(col("label").cast("double")).alias("label")
    )
    label_df = label_df.orderBy(uniform(seed, col("id")), "id").limit(max_examples)
    texts = docs.select(
        named(id_column).alias("id"), text_of(text_column).alias("text")
    )
    train_df = texts.where(col("text").rlike(r"\S")).join(broadcast(label_df), "id")
    text_stats = map_texts(partial(map, statistics), "array<double>", col("text"))
    train_df = checkpoint_dataframe(train_df.select("label", text_stats.alias("point")))

    stddev_exprs = (
        stddev_pop(col("point")[index]) for index in range(NUM_TEXT_STATISTICS)
    )
    num_examples, *stddevs = train_df.agg(count("*"), *stddev_exprs).first()
    # Floor the standard deviation so a near-constant statistic does not make other texts outliers.
    bandwidths = kernel_width * np.array([max(stddev or 0, 0.05) for stddev in stddevs])
    features = FourierFeatures.draw(bandwidths, num_features, seed)
    if not num_examples:
        constant_curve = np.zeros(1), np.full(1, 0.5)
        return QualityClassifier(
            CalibratedRidge(features, np.zeros(num_features), constant_curve)
        )
    return QualityClassifier(_fit_calibrated_ridge(train_df, features, ridge))


def _fit_calibrated_ridge(
    train_df: DataFrame, features: FourierFeatures, ridge: float
) -> CalibratedRidge:
    num_features = len(features.phases)

    def iter_design_matrices(
        batches: Batches,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            text_stats = (
                batch["point"].flatten().to_numpy().reshape(-1, NUM_TEXT_STATISTICS)
            )
            yield features(text_stats), batch["label"].to_numpy()

    def compute_normal_equations(batches: Batches) -> Iterator[np.ndarray]:
        for design, labels in iter_design_matrices(batches):
            yield design.T @ np.column_stack([design, labels])

    equations = sum_partition_arrays(
        train_df, compute_normal_equations, (num_features, num_features + 1)
    )
    inverse = ridge_inverse(equations[:, :-1], ridge)
    weights = inverse @ equations[:, -1]

    def compute_bin_totals(batches: Batches) -> Iterator[np.ndarray]:
        for design, labels in iter_design_matrices(batches):
            # Use leave-one-out predictions so that calibration sees out-of-sample scores.
            leverage = ((design @ inverse) * design).sum(axis=1)
            loo_scores = (design @ weights - leverage * labels) / (1 - leverage)
            bin_ids = np.searchsorted(CALIBRATION_BINS[:-1], loo_scores)
            sums = (
                np.bincount(bin_ids, x, len(CALIBRATION_BINS))
                for x in (None, loo_scores, labels)
            )
            yield np.column_stack(list(sums))

    bin_totals = sum_partition_arrays(
        train_df, compute_bin_totals, (len(CALIBRATION_BINS), 3)
    )
    return CalibratedRidge(features, weights, fit_isotonic_curve(bin_totals))
