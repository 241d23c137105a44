"""Identify languages with a string kernel and kernel ridge regression.

The blended-spectrum presence kernel counts the distinct byte 1- to 4-grams shared by two texts,
normalized so that self-similarity is 1. Texts are compared only with a small set of landmark texts
(the Nystroem method), so the model size is independent of the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    octet_length,
    row_number,
    struct,
)

from millrace.errors import DefinitionError
from millrace.llm.batches import bounded_slices, map_texts
from millrace.llm.columns import named, packed, text_of, uniform, unpack_columns
from millrace.llm.ridge import ridge_inverse
from millrace.session import checkpoint_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 1024
# Each n-gram is padded to four bytes with a byte that never occurs in UTF-8.
PADDING_BYTE = b"\xff"
PADDING_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF], np.uint32)
TEXTS_PER_BATCH = 64
# Short texts are batched to amortize the fixed cost of a vocabulary lookup.
BYTES_PER_LOOKUP = 2**16
NGRAMS_PER_BATCH = 2**14
# This many bits can be summed in a uint8 without overflow, which is much faster than a wider type.
ROWS_PER_SUBTOTAL = 128
# The index returned for an out-of-vocabulary n-gram, which appears in no landmark.
UNKNOWN = -1
PREFERRED_LANDMARK_BYTES = 4096
SHARPNESS_CHOICES = np.geomspace(2, 32, 17)
# Text in a training language has a response near 1. Below this threshold it resembles none of them.
WEAK_RESPONSE_THRESHOLD = 0.15


def _is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous value in their row."""
    is_start = np.ones(values.shape, bool)
    is_start[..., 1:] = values[..., 1:] != values[..., :-1]
    return is_start


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values.compress(_is_run_start(values))


def extract_ngrams(text: bytes) -> np.ndarray:
    """Return the distinct n-grams of the full text, lowercased and with a space at each end."""
    data = (
        b" " + text.decode(errors="replace").lower().encode() + b" " + PADDING_BYTE * 3
    )
    windows = _deduplicate_sorted(
        np.ndarray(len(data) - 3, ">u4", data, strides=1).astype(np.uint32)
    )
    # One row per n-gram length, longest first. Prefixes of sorted windows are also sorted.
    ngrams = PADDING_MASKS[:, None] | windows
    is_new = _is_run_start(ngrams)
    # An n-gram that extends past the end of the text duplicates the next shorter one.
    is_new[:-1] &= ngrams[:-1] != ngrams[1:]
    return ngrams[is_new]


class SpectrumKernel:
    """Computes the spectrum kernel between input texts and a fixed set of landmark texts."""

    def __init__(self, landmarks: Sequence[bytes]):
        ngram_sets = [extract_ngrams(text) for text in landmarks]
        self.vocabulary = pd.Index(_deduplicate_sorted(np.concatenate(ngram_sets)))
        self.norms = np.sqrt([len(ngrams) for ngrams in ngram_sets])
        # One row per n-gram, with one bit per landmark. The last row (index UNKNOWN) stays zero.
        self.presence = np.zeros(
            (len(self.vocabulary) + 1, (len(ngram_sets) + 7) // 8), np.uint8
        )
        for index, ngrams in enumerate(ngram_sets):
            self.presence[self.vocabulary.get_indexer(ngrams), index // 8] |= (
                0x80 >> index % 8
            )

    def block(self, texts: Sequence[bytes]) -> np.ndarray:
        """Compute a small batch's kernel matrix: one row per text and one column per landmark."""
        rows = []
        lengths = np.array([len(text) for text in texts])
        for chunk in bounded_slices(lengths, BYTES_PER_LOOKUP):
            rows += [
                self._shared_counts(indices) / np.sqrt(len(indices))
                for indices in self._known(texts[chunk])
            ]
        return np.array(rows) / self.norms

    def rows(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        """Yield one kernel row per text, processing the input in batches."""
        return chain.from_iterable(map(self.block, batched(texts, TEXTS_PER_BATCH)))

    def _known(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the vocabulary indices of each text's n-grams, with UNKNOWN for missing ones."""
        ngram_sets = [extract_ngrams(text) for text in texts]
        ends = np.cumsum([len(ngrams) for ngrams in ngram_sets])
        ngram_sets = np.concatenate(ngram_sets)
        return np.split(self.vocabulary.get_indexer(ngram_sets), ends[:-1])

    def _shared_counts(self, indices: np.ndarray) -> np.ndarray:
        """Count the n-grams a text shares with each landmark by summing their presence rows."""
        indices = indices.compress(indices != UNKNOWN)
        indices = np.append(
            indices, np.full(-len(indices) % ROWS_PER_SUBTOTAL, UNKNOWN)
        )
        counts = np.zeros(8 * self.presence.shape[1])
        for start in range(0, len(indices), NGRAMS_PER_BATCH):
            rows = self.presence.take(indices[start : start + NGRAMS_PER_BATCH], axis=0)
            bits = np.unpackbits(rows).reshape(ROWS_PER_SUBTOTAL, -1, len(counts))
            counts += bits.sum(axis=0, dtype=np.uint8).sum(axis=0)
        return counts[: len(self.norms)]


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identification model; see ``fit_language_identifier``.

    Attributes:
        coefficients: One row per landmark and one column per language.
        sharpness: The inverse temperature that calibrates the softmax over the responses.
    """

    languages: tuple[str, ...] = ()
    kernel: SpectrumKernel | None = None
    coefficients: np.ndarray | None = None
    sharpness: float = 1.0

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred`` and its probability ``score``, based only on each row's full text.

        Texts that are null or have no letters get "und" and 0, as do all texts if the model has no
        languages. Texts in an unseen script score near 0. Ties are broken alphabetically. Texts
        can be of any length. Duplicate rows are preserved, empty input produces empty output, and
        existing columns with the same names are replaced. No shuffle is required.
        """
        predictions = packed(docs, guess=self._guess(text_column)).select(
            "row", "guess.*"
        )
        return unpack_columns(predictions, "lang_pred", "score")

    def keep(
        self,
        docs: DataFrame,
        languages: Sequence[str] | None = None,
        min_score: float = 0.5,
        text_column: str = "text",
    ) -> DataFrame:
        """Filter to rows in ``languages`` (default: all known) scoring at least ``min_score``."""
        allowed = list(self.languages if languages is None else languages)
        is_match = col("guess.lang_pred").isin(allowed) & (
            col("guess.score") >= min_score
        )
        return unpack_columns(
            packed(docs, guess=self._guess(text_column)).where(is_match)
        )

    def _guess(self, text_column: str) -> Column:
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        predict = partial(
            _predict, self.languages, self.kernel, self.coefficients, self.sharpness
        )
        return map_texts(
            predict, "lang_pred string, score double", text_of(text_column)
        )


def _predict(
    languages: Sequence[str],
    kernel: SpectrumKernel,
    coefficients: np.ndarray,
    sharpness: float,
    texts: Iterable[bytes],
) -> Iterator[tuple[str, float]]:
    for batch in batched(texts, TEXTS_PER_BATCH):
        responses = kernel.block(batch) @ coefficients
        confidence_scale = np.clip(
            responses.max(axis=1) / WEAK_RESPONSE_THRESHOLD, 0, 1
        )
        scores = _softmax(sharpness * responses).max(axis=1) * confidence_scale
        for text, best_index, score in zip(batch, responses.argmax(axis=1), scores):
            if any(map(str.isalpha, text.decode(errors="replace"))):
                yield languages[best_index], score
            else:
                yield UNDETERMINED, 0.0


def fit_language_identifier(
    docs: DataFrame,
    max_examples: int = 8192,
    landmarks: int = 256,
    ridge: float = 0.01,
    seed: int = 0,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageIdentifier:
    """Fit a one-vs-rest ridge regression for each language on labelled texts.

    Rows with no label or no letters are ignored, and examples are deduplicated.

    Args:
        max_examples: The maximum size of the training sample. It is split equally between
            languages so that rare ones are not underrepresented.
        landmarks: The number of landmark texts; every language has at least one.
    """
    labelled = docs.select(
        named(label_column).cast("string").alias("label"),
        text_of(text_column).alias("text"),
    )
    sample = _balanced_sample(labelled.where("label IS NOT NULL"), max_examples, seed)
    landmark_texts = _select_landmark_texts(sample, landmarks)
    if not landmark_texts:
        return LanguageIdentifier()
    kernel = SpectrumKernel(landmark_texts)
    kernel_row = map_texts(kernel.rows, "array<double>", col("text")).alias("kernels")
    examples = sample.select("label", "draw", kernel_row).toArrow().sort_by("draw")
    kernels = (
        examples["kernels"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(examples), -1)
    )
    languages, labels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    landmark_gram = np.array(list(kernel.rows(landmark_texts)))
    solution = _solve_kernel_ridge(
        kernels, landmark_gram, np.eye(len(languages))[labels], ridge
    )
    return LanguageIdentifier(tuple(languages), kernel, *solution)


def _balanced_sample(labelled: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample distinct examples per language by lowest ``draw``, prefiltering before the shuffle."""
    counts = checkpoint_dataframe(labelled.groupBy("label").count())
    num_languages = counts.count()
    if num_languages > min(size, MAX_LANGUAGES):
        raise DefinitionError(
            f"{num_languages} different labels are too many languages to learn"
        )
    quota = size // max(num_languages, 1)
    joined = labelled.join(broadcast(counts), "label").withColumn(
        "draw", uniform(seed, "text")
    )
    # Sample twice the quota to allow for duplicates and texts without letters.
    candidates = joined.where(
        (col("draw") * col("count") < 2 * quota) & _has_letter(col("text"))
    )
    rank = row_number().over(Window.partitionBy("label").orderBy("draw"))
    ranked = (
        candidates.select("label", "text", "draw").distinct().withColumn("rank", rank)
    )
    return checkpoint_dataframe(ranked.where(col("rank") <= quota))


def _select_landmark_texts(sample: DataFrame, count: int) -> list[bytes]:
    """Select landmarks round-robin by language, ranking long texts last to limit model size."""
    clamped_size = greatest(octet_length("text"), lit(PREFERRED_LANDMARK_BYTES))
    rank = row_number().over(Window.partitionBy("label").orderBy(clamped_size, "draw"))
    count = max(count, sample.where("rank = 1").count())
    selected = sample.withColumn("turn", rank).orderBy("turn", "label").limit(count)
    return [
        bytes(text) for (text,) in selected.select(col("text").cast("binary")).collect()
    ]


def _solve_kernel_ridge(
    kernels: np.ndarray, landmark_gram: np.ndarray, targets: np.ndarray, ridge: float
) -> tuple[np.ndarray, float]:
    """Return the landmarks' ridge coefficients and the calibrated softmax sharpness."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_gram)
    above_tolerance = eigenvalues > 1e-8 * eigenvalues.max()
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = kernels @ whitening
    inverse = ridge_inverse(features.T @ features, ridge)
    weights = inverse @ features.T @ targets

    # Use leave-one-out responses so that calibration is based on out-of-sample predictions.
    leverage = ((features @ inverse) * features).sum(axis=1, keepdims=True)
    loo_responses = (features @ weights - leverage * targets) / (1 - leverage)

    def log_likelihood(sharpness: float) -> float:
        return np.log((_softmax(sharpness * loo_responses) * targets).sum(axis=1)).sum()

    return whitening @ weights, max(SHARPNESS_CHOICES, key=log_likelihood)
