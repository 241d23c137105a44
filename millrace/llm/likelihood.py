"""Score documents by their likelihood under a recurrent language model trained on a corpus.

Text is split on ASCII whitespace and ASCII-lowercased, with one end token per document. The network
predicts symbols: the end token, one symbol for each of the most frequent words, and prefix hash
buckets for all other words. Within a bucket, words are weighted by their count plus one (add-one
smoothing), with one pseudocount reserved for unseen words. The network size therefore stays fixed
while the vocabulary, a table of all word counts, grows with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    when,
)

from millrace.errors import DefinitionError
from millrace.llm.batches import Batches, bounded_slices, sum_partition_arrays
from millrace.llm.columns import named, text_of, uniform
from millrace.llm.recurrent import END, Architecture, Network
from millrace.operators.skew import join_keys
from millrace.session import checkpoint_dataframe

TEXT_BYTES_PER_BATCH = 4 * 2**20
MAX_FREQUENT_WORD_LENGTH = 64
COUNT_ROW_BYTES = 32
# Words are never empty, so the empty string represents the end token in the counts table.
END_TOKEN = ""


def tokenize(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the flattened words and per-text word counts for each size-bounded slice of texts."""
    for batch_slice in bounded_slices(
        pc.binary_length(texts).to_numpy(), TEXT_BYTES_PER_BATCH
    ):
        tokens = pc.ascii_split_whitespace(
            pc.ascii_lower(texts[batch_slice].cast(pa.string()))
        )
        is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
        lengths = np.add.reduceat(
            is_nonempty, tokens.offsets.to_numpy()[:-1], dtype=np.int64
        )
        yield tokens.values.filter(is_nonempty), lengths


@dataclass(frozen=True)
class SymbolVocabulary:
    """The network's symbols, in order: end token, individual words, hash buckets for the rest."""

    words: pa.Array
    size: int

    @property
    def first_group(self) -> int:
        return 1 + len(self.words)

    def symbols(self, words: pa.Array) -> np.ndarray:
        """Map each word to its symbol, falling back to a bucket hashed from its first two bytes."""
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset :][
            : len(words) + 1
        ]
        data = np.frombuffer(words.buffers()[2], np.uint8)
        first = data[offsets[:-1]]
        second = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        hashes = (first.astype(np.uint32) << 8 | second) * np.uint32(0x9E3779B1) >> 12
        buckets = self.first_group + hashes % (self.size - self.first_group)
        ranks = _lookup_ranks(words, self.words)
        return np.where(ranks < 0, buckets, 1 + ranks).astype(
            np.min_scalar_type(self.size)
        )

    def stream(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Encode tokenized texts as one symbol sequence, with an end symbol after each text."""
        return np.insert(self.symbols(words), np.cumsum(lengths), END)


def _lookup_ranks(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class Scorer:
    """The bounded-size part of the model that is sent to every task.

    Attributes:
        masses: Total smoothed word count for each symbol.
        frequent: ``word`` and ``count`` of the most frequent words.
    """

    architecture: Architecture
    weights: np.ndarray
    alphabet: SymbolVocabulary
    masses: np.ndarray
    frequent: pa.RecordBatch

    def __call__(self, batches: Batches) -> Batches:
        """Compute each text's score components that do not depend on ``rare`` word counts."""
        network = Network(self.architecture, self.weights)
        for batch in filter(len, batches):
            streams, parts = zip(
                *(self._look_up(*tokens) for tokens in tokenize(batch["text"]))
            )
            symbol_score = network.log_likelihoods(np.concatenate(streams)) / math.log(
                10
            )
            scored = pa.concat_batches(parts).add_column(0, "id", batch["id"])
            yield scored.append_column("symbol_score", pa.array(symbol_score))

    def _look_up(
        self, words: pa.Array, lengths: np.ndarray
    ) -> tuple[np.ndarray, pa.RecordBatch]:
        stream = self.alphabet.stream(words, lengths)
        starts = np.cumsum(lengths + 1) - (lengths + 1)
        ranks = _lookup_ranks(words, self.frequent["word"])
        doc_indices = np.repeat(np.arange(len(lengths)), lengths)
        log_counts = np.append(np.log10(self.frequent["count"].to_numpy() + 1), 0)
        num_rare = np.bincount(doc_indices[ranks < 0], minlength=len(lengths))
        columns = {
            "n_tokens": lengths + 1,
            "log_shares": np.bincount(
                doc_indices, log_counts[ranks], len(lengths)
            ).astype(float),
            "log_masses": np.add.reduceat(np.log10(self.masses)[stream], starts),
            "rare": pa.ListArray.from_arrays(
                np.append(0, num_rare.cumsum()), words.filter(ranks < 0)
            ),
        }
        return stream, pa.record_batch(columns)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model; see ``fit_language_model``.

    Attributes:
        counts: ``word`` and ``count`` of every distinct training token.
        documents, tokens, types: The numbers of training documents, tokens and distinct tokens.
    """

    scorer: Scorer
    counts: DataFrame
    counts_bytes: int
    documents: int
    tokens: int
    types: int

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return the ID, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the full text, with hidden state carried across all
        its tokens. ``base_score`` is the same under a unigram model with add-one smoothing, and
        ``n_known`` counts tokens seen in training. Null text is treated as empty and has only the
        end token. Rows are scored independently, even with null or duplicate IDs, and texts may be
        any length. Other columns are ignored, and empty input gives empty output.

        Frequent words are looked up within each task. Only rare words are joined to the counts.
        """
        texts = docs.select(
            named(id_column).alias("id"), text_of(text_column).alias("text")
        )
        schema = (
            f"id {texts.schema['id'].dataType.simpleString()}, n_tokens long, log_shares double, "
            "log_masses double, rare array<string>, symbol_score double"
        )
        df = texts.mapInArrow(self.scorer, schema)
        df = checkpoint_dataframe(df.withColumn("row", monotonically_increasing_id()))
        rare_words = df.select("row", explode("rare").alias("word"))
        known_rare = join_keys(
            rare_words, self.counts, "inner", ["row"], key_bytes=self.counts_bytes
        )
        known_rare = known_rare.groupBy("row").agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_shares"),
        )
        df = df.withColumn("rare", F.size("rare")).join(known_rare, "row", "left")
        df = df.fillna(0, ["rare_known", "rare_shares"])

        log_counts = (
            col("log_shares") + col("rare_shares") + math.log10(self.documents + 1)
        )
        num_unknown = col("rare") - col("rare_known") + int(self.documents == 0)
        log_normalizer = math.log10(self.tokens + self.types + 1)
        return df.select(
            col("id").alias(id_column),
            "n_tokens",
            (col("n_tokens") - num_unknown).alias("n_known"),
            (log_counts - col("n_tokens") * log_normalizer).alias("base_score"),
            (col("symbol_score") + log_counts - col("log_masses")).alias("score"),
        )


def fit_language_model(
    docs: DataFrame,
    architecture: Architecture = Architecture(),
    averaging_rounds: int = 3,
    learning_rate: float = 0.02,
    max_frequent_words: int = 2**18,
    seed: int = 0,
    text_column: str = "text",
) -> LanguageModel:
    """Count all tokens in the documents and train the network for one epoch.

    Each partition trains a replica of the network with truncated backpropagation, and the replicas
    are averaged, weighted by token count. The network weights therefore depend on partitioning,
    but the counts do not. With no documents, all symbols are equally likely.

    Args:
        averaging_rounds: Number of model averaging rounds. Documents are split into one shard per
            round, each twice the size of the previous one. Every round rescans the input.
        max_frequent_words: Maximum number of word counts held by each task. The rest stay in a
            table, so this does not affect results as long as it covers half of the symbols.
    """
    if averaging_rounds < 1 or architecture.symbols < 2:
        raise DefinitionError(
            "a language model needs one averaging and two symbols at least"
        )
    texts = docs.select(text_of(text_column).alias("text"))
    counts = texts.mapInArrow(_count_tokens, "word string, count long")
    counts = checkpoint_dataframe(
        counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    is_word = col("word") != END_TOKEN
    totals = counts.agg(
        F.sum(octet_length("word") + COUNT_ROW_BYTES),
        F.sum(when(~is_word, col("count"))),
        F.sum("count"),
        count("*"),
    )
    counts_bytes, num_docs, num_tokens, vocab_size = (
        total or 0 for total in totals.first()
    )

    frequent = _most_frequent_words(counts.where(is_word), max_frequent_words)
    top_words = pa.array(
        frequent["word"][: architecture.symbols // 2 - 1].tolist(), pa.string()
    )
    alphabet = SymbolVocabulary(top_words, architecture.symbols)
    masses = sum_partition_arrays(
        counts.where(is_word),
        partial(_compute_symbol_masses, alphabet),
        (alphabet.size,),
    )
    masses[END] = num_docs + 1
    masses[alphabet.first_group :] += 1

    weights = Network.untrained(architecture, masses, seed).weights
    shard = floor(log2(1 + uniform(seed, col("text")) * (2**averaging_rounds - 1)))
    for index in range(averaging_rounds):
        rate = learning_rate / (index + 1)
        train_replica = partial(_train_partition, architecture, weights, alphabet, rate)
        total = sum_partition_arrays(
            texts.where(shard == index), train_replica, (len(weights) + 1,)
        )
        if total[-1]:
            weights = (total[:-1] / total[-1]).astype(np.float32)
    scorer = Scorer(architecture, weights, alphabet, masses, frequent)
    return LanguageModel(scorer, counts, counts_bytes, num_docs, num_tokens, vocab_size)


def _count_tokens(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        words = pa.chunked_array([words for words, _ in tokenize(batch["text"])])
        yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])
        yield pa.record_batch({"word": [END_TOKEN], "count": [len(batch)]})


def _most_frequent_words(counts: DataFrame, limit: int) -> pa.RecordBatch:
    """Return the top short words by descending count, using a histogram to avoid a full sort."""
    counts = counts.where(octet_length("word") <= MAX_FREQUENT_WORD_LENGTH)
    count_bin = floor(8 * log2("count"))
    min_bin = num_candidates = 0
    for min_bin, num_words in sorted(
        counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        num_candidates += num_words
        if num_candidates >= limit:
            break
    top = (
        counts.where(count_bin >= min_bin)
        .orderBy(desc("count"), "word")
        .limit(limit)
        .toArrow()
    )
    num_words = top["word"].cast(pa.string()).combine_chunks()
    return pa.record_batch({"word": num_words, "count": top["count"].combine_chunks()})


def _compute_symbol_masses(
    alphabet: SymbolVocabulary, batches: Batches
) -> Iterator[np.ndarray]:
    for batch in batches:
        symbols = alphabet.symbols(batch["word"].cast(pa.string()))
        yield np.bincount(symbols, batch["count"].to_numpy() + 1, alphabet.size)


def _train_partition(
    architecture: Architecture,
    weights: np.ndarray,
    alphabet: SymbolVocabulary,
    learning_rate: float,
    batches: Batches,
) -> Iterator[np.ndarray]:
    """Train on one partition and yield ``[*weights, 1]`` scaled by its token count."""
    network = Network(architecture, weights.copy())
    streams = (
        np.concatenate([alphabet.stream(*tokens) for tokens in tokenize(batch["text"])])
        for batch in filter(len, batches)
    )
    tokens = network.train(streams, learning_rate)
    yield tokens * np.append(network.weights.astype(float), 1)
