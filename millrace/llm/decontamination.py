"""Find benchmark passages in training documents by winnowing, using only built-in expressions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum k-gram hash of every sliding
window of a text. If a document contains a passage, the passage's minimum k-gram hash is therefore
one of the document's fingerprints. The fingerprint is the join key, and each hit is expanded into
the surrounding candidate passages, which are verified by exact match. As a result there are no
false negatives, and hash collisions cause no false positives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from millrace.errors import DefinitionError
from millrace.llm.columns import (
    ascii_lower,
    document_key,
    packed,
    text_of,
    unpack_columns,
    split_words,
)
from millrace.operators.skew import join_keys
from millrace.session import checkpoint_dataframe

SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
# An encoded fingerprint (the "mark" columns) is a k-gram hash with its position in the low bits,
# so taking the minimum gives both the hash and its position.
POSITION_BITS = 31
WINDOWS_PER_BLOCK = 256
# Every corpus fingerprint is joined to the benchmark's, so a large broadcast is worth the cost.
FINGERPRINT_BROADCAST_BYTES = 256 * 2**20


def _tokenize(text: Column) -> Column:
    return split_words(ascii_lower(text), SEPARATORS)


def _window_starts(width: Column | int, step: int = 1) -> Column:
    """Return the 1-based start positions of windows of this width in the ``words`` column."""
    last_start = size("words") - width + 1
    empty = array().cast("array<int>")
    return when(last_start > 0, sequence(lit(1), last_start, lit(step))).otherwise(
        empty
    )


def _hash_words(words: Column | str) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _encode_fingerprint(position: Column, *word_hashes: Column | str) -> Column:
    return shiftleft(xxhash64(*word_hashes), POSITION_BITS).bitwiseOR(position)


def _min_fingerprint(gram_words: int) -> Column:
    """Return the minimum k-gram fingerprint of the ``words`` column."""
    encoded = transform(
        _window_starts(gram_words),
        lambda pos: _encode_fingerprint(
            pos, _hash_words(F.slice("words", pos, gram_words))
        ),
    )
    return shiftright(array_min(encoded), POSITION_BITS)


def _windows(texts: DataFrame, length: int, margin: int) -> DataFrame:
    """Return one row per sliding window of ``length`` words, with its start position in ``at``.

    Instead of the full text, each row carries the ``words`` and ``hashes`` of a block that extends
    ``margin`` words beyond the window. ``skipped`` is the block's word offset in the text.
    """

    def build_block(start: Column) -> Column:
        offset = greatest(start - 1 - margin, lit(0))
        words = F.slice("words", offset + 1, WINDOWS_PER_BLOCK + length + 2 * margin)
        return struct(
            start.alias("first"), offset.alias("skipped"), words.alias("words")
        )

    blocks = texts.select(
        "key", inline(transform(_window_starts(length, WINDOWS_PER_BLOCK), build_block))
    )
    last_start = least(
        col("first") + WINDOWS_PER_BLOCK - 1,
        col("skipped") + size("words") - length + 1,
    )
    hashed = blocks.withColumn("hashes", _hash_words("words"))
    return hashed.withColumn("at", explode(sequence("first", last_start)))


def winnow(
    texts: DataFrame, gram_words: int, min_length: int, max_length: int
) -> DataFrame:
    """Select fingerprints from each ``key``'s ``words``, at least one per ``min_length`` window.

    Each fingerprint has its ``position`` and a ``context``, starting at ``origin``, with all the
    words that a surrounding passage of ``max_length`` words could cover.
    """
    # The hash of the word preceding each window, followed by the hashes of the window's words.
    prev_index = col("at") - col("skipped") - 2
    hashes = {
        f"hash{step}": get("hashes", prev_index + step)
        for step in range(min_length + 1)
    }
    encoded = {
        f"mark{step}": _encode_fingerprint(
            col("at") + (step - 1), *list(hashes)[step : step + gram_words]
        )
        for step in range(min_length - gram_words + 2)
    }
    windows = (
        _windows(texts, min_length, max_length).withColumns(hashes).withColumns(encoded)
    )
    prev_min, curr_min = (
        reduce(least, map(col, cols))
        for cols in (list(encoded)[:-1], list(encoded)[1:])
    )
    is_new = (col("at") == 1) | (curr_min != prev_min)
    # Use explode: a filter would be pushed below the projections and recompute every hash.
    selected = windows.withColumn(
        "mark", explode(array_repeat(curr_min, is_new.cast("int")))
    )

    position = col("mark").bitwiseAND(2**POSITION_BITS - 1).cast("int")
    origin = greatest(position + gram_words - max_length, lit(1))
    return selected.select(
        "key",
        shiftright("mark", POSITION_BITS).alias("fingerprint"),
        position.alias("position"),
        origin.alias("origin"),
        F.slice("words", origin - col("skipped"), position + max_length - origin).alias(
            "context"
        ),
    )


@dataclass(frozen=True)
class Decontaminator:
    """Detects passages from benchmark items in documents.

    A passage is any ``passage_words`` consecutive words of an item, or the whole item if it is
    shorter. Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z
    lowercased. Texts that are null or have no words produce no passages or matches. Items with the
    same id are treated as one item, and a null id is treated as the empty string. Each document
    row is evaluated on its own text, of any length, even when ids are duplicated or null. Empty
    input produces empty output, and an empty benchmark produces no matches.

    Attributes:
        benchmark: The benchmark items, with columns ``item_id`` and ``text``.
        gram_words: The k-gram size in words. Affects performance but not results.
    """

    benchmark: DataFrame
    passage_words: int = 10
    gram_words: int = 5
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self) -> None:
        if not 1 <= self.gram_words <= self.passage_words:
            raise DefinitionError("gram_words must be from 1 to passage_words")

    def report(self, docs: DataFrame) -> DataFrame:
        """Add or replace the columns ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``.

        ``n_hit`` counts the words covered by any matched passage, and ``item_ids`` lists the ids
        of the matched items as sorted strings.
        """
        passages = self._passages()
        matches = self._occurrences(docs, passages)
        items = join_keys(
            matches.select("key", "passage").distinct(), passages, "inner", ["key"]
        )
        items = items.select("key", explode("item_ids").alias("item_id"))
        combined = _count_newly_covered_words(matches).unionByName(
            items, allowMissingColumns=True
        )
        totals = combined.groupBy("key").agg(
            F.sum("covered").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        n_words = size(split_words(text_of(self.text_column), SEPARATORS)).cast("long")
        packed_docs = packed(docs, key=self._key(), n_words=n_words)
        result_cols = {
            "n_hit": coalesce("n_hit", lit(0)),
            "item_ids": coalesce("item_ids", array().cast("array<string>")),
            "contaminated": col("n_hit").isNotNull(),
        }
        packed_docs = join_keys(
            packed_docs, checkpoint_dataframe(totals), "left", ["key"]
        )
        return unpack_columns(
            packed_docs.withColumns(result_cols), "n_words", *result_cols
        )

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return the id, ``start`` (1-based word index), ``length`` and ``passage`` per match."""
        matches = self._occurrences(docs, self._passages())
        return matches.select(
            col("key.id").alias(self.id_column), "start", "length", "passage"
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop documents that contain a benchmark passage, leaving other rows unchanged."""
        contaminated = (
            self._occurrences(docs, self._passages()).select("key").distinct()
        )
        packed_docs = packed(docs, key=self._key())
        return unpack_columns(
            join_keys(
                packed_docs, checkpoint_dataframe(contaminated), "left_anti", ["key"]
            )
        )

    def _key(self) -> Column:
        return document_key(self.id_column, self.text_column)

    def _passages(self) -> DataFrame:
        """Return each distinct space-joined ``passage`` with the ``item_ids`` that contain it."""
        items = self.benchmark.select(
            text_of("item_id").alias("item_id"),
            _tokenize(text_of("text")).alias("words"),
        )
        length = least(greatest(size("words"), lit(1)), lit(self.passage_words))
        passages = transform(
            _window_starts(length),
            lambda pos: concat_ws(" ", F.slice("words", pos, length)),
        )
        items = items.select("item_id", explode(passages).alias("passage"))
        item_ids = collect_set("item_id").alias("item_ids")
        return checkpoint_dataframe(items.groupBy("passage").agg(item_ids))

    def _occurrences(self, docs: DataFrame, passages: DataFrame) -> DataFrame:
        """Return the ``key``, ``start``, ``length`` and ``passage`` of each distinct match."""
        words = _tokenize(text_of(self.text_column))
        texts = docs.select(self._key().alias("key"), words.alias("words"))
        passages = passages.select("passage", split("passage", " ").alias("words"))
        lengths = passages.agg(collect_set(size("words"))).first()[0] or [
            self.passage_words
        ]
        # Items shorter than a k-gram need a smaller k, which is not selective enough for the rest.
        short = [length for length in lengths if length < self.gram_words]
        regular = [length for length in lengths if length >= self.gram_words]
        matches = [
            self._search(texts, passages, group) for group in (short, regular) if group
        ]
        return checkpoint_dataframe(reduce(DataFrame.union, matches).distinct())

    def _search(
        self, texts: DataFrame, passages: DataFrame, lengths: list[int]
    ) -> DataFrame:
        """Find matches for the passages whose word count is in ``lengths``."""
        gram_words = min(self.gram_words, *lengths)
        passages = passages.where(size("words").isin(lengths))
        fingerprint = _min_fingerprint(gram_words).alias("fingerprint")
        lookup = passages.select(fingerprint, size("words").alias("length")).groupBy(
            "fingerprint"
        )
        lookup = checkpoint_dataframe(
            lookup.agg(collect_set("length").alias("lengths"))
        )
        hits = join_keys(
            winnow(texts, gram_words, min(lengths), max(lengths)),
            lookup,
            "inner",
            ["key", "position"],
            broadcast_bytes=FINGERPRINT_BROADCAST_BYTES,
        )

        min_start = greatest(col("position") + gram_words - col("length"), lit(1))
        candidates = checkpoint_dataframe(hits).withColumn("length", explode("lengths"))
        candidates = candidates.withColumn(
            "start", explode(sequence(min_start, "position"))
        )
        words = F.slice("context", col("start") - col("origin") + 1, "length")
        candidates = candidates.where(size(words) == col("length"))
        candidates = candidates.select(
            "key", "start", "length", concat_ws(" ", words).alias("passage")
        )
        return join_keys(
            candidates, passages.select("passage"), "left_semi", ["key", "start"]
        )


def _count_newly_covered_words(found: DataFrame) -> DataFrame:
    """Count the words of each match that no earlier match in the same document covers."""
    end = col("start") + col("length")
    window = Window.partitionBy("key").orderBy("start", "length")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    covered = greatest(end - greatest("start", prev_max_end), lit(0))
    return found.select("key", covered.alias("covered"))
