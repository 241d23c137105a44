"""Detect near-duplicate documents using SimHash (Charikar, 2002) and Hamming distance."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lower,
    lpad,
    min_by,
    to_json,
    xxhash64,
)

from millrace.errors import DefinitionError
from millrace.llm.batches import map_texts
from millrace.llm.bktrees import TREE_SIZE, hamming_components
from millrace.llm.columns import document_key, packed, text_of, unpack_columns
from millrace.operators.skew import join_keys
from millrace.session import checkpoint_dataframe

HASH_SEED = 42
# Small enough that the per-bit counts fit in 16 bits.
SHINGLES_PER_BATCH = 2**15


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


@dataclass(frozen=True)
class NearDuplicates:
    """Groups documents into connected components of similar fingerprints.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a
    shingle counts as one shingle. Null texts and texts without words have fingerprint zero and are
    matched like any other. Fingerprints are deduplicated before the search, so exact duplicates do
    not slow it down. Texts are never truncated, other columns do not affect matching, and empty
    input gives empty output.

    Attributes:
        max_distance: The maximum Hamming distance between directly connected fingerprints.
        tree_size: The approximate number of fingerprints per BK-tree. Does not affect results.
    """

    shingle_words: int = 4
    max_distance: int = 4
    tree_size: int = TREE_SIZE
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.tree_size < 1
            or not 0 <= self.max_distance < 64
        ):
            raise DefinitionError(
                "sizes must be positive, and max_distance from 0 to 63"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, hex ``fingerprint`` and ``component_id``.

        ``component_id`` is the smallest id in the component, or null if all its ids are null.
        Duplicate input rows each produce an output row.
        """
        return self._with_leaders(docs).select(
            col("key.id").alias(self.id_column),
            lower(lpad(F.hex("value"), 16, "0")).alias("fingerprint"),
            col("leader.id").alias("component_id"),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to the row with the smallest id (nulls last) in each component.

        All columns are preserved. Ties on id are broken by a row hash, so reruns keep the same row.
        """
        duplicate_keys = self._with_leaders(docs).groupBy(
            "key", expr("key = leader").alias("leads")
        )
        duplicate_keys = checkpoint_dataframe(
            duplicate_keys.count().where("NOT leads OR count > 1").drop("count")
        )
        keyed_df = packed(docs, key=document_key(self.id_column, self.text_column))
        deduped_df = join_keys(
            keyed_df, duplicate_keys.select("key"), "left_anti", ["key"]
        )
        tied_keys = duplicate_keys.where("leads").select("key")
        if tied_keys.count():
            tied_df = join_keys(keyed_df, tied_keys, "left_semi", ["key"])
            min_hash_row = min_by("row", xxhash64(to_json("row"))).alias("row")
            deduped_df = deduped_df.unionByName(
                tied_df.groupBy("key").agg(min_hash_row)
            )
        return unpack_columns(deduped_df)

    def _with_leaders(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``key``, fingerprint ``value`` and its component's smallest key."""
        fingerprint_texts = partial(
            map, partial(simhash, shingle_words=self.shingle_words)
        )
        hashed_df = docs.select(
            document_key(self.id_column, self.text_column).alias("key"),
            map_texts(fingerprint_texts, "long", text_of(self.text_column)).alias(
                "value"
            ),
        )
        hashed_df = checkpoint_dataframe(hashed_df)
        fingerprints = hashed_df.groupBy("value").agg(
            F.min("key").alias("first"), count("*").alias("rows")
        )
        fingerprints = checkpoint_dataframe(fingerprints)
        components = hamming_components(
            fingerprints.select("value"), self.max_distance, self.tree_size
        )
        components = components.withColumnRenamed("node", "value")

        duplicates = fingerprints.join(components, "value", "left").where(
            "rows > 1 OR root IS NOT NULL"
        )
        duplicates = checkpoint_dataframe(
            duplicates.selectExpr("value", "first", "coalesce(root, value) AS root")
        )
        canonical_keys = checkpoint_dataframe(
            duplicates.groupBy("root").agg(F.min("first").alias("leader"))
        )
        canonical_keys = join_keys(
            duplicates, canonical_keys, "inner", ["value"]
        ).select("value", "leader")
        joined_df = join_keys(hashed_df, canonical_keys, "left", ["key"])
        return joined_df.withColumn("leader", coalesce("leader", "key"))
