"""Skew-resistant joins against a set of distinct keys, using broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from millrace.functions.sqltext import quote_identifiers
from millrace.session import checkpoint_dataframe

BROADCAST_BYTES = 16 * 2**20
# Any key outside the N most frequent accounts for less than 1/N of the rows.
MAX_HOT_KEYS = 4096
NUM_SALT_BUCKETS = 1024


def estimate_row_bytes(columns: Sequence[str]) -> str:
    """Return SQL that estimates the per-row size of the given columns in bytes."""
    return f"octet_length(to_json(struct({', '.join(quote_identifiers(columns))})))"


def _null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {name: f"_key{index}" for index, name in enumerate(on)}
    key_pairs = zip(quote_identifiers(on), key_aliases.values())
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in key_pairs]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_keys(
    df: DataFrame,
    keys: DataFrame,
    how: str,
    spread_by: Sequence[str],
    key_bytes: int | None = None,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` to distinct ``keys`` on their common columns, using null-safe equality.

    ``keys`` is broadcast if it is small enough. Otherwise both sides are shuffled, and the hot keys
    of ``df`` are salted to distribute each across many tasks.

    Args:
        how: 'left_semi', 'left_anti', or 'left' or 'inner' to add the other columns of ``keys``.
        spread_by: Columns of ``df`` that vary within a join key. The salt is a hash of these and
            the partition ID, which also distributes duplicate rows and is stable across retries.
        key_bytes: The size of ``keys`` in bytes, if known. Otherwise it is estimated with a scan.
        broadcast_bytes: The broadcast threshold for ``keys``. Defaults to ``BROADCAST_BYTES``.
    """
    if key_bytes is None:
        key_bytes = keys.selectExpr(
            f"coalesce(sum({estimate_row_bytes(keys.columns)}), 0)"
        ).collect()[0][0]
    join_columns = [name for name in keys.columns if name in df.columns]
    if key_bytes <= (BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes):
        return _null_safe_join(df, broadcast(keys), join_columns, how)

    key_counts_df = df.groupBy(*quote_identifiers(join_columns)).agg(
        count("*").alias("_salts")
    )
    top_keys_df = (
        key_counts_df.where("_salts > 1").orderBy(desc("_salts")).limit(MAX_HOT_KEYS)
    )
    hot_keys_df = broadcast(
        checkpoint_dataframe(
            top_keys_df.withColumn("_salts", least("_salts", lit(NUM_SALT_BUCKETS)))
        )
    )
    num_salts = coalesce("_salts", lit(1))
    left_df, keys = (
        _null_safe_join(side, hot_keys_df, join_columns, "left") for side in (df, keys)
    )
    salt_hash = xxhash64(*quote_identifiers(spread_by), spark_partition_id())
    left_df = left_df.withColumn("_salt", pmod(salt_hash, num_salts))
    keys = keys.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))).hint(
        "merge"
    )
    return _null_safe_join(left_df, keys, [*join_columns, "_salt"], how).drop(
        "_salt", "_salts"
    )
