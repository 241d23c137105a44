"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    shiftrightunsigned,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from millrace.functions.sqltext import quote_identifier


def named(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots or spaces."""
    return col(quote_identifier(name))


def text_of(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(named(name).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster ``lower`` when the text is pure ASCII."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def split_words(text: Column, separators: str) -> Column:
    """Split text on the given ASCII separators, dropping empty tokens."""
    # Java regex matches a list of characters with one lookup, but checks ranges sequentially.
    char_class = "".join(f"\\x{ord(separator):02x}" for separator in separators)
    return array_remove(split(text, f"[{char_class}]+"), "")


def document_key(id_column: str, text_column: str) -> Column:
    """Build a document key that handles duplicate and null ids. It sorts by id, nulls last."""
    return struct(
        named(id_column).isNull().alias("anonymous"),
        named(id_column).alias("id"),
        xxhash64(named(text_column)).alias("digest"),
    )


def uniform(seed: int, *columns: Column) -> Column:
    """Hash the seed and columns to a number in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``folds`` is ``fold``. Null ids never match."""
    remainder = crc32(named(id_column).cast("string").cast("binary")) % folds
    return remainder.eqNullSafe(fold)


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name clashes, and add working columns."""
    row_struct = struct(*map(named, df.columns)).alias("row")
    return df.select(
        row_struct, *(column.alias(name) for name, column in columns.items())
    )


def unpack_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the ``packed`` columns and append result columns, replacing any of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *result_cols)
