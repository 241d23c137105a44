"""Reshape JSON documents using expressions from ``millrace.functions.documents``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from millrace.functions import documents, variants
from millrace.functions.documents import DocumentOperand
from millrace.functions.sqltext import coalesce_sql, quote_identifier, when
from millrace.functions.values import Scope, Value
from millrace.operators.outcomes import (
    INDEX,
    ITEM,
    Counters,
    Verdict,
    as_names,
    validate_choice,
)
from millrace.operators.parsing import unreadable

ITEM_MODES = ("FAIL", "SKIP")
VALUE_MODES = ("FAIL", "SKIP", "NULL")


def _resolve_shape(scope: Scope, shape: DocumentOperand) -> Value:
    return scope.settle(replace(documents.shape(shape).resolve(scope), origin=None))


def _expand_to_columns(sql: str, dtype: DataType, as_: str) -> dict[str, str]:
    """Expand a struct into one column per field; map any other value to the column ``as_``."""
    if isinstance(dtype, StructType):
        return {name: f"{sql}.{quote_identifier(name)}" for name in dtype.names}
    return {as_: sql}


def reshape_items(
    df: DataFrame,
    shape: DocumentOperand,
    *,
    carry: str | Sequence[str] = (),
    explode: bool = True,
    position: str | None = None,
    as_: str = "value",
    on_error: str = "FAIL",
    counters: Counters | None = None,
) -> DataFrame:
    """Evaluate ``shape`` on each document. Documents with no match produce no rows.

    Args:
        carry: Input columns to pass through, placed before the result columns.
        explode: Emit one row per array element instead of one row for the whole array.
        position: An optional output column for the element's zero-based index.
        as_: The output column for non-struct results. Structs are expanded into columns.
        on_error: How to handle a document that fails evaluation: FAIL or SKIP.
    """
    on_error = validate_choice("on_error", on_error, *ITEM_MODES)
    scope = Scope(df)
    result = _resolve_shape(scope, shape)
    items = f"array({result.sql})"
    item_type = result.dtype
    if explode and isinstance(result.dtype, ArrayType):
        items = result.sql
        item_type = result.dtype.elementType
    elif explode and result.is_variant:
        items = scope.let(variants.ensure_array(result.sql))
    has_match = f"{result.sql} IS NOT NULL"
    verdict = Verdict(
        result.error, on_error, wanted=has_match, size=f"array_size({items})"
    )
    columns = scope.columns(as_names(carry))
    if position:
        columns[position] = INDEX
    columns.update(_expand_to_columns(ITEM, item_type, as_))
    return verdict.explode(scope.frame(), items, columns, counters)


def reshape_values(
    df: DataFrame,
    shape: DocumentOperand,
    *,
    carry: str | Sequence[str] = (),
    as_: str = "value",
    on_error: str = "FAIL",
    valid_column: str | None = None,
    counters: Counters | None = None,
) -> DataFrame:
    """Evaluate ``shape`` to produce one row per document, with a null result if nothing matches.

    See ``reshape_items`` for the shared arguments.

    Args:
        on_error: How to handle a document that is unreadable or fails evaluation: FAIL, SKIP, or
            set the entire result to NULL.
        valid_column: An optional boolean output column, false for rows nulled due to an error.
    """
    on_error = validate_choice("on_error", on_error, *VALUE_MODES)
    scope = Scope(df)
    result = _resolve_shape(scope, shape)
    verdict = Verdict(coalesce_sql(unreadable(scope), result.error), on_error)
    columns = scope.columns(as_names(carry))
    if valid_column:
        columns[valid_column] = f"NOT {verdict.failed}"
    columns.update(
        _expand_to_columns(
            scope.let(when(f"NOT {verdict.failed}", result.sql)), result.dtype, as_
        )
    )
    return verdict.apply(scope.frame(), columns, counters)
