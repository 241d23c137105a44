"""Aggregate functions for ``aggregate_records``.

All functions ignore null and absent values and use partial aggregation before the shuffle,
so even a skewed group shuffles only one row per task. Arguments are never rounded implicitly;
use a cast to round them, e.g. ``total(to_decimal("price"))``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql.types import NullType, NumericType, StringType, StructType

from millrace.functions import casts, decimals, jsontext
from millrace.functions.records import Expression, Operand, make_expression
from millrace.functions.sqltext import coalesce_sql, named_struct, when
from millrace.functions.values import (
    LONG,
    NULL,
    STRING,
    VARIANT,
    Scope,
    Value,
    error_message,
)


@dataclass(frozen=True)
class Group:
    """Group context passed to an aggregate's ``fold`` function.

    Attributes:
        aggregate: Registers a SQL aggregate expression and returns its result column name.
        order: SQL expression for the sort key, if an ordering was specified.
    """

    aggregate: Callable[[str], str]
    order: str | None


@dataclass(frozen=True, eq=False)
class Aggregate:
    """An aggregation defined by a per-row expression, a fold function and an optional cast."""

    argument: Expression
    fold: Callable[[Group, Value], Value]
    needs_order: bool = False
    type: str | None = None

    def cast(self, type_name: str) -> Aggregate:
        """Apply a strict cast to the result."""
        casts.resolve_cast(type_name)
        return replace(self, type=type_name)


def _json_null_to_null(scope: Scope, value: Value) -> Value:
    if not value.is_variant:
        return value
    value = scope.settle(replace(value, origin=None))
    return replace(value, sql=when(value.present, value.sql))


def count(operand: Operand = True) -> Aggregate:
    """Count all records, or the non-null values of ``operand`` if given."""

    def fold(group: Group, value: Value) -> Value:
        return Value(group.aggregate(f"count({value.sql})"), LONG)

    return Aggregate(make_expression(_json_null_to_null, operand), fold)


def _sum(group: Group, value: Value) -> Value:
    dtype = decimals.sum_result_type(value.dtype)
    sql_type = dtype.simpleString()
    # Coalesce nulls to zero so that a null sum always indicates overflow.
    result = group.aggregate(f"try_sum(CAST(coalesce({value.sql}, 0BD) AS {sql_type}))")
    overflow = when(
        f"{result} IS NULL", error_message("overflow", "the sum has too many digits")
    )
    return Value(result, dtype, overflow)


def total(operand: Operand) -> Aggregate:
    """Compute the exact sum, parsing numeric strings; 0 if there are no values."""
    return Aggregate(make_expression(casts.as_exact, operand), _sum)


def mean(operand: Operand) -> Aggregate:
    """Compute the mean, rounded half away from zero to scale 10; null if there are no values."""

    def fold(group: Group, value: Value) -> Value:
        value_count = group.aggregate(f"count({value.sql})")
        return decimals.mean(_sum(group, value), value_count, value.dtype)

    return Aggregate(make_expression(casts.as_exact, operand), fold)


_MIXED_TYPE_SCHEMA = StructType().add("number", StructType()).add("text", STRING)


def _to_orderable(scope: Scope, value: Value) -> Value:
    """Require a numeric, temporal or string value. Split variants into number and text fields."""
    if isinstance(
        value.dtype, (NumericType, StringType, NullType, *casts.TEMPORAL_TYPES)
    ):
        return value
    type_error = when(
        value.present,
        error_message("cast", "expected a number, an instant or a string"),
    )
    error = coalesce_sql(value.error, type_error)
    if not value.is_variant:
        return replace(NULL, error=error)
    sort_key = scope.let(casts.numeric_sort_key(scope, value))
    number_struct = named_struct(
        {"key": sort_key, "written": casts.variant_non_string_text(value)}
    )
    number = when(f"{sort_key} IS NOT NULL", number_struct)
    text = scope.let(casts.variant_string_or_null(value))
    mixed_struct = named_struct({"number": number, "text": text})
    orderable = when(f"{sort_key} IS NOT NULL OR {text} IS NOT NULL", mixed_struct)
    return scope.settle(Value(orderable, _MIXED_TYPE_SCHEMA, error))


def _min_max_aggregate(function: str, operand: Operand) -> Aggregate:
    def fold(group: Group, value: Value) -> Value:
        if value.dtype != _MIXED_TYPE_SCHEMA:
            return Value(group.aggregate(f"{function}({value.sql})"), value.dtype)
        number = group.aggregate(f"{function}({value.sql}.number)")
        text = group.aggregate(f"{function}({value.sql}.text)")
        has_mixed_types = f"({number} IS NOT NULL AND {text} IS NOT NULL)"
        number_json = jsontext.mark_wide_numbers(f"{number}.written")
        result = f"coalesce(parse_json({number_json}), CAST({text} AS VARIANT))"
        error = when(
            has_mixed_types, error_message("cast", "numbers and strings do not compare")
        )
        return Value(when(f"NOT {has_mixed_types}", result), VARIANT, error)

    return Aggregate(make_expression(_to_orderable, operand), fold)


def minimum(operand: Operand) -> Aggregate:
    """The least number, instant or string. Strings compare as text; mixed kinds are an error."""
    return _min_max_aggregate("min", operand)


def maximum(operand: Operand) -> Aggregate:
    """The greatest number, instant or string. Strings compare as text; mixed kinds are an error."""
    return _min_max_aggregate("max", operand)


def _ordered_aggregate(function: str, operand: Operand) -> Aggregate:
    def fold(group: Group, value: Value) -> Value:
        sort_key = when(f"{value.sql} IS NOT NULL", group.order)
        return Value(
            group.aggregate(f"{function}({value.sql}, {sort_key})"), value.dtype
        )

    return Aggregate(
        make_expression(_json_null_to_null, operand), fold, needs_order=True
    )


def first(operand: Operand) -> Aggregate:
    """Return the first non-null value in the specified sort order."""
    return _ordered_aggregate("min_by", operand)


def last(operand: Operand) -> Aggregate:
    """Return the last non-null value in the specified sort order."""
    return _ordered_aggregate("max_by", operand)
