"""Document functions that sort, deduplicate, group and flatten lists within a row in O(n log n)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql.types import ArrayType, StructType, VariantType

from millrace.functions import casts, variants
from millrace.functions.documents import (
    DocumentExpression,
    DocumentOperand,
    current,
    bind_sequence,
    shape,
    make_document_expression,
)
from millrace.functions.sqltext import named_struct, when
from millrace.functions.values import Scope, Value, transform_elements


def _to_sort_key(scope: Scope, key: Value) -> Value:
    """Build an orderable key. Numbers sort last, after strings; other values sort first as JSON."""
    if not (key.is_variant or isinstance(key.dtype, casts.COMPLEX_TYPES)):
        return key
    key = scope.settle(casts.as_variant(scope, key))
    numeric_key = scope.let(casts.numeric_sort_key(scope, key))
    json_key = when(f"{numeric_key} IS NULL", f"to_json({key.sql})")
    sort_key = named_struct(
        {
            "number": numeric_key,
            "text": casts.variant_string_or_null(key),
            "other": json_key,
        }
    )
    return Value(when(key.present, sort_key), StructType(), key.error)


def _with_sorted_keys(
    items: DocumentOperand,
    by: DocumentOperand,
    build: Callable[[Scope, Value, str], Value],
    sign: int = 1,
) -> DocumentExpression:
    """Call ``build`` with a list and its sorted entries of ``key`` and signed index ``at``."""
    key_expr = current() if by is None else shape(by)

    def apply(scope: Scope, source: Value) -> Value:
        source = bind_sequence(scope, source)
        keys = transform_elements(
            scope, source, lambda inner, _: _to_sort_key(inner, key_expr.resolve(inner))
        )
        entry = named_struct({"key": "_key", "at": f"{sign} * _at"})
        sorted_entries = scope.let(
            f"sort_array(transform({keys.sql}, (_key, _at) -> {entry}), {sign > 0})"
        )
        result = build(scope, source, sorted_entries)
        return Value(result.sql, result.dtype, keys.error)

    return make_document_expression(apply, items)


def _gather_elements(source: Value, entries: str) -> str:
    return f"transform({entries}, _entry -> {source.sql}[abs(_entry.at)])"


def _group_starts(sorted_entries: str) -> str:
    is_first = f"_place = 0 OR NOT _entry.key <=> {sorted_entries}[_place - 1].key"
    return f"array_compact(transform({sorted_entries}, (_entry, _place) -> {when(is_first, '_place')}))"


def sort(
    items: DocumentOperand, by: DocumentOperand = None, descending: bool = False
) -> DocumentExpression:
    """Sort the elements by value or by a key. The sort is stable, and null is the lowest value."""

    def build(scope: Scope, source: Value, sorted_entries: str) -> Value:
        return Value(_gather_elements(source, sorted_entries), source.dtype)

    return _with_sorted_keys(items, by, build, -1 if descending else 1)


def distinct(items: DocumentOperand) -> DocumentExpression:
    """Deduplicate a list, keeping the first occurrence of each element in its original order."""

    def build(scope: Scope, source: Value, sorted_entries: str) -> Value:
        first_entry = named_struct({"at": f"{sorted_entries}[_start].at"})
        first_entries = f"sort_array(transform({_group_starts(sorted_entries)}, _start -> {first_entry}))"
        return Value(_gather_elements(source, first_entries), source.dtype)

    return _with_sorted_keys(items, None, build)


def group(items: DocumentOperand, by: DocumentOperand) -> DocumentExpression:
    """Group the elements into one list per distinct key, ordered by key."""

    def build(scope: Scope, source: Value, sorted_entries: str) -> Value:
        starts = scope.let(_group_starts(sorted_entries))
        size = f"coalesce(get({starts}, _group + 1), size({sorted_entries})) - _start"
        members = _gather_elements(
            source, f"slice({sorted_entries}, _start + 1, {size})"
        )
        groups = f"transform({starts}, (_start, _group) -> {members})"
        return Value(groups, ArrayType(source.dtype))

    return _with_sorted_keys(items, by, build)


def flatten(items: DocumentOperand) -> DocumentExpression:
    """Flatten one level of nested lists."""

    def build(scope: Scope, source: Value) -> Value:
        source = bind_sequence(scope, source)
        element_type = source.dtype.elementType
        if isinstance(element_type, ArrayType):
            return Value(
                f"flatten(array_compact({source.sql}))", element_type, source.error
            )
        if isinstance(element_type, VariantType):
            arrays = (
                f"transform({source.sql}, _item -> {variants.ensure_array('_item')})"
            )
            return Value(f"flatten({arrays})", source.dtype, source.error)
        return source

    return make_document_expression(build, items)
