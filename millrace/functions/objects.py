"""Document functions for objects whose keys are not known in advance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql.types import ArrayType

from millrace.functions import variants
from millrace.functions.documents import (
    DocumentExpression,
    DocumentOperand,
    schemaless,
    make_document_expression,
    text,
)
from millrace.functions.sqltext import coalesce_sql
from millrace.functions.values import STRING, VARIANT, Scope, Value, guarded


def keys(operand: DocumentOperand) -> DocumentExpression:
    """Return an object's sorted keys, including those with null values; null for a non-object."""

    def build(scope: Scope, source: Value) -> Value:
        sorted_keys = f"sort_array(map_keys({variants.entries(source.sql)}))"
        return Value(sorted_keys, ArrayType(STRING), source.error)

    return make_document_expression(build, schemaless(operand))


def lookup(operand: DocumentOperand, key: DocumentOperand) -> DocumentExpression:
    """Return an object's value for a computed key, or null if the key is missing."""

    def build(scope: Scope, source: Value, lookup_key: Value) -> Value:
        sql = f"try_element_at({variants.entries(source.sql)}, {lookup_key.sql})"
        return Value(sql, VARIANT, coalesce_sql(source.error, lookup_key.error))

    return make_document_expression(build, schemaless(operand), text(key))


def merge(first: DocumentOperand, *more: DocumentOperand) -> DocumentExpression:
    """Shallow-merge objects, ignoring any operand that is not an object.

    For duplicate keys, the later value replaces the earlier one entirely, even if it is null.
    """

    def merge_maps(left: str, right: str) -> str:
        return (
            f"map_zip_with({left}, {right}, (_key, _old, _new) -> coalesce(_new, _old))"
        )

    def build(scope: Scope, *values: Value) -> Value:
        empty_map = variants.entries(variants.EMPTY_OBJECT)
        fields = reduce(
            merge_maps,
            (coalesce_sql(variants.entries(v.sql), empty_map) for v in values),
        )
        return guarded(f"to_variant_object({fields})", VARIANT, *values)

    return make_document_expression(build, *map(schemaless, (first, *more)))


def without(operand: DocumentOperand, *names: str) -> DocumentExpression:
    """Drop the given keys from an object, returning null for a non-object."""

    def build(scope: Scope, source: Value) -> Value:
        remaining = variants.entries_except(source.sql, names)
        return Value(f"to_variant_object({remaining})", VARIANT, source.error)

    return make_document_expression(build, schemaless(operand))
