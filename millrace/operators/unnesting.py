"""Explode an array into one record per element."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from millrace.functions import variants
from millrace.functions.casts import as_list
from millrace.functions.paths import WILDCARD, Path
from millrace.functions.records import Operand, expression
from millrace.functions.sqltext import quote_identifier, named_struct, when
from millrace.functions.values import RAW, Scope, Value
from millrace.operators.outcomes import (
    INDEX,
    ITEM,
    Counters,
    Verdict,
    as_names,
    validate_choice,
)

UNNEST_MODES = ("FAIL", "SKIP", "NULL")


def _resolve_array(scope: Scope, path: Operand, on_error: str) -> tuple[str, Verdict]:
    """Return SQL for the array to explode, and the verdict for its parent record."""
    on_error = validate_choice("on_error", on_error, *UNNEST_MODES)
    array_value = scope.settle(
        as_list(scope, expression(path).resolve(scope), reason="path")
    )
    items = array_value.sql
    if on_error == "NULL" and array_value.error:
        items = f"IF({array_value.error} IS NULL, {items}, array(NULL))"
    return items, Verdict(array_value.error, on_error, size=f"array_size({items})")


def unnest_verdict(scope: Scope, path: Operand, on_error: str = "FAIL") -> Verdict:
    """Return the per-row verdict that ``unnest_records`` would apply."""
    return _resolve_array(scope, path, on_error)[1]


def _source_keys(path: Operand) -> tuple[str, ...]:
    """Return the key path to the source array, or an empty tuple if the array is computed."""
    if not isinstance(path, str):
        return ()
    steps = Path.parse(path).steps
    keys = steps[:-1] if steps[-1] == WILDCARD else steps
    return keys if all(isinstance(key, str) for key in keys) else ()


def _drop_nested_field(fields: dict[str, Value], keys: Sequence[str]) -> dict[str, str]:
    """Drop the field at the given key path, along with any struct left empty as a result."""
    remaining = {name: value.sql for name, value in fields.items()}
    if not keys or keys[0] not in fields:
        if keys and RAW in fields:
            remaining[RAW] = variants.drop_path(fields[RAW].sql, keys)
        return remaining
    parent = fields[keys[0]]
    if len(keys) == 1:
        del remaining[keys[0]]
    elif parent.is_variant:
        remaining[keys[0]] = variants.drop_path(parent.sql, keys[1:])
    elif isinstance(parent.dtype, StructType):
        children = {
            field.name: Value(
                f"{parent.sql}.{quote_identifier(field.name)}", field.dataType
            )
            for field in parent.dtype
        }
        if remaining_children := _drop_nested_field(children, keys[1:]):
            remaining[keys[0]] = when(parent.present, named_struct(remaining_children))
        else:
            del remaining[keys[0]]
    return remaining


def unnest_records(
    df: DataFrame,
    path: Operand,
    as_: str,
    *,
    carry: str | Sequence[str] | None = None,
    position: str | None = None,
    on_error: str = "FAIL",
    counters: Counters | None = None,
) -> DataFrame:
    """Emit one record per array element. Null, missing and empty arrays produce no rows.

    Args:
        path: The array to explode, such as ``items[]``. ``orders[].lines[]`` produces one record
            per inner array.
        as_: The output field for the element. Replaces any existing field with that name.
        carry: Input columns to pass through. Defaults to all fields except the exploded array.
        position: An optional output column for the element's zero-based index; null in error rows.
        on_error: How to handle a non-array value: FAIL, SKIP the record, or emit one NULL element.
    """
    scope = Scope(df)
    items, verdict = _resolve_array(scope, path, on_error)
    if carry is None:
        fields = {
            name: Value(scope.column(name), dtype)
            for name, dtype in scope.types.items()
        }
        remaining = _drop_nested_field(fields, _source_keys(path))
        # Use helper columns so the array is dropped once per record rather than once per element.
        columns = {name: scope.let(sql) for name, sql in remaining.items()}
    else:
        columns = scope.columns(as_names(carry))
    columns.pop(as_, None)
    if position:
        emits_error_rows = verdict.error and verdict.on_error == "NULL"
        columns[position] = (
            when(f"NOT {verdict.failed}", INDEX) if emits_error_rows else INDEX
        )
    return verdict.explode(scope.frame(), items, {**columns, as_: ITEM}, counters)
