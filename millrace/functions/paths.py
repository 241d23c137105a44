"""Field paths: ``user.id``, ``user["loyalty tier"]``, ``items[0].sku``, ``items[].sku``, ``$2.id``.

A path step resolves to absent if its parent is missing, to null if its parent is null, and to an
error if its parent has the wrong type. An out-of-range index resolves to absent. ``[]`` applies the
rest of the path to every element, without flattening nested lists.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql.types import ArrayType, MapType, NullType, StructType

from millrace.errors import DefinitionError
from millrace.functions.casts import as_list
from millrace.functions.sqltext import (
    any_of,
    coalesce_sql,
    quote_identifier,
    quoted,
    when,
)
from millrace.functions.values import (
    NULL,
    Scope,
    Value,
    transform_elements,
    error_message,
)

WILDCARD = slice(None)
Step = str | int | slice

_STEP = re.compile(
    r"""(?:\A|(?<=.)\.)(?P<name>[^\s.\[\]"'()]+)
      | \[(?P<quote>["'])(?P<key>.*?)(?P=quote)\]
      | \[(?P<index>\d*)\]""",
    re.VERBOSE,
)
_INPUT = re.compile(r"\$(\d+)(?=[.\[])")


def input_prefix(input_number: int) -> str:
    """Return the column name prefix for the given aligned input."""
    return f"${input_number}."


@dataclass(frozen=True)
class Path:
    """A parsed field path, with an optional reference to the aligned input it starts from."""

    steps: tuple[Step, ...]
    input_number: int | None = None

    @classmethod
    def parse(cls, text: str) -> Path:
        matches = list(_STEP.finditer(text))
        if not matches or "".join(match.group() for match in matches) != text:
            raise DefinitionError(f"not a field path: {text!r}")
        steps = tuple(_parse_step(match) for match in matches)
        input_match = _INPUT.match(text)
        return cls(steps[1:], int(input_match.group(1))) if input_match else cls(steps)

    def resolve(self, scope: Scope) -> Value:
        first, rest = self.steps[0], self.steps[1:]
        if self.input_number is not None:
            prefix = input_prefix(self.input_number)
            if not any(name.startswith(prefix) for name in scope.root.types):
                raise DefinitionError(f"there is no aligned input ${self.input_number}")
            return _resolve_steps(scope, scope.root.field(str(first), prefix), rest)
        if scope is scope.root and isinstance(first, str):
            return _resolve_steps(scope, scope.field(first), rest)
        return _resolve_steps(scope, scope.current(), self.steps)


def _parse_step(match: re.Match) -> Step:
    if match["index"] is not None:
        return int(match["index"]) if match["index"] else WILDCARD
    return match["name"] or match["key"]


def _resolve_steps(scope: Scope, value: Value, steps: tuple[Step, ...]) -> Value:
    if not steps:
        return value
    step, rest = steps[0], steps[1:]
    if isinstance(step, str):
        return _resolve_steps(scope, member(value, step), rest)
    if isinstance(step, int):
        return _resolve_steps(scope, _get_element(value, step), rest)
    items = as_list(scope, value, reason="path")
    if not rest:
        return items
    element_type = items.dtype.elementType
    if isinstance(element_type, StructType) and rest[0] in element_type.names:
        # Select the field directly, without a lambda, so nested column pruning reads only it.
        sql = f"{items.sql}.{quote_identifier(rest[0])}"
        dtype = ArrayType(element_type[rest[0]].dataType)
        return _resolve_steps(
            scope, Value(sql, dtype, items.error, items.absent), (WILDCARD, *rest[1:])
        )
    return transform_elements(
        scope, items, lambda inner, item: _resolve_steps(inner, item, rest)
    )


def member(parent: Value, key: str) -> Value:
    """Return the named field of a struct, map or variant object."""
    message = f"expected an object holding '{key}'"
    if parent.is_variant:
        return _variant_step(parent, key, "struct<>", message)
    if isinstance(parent.dtype, MapType):
        sql = f"try_element_at({parent.sql}, {quoted(key)})"
        is_missing = f"NOT map_contains_key({parent.sql}, {quoted(key)})"
        return _typed_step(parent, Value(sql, parent.dtype.valueType), is_missing)
    if not isinstance(parent.dtype, StructType):
        return _type_mismatch(parent, message)
    if key not in parent.dtype.names:
        return _typed_step(parent, NULL, "true")
    child = Value(f"{parent.sql}.{quote_identifier(key)}", parent.dtype[key].dataType)
    return _typed_step(
        parent, child, f"{child.sql} IS NULL" if child.is_variant else None
    )


def _get_element(parent: Value, index: int) -> Value:
    message = f"expected a list holding [{index}]"
    if parent.is_variant:
        return _variant_step(parent, index, "array<struct<>>", message)
    if not isinstance(parent.dtype, ArrayType):
        return _type_mismatch(parent, message)
    child = Value(f"get({parent.sql}, {index})", parent.dtype.elementType)
    return _typed_step(parent, child, f"size({parent.sql}) <= {index}")


def _variant_step(
    parent: Value, key: str | int, container_type: str, message: str
) -> Value:
    child = parent.part(key)
    type_matches = f"({parent.read(container_type)} IS NOT NULL)"
    path_error = when(
        f"NOT {type_matches} AND {parent.present}", error_message("path", message)
    )
    absent = any_of(parent.absent, f"({type_matches} AND {child.absent})")
    return replace(child, error=coalesce_sql(parent.error, path_error), absent=absent)


def _typed_step(parent: Value, child: Value, is_missing: str | None) -> Value:
    absent = any_of(
        parent.absent, is_missing and f"({parent.present} AND {is_missing})"
    )
    return replace(child, error=parent.error, absent=absent)


def _type_mismatch(parent: Value, message: str) -> Value:
    if isinstance(parent.dtype, NullType):
        return parent
    path_error = when(parent.present, error_message("path", message))
    return replace(
        NULL, error=coalesce_sql(parent.error, path_error), absent=parent.absent
    )
