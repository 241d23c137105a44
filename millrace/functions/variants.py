"""SQL builders for schemaless JSON values stored as Spark VARIANT.

A SQL null means that a value is absent; a variant null represents an explicit JSON null.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from millrace.errors import DefinitionError
from millrace.functions.sqltext import quoted

JSON_NULL = "parse_json('null')"
EMPTY_OBJECT = "parse_json('{}')"

# Matches a JSON string literal. Possessive quantifiers avoid a regex stack overflow on long input.
JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'


def read(variant: str, sql_type: str = "variant", path: str = "$") -> str:
    """Extract the value at a path as a SQL type; null if it is missing or the cast fails."""
    return f"try_variant_get({variant}, {quoted(path)}, '{sql_type}')"


def path_step(key: str | int) -> str:
    """Format an object key or array index as a variant path segment."""
    if isinstance(key, int):
        return f"[{key}]"
    for quote in "\"'":
        if quote not in key:
            return f"[{quote}{key}{quote}]"
    raise DefinitionError(f"a key cannot hold both kinds of quotation mark: {key}")


def is_object(variant: str) -> str:
    return f"({read(variant, 'struct<>')} IS NOT NULL)"


def array_elements(variant: str) -> str:
    """Return the elements of a variant array; null for any other value."""
    return read(variant, "array<variant>")


def ensure_array(variant: str) -> str:
    """Return the elements of a variant array, or wrap any other value in a one-element array."""
    return f"coalesce({array_elements(variant)}, array({variant}))"


def entries(variant: str) -> str:
    """Return an object's fields as a map; null for any other value."""
    return read(variant, "map<string,variant>")


def entries_except(variant: str, keys: Iterable[str], drop_nulls: bool = False) -> str:
    """Return an object's fields as a map, excluding ``keys`` and optionally null fields."""
    excluded_keys = ", ".join(quoted(key) for key in keys)
    predicates = [f"_key NOT IN ({excluded_keys})"] if excluded_keys else []
    if drop_nulls:
        predicates.append("NOT is_variant_null(_member)")
    if not predicates:
        return entries(variant)
    return (
        f"map_filter({entries(variant)}, (_key, _member) -> {' AND '.join(predicates)})"
    )


def drop_path(variant: str, keys: Sequence[str]) -> str:
    """Drop the field at a key path, leaving the value unchanged if the path does not exist."""
    if len(keys) == 1:
        remaining = entries_except(variant, keys)
    else:
        key = f"_key{len(keys)}"
        value = f"_member{len(keys)}"
        pruned = f"IF({key} = {quoted(keys[0])}, {drop_path(value, keys[1:])}, {value})"
        remaining = (
            f"transform_values({entries(variant)}, ({key}, {value}) -> {pruned})"
        )
    return f"coalesce(to_variant_object({remaining}), {variant})"


def merge_objects(winner: str, loser: str) -> str:
    """Shallow-merge two objects; the first takes precedence on duplicate keys."""
    zip_prefix = f"map_zip_with({entries(winner)}, {entries(loser)}, "
    return (
        f"to_variant_object({zip_prefix}(_key, _won, _lost) -> coalesce(_won, _lost)))"
    )


def nesting_depth(json_text: str) -> str:
    """Return the maximum nesting depth of arrays and objects in a JSON string; 0 for a scalar."""
    non_bracket_pattern = quoted(JSON_STRING + r'|[^\[\]{}"]++')
    brackets = f"translate(regexp_replace({json_text}, {non_bracket_pattern}, ''), '{{}}', '[]')"
    # Merging adjacent siblings preserves the maximum depth and leaves fewer brackets to scan.
    for _ in range(3):
        brackets = f"replace({brackets}, '][')"
    brackets = f"split({brackets}, '')"
    depth = "_walk.level + IF(_bracket = '[', 1, -1)"
    return (
        f"aggregate({brackets}, named_struct('level', 0, 'deepest', 0), (_walk, _bracket) -> "
        f"named_struct('level', {depth}, 'deepest', greatest(_walk.deepest, {depth})), "
        "_walk -> _walk.deepest)"
    )


def flatten_lists(items: str) -> str:
    """Flatten nested arrays at any depth within an array of variants."""
    passes = f"array_repeat(0, {nesting_depth(f'to_json({items})')} - 1)"
    flatten_once = f"flatten(transform(_flat, _item -> {ensure_array('_item')}))"
    return f"aggregate({passes}, {items}, (_flat, _pass) -> {flatten_once})"
