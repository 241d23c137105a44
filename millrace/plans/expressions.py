"""Expressions written as configuration data.

A string is a field path; a number, boolean or null is a constant; and an object with a single key
calls the function of that name on its argument or list of arguments::

    {"and": [{"eq": ["status", {"text": "paid"}]}, {"gt": [{"sum": "items[].price"}, 100]}]}

``{"text": ...}`` is a string constant and ``{"sql": ...}`` any Spark SQL expression. Function names
are case-insensitive, and underscores in them are optional.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from millrace.errors import DefinitionError
from millrace.functions import aggregates, documents, lists, objects, records, strings
from millrace.functions.aggregates import Aggregate
from millrace.functions.records import Expression

MAX_DEPTH = 100

RECORD_FUNCTIONS: dict[str, Callable[..., Expression]] = {
    "text": records.lit,
    "sql": records.sql,
    "eq": records.eq,
    "ne": records.ne,
    "gt": records.gt,
    "ge": records.ge,
    "lt": records.lt,
    "le": records.le,
    "in": records.is_in,
    "and": records.and_,
    "or": records.or_,
    "not": records.not_,
    "is_present": records.is_present,
    "is_text": records.is_text,
    "negate": records.negate,
    "add": records.add,
    "subtract": records.subtract,
    "multiply": records.multiply,
    "divide": records.divide,
    "to_int": records.to_int,
    "to_decimal": records.to_decimal,
    "exact": records.exact,
    "to_string": records.to_string,
    "to_boolean": records.to_boolean,
    "to_timestamp": records.to_timestamp,
    "parse_timestamp": records.to_timestamp,
    "or_null": records.or_null,
    "outcome": records.outcome,
    "coalesce": records.coalesce,
    "concat": records.concat,
    "count": records.list_count,
    "sum": records.list_sum,
    "avg": records.list_avg,
    "min": records.list_min,
    "max": records.list_max,
}

AGGREGATE_FUNCTIONS: dict[str, Callable[..., Aggregate]] = {
    "count": aggregates.count,
    "sum": aggregates.total,
    "avg": aggregates.mean,
    "min": aggregates.minimum,
    "max": aggregates.maximum,
    "first": aggregates.first,
    "last": aggregates.last,
}

_CONDITIONS = ("eq", "ne", "in", "is_present", "is_text")
_COMPARISON_OPERATORS = {"gt": ">", "ge": ">=", "lt": "<", "le": "<="}

DOCUMENT_FUNCTIONS: dict[str, Callable[..., Expression]] = {
    **{name: RECORD_FUNCTIONS[name] for name in ("text", "sql", *_CONDITIONS)},
    **{
        name: partial(documents.compare, symbol)
        for name, symbol in _COMPARISON_OPERATORS.items()
    },
    "current": documents.current,
    "root": documents.root,
    "outer": documents.outer,
    "reach": documents.reach,
    "gather": documents.gather,
    "ancestors": documents.ancestors,
    "each": documents.each,
    "where": documents.where,
    "at": documents.at,
    "object": documents.record,
    "list": documents.listing,
    "append": documents.append,
    "reverse": documents.reverse,
    "string": documents.text,
    "concat": documents.concat,
    "join": documents.join,
    "number": documents.number,
    "to_number": documents.to_number,
    "or_null": documents.or_null,
    "add": documents.add,
    "subtract": documents.subtract,
    "multiply": documents.multiply,
    "divide": documents.divide,
    "round": documents.round_even,
    "count": documents.count,
    "sum": documents.total,
    "avg": documents.average,
    "min": documents.minimum,
    "max": documents.maximum,
    "truthy": documents.truthy,
    "not": documents.falsy,
    "and": documents.all_truthy,
    "or": documents.any_truthy,
    "if": documents.choose,
    "first_truthy": documents.first_truthy,
    "string_or_null": strings.string_or_null,
    "upper": strings.upper,
    "lower": strings.lower,
    "length": strings.length,
    "trim": strings.trim,
    "substring": strings.substring,
    "before": strings.before,
    "after": strings.after,
    "contains": strings.contains,
    "matches": strings.matches,
    "replace": strings.replace,
    "split": strings.split,
    "sort": lists.sort,
    "distinct": lists.distinct,
    "group": lists.group,
    "flatten": lists.flatten,
    "keys": objects.keys,
    "lookup": objects.lookup,
    "merge": objects.merge,
    "without": objects.without,
}

# The parameters that take plain settings and not expressions, with their types.
_SETTINGS: dict[Callable, dict[str, type]] = {
    records.lit: {"constant": str},
    records.sql: {"text": str},
    records.list_sum: {"type": str},
    records.list_avg: {"type": str},
    records.list_min: {"type": str},
    records.list_max: {"type": str},
    documents.reach: {"path": str},
    documents.gather: {"path": str},
    documents.ancestors: {"key": str, "limit": int},
    documents.at: {"index": int},
    documents.join: {"separator": str},
    documents.round_even: {"places": int},
    documents.record: {"fields": Mapping},
    strings.substring: {"start": int, "count": int},
    strings.before: {"part": str},
    strings.after: {"part": str},
    strings.contains: {"part": str},
    strings.matches: {"pattern": str},
    strings.replace: {"old": str, "new": str},
    strings.split: {"separator": str},
    lists.sort: {"descending": bool},
    objects.without: {"names": str},
}


def record_expression(definition: Any) -> Expression:
    """An expression of ``millrace.functions.records``."""
    if isinstance(definition, Mapping):
        return _parse_call(definition, RECORD_FUNCTIONS, record_expression)
    return records.expression(definition)


def aggregate_expression(definition: Any) -> Aggregate:
    """An aggregate over a record expression, such as ``{"sum": "total"}`` or ``{"count": []}``."""
    return _parse_call(definition, AGGREGATE_FUNCTIONS, record_expression)


def document_expression(definition: Any, max_depth: int = MAX_DEPTH) -> Expression:
    """An expression of ``millrace.functions.documents``. ``{"object": {...}}`` builds an object.

    Args:
        max_depth: How deeply its calls may nest. It bounds the expression, and never a document.
    """
    if isinstance(definition, Mapping):
        if max_depth < 1:
            raise DefinitionError("the expression nests deeper than its limit")
        operand = partial(document_expression, max_depth=max_depth - 1)
        return _parse_call(definition, DOCUMENT_FUNCTIONS, operand)
    if isinstance(definition, list):
        raise DefinitionError(
            f'write a list as {{"list": [...]}}, not as {definition!r}'
        )
    return documents.shape(definition)


def _normalize_name(name: str) -> str:
    return str(name).lower().replace("_", "")


def _parse_call(
    definition: Any, functions: Mapping[str, Callable], operand: Callable[[Any], Any]
) -> Any:
    if not isinstance(definition, Mapping) or len(definition) != 1:
        raise DefinitionError(
            f"a function call is an object with one key, not {definition!r}"
        )
    ((name, given),) = definition.items()
    function = {_normalize_name(known): f for known, f in functions.items()}.get(
        _normalize_name(name)
    )
    if function is None:
        raise DefinitionError(
            f"unknown function {name!r}; use one of {', '.join(functions)}"
        )
    given = given if isinstance(given, list) else [given]
    try:
        parameters = list(inspect.signature(function).bind(*given).arguments)
    except TypeError:
        raise DefinitionError(
            f"{name} does not take {len(given)} argument(s)"
        ) from None

    def argument(place: int, value: Any) -> Any:
        setting = _SETTINGS.get(function, {}).get(
            parameters[min(place, len(parameters) - 1)]
        )
        if setting is None:
            return operand(value)
        if not isinstance(value, setting):
            raise DefinitionError(
                f"argument {place + 1} of {name} must be a {setting.__name__}"
            )
        return (
            {key: operand(item) for key, item in value.items()}
            if setting is Mapping
            else value
        )

    return function(*(argument(place, value) for place, value in enumerate(given)))
