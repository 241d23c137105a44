"""The types of task that a flow can hold, and the settings that each accepts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from millrace.errors import DefinitionError
from millrace.functions.aggregates import Aggregate
from millrace.grok.matching import Grok
from millrace.grok.vocabulary import Vocabulary
from millrace.operators import (
    aggregating,
    aligning,
    extracting,
    filtering,
    mapping,
    parsing,
    reshaping,
    unnesting,
)
from millrace.operators.outcomes import validate_choice
from millrace.plans.expressions import (
    aggregate_expression,
    document_expression,
    record_expression,
)

# Checks one setting and turns it into the operator's argument.
SettingParser = Callable[[Any], Any]


def parse_settings(
    given: Any,
    required: Mapping[str, SettingParser],
    optional: Mapping[str, SettingParser],
) -> dict[str, Any]:
    """Check a table of settings against the readers for its keys, and give the values they read."""
    readers = {**required, **optional}
    if unknown := [key for key in of_type(Mapping)(given) if key not in readers]:
        raise DefinitionError(
            f"unknown setting {unknown[0]!r}; use {', '.join(readers)}"
        )
    if missing := [key for key in required if key not in given]:
        raise DefinitionError(f"{missing[0]} is required")
    settings = {}
    for key, value in given.items():
        try:
            settings[key] = readers[key](value)
        except DefinitionError as error:
            raise type(error)(f"{key}: {error}") from None
    return settings


def of_type(expected: type) -> SettingParser:
    def read(value: Any) -> Any:
        if not isinstance(value, expected):
            raise DefinitionError(f"expected a {expected.__name__}, not {value!r}")
        return value

    return read


def choice(*words: str) -> SettingParser:
    return lambda value: validate_choice("it", value, *words)


def list_of(read: SettingParser) -> SettingParser:
    """One value or a list of them."""
    return lambda value: [
        read(item) for item in (value if isinstance(value, list) else [value])
    ]


def mapping_of(read: SettingParser) -> SettingParser:
    """One or more named values."""

    def read_all(table: Any) -> dict[str, Any]:
        if not of_type(Mapping)(table):
            raise DefinitionError("it must not be empty")
        return parse_settings(table, dict.fromkeys(table, read), {})

    return read_all


TEXT = of_type(str)
FLAG = of_type(bool)
NUMBER = of_type(int)
NAMES = list_of(TEXT)


def _expand_shorthand(definition: Any) -> Mapping[str, Any]:
    """A bare expression is short for ``{"expr": ...}``."""
    full = isinstance(definition, Mapping) and "expr" in definition
    return definition if full else {"expr": definition}


def _field(definition: Any) -> mapping.Field:
    extras = {"type": TEXT, "optional": FLAG}
    return mapping.Field(
        **parse_settings(
            _expand_shorthand(definition), {"expr": record_expression}, extras
        )
    )


def _aggregate(definition: Any) -> Aggregate:
    settings = parse_settings(
        _expand_shorthand(definition), {"expr": aggregate_expression}, {"type": TEXT}
    )
    return (
        settings["expr"].cast(settings["type"])
        if "type" in settings
        else settings["expr"]
    )


def _group_keys(definition: Any) -> dict[str, Any]:
    if not isinstance(definition, Mapping):
        definition = {path: path for path in NAMES(definition)}
    return mapping_of(record_expression)(definition)


def _list_to_unnest(definition: Any) -> Any:
    """A path stays text, from which the operator can tell the field to remove."""
    expression = record_expression(definition)
    return definition if isinstance(definition, str) else expression


def _grok(definition: Any) -> Grok:
    """One pattern, a list of them, or a table of patterns, definitions and matching options."""
    if not isinstance(definition, Mapping):
        definition = {"patterns": definition}
    extras = {"folders": NAMES, "definitions": mapping_of(TEXT)}
    extras.update(named_only=FLAG, first_match=FLAG, keep_empty=FLAG)
    settings = parse_settings(definition, {"patterns": NAMES}, extras)
    vocabulary = Vocabulary.standard().with_folders(settings.pop("folders", ()))
    return Grok(
        vocabulary=vocabulary.with_definitions(settings.pop("definitions", {})),
        **settings,
    )


@dataclass(frozen=True)
class TaskType:
    """An operator as flows see it.

    Attributes:
        fewest_inputs: For an operator that takes a list of inputs, how many it needs. ``None``
            for one that takes a single DataFrame.
    """

    operator: Callable[..., DataFrame]
    required: Mapping[str, SettingParser]
    optional: Mapping[str, SettingParser]
    fewest_inputs: int | None = None

    def arguments(self, settings: Mapping[str, Any], inputs: int) -> dict[str, Any]:
        """The operator's keyword arguments."""
        if self.fewest_inputs is None and inputs != 1:
            raise DefinitionError("it takes exactly one input")
        if inputs < (self.fewest_inputs or 1):
            raise DefinitionError(f"it takes at least {self.fewest_inputs} input(s)")
        ordered = {"order_by": NAMES} if inputs > 1 else {}
        arguments = parse_settings(
            settings, {**self.required, **ordered}, self.optional
        )
        return {
            "as_" if name == "as" else name: value for name, value in arguments.items()
        }


_ALIGNMENT_SETTINGS = {
    "within": NAMES,
    "position": TEXT,
    "on_length_mismatch": choice(*aligning.LENGTH_MODES),
}
_RESHAPING_SETTINGS = {"carry": NAMES, "as": TEXT}

TASK_TYPES = {
    "parse_json": TaskType(
        parsing.parse_records,
        {"column": TEXT},
        {
            "accept": choice(*parsing.JSON_KINDS),
            "keep_text": FLAG,
            "on_error": choice(*parsing.PARSE_MODES),
        },
    ),
    "map": TaskType(
        mapping.map_records,
        {"fields": mapping_of(_field)},
        {
            "carry": NAMES,
            "keep_original": FLAG,
            "error_column": TEXT,
            "on_error": choice(*mapping.MAP_MODES),
        },
    ),
    "filter": TaskType(
        filtering.filter_records,
        {"where": record_expression},
        {"failed_column": TEXT, "on_error": choice(*filtering.FILTER_MODES)},
    ),
    "unnest": TaskType(
        unnesting.unnest_records,
        {"path": _list_to_unnest, "as": TEXT},
        {"carry": NAMES, "position": TEXT, "on_error": choice(*unnesting.UNNEST_MODES)},
    ),
    "aggregate": TaskType(
        aggregating.aggregate_records,
        {"group_by": _group_keys, "aggregates": mapping_of(_aggregate)},
        {
            "order_by": NAMES,
            "on_error": choice(*aggregating.AGGREGATE_MODES),
            "on_key_error": choice(*aggregating.KEY_MODES),
        },
    ),
    "zip": TaskType(
        aligning.zip_records,
        {"order_by": NAMES},
        {
            **_ALIGNMENT_SETTINGS,
            "on_conflict": choice(*aligning.CONFLICT_MODES),
            "on_error": choice(*aligning.ZIP_MODES),
        },
        fewest_inputs=2,
    ),
    "select": TaskType(
        aligning.select_records,
        {},
        {
            "order_by": NAMES,
            **_ALIGNMENT_SETTINGS,
            "where": record_expression,
            "fields": mapping_of(_field),
            "keep_input_fields": list_of(NUMBER),
            "on_error": choice(*aligning.SELECT_MODES),
        },
        fewest_inputs=1,
    ),
    "parse_text": TaskType(
        extracting.parse_text,
        {"column": TEXT, "grok": _grok},
        {
            "fields": mapping_of(TEXT),
            "carry": NAMES,
            "keep_unmatched": FLAG,
            "pattern_column": TEXT,
            "bad_field_column": TEXT,
            "on_error": choice(*extracting.CAPTURE_MODES),
        },
    ),
    "reshape_items": TaskType(
        reshaping.reshape_items,
        {"shape": document_expression},
        {
            **_RESHAPING_SETTINGS,
            "explode": FLAG,
            "position": TEXT,
            "on_error": choice(*reshaping.ITEM_MODES),
        },
    ),
    "reshape_values": TaskType(
        reshaping.reshape_values,
        {"shape": document_expression},
        {
            **_RESHAPING_SETTINGS,
            "valid_column": TEXT,
            "on_error": choice(*reshaping.VALUE_MODES),
        },
    ),
}
