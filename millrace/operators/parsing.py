"""Parse JSON text into schemaless records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from millrace.functions import jsontext, variants
from millrace.functions.sqltext import coalesce_sql, quote_identifier, quoted, when
from millrace.functions.values import (
    RAW,
    STRING,
    VARIANT,
    Scope,
    Value,
    transform_elements,
    error_message,
)
from millrace.operators.outcomes import INDEX, ITEM, Counters, Verdict, validate_choice

PARSE_MODES = ("FAIL", "SKIP", "EMPTY", "KEEP")
JSON_KINDS = ("OBJECT", "CONTAINER", "ANY")

_UNREADABLE_ERROR = error_message(
    "unreadable", "the text is not exactly one JSON record"
)
_JSON_WHITE_SPACE = quoted(" \t\r\n")


def unreadable(scope: Scope, prefix: str = "") -> str | None:
    """Return the SQL error expression for unparseable rows that ``parse_records`` retained."""
    if prefix + RAW not in scope.types:
        return None
    return when(f"{quote_identifier(prefix + RAW)} IS NULL", _UNREADABLE_ERROR)


def parse_records(
    df: DataFrame,
    column: str,
    *,
    accept: str = "OBJECT",
    keep_text: bool = False,
    on_error: str = "FAIL",
    counters: Counters | None = None,
) -> DataFrame:
    """Parse a JSON string column into the schemaless ``_raw`` column, parsing each value once.

    Args:
        accept: The JSON type each string must contain: a single OBJECT, a single CONTAINER
            (object or array), or ANY single value.
        keep_text: Keep the source column alongside the parsed record.
        on_error: How to handle any other input, including null: FAIL, SKIP, EMPTY to emit an empty
            record, or KEEP to leave ``_raw`` null, which a mapping reports as unreadable.
    """
    accept = validate_choice("accept", accept, *JSON_KINDS)
    on_error = validate_choice("on_error", on_error, *PARSE_MODES)
    scope = Scope(df)
    text = scope.column(column)
    record = jsontext.parse(scope, text)
    if accept != "ANY":
        # The JSON is well-formed at this point, so its first character determines its type.
        first_char = f"left(trim(LEADING {_JSON_WHITE_SPACE} FROM {text}), 1)"
        opening_chars = "'{'" if accept == "OBJECT" else "'{', '['"
        record = scope.let(when(f"{first_char} IN ({opening_chars})", record))
    verdict = Verdict(when(f"{record} IS NULL", _UNREADABLE_ERROR), on_error)
    if on_error == "EMPTY":
        record = coalesce_sql(record, variants.EMPTY_OBJECT)
    retained_columns = [
        name for name in df.columns if name != RAW and (keep_text or name != column)
    ]
    return verdict.apply(
        scope.frame(), {**scope.columns(retained_columns), RAW: record}, counters
    )


def split_record_files(
    df: DataFrame,
    column: str,
    *,
    position: str = "pos",
    on_error: str = "FAIL",
    counters: Counters | None = None,
) -> DataFrame:
    """Split a column of whole-file contents into one row per record.

    A file contains either a single JSON value or JSON Lines; top-level arrays are flattened. The
    entire file is rejected if any line is malformed or any record is not an object.

    Args:
        position: The output column for each record's zero-based index within its file.
        on_error: How to handle a rejected file: FAIL, SKIP it, or KEEP one row with a null
            position.
    """
    on_error = validate_choice("on_error", on_error, "FAIL", "SKIP", "KEEP")
    scope = Scope(df)
    content = scope.column(column)
    parsed_file = jsontext.parse(scope, content)
    non_blank_lines = f"filter(split({content}, '\\n'), _line -> btrim(_line, {_JSON_WHITE_SPACE}) != '')"
    lines = Value(when(f"{parsed_file} IS NULL", non_blank_lines), ArrayType(STRING))
    parsed_lines = transform_elements(
        scope,
        lines,
        lambda line_scope, line: Value(jsontext.parse(line_scope, line.sql), VARIANT),
    )
    values = f"IF({parsed_file} IS NULL, {parsed_lines.sql}, array({parsed_file}))"
    records = scope.let(
        f"flatten(transform({values}, _value -> {variants.ensure_array('_value')}))"
    )
    is_malformed = f"exists({records}, _value -> NOT {variants.is_object('_value')})"
    error = scope.let(
        when(
            is_malformed,
            error_message("unreadable", "the file holds more than records"),
        )
    )
    verdict = Verdict(error, on_error, size=f"array_size({records})")
    rows = f"IF({verdict.failed}, array(NULL), {records})"
    columns = scope.columns(name for name in df.columns if name != column)
    columns.update({position: when(f"{ITEM} IS NOT NULL", INDEX), RAW: ITEM})
    return verdict.explode(scope.frame(), rows, columns, counters)
