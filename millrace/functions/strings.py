"""String functions for documents. Nulls propagate, and any other non-string input is an error."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql.types import ArrayType, DataType

from millrace.functions import casts
from millrace.functions.documents import (
    DocumentExpression,
    DocumentOperand,
    or_null,
    make_document_expression,
)
from millrace.functions.sqltext import coalesce_sql, quoted, when
from millrace.functions.values import (
    BOOLEAN,
    INTEGER,
    STRING,
    Scope,
    Value,
    error_message,
)


def _require_string(scope: Scope, source: Value) -> Value:
    if source.dtype == STRING:
        return source
    string_sql = (
        casts.variant_string_or_null(source) if source.is_variant else "string(NULL)"
    )
    cast_error = when(source.present, error_message("cast", "expected a string"))
    return scope.settle(
        Value(string_sql, STRING, coalesce_sql(source.error, cast_error))
    )


def _string_expression(
    operand: DocumentOperand, build_sql: Callable[[str], str], dtype: DataType = STRING
) -> DocumentExpression:
    def apply(scope: Scope, source: Value) -> Value:
        text = _require_string(scope, source)
        return Value(build_sql(scope.let(text.sql)), dtype, text.error)

    return make_document_expression(apply, operand)


def string_or_null(operand: DocumentOperand) -> DocumentExpression:
    """Return the value if it is a string, and null otherwise."""
    return or_null(make_document_expression(_require_string, operand))


def upper(operand: DocumentOperand) -> DocumentExpression:
    return _string_expression(operand, "upper({})".format)


def lower(operand: DocumentOperand) -> DocumentExpression:
    return _string_expression(operand, "lower({})".format)


def length(operand: DocumentOperand) -> DocumentExpression:
    """Return the string length in code points."""
    return _string_expression(operand, "length({})".format, INTEGER)


def trim(operand: DocumentOperand) -> DocumentExpression:
    """Collapse each run of spaces, tabs and line breaks to one space, and trim both ends."""
    return _string_expression(
        operand, r"trim(regexp_replace({}, '[ \t\r\n]+', ' '))".format
    )


def substring(
    operand: DocumentOperand, start: int, count: int = 2**31 - 1
) -> DocumentExpression:
    """Return up to ``count`` code points from zero-based ``start`` (from the end if negative)."""

    def build_sql(text: str) -> str:
        position = (
            start + 1 if start >= 0 else f"greatest(length({text}) + {start + 1}, 1)"
        )
        return f"substr({text}, {position}, {count})"

    return _string_expression(operand, build_sql)


def before(operand: DocumentOperand, part: str) -> DocumentExpression:
    """Return the substring before the first ``part``, or the whole string if not found."""
    return _string_expression(
        operand, lambda text: f"substring_index({text}, {quoted(part)}, 1)"
    )


def after(operand: DocumentOperand, part: str) -> DocumentExpression:
    """Return the substring after the first ``part``, or the whole string if not found."""

    def build_sql(text: str) -> str:
        position = f"nullif(instr({text}, {quoted(part)}), 0)"
        return f"substr({text}, coalesce({position} + {len(part)}, 1))"

    return _string_expression(operand, build_sql)


def contains(operand: DocumentOperand, part: str) -> DocumentExpression:
    return _string_expression(
        operand, lambda text: f"contains({text}, {quoted(part)})", BOOLEAN
    )


def matches(operand: DocumentOperand, pattern: str) -> DocumentExpression:
    """Check whether a Java regular expression matches anywhere in the string."""
    return _string_expression(
        operand, lambda text: f"({text} RLIKE {quoted(pattern)})", BOOLEAN
    )


def replace(operand: DocumentOperand, old: str, new: str) -> DocumentExpression:
    """Replace every occurrence of the literal substring ``old`` with ``new``."""
    return _string_expression(
        operand, lambda text: f"replace({text}, {quoted(old)}, {quoted(new)})"
    )


def split(operand: DocumentOperand, separator: str) -> DocumentExpression:
    """Split the string on a literal separator, keeping empty parts."""
    pattern = quoted(re.escape(separator))
    return _string_expression(
        operand, lambda text: f"split({text}, {pattern})", ArrayType(STRING)
    )
