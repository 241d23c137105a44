"""Type conversions for Grok captures, as in ``%{NUMBER:bytes:long}``."""

from __future__ import annotations

from collections.abc import Callable

from millrace.functions.casts import NUMBER, finite_or_null, parse_boolean
from millrace.functions.sqltext import when
from millrace.functions.times import parse_duration


def _integer_converter(sql_type: str) -> Callable[[str], str]:
    return lambda text: f"try_cast({text} AS {sql_type})"


def _float_converter(sql_type: str) -> Callable[[str], str]:
    return lambda text: when(
        f"{text} RLIKE {NUMBER}", finite_or_null(f"try_cast({text} AS {sql_type})")
    )


# Each conversion returns null for invalid input. Captures of any other type remain strings.
CONVERSIONS: dict[str, Callable[[str], str]] = {
    "short": _integer_converter("SMALLINT"),
    "int": _integer_converter("INT"),
    "long": _integer_converter("BIGINT"),
    "float": _float_converter("FLOAT"),
    "double": _float_converter("DOUBLE"),
    "boolean": parse_boolean,
    "duration": parse_duration,
}
