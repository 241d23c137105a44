"""Strict casts that either convert as documented or produce an error. Nulls are preserved.

Spark's built-in casts are lenient (1.7 becomes 1, 'yes' becomes true, whitespace is trimmed, a bare
year parses as a timestamp), so strings are validated against the expected format before casting.
"""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from millrace.errors import DefinitionError
from millrace.functions import jsontext, times
from millrace.functions.decimals import (
    DEFAULT_DECIMAL,
    MAX_PRECISION,
    WIDE_DECIMAL,
    DecimalParts,
    integer_digits,
)
from millrace.functions.sqltext import coalesce_sql, quoted, when
from millrace.functions.values import (
    BOOLEAN,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    VARIANT,
    Conversion,
    Scope,
    Value,
    error_message,
)

COMPLEX_TYPES = (ArrayType, StructType, MapType)
TEMPORAL_TYPES = (TimestampType, TimestampNTZType, DateType)
FLOAT_TYPES = (DoubleType, FloatType)
_TEXT_TYPES = (StringType, VariantType)

_MANTISSA = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)"
NUMBER = quoted(_MANTISSA + r"(?:[eE][+-]?\d++)?\z")
# Spark expands exponents digit by digit, so very large ones must not reach a decimal cast.
_BOUNDED_EXPONENT_NUMBER = quoted(_MANTISSA + r"(?:[eE][+-]?0*\d{1,3})?\z")
_SIGN_POINT_EXPONENT = quoted(r"[eE].*|[+.-]")
_BOOLEAN_PATTERN = quoted(r"\A(?i:true|false)\z")

_INTEGER_DIGITS = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}


def _checked_cast(
    scope: Scope, source: Value, sql: str, dtype: DataType, target: str
) -> Value:
    """Build a cast that reports an error when a non-null input converts to null."""
    cast_error = error_message(
        "cast", f"expected {target}", _scalar_to_string(scope, source)
    )
    return scope.settle(
        Value(sql, dtype, coalesce_sql(source.error, cast_error), source.absent)
    )


def _unsupported_cast(
    scope: Scope, source: Value, dtype: DataType, target: str
) -> Value:
    """Build a cast for an unsupported source type, where any non-null input is an error."""
    typed_null = f"CAST(NULL AS {dtype.simpleString()})"
    if isinstance(source.dtype, NullType):
        return _unchecked_cast(source, typed_null, dtype)
    return _checked_cast(scope, source, typed_null, dtype, target)


def _unchecked_cast(source: Value, sql: str, dtype: DataType) -> Value:
    return Value(sql, dtype, source.error, source.absent)


def _scalar_to_string(scope: Scope, value: Value) -> str:
    """Stringify a scalar in one expression. List and object output is for error messages only."""
    if value.is_variant:
        return f"replace({value.read('string')}, '{jsontext.MARK}')"
    if isinstance(value.dtype, COMPLEX_TYPES):
        return f"to_json({value.sql})"
    return as_string(scope, value).sql


def _cast_to_string(scope: Scope, value: Value) -> Value:
    return _unchecked_cast(value, scope.let(_scalar_to_string(scope, value)), STRING)


def _parse_decimal(text: str, dtype: DecimalType) -> str:
    sql_type = dtype.simpleString()
    parsed = when(
        f"{text} RLIKE {_BOUNDED_EXPONENT_NUMBER}", f"try_cast({text} AS {sql_type})"
    )
    rounds_to_zero = f"{text} RLIKE {NUMBER} AND try_cast({text} AS DOUBLE) = 0"
    return coalesce_sql(parsed, when(rounds_to_zero, f"CAST(0 AS {sql_type})"))


def finite_or_null(number: str) -> str:
    return when(f"abs({number}) < double('Infinity')", number)


def as_string(scope: Scope, value: Value) -> Value:
    """Cast to string, using ISO 8601 for timestamps and JSON for complex types. Never fails."""
    if isinstance(value.dtype, StringType):
        return value
    if value.is_variant:
        sql = jsontext.restore_marked_text(scope.let(value.read("string")))
    elif isinstance(value.dtype, COMPLEX_TYPES):
        sql = jsontext.restore_marked_text(scope.let(f"to_json({value.sql})"))
    elif isinstance(value.dtype, TEMPORAL_TYPES):
        sql = when(
            value.present, times.format_iso_instant(as_timestamp(scope, value).sql)
        )
    else:
        sql = f"CAST({value.sql} AS STRING)"
    return _unchecked_cast(value, sql, STRING)


def as_int(scope: Scope, value: Value) -> Value:
    """Cast a number or numeric string to BIGINT, rejecting fractional or out-of-range values."""
    if isinstance(value.dtype, IntegralType):
        return _unchecked_cast(value, f"CAST({value.sql} AS BIGINT)", LONG)
    if isinstance(value.dtype, _TEXT_TYPES):
        value = _cast_to_string(scope, value)
        number = scope.let(_parse_decimal(value.sql, DecimalType(19, 0)))
        # Compare significant digits before and after rounding to catch arbitrarily small fractions.
        input_digits = (
            f"btrim(regexp_replace({value.sql}, {_SIGN_POINT_EXPONENT}, ''), '0')"
        )
        rounded = f"CAST({number} AS STRING)"
        is_integer = (
            f"{value.sql} = {rounded} OR {input_digits} = btrim({rounded}, '-0')"
        )
    elif isinstance(value.dtype, DecimalType):
        number = scope.let(value.sql)
        is_integer = f"{number} % 1 = 0"
    elif isinstance(value.dtype, FLOAT_TYPES):
        number = scope.let(value.sql)
        is_integer = f"{number} = rint({number})"
    else:
        return _unsupported_cast(scope, value, LONG, "INT")
    # Check the range explicitly: Spark's planner assumes every 19-digit decimal fits in a BIGINT.
    is_valid = f"({is_integer}) AND {number} >= {-(2**63)}BD AND {number} < {2**63}BD"
    return _checked_cast(
        scope, value, when(is_valid, f"try_cast({number} AS BIGINT)"), LONG, "INT"
    )


def as_decimal(scope: Scope, value: Value, dtype: DecimalType | None = None) -> Value:
    """Cast a number or numeric string to decimal, rounding half away from zero to the target scale.

    Without ``dtype``, decimals and integers keep their precision and scale, and other types
    default to DECIMAL(18, 4).
    """
    if isinstance(value.dtype, (DecimalType, IntegralType)):
        precision = _INTEGER_DIGITS.get(type(value.dtype))
        source_type = DecimalType(precision, 0) if precision else value.dtype
        dtype = dtype or source_type
        if dtype == value.dtype:
            return value
        if dtype.scale >= source_type.scale and integer_digits(dtype) >= integer_digits(
            source_type
        ):
            return _unchecked_cast(
                value, f"CAST({value.sql} AS {dtype.simpleString()})", dtype
            )
    dtype = dtype or DEFAULT_DECIMAL
    if isinstance(value.dtype, _TEXT_TYPES):
        value = _cast_to_string(scope, value)
        sql = _parse_decimal(value.sql, dtype)
    elif isinstance(value.dtype, NumericType):
        value = scope.settle(value)
        sql = f"try_cast({value.sql} AS {dtype.simpleString()})"
    else:
        return _unsupported_cast(scope, value, dtype, "DECIMAL")
    return _checked_cast(scope, value, sql, dtype, "DECIMAL")


def as_numeral(scope: Scope, value: Value) -> Value:
    """Convert a number or numeric string to a validated numeric string at full precision."""
    if not isinstance(value.dtype, (NumericType, *_TEXT_TYPES)):
        return _unsupported_cast(scope, value, STRING, "a number")
    text = _cast_to_string(scope, value)
    return _checked_cast(
        scope, text, when(f"{text.sql} RLIKE {NUMBER}", text.sql), STRING, "a number"
    )


def as_exact(scope: Scope, value: Value) -> Value:
    """Cast a number or numeric string to decimal without rounding.

    Decimals and integers keep their precision and scale. Other values must fit DECIMAL(38, 18).
    """
    if isinstance(value.dtype, (DecimalType, IntegralType)):
        return as_decimal(scope, value)
    numeral = as_numeral(scope, value)
    sql = DecimalParts.of(scope, numeral.sql).exactly(WIDE_DECIMAL)
    return _checked_cast(
        scope, numeral, sql, WIDE_DECIMAL, "at most 20 whole digits and 18 places"
    )


def as_float(scope: Scope, value: Value) -> Value:
    """Cast a number or numeric string to a finite double."""
    if isinstance(value.dtype, _TEXT_TYPES):
        value = _cast_to_string(scope, value)
        number = when(f"{value.sql} RLIKE {NUMBER}", f"try_cast({value.sql} AS DOUBLE)")
    elif isinstance(value.dtype, FLOAT_TYPES):
        number = f"CAST({value.sql} AS DOUBLE)"
    elif isinstance(value.dtype, NumericType):
        return _unchecked_cast(value, f"CAST({value.sql} AS DOUBLE)", DOUBLE)
    else:
        return _unsupported_cast(scope, value, DOUBLE, "FLOAT")
    return _checked_cast(
        scope, value, finite_or_null(scope.let(number)), DOUBLE, "FLOAT"
    )


def parse_boolean(text: str) -> str:
    return when(f"{text} RLIKE {_BOOLEAN_PATTERN}", f"length({text}) = length('true')")


def as_boolean(scope: Scope, value: Value) -> Value:
    """Cast to boolean, accepting booleans and the strings 'true' and 'false' (case-insensitive)."""
    if isinstance(value.dtype, BooleanType):
        return value
    if not isinstance(value.dtype, _TEXT_TYPES):
        return _unsupported_cast(scope, value, BOOLEAN, "BOOLEAN")
    value = _cast_to_string(scope, value)
    return _checked_cast(scope, value, parse_boolean(value.sql), BOOLEAN, "BOOLEAN")


def as_timestamp(scope: Scope, value: Value) -> Value:
    """Cast to a timestamp truncated to milliseconds.

    Strings must include a time zone. Dates and TIMESTAMP_NTZ values are interpreted as UTC.
    """
    if isinstance(value.dtype, TEMPORAL_TYPES):
        has_tz = isinstance(value.dtype, TimestampType)
        timestamp = (
            value.sql if has_tz else times.as_utc(f"CAST({value.sql} AS TIMESTAMP_NTZ)")
        )
        return _unchecked_cast(
            value, times.truncate_to_milliseconds(timestamp), TIMESTAMP
        )
    if not isinstance(value.dtype, _TEXT_TYPES):
        return _unsupported_cast(scope, value, TIMESTAMP, "TIMESTAMP")
    value = _cast_to_string(scope, value)
    timestamp = times.truncate_to_milliseconds(times.parse_iso_instant(value.sql))
    return _checked_cast(scope, value, timestamp, TIMESTAMP, "TIMESTAMP")


def as_list(scope: Scope, value: Value, reason: str = "cast") -> Value:
    """Validate that the value is an array or a variant array, and return it as an array."""
    if isinstance(value.dtype, ArrayType):
        return value
    sql = (
        value.read("array<variant>")
        if value.is_variant
        else "CAST(NULL AS array<variant>)"
    )
    error = coalesce_sql(
        value.error, when(value.present, error_message(reason, "expected LIST"))
    )
    return scope.settle(Value(sql, ArrayType(VARIANT), error, value.absent))


def as_struct(scope: Scope, value: Value) -> Value:
    """Validate that the value is a struct, a map or a variant object."""
    if isinstance(value.dtype, (StructType, MapType)):
        return value
    if not value.is_variant:
        return _unsupported_cast(scope, value, VARIANT, "STRUCT")
    sql = when(f"{value.read('struct<>')} IS NOT NULL", value.sql)
    return _checked_cast(scope, value, sql, VARIANT, "STRUCT")


def as_variant(scope: Scope, value: Value) -> Value:
    """Cast any value to VARIANT so that values of different types can be combined."""
    if value.is_variant:
        return value
    if isinstance(value.dtype, COMPLEX_TYPES):
        return _unchecked_cast(value, f"to_variant_object({value.sql})", VARIANT)
    if isinstance(value.dtype, (*TEMPORAL_TYPES, DayTimeIntervalType)):
        value = as_string(scope, value)
    return _unchecked_cast(value, f"CAST({value.sql} AS VARIANT)", VARIANT)


def variant_string_or_null(value: Value) -> str:
    """Extract a JSON string from a variant; null for any other JSON type."""
    content = f"CAST({value.read('binary')} AS STRING)"
    return when(f"NOT startswith({content}, '{jsontext.MARK}')", content)


def variant_non_string_text(value: Value) -> str:
    """Render a non-string variant as text, e.g. ``12.5`` or ``true``."""
    is_marked = f"startswith(CAST({value.read('binary')} AS STRING), '{jsontext.MARK}')"
    return when(
        f"{is_marked} IS NOT FALSE",
        f"replace({value.read('string')}, '{jsontext.MARK}')",
    )


def numeric_sort_key(scope: Scope, value: Value) -> str:
    """Build a sort key that orders numbers by exact value; null for non-numeric values."""
    source = (
        Value(variant_non_string_text(value), STRING) if value.is_variant else value
    )
    return DecimalParts.of(scope, as_numeral(scope, source).sql).sort_key


CASTS: dict[str, Conversion] = {
    "STRING": as_string,
    "INT": as_int,
    "FLOAT": as_float,
    "DECIMAL": as_decimal,
    "BOOLEAN": as_boolean,
    "TIMESTAMP": as_timestamp,
    "LIST": as_list,
    "STRUCT": as_struct,
}


def resolve_cast(type_name: str) -> Conversion:
    """Return the cast function for a type name in ``CASTS`` or ``DECIMAL(precision, scale)``."""
    name = str(type_name).upper().replace(" ", "")
    if name in CASTS:
        return CASTS[name]
    if decimal_match := re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", name):
        precision, scale = map(int, decimal_match.groups())
        if max(scale, 1) <= precision <= MAX_PRECISION:
            return partial(as_decimal, dtype=DecimalType(precision, scale))
    raise DefinitionError(
        f"unknown type {type_name!r}; use {', '.join(CASTS)} or DECIMAL(p, s)"
    )
