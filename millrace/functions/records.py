"""Record expressions: fields, strict casts, exact arithmetic, predicates and array aggregates.

As in ``pyspark.sql.functions``, a string passed to a function is a field name, while a string
used with an operator is a literal::

    (field("status") == "paid") & (list_sum("items[].price") > 100)

A Spark ``Column`` is accepted wherever an expression is.

Null semantics differ from SQL: two nulls are equal, a null on the left of ``&`` or ``|``
makes the result null regardless of the right operand, and division by zero returns null.

Numbers are only rounded by an explicit cast, and compare exactly at any size. Arithmetic treats
an uncast number as DECIMAL(38, 18), and an operand or result that does not fit is an error.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    NullType,
    NumericType,
    StringType,
    TimestampType,
    VariantType,
)

from millrace.errors import DefinitionError
from millrace.functions import casts, decimals
from millrace.functions.paths import Path
from millrace.functions.sqltext import case, coalesce_sql, quoted, when
from millrace.functions.values import (
    BOOLEAN,
    INTEGER,
    NULL,
    STRING,
    Conversion,
    Scope,
    Value,
    transform_elements,
    guarded,
    error_message,
)


class Expression:
    """A per-record computation, resolved against a DataFrame's schema when it is used."""

    def __init__(self, resolve: Callable[[Scope], Value]):
        self.resolve = resolve

    def cast(self, type_name: str) -> Expression:
        return cast(self, type_name)

    def isin(self, *options) -> Expression:
        return is_in(self, *map(lit, options))

    def __eq__(self, other) -> Expression:
        return eq(self, lit(other))

    def __ne__(self, other) -> Expression:
        return ne(self, lit(other))

    def __gt__(self, other) -> Expression:
        return self._compare(">", self, lit(other))

    def __ge__(self, other) -> Expression:
        return self._compare(">=", self, lit(other))

    def __lt__(self, other) -> Expression:
        return self._compare("<", self, lit(other))

    def __le__(self, other) -> Expression:
        return self._compare("<=", self, lit(other))

    def __and__(self, other) -> Expression:
        return and_(self, lit(other))

    def __or__(self, other) -> Expression:
        return or_(self, lit(other))

    def __invert__(self) -> Expression:
        return not_(self)

    def __neg__(self) -> Expression:
        return negate(self)

    def __add__(self, other) -> Expression:
        return self._calculate("+", self, lit(other))

    def __radd__(self, other) -> Expression:
        return self._calculate("+", lit(other), self)

    def __sub__(self, other) -> Expression:
        return self._calculate("-", self, lit(other))

    def __rsub__(self, other) -> Expression:
        return self._calculate("-", lit(other), self)

    def __mul__(self, other) -> Expression:
        return self._calculate("*", self, lit(other))

    def __rmul__(self, other) -> Expression:
        return self._calculate("*", lit(other), self)

    def __truediv__(self, other) -> Expression:
        return self._calculate("/", self, lit(other))

    def __rtruediv__(self, other) -> Expression:
        return self._calculate("/", lit(other), self)

    def __bool__(self) -> bool:
        raise DefinitionError(
            "combine conditions with &, | and ~, not with and, or and not"
        )

    @staticmethod
    def _compare(operator: str, left: Expression, right: Expression) -> Expression:
        return comparison(operator, left, right)

    @staticmethod
    def _calculate(operator: str, left: Expression, right: Expression) -> Expression:
        return {"+": add, "-": subtract, "*": multiply, "/": divide}[operator](
            left, right
        )


Operand = Expression | Column | str | int | float | Decimal | bool | None


def field(path: str) -> Expression:
    """Return the value at a field path; see ``millrace.functions.paths``."""
    return Expression(Path.parse(path).resolve)


def lit(constant: Operand) -> Expression:
    """Create a literal. Numbers become decimals, so ``0.1`` is exactly one tenth."""
    if isinstance(constant, Expression):
        return constant
    if isinstance(constant, Column):
        return Expression(lambda scope: scope.root.adopt(constant))
    if constant is None:
        value = NULL
    elif isinstance(constant, bool):
        value = Value(str(constant).lower(), BOOLEAN)
    elif isinstance(constant, str):
        value = Value(quoted(constant), STRING)
    elif isinstance(constant, (int, float, Decimal)) and math.isfinite(constant):
        digits = format(Decimal(str(constant)), "f")
        integer, _, fraction = digits.lstrip("-0").partition(".")
        if len(integer + fraction) > decimals.MAX_PRECISION:
            raise DefinitionError(
                f"{constant} has more than {decimals.MAX_PRECISION} digits"
            )
        value = Value(
            f"{digits}BD", DecimalType(max(len(integer + fraction), 1), len(fraction))
        )
    else:
        raise DefinitionError(f"not a constant: {constant!r}")
    return Expression(lambda scope: value)


def expression(operand: Operand) -> Expression:
    """Convert an operand to an expression, treating a string as a field path."""
    return field(operand) if isinstance(operand, str) else lit(operand)


def sql(text: str) -> Expression:
    """Wrap a Spark SQL expression over the row's columns, keeping Spark's own semantics."""
    return Expression(lambda scope: scope.root.adopt(F.expr(text)))


def make_expression(function: Callable[..., Value], *operands: Operand) -> Expression:
    """Build an expression that calls ``function(scope, *values)`` on its resolved operands."""
    exprs = [expression(operand) for operand in operands]
    return Expression(
        lambda scope: function(scope, *(expr.resolve(scope) for expr in exprs))
    )


def cast(operand: Operand, type_name: str) -> Expression:
    """Apply a strict cast; see ``millrace.functions.casts``. An absent field becomes null."""
    convert = casts.resolve_cast(type_name)
    return make_expression(
        lambda scope, value: replace(convert(scope, value), absent=None), operand
    )


def to_string(operand: Operand) -> Expression:
    return cast(operand, "STRING")


def to_int(operand: Operand) -> Expression:
    return cast(operand, "INT")


def to_decimal(operand: Operand) -> Expression:
    return cast(operand, "DECIMAL")


def exact(operand: Operand) -> Expression:
    """Convert a number or numeric string to a decimal without rounding, as arithmetic does."""
    return make_expression(
        lambda scope, value: replace(casts.as_exact(scope, value), absent=None), operand
    )


def to_boolean(operand: Operand) -> Expression:
    return cast(operand, "BOOLEAN")


def to_timestamp(operand: Operand) -> Expression:
    return cast(operand, "TIMESTAMP")


def or_null(operand: Operand) -> Expression:
    """Return the value, or a plain null if it is absent or has an error."""
    return make_expression(
        lambda scope, value: Value(value.sql, value.dtype, origin=value.origin), operand
    )


def outcome(operand: Operand) -> Expression:
    """Classify an expression's result as 'value', 'null', 'absent' or 'error'. Never fails."""

    def classify(scope: Scope, value: Value) -> Value:
        states = {
            "value": value.present,
            "error": value.error and f"{value.error} IS NOT NULL",
            "absent": value.absent,
        }
        branches = [
            (condition, quoted(state))
            for state, condition in states.items()
            if condition
        ]
        return Value(case(branches, "'null'"), STRING)

    return make_expression(classify, operand)


def is_present(operand: Operand) -> Expression:
    """Check whether the value is neither null nor absent."""
    return make_expression(
        lambda scope, value: guarded(value.present, BOOLEAN, value), operand
    )


def is_text(operand: Operand) -> Expression:
    """Check whether the value is a string, including a numeric string."""

    def is_string(scope: Scope, value: Value) -> Value:
        return guarded(
            f"({_text_or_none(value) or 'NULL'} IS NOT NULL)", BOOLEAN, value
        )

    return make_expression(is_string, operand)


def _kind(value: Value) -> object:
    """Return the value's type category. Spark can directly compare values in the same category."""
    if isinstance(value.dtype, NumericType):
        return NumericType
    if isinstance(value.dtype, casts.TEMPORAL_TYPES):
        return TimestampType
    return (
        VariantType
        if isinstance(value.dtype, casts.COMPLEX_TYPES)
        else type(value.dtype)
    )


def unify_types(scope: Scope, values: Sequence[Value]) -> list[Value]:
    """Coerce values to a common type, widening mixed types to decimal, double or variant."""
    typed = [value for value in values if not isinstance(value.dtype, NullType)]
    if all(value.dtype == typed[0].dtype for value in typed):
        return (
            [replace(value, dtype=typed[0].dtype) for value in values]
            if typed
            else list(values)
        )
    if any(_kind(value) is not NumericType for value in typed):
        return [casts.as_variant(scope, value) for value in values]
    if any(isinstance(value.dtype, casts.FLOAT_TYPES) for value in typed):
        return [casts.as_float(scope, value) for value in values]
    dtype = reduce(
        decimals.addition_type, (casts.as_decimal(scope, v).dtype for v in typed)
    )
    return [casts.as_decimal(scope, value, dtype) for value in values]


def _equality_key(scope: Scope, value: Value, kind: object, schemaless: bool) -> str:
    """Return SQL for the value's equality key in a type category; null if the category differs."""
    if kind is VariantType:
        numeric_key = (
            value.is_variant
            and f"concat('#', to_json({casts.numeric_sort_key(scope, value)}))"
        )
        return coalesce_sql(
            numeric_key, f"to_json({casts.as_variant(scope, value).sql})"
        )
    if not value.is_variant and _kind(value) is not kind:
        return "NULL"
    if kind is TimestampType:
        return casts.as_timestamp(scope, value).sql
    if kind is NumericType and schemaless:
        return casts.numeric_sort_key(scope, value)
    if not value.is_variant:
        return value.sql
    if kind is StringType:
        return casts.variant_string_or_null(value)
    serialized = Value(casts.variant_non_string_text(value), STRING)
    return casts.as_boolean(scope, serialized).sql if kind is BooleanType else "NULL"


def _is_in(scope: Scope, value: Value, *options: Value) -> Value:
    schemaless = any(operand.is_variant for operand in (value, *options))
    keys_by_kind: dict[object, list[str]] = {}
    for option in options:
        kind = _kind(value) if option.is_variant else _kind(option)
        keys_by_kind.setdefault(kind, []).append(
            _equality_key(scope, option, kind, schemaless)
        )
    predicate = " OR ".join(
        f"{_equality_key(scope, value, kind, schemaless)} IN ({', '.join(keys)})"
        for kind, keys in keys_by_kind.items()
    )
    if VariantType in keys_by_kind:
        predicate = f"{value.present} AND ({predicate})"
    result = guarded(
        f"coalesce({predicate or 'NULL'}, false)", BOOLEAN, value, *options
    )
    if result.error or not predicate:
        return result
    return replace(result, holds=f"({predicate})", undecided="false")


def is_in(operand: Operand, *options: Operand) -> Expression:
    """Check whether the value equals any of the options; false for null."""
    return make_expression(_is_in, operand, *options)


def _equal(scope: Scope, left: Value, right: Value) -> Value:
    is_equal = _is_in(scope, left, right)
    both_null = f"(NOT {right.present} AND NOT {left.present})"
    result = guarded(f"({is_equal.sql} OR {both_null})", BOOLEAN, is_equal)
    true_predicate = is_equal.holds and f"({is_equal.holds} OR {both_null})"
    return replace(result, holds=true_predicate, undecided=is_equal.undecided)


def eq(left: Operand, right: Operand) -> Expression:
    """Test null-safe equality: 1 equals 1.0 but not '1', and null equals only null."""
    return make_expression(_equal, left, right)


def ne(left: Operand, right: Operand) -> Expression:
    return not_(eq(left, right))


def _coerce_numeric_operands(
    scope: Scope, left: Value, right: Value, convert: Conversion = casts.as_exact
) -> tuple[Value, Value, str | None]:
    """Return both operands as numbers, plus any error. Ignore cast errors if either is null."""
    first = convert(scope, left)
    second = convert(scope, right)
    pairs = ((first, left), (second, right))
    cast_error = coalesce_sql(
        *(number.error for number, source in pairs if number.error != source.error)
    )
    cast_error = cast_error and when(f"{left.present} AND {right.present}", cast_error)
    return first, second, coalesce_sql(left.error, right.error, cast_error)


def _text_or_none(value: Value) -> str | None:
    if value.is_variant:
        return casts.variant_string_or_null(value)
    return value.sql if isinstance(value.dtype, StringType) else None


def comparison(
    operator: str, left: Operand, right: Operand, doubles: bool = False
) -> Expression:
    """Build an ordering comparison. Numbers compare exactly, or as doubles if requested."""

    def compare(scope: Scope, a: Value, b: Value) -> Value:
        if _kind(a) is _kind(b) is TimestampType:
            a = casts.as_timestamp(scope, a)
            b = casts.as_timestamp(scope, b)
        if _kind(a) is _kind(b) and _kind(a) in (
            StringType,
            NumericType,
            TimestampType,
        ):
            error = coalesce_sql(a.error, b.error)
            null_predicate = f"({a.sql} IS NULL OR {b.sql} IS NULL)"
            return Value(
                f"({a.sql} {operator} {b.sql})",
                BOOLEAN,
                error,
                undecided=null_predicate,
            )
        *numbers, error = _coerce_numeric_operands(
            scope, a, b, casts.as_float if doubles else casts.as_numeral
        )
        left_key, right_key = (
            (
                number.sql
                if doubles
                else decimals.DecimalParts.of(scope, number.sql).sort_key
            )
            for number in numbers
        )
        strings = _text_or_none(a), _text_or_none(b)
        string_comparison = (
            f"{strings[0]} {operator} {strings[1]}" if all(strings) else None
        )
        result = coalesce_sql(string_comparison, f"({left_key} {operator} {right_key})")
        return scope.settle(Value(result, BOOLEAN, error))

    return make_expression(compare, left, right)


def gt(left: Operand, right: Operand) -> Expression:
    """Two strings compare as text, two instants by time, and anything else as numbers."""
    return comparison(">", left, right)


def ge(left: Operand, right: Operand) -> Expression:
    return comparison(">=", left, right)


def lt(left: Operand, right: Operand) -> Expression:
    return comparison("<", left, right)


def le(left: Operand, right: Operand) -> Expression:
    return comparison("<=", left, right)


def pushdown_predicate(condition: Value) -> str:
    """Build a pushdown predicate that keeps every row where the condition is true or null."""
    return f"({condition.holds or condition.sql} OR {_any_unknown(condition)})"


def _any_unknown(*conditions: Value) -> str:
    return " OR ".join(cond.undecided or f"({cond.sql} IS NULL)" for cond in conditions)


def _and(scope: Scope, left: Value, right: Value) -> Value:
    left = casts.as_boolean(scope, left)
    right = casts.as_boolean(scope, right)
    true_predicate = f"({left.holds or left.sql} AND {right.holds or right.sql})"
    null_predicate = (
        f"({_any_unknown(left)} OR {left.holds or left.sql} AND {_any_unknown(right)})"
    )
    left = scope.settle(left)
    error = coalesce_sql(left.error, right.error and when(left.sql, right.error))
    result = f"IF({left.sql}, {right.sql}, {left.sql})"
    return Value(result, BOOLEAN, error, holds=true_predicate, undecided=null_predicate)


def _or(scope: Scope, left: Value, right: Value) -> Value:
    left = casts.as_boolean(scope, left)
    right = casts.as_boolean(scope, right)
    evaluates_right = "true" if left.undecided == "false" else f"NOT {left.sql}"
    true_predicate = f"({left.holds or left.sql} OR {evaluates_right} AND {right.holds or right.sql})"
    null_predicate = f"({_any_unknown(left, right)})"
    left = scope.settle(left)
    error = coalesce_sql(
        left.error, right.error and when(f"NOT {left.sql}", right.error)
    )
    result = f"IF(NOT {left.sql}, {right.sql}, {left.sql})"
    return Value(result, BOOLEAN, error, holds=true_predicate, undecided=null_predicate)


def and_(first: Operand, second: Operand, *more: Operand) -> Expression:
    """Apply AND left to right, short-circuiting on false or null and ignoring later errors."""
    return reduce(
        lambda left, right: make_expression(_and, left, right), (first, second, *more)
    )


def or_(first: Operand, second: Operand, *more: Operand) -> Expression:
    """Apply OR left to right, short-circuiting on true or null and ignoring later errors."""
    return reduce(
        lambda left, right: make_expression(_or, left, right), (first, second, *more)
    )


def not_(operand: Operand) -> Expression:
    def invert(scope: Scope, value: Value) -> Value:
        condition = casts.as_boolean(scope, value)
        return Value(f"(NOT {condition.sql})", BOOLEAN, condition.error)

    return make_expression(invert, operand)


def negate(operand: Operand) -> Expression:
    def negate_value(scope: Scope, value: Value) -> Value:
        number = casts.as_exact(scope, value)
        return Value(f"negative({number.sql})", number.dtype, number.error)

    return make_expression(negate_value, operand)


def _check_overflow(scope: Scope, result: Value, expect_non_null: str) -> Value:
    """Report an overflow error where a decimal result is null although a value was expected."""
    if result.dtype.precision < decimals.MAX_PRECISION:
        return result
    overflow = when(
        expect_non_null, error_message("overflow", "the result has too many digits")
    )
    return scope.settle(replace(result, error=coalesce_sql(result.error, overflow)))


def _arithmetic(
    sql_function: str, result_type: Callable, left: Operand, right: Operand
) -> Expression:
    def calculate(scope: Scope, a: Value, b: Value) -> Value:
        a, b, error = _coerce_numeric_operands(scope, a, b)
        dtype = result_type(a.dtype, b.dtype)
        result = decimals.exact_arithmetic(scope, sql_function, a, b, dtype)
        return _check_overflow(
            scope, Value(result, dtype, error), f"{a.present} AND {b.present}"
        )

    return make_expression(calculate, left, right)


def add(left: Operand, right: Operand) -> Expression:
    """Return the exact sum. Numeric strings are added as numbers, never concatenated."""
    return _arithmetic("try_add", decimals.addition_type, left, right)


def subtract(left: Operand, right: Operand) -> Expression:
    return _arithmetic("try_subtract", decimals.addition_type, left, right)


def multiply(left: Operand, right: Operand) -> Expression:
    return _arithmetic("try_multiply", decimals.product_type, left, right)


def divide(left: Operand, right: Operand) -> Expression:
    """Divide, rounding half away from zero to ten decimal places; null for a zero divisor."""

    def calculate(scope: Scope, a: Value, b: Value) -> Value:
        a, b, error = _coerce_numeric_operands(scope, a, b)
        dividend = scope.let(a.sql)
        divisor = scope.let(b.sql)
        expect_non_null = f"{dividend} IS NOT NULL AND {divisor} != 0"
        if max(a.dtype.scale, b.dtype.scale) > decimals.MIN_ADJUSTED_SCALE:
            dividend, divisor, _ = decimals.align_scales(scope, dividend, divisor)
        dtype = decimals.quotient_type(a.dtype, b.dtype.scale)
        result = Value(decimals.divide_half_up(dividend, divisor, dtype), dtype, error)
        return _check_overflow(scope, result, expect_non_null)

    return make_expression(calculate, left, right)


def coalesce(first: Operand, *more: Operand) -> Expression:
    """Return the first value that is neither null nor absent."""

    def coalesce_values(scope: Scope, *values: Value) -> Value:
        values = unify_types(scope, values)
        candidates = (when(v.present, v.sql) if v.is_variant else v.sql for v in values)
        return guarded(coalesce_sql(*candidates), values[0].dtype, *values)

    return make_expression(coalesce_values, first, *more)


def concat(first: Operand, *more: Operand) -> Expression:
    """Concatenate the values as strings, treating null and absent values as empty."""

    def concat_values(scope: Scope, *values: Value) -> Value:
        strings = [casts.as_string(scope, value) for value in values]
        strings = [scope.settle(text) if text.error else text for text in strings]
        return guarded(
            f"concat_ws('', {', '.join(text.sql for text in strings)})",
            STRING,
            *strings,
        )

    return make_expression(concat_values, first, *more)


def _decimal_list(operand: Operand, type: str | None) -> Expression:
    convert = casts.as_exact if type is None else casts.resolve_cast(type)
    if type is not None and not type.upper().startswith("DECIMAL"):
        raise DefinitionError(
            f"a list is folded as DECIMAL or DECIMAL(p, s), not as {type}"
        )

    def cast_elements(scope: Scope, value: Value) -> Value:
        items = casts.as_list(scope, value)
        if type or not isinstance(items.dtype.elementType, DecimalType):
            items = transform_elements(scope, items, convert)
        return scope.settle(items)

    return make_expression(cast_elements, operand)


def _array_sum_sql(numbers: Value, dtype: DecimalType) -> str:
    sql_type = dtype.simpleString()
    merge_sql = f"IF(_term IS NULL, _sum, try_cast(try_add(_sum, _term) AS {sql_type}))"
    return (
        f"aggregate({numbers.sql}, CAST(0 AS {sql_type}), (_sum, _term) -> {merge_sql})"
    )


def _sum_list(scope: Scope, numbers: Value) -> Value:
    element_type = numbers.dtype.elementType
    # Ten extra digits are enough because an array has fewer than 1e10 elements.
    dtype = DecimalType(
        min(element_type.precision + 10, decimals.MAX_PRECISION), element_type.scale
    )
    total = _array_sum_sql(numbers, dtype)
    if decimals.spark_may_round("try_add", dtype, element_type):
        unscaled_type = DecimalType(decimals.MAX_PRECISION, 0)
        exponent = f"(-{element_type.scale})"

        def to_unscaled(inner: Scope, number: Value) -> Value:
            return Value(
                decimals.DecimalParts.of(inner, number.sql).exactly(
                    unscaled_type, exponent
                ),
                unscaled_type,
            )

        unscaled = transform_elements(
            scope, Value(numbers.sql, numbers.dtype), to_unscaled
        )
        total_text = f"concat(string({_array_sum_sql(unscaled, unscaled_type)}), 'E-{element_type.scale}')"
        total = f"try_cast({total_text} AS {dtype.simpleString()})"
    return _check_overflow(scope, Value(total, dtype, numbers.error), numbers.present)


def list_count(operand: Operand) -> Expression:
    """Return the size of an array, including null elements."""

    def count(scope: Scope, value: Value) -> Value:
        items = casts.as_list(scope, value)
        return Value(f"array_size({items.sql})", INTEGER, items.error)

    return make_expression(count, operand)


def list_sum(operand: Operand, type: str | None = None) -> Expression:
    """Return the exact sum of the numbers in an array; 0 if it has none, null for a null array.

    As in the other array aggregates, elements are not rounded unless cast to a decimal ``type``.
    """
    return make_expression(_sum_list, _decimal_list(operand, type))


def list_avg(operand: Operand, type: str | None = None) -> Expression:
    """Return the mean of the numbers in an array to ten decimal places; null if it has none."""

    def compute_mean(scope: Scope, numbers: Value) -> Value:
        total = scope.settle(_sum_list(scope, numbers))
        count = scope.let(f"array_size(array_compact({numbers.sql}))")
        return decimals.mean(total, count, numbers.dtype.elementType)

    return make_expression(compute_mean, _decimal_list(operand, type))


def _list_min_max(sql_function: str, operand: Operand, type: str | None) -> Expression:
    def aggregate(scope: Scope, numbers: Value) -> Value:
        return Value(
            f"{sql_function}({numbers.sql})", numbers.dtype.elementType, numbers.error
        )

    return make_expression(aggregate, _decimal_list(operand, type))


def list_min(operand: Operand, type: str | None = None) -> Expression:
    """Return the minimum of an array, comparing numeric strings as numbers."""
    return _list_min_max("array_min", operand, type)


def list_max(operand: Operand, type: str | None = None) -> Expression:
    """Return the maximum of an array, comparing numeric strings as numbers."""
    return _list_min_max("array_max", operand, type)
