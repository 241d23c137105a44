"""Exact decimal arithmetic within Spark's 38-digit limit, and arbitrary-precision comparison."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DecimalType

from millrace.functions.sqltext import named_struct, when
from millrace.functions.values import Scope, Value

MAX_PRECISION = 38
QUOTIENT_SCALE = 10

# Default target type of the DECIMAL cast: four decimal places, magnitude below 1e14.
DEFAULT_DECIMAL = DecimalType(18, 4)
# Arithmetic operands without a decimal type must fit this type without rounding.
WIDE_DECIMAL = DecimalType(38, 18)

# When precision exceeds 38, Spark reduces the scale as far as this to preserve integer digits.
MIN_ADJUSTED_SCALE = 6


@dataclass(frozen=True)
class DecimalParts:
    """SQL expressions representing an arbitrary-precision number as ``sign * digits * 10**power``.

    Zero has sign 0 and an empty digit string. Null has null digits.
    """

    sign: str
    digits: str
    power: str

    @classmethod
    def of(cls, scope: Scope, number: str) -> DecimalParts:
        """Decompose a number or valid numeric string into sign, significant digits and exponent."""
        text = scope.let(f"lower(CAST({number} AS STRING))")
        mantissa = f"trim(LEADING '+-' FROM substring_index({text}, 'e', 1))"
        digits = scope.let(f"trim(TRAILING '0' FROM replace({mantissa}, '.'))")
        exponent = f"coalesce(try_cast(split_part({text}, 'e', 2) AS DOUBLE), 0)"
        power = f"{exponent} + length(substring_index({mantissa}, '.', 1)) - length({digits})"
        return cls(
            scope.let(f"IF({digits} = '', 0, IF(startswith({text}, '-'), -1, 1))"),
            scope.let(f"trim(LEADING '0' FROM {digits})"),
            scope.let(f"IF({digits} = '', 0, {power})"),
        )

    @property
    def sort_key(self) -> str:
        """A struct expression that sorts in numeric order."""
        # For negative numbers, both larger digits and additional trailing digits must sort first.
        inverted = f"concat(translate({self.digits}, '0123456789', '9876543210'), ':')"
        key = {
            "sign": self.sign,
            "size": f"{self.sign} * ({self.power} + length({self.digits})) + 0D",
            "digits": f"IF({self.sign} < 0, {inverted}, {self.digits})",
        }
        return when(f"{self.digits} IS NOT NULL", named_struct(key))

    def exactly(self, dtype: DecimalType, exponent: str = "0") -> str:
        """Cast ``number / 10**exponent`` to ``dtype``; null if it is not exactly representable."""
        power = f"{self.power} - {exponent}"
        fits = f"{power} BETWEEN -{dtype.scale} AND {integer_digits(dtype)} - length({self.digits})"
        sign = f"IF({self.sign} < 0, '-0', '0')"
        text = f"concat({sign}, {self.digits}, 'E', CAST(try_cast({power} AS INT) AS STRING))"
        return when(fits, f"try_cast({text} AS {dtype.simpleString()})")


def integer_digits(dtype: DecimalType) -> int:
    return dtype.precision - dtype.scale


def _bounded_decimal_type(int_digits: int, scale: int) -> DecimalType:
    return DecimalType(min(int_digits + scale, MAX_PRECISION), scale)


def addition_type(left: DecimalType, right: DecimalType) -> DecimalType:
    return _bounded_decimal_type(
        max(integer_digits(left), integer_digits(right)) + 1,
        max(left.scale, right.scale),
    )


def product_type(left: DecimalType, right: DecimalType) -> DecimalType:
    int_digits = integer_digits(left) + integer_digits(right) + 1
    scale = left.scale + right.scale
    max_scale = max(
        MAX_PRECISION - int_digits, WIDE_DECIMAL.scale, left.scale, right.scale
    )
    return _bounded_decimal_type(int_digits, min(scale, max_scale))


def spark_may_round(function: str, left: DecimalType, right: DecimalType) -> bool:
    """Return whether Spark reduces the scale to add, subtract or multiply these types."""
    combine = sum if function == "try_multiply" else max
    scale = combine((left.scale, right.scale))
    precision = combine((integer_digits(left), integer_digits(right))) + 1 + scale
    return precision > MAX_PRECISION and scale > MIN_ADJUSTED_SCALE


def align_scales(scope: Scope, left: str, right: str) -> tuple[str, str, str]:
    """Rescale two numbers to a common exponent; return both unscaled integers and the exponent."""
    lhs = DecimalParts.of(scope, left)
    rhs = DecimalParts.of(scope, right)
    exponent = scope.let(f"least({lhs.power}, {rhs.power})")
    int_type = DecimalType(MAX_PRECISION, 0)
    return (
        scope.let(lhs.exactly(int_type, exponent)),
        scope.let(rhs.exactly(int_type, exponent)),
        exponent,
    )


def exact_arithmetic(
    scope: Scope, function: str, left: Value, right: Value, dtype: DecimalType
) -> str:
    """Apply ``try_add``, ``try_subtract`` or ``try_multiply``; null if any digit would be lost."""
    if not spark_may_round(function, left.dtype, right.dtype):
        return (
            f"try_cast({function}({left.sql}, {right.sql}) AS {dtype.simpleString()})"
        )
    if function == "try_multiply":
        factors = [DecimalParts.of(scope, factor.sql) for factor in (left, right)]
        lhs, rhs = (f.exactly(DecimalType(MAX_PRECISION, 0), f.power) for f in factors)
        exponent = " + ".join(factor.power for factor in factors)
    else:
        lhs, rhs, exponent = align_scales(scope, left.sql, right.sql)
    unscaled = f"{function}({lhs}, {rhs})"
    power = f"CAST({exponent} AS INT)"
    return DecimalParts.of(
        scope, f"concat(string({unscaled}), 'E', string({power}))"
    ).exactly(dtype)


def sum_result_type(input_type: DecimalType) -> DecimalType:
    return DecimalType(MAX_PRECISION, input_type.scale)


def quotient_type(dividend: DecimalType, divisor_scale: int = 0) -> DecimalType:
    int_digits = integer_digits(dividend) + divisor_scale + 1
    return DecimalType(min(int_digits + QUOTIENT_SCALE, MAX_PRECISION), QUOTIENT_SCALE)


def divide_half_up(dividend: str, divisor: str, dtype: DecimalType) -> str:
    """Divide and round once, half away from zero, to scale 10; null if the divisor is zero.

    Spark's division of wide decimals can reduce the scale to as low as 6. To avoid this, compute
    the integer part exactly and derive the fractional part by integer division of the remainder.
    """
    scale = QUOTIENT_SCALE + 1
    remainder = f"try_mod({dividend}, {divisor})"
    int_digits = min(integer_digits(dtype), MAX_PRECISION - scale)
    int_part = f"try_cast(try_divide({dividend} - {remainder}, {divisor}) AS DECIMAL({int_digits}, 0))"
    unscaled = f"try_multiply({remainder}, {10**scale}BD) DIV {divisor}"
    fraction = f"round(CAST({unscaled} AS DECIMAL({scale}, 0)) * 1E-{scale}BD, {QUOTIENT_SCALE})"
    return when(
        f"{divisor} != 0",
        f"try_cast({int_part} + {fraction} AS {dtype.simpleString()})",
    )


def mean(total: Value, count: str, input_type: DecimalType) -> Value:
    """Compute the mean from a sum and a count, rounding once to scale 10."""
    dividend = total.sql
    dtype = quotient_type(input_type)
    if input_type.scale > QUOTIENT_SCALE + 1:
        # Truncate extra digits: they cannot affect the result, and Spark would round them early.
        dividend = f"({dividend} - {dividend} % 1E-{QUOTIENT_SCALE + 1}BD)"
    return Value(divide_half_up(dividend, count, dtype), dtype, total.error)
