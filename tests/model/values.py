"""JSON parsing, path lookup and strict casts for the reference implementations."""

import json
import math
import re
from collections import defaultdict
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

ABSENT = object()
MALFORMED = object()
EXACT_CONTEXT = Context(prec=200, rounding=ROUND_HALF_UP, Emax=10**12, Emin=-(10**12))


class BadValueError(Exception):
    """Raised when a value cannot be read or cast. The argument is the error reason."""


class ScientificNumber(Decimal):
    """A JSON number in scientific notation that keeps its original text when cast to STRING."""

    def __init__(self, written):
        self.written = written


def parse(text):
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_decimal(literal):
        return ScientificNumber(literal) if "e" in literal.lower() else Decimal(literal)

    try:
        return json.loads(
            text, parse_float=parse_decimal, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return MALFORMED


def record(text):
    value = parse(text)
    return value if isinstance(value, dict) else None


def records(rows, column):
    """Return (row, parsed record) pairs for rows where ``column`` holds a valid JSON object."""
    pairs = ((row, record(row[column])) for row in rows)
    return [(row, parsed) for row, parsed in pairs if parsed is not None]


def get(value, path):
    """Resolve a dotted path, where a number is an array index and ``*`` selects every element."""
    segment, _, rest = path.partition(".")
    if not path or value is None or value is ABSENT:
        return value
    if not isinstance(value, list if segment == "*" or segment.isdigit() else dict):
        raise BadValueError("path")
    if segment == "*":
        return [optional(element, rest) for element in value]
    if segment.isdigit():
        return get(value[int(segment)], rest) if int(segment) < len(value) else ABSENT
    return get(value.get(segment, ABSENT), rest)


def optional(value, path, cast=lambda x: x):
    field_value = get(value, path)
    return None if field_value is None or field_value is ABSENT else cast(field_value)


def required(value, path, cast):
    if get(value, path) is ABSENT:
        raise BadValueError("missing")
    return optional(value, path, cast)


def get_or_none(value, path, cast=lambda x: x):
    try:
        return optional(value, path, cast)
    except BadValueError:
        return None


def reason(func, *args):
    """Return the error reason if ``func(*args)`` raises ``BadValueError``, otherwise ``None``."""
    try:
        func(*args)
    except BadValueError as error:
        return error.args[0]
    return None


def _parse_number(value):
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    if isinstance(value, str) and re.fullmatch(pattern, value, re.A):
        return Decimal(value)
    if isinstance(value, (int, Decimal)) and not isinstance(value, bool):
        return Decimal(value)
    raise BadValueError("cast")


def string(value):
    if isinstance(value, ScientificNumber):
        return value.written
    if isinstance(value, Decimal):
        return format(value.normalize(EXACT_CONTEXT), "f")
    if isinstance(value, list):
        return f"[{','.join(map(_json, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{_json(key)}:{_json(value[key])}" for key in sorted(value))
            + "}"
        )
    return value if isinstance(value, str) else json.dumps(value)


def _json(value):
    return (
        json.dumps(value, ensure_ascii=False)
        if isinstance(value, str)
        else string(value)
    )


def integer(value):
    number = _parse_number(value)
    if not -(2**63) <= number < 2**63 or number != number.to_integral_value(
        context=EXACT_CONTEXT
    ):
        raise BadValueError("cast")
    return int(number)


def decimal(value):
    number = _parse_number(value)
    if number.copy_abs() >= Decimal("99999999999999.99995"):
        raise BadValueError("cast")
    return number.quantize(Decimal("0.0001"), context=EXACT_CONTEXT)


def exact(value):
    number = _parse_number(value)
    if number.copy_abs() >= 10**20 or number != number.quantize(
        Decimal("1e-18"), context=EXACT_CONTEXT
    ):
        raise BadValueError("cast")
    return number


def floating(value):
    number = float(_parse_number(value))
    if not math.isfinite(number):
        raise BadValueError("cast")
    return number


def boolean(value):
    if (
        isinstance(value, str)
        and value.isascii()
        and value.lower() in ("true", "false")
    ):
        return value.lower() == "true"
    if not isinstance(value, bool):
        raise BadValueError("cast")
    return value


def timestamp(value):
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:[0-5]\d)"
    if not isinstance(value, str) or not re.fullmatch(pattern, value, re.A):
        raise BadValueError("cast")
    try:
        instant = datetime.fromisoformat(value).astimezone(UTC)
    except ValueError:
        raise BadValueError("cast") from None
    return instant.replace(microsecond=instant.microsecond // 1000 * 1000, tzinfo=None)


def listed(value):
    if not isinstance(value, list):
        raise BadValueError("cast")
    return value


def struct(value):
    if not isinstance(value, dict):
        raise BadValueError("cast")
    return value


def decimals(values):
    return [decimal(value) for value in values if value is not None]


def present(values):
    return [value for value in values if value is not None]


def exact_sum(values):
    result = Decimal(0)
    for value in present(values):
        result = EXACT_CONTEXT.add(result, value)
    return result


def quotient(dividend, divisor):
    """Divide and round half away from zero to 10 places; return ``None`` for a zero divisor."""
    if not divisor:
        return None
    ratio = Fraction(dividend) / Fraction(divisor)
    unscaled = math.floor(abs(ratio) * 10**10 + Fraction(1, 2))
    return Decimal(unscaled if ratio >= 0 else -unscaled).scaleb(-10, EXACT_CONTEXT)


def mean(values):
    values = present(values)
    return quotient(exact_sum(values), len(values))


def least(values):
    return min(present(values), default=None)


def greatest(values):
    return max(present(values), default=None)


def first(values):
    return next(iter(present(values)), None)


def last(values):
    return first(reversed(list(values)))


def group_by_key(rows, key_width=1):
    """Group rows by the first ``key_width`` columns, collecting each other column into a list."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[:key_width])].append(row[key_width:])
    return [(*key, *map(list, zip(*group_rows))) for key, group_rows in groups.items()]
