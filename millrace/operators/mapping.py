"""Map records to named, typed fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import NullType

from millrace.errors import DefinitionError
from millrace.functions.casts import as_string, resolve_cast
from millrace.functions.records import Operand, expression
from millrace.functions.sqltext import (
    alias_expressions,
    case,
    coalesce_sql,
    named_struct,
    quoted,
    when,
)
from millrace.functions.values import RAW, Scope, Value, error_message
from millrace.operators.outcomes import Counters, Verdict, as_names, validate_choice
from millrace.operators.parsing import unreadable

MAP_MODES = ("FAIL", "SKIP", "NULL")
WHOLE_RECORD = "record"


@dataclass(frozen=True, eq=False)
class Field:
    """The definition of one output field.

    Attributes:
        expr: An expression or a field path.
        type: The name of a strict cast, or ``None`` to pass the value through unchanged.
        optional: Whether the value may be absent. An explicit null is always allowed.
    """

    expr: Operand
    type: str | None = None
    optional: bool = False

    def __post_init__(self):
        object.__setattr__(self, "expr", expression(self.expr))
        if self.type is not None:
            resolve_cast(self.type)

    def resolve(self, scope: Scope) -> Value:
        value = self.expr.resolve(scope)
        if self.type is not None:
            value = resolve_cast(self.type)(scope, value)
        elif isinstance(value.dtype, NullType):
            value = as_string(scope, value)
        if value.absent and not self.optional:
            missing_error = when(
                value.absent, error_message("missing", "a required field is absent")
            )
            value = replace(value, error=coalesce_sql(value.error, missing_error))
        return scope.settle(replace(value, origin=None)) if value.error else value


Fields = Mapping[str, Field | Operand]


def optional(expr: Operand, type: str | None = None) -> Field:
    """Create a field that evaluates to null when its value is absent."""
    return Field(expr, type, optional=True)


def resolve_fields(scope: Scope, fields: Fields) -> dict[str, Value]:
    if not fields:
        raise DefinitionError("a mapping needs at least one field")
    return {
        name: (field if isinstance(field, Field) else Field(field)).resolve(scope)
        for name, field in fields.items()
    }


def first_error(values: Mapping[str, Value]) -> str | None:
    """Build SQL for the first failing field's error message, prefixed with the field name."""
    return _first_error_message(
        [(name, value.error) for name, value in values.items() if value.error]
    )


def _first_error_message(errors: Sequence[tuple[str, str]]) -> str | None:
    return coalesce_sql(
        *(f"concat({quoted(f'field {name}: ')}, {error})" for name, error in errors)
    )


def _error_struct(name_sql: str, error_sql: str, **extra_fields: str) -> str:
    """Build an error struct from SQL expressions for the field name and the error."""
    reason = f"substring_index({error_sql}, ':', 1)"
    message = f"concat('field ', {name_sql}, ': ', {error_sql})"
    return named_struct(
        {"field": name_sql, "reason": reason, "message": message, **extra_fields}
    )


def _error_summary(scope: Scope, values: Mapping[str, Value]) -> str:
    errors = _field_errors(scope, values) or [(WHOLE_RECORD, "string(NULL)")]
    first_error_sql = scope.let(coalesce_sql(*(error for _, error in errors)))
    name = scope.let(
        case((f"{error} IS NOT NULL", quoted(name)) for name, error in errors)
    )
    failure_count = " + ".join(
        f"int({v.error} IS NOT NULL)" for v in values.values() if v.error
    )
    return when(
        f"{first_error_sql} IS NOT NULL",
        _error_struct(name, first_error_sql, failed_fields=failure_count or "0"),
    )


def _field_errors(scope: Scope, values: Mapping[str, Value]) -> list[tuple[str, str]]:
    """Return a row's possible errors as (field name, error SQL) pairs, in validation order."""
    errors = [(WHOLE_RECORD, unreadable(scope))]
    errors += [(name, value.error) for name, value in values.items()]
    return [(name, error) for name, error in errors if error]


def _build_verdict(scope: Scope, values: Mapping[str, Value], on_error: str) -> Verdict:
    on_error = validate_choice("on_error", on_error, *MAP_MODES)
    return Verdict(_first_error_message(_field_errors(scope, values)), on_error)


def map_verdict(scope: Scope, fields: Fields, on_error: str = "FAIL") -> Verdict:
    """Return the per-row verdict that ``map_records`` would apply."""
    return _build_verdict(scope, resolve_fields(scope, fields), on_error)


def map_records(
    df: DataFrame,
    fields: Fields,
    *,
    carry: str | Sequence[str] = (),
    keep_original: bool = False,
    on_error: str = "FAIL",
    error_column: str | None = None,
    counters: Counters | None = None,
) -> DataFrame:
    """Build each output record from named expressions, using strict casts.

    Args:
        fields: Mapping of output name to ``Field``, or to a bare expression for a required field
            with no cast.
        carry: Input columns to pass through before the output fields, such as a row ID.
        keep_original: Pass through every input field that is not replaced by an output field.
        on_error: How to handle a failing field: FAIL, SKIP the record, or set the field to NULL.
        error_column: Add a struct with the field, reason and message of the record's first error,
            plus a ``failed_fields`` count. Null for records without errors.
    """
    scope = Scope(df)
    values = resolve_fields(scope, fields)
    verdict = _build_verdict(scope, values, on_error)
    passthrough_names = df.columns if keep_original else as_names(carry)
    columns = scope.columns(name for name in passthrough_names if name not in fields)
    columns.update({name: value.sql for name, value in values.items()})
    if error_column:
        columns[error_column] = _error_summary(scope, values)
    return verdict.apply(scope.frame(), columns, counters)


def field_errors(
    df: DataFrame, fields: Fields, *, carry: str | Sequence[str] = ()
) -> DataFrame:
    """Return one row per mapping error, with the ``carry`` columns, field, reason and message.

    The reasons are 'missing', 'path', 'cast' and 'overflow'. A malformed record produces a
    single row, with the field 'record' and the reason 'unreadable'.
    """
    scope = Scope(df)
    errors = _field_errors(scope, resolve_fields(scope, fields)) or [
        (WHOLE_RECORD, "string(NULL)")
    ]
    error_structs = f"array({', '.join(_error_struct(quoted(name), error) for name, error in errors)})"
    row_errors = f"filter({error_structs}, _error -> _error.reason IS NOT NULL)"
    if RAW in scope.types:
        row_errors = f"slice({row_errors}, 1, IF({RAW} IS NULL, 1, {len(errors)}))"
    row_errors = when(
        f"{coalesce_sql(*(error for _, error in errors))} IS NOT NULL", row_errors
    )
    return scope.frame().selectExpr(
        *alias_expressions(scope.columns(as_names(carry))), f"inline({row_errors})"
    )
