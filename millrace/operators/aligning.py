"""Join multiple inputs by row position, matching the i-th row of each."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.errors import DefinitionError, LengthMismatchError
from millrace.functions import variants
from millrace.functions.casts import as_variant
from millrace.functions.paths import input_prefix
from millrace.functions.records import Operand
from millrace.functions.sqltext import (
    alias_expressions,
    coalesce_sql,
    quote_identifiers,
    named_struct,
    quoted,
    when,
)
from millrace.functions.values import RAW, VARIANT, Scope, Value
from millrace.operators.filtering import filter_verdict
from millrace.operators.mapping import Fields, first_error, resolve_fields
from millrace.operators.outcomes import Counters, Verdict, as_names, validate_choice
from millrace.operators.parsing import unreadable
from millrace.operators.positions import RANGE_COLUMN, RowNumbering, RowOrder
from millrace.operators.skew import join_keys, estimate_row_bytes
from millrace.session import checkpoint_dataframe

log = logging.getLogger(__name__)

ZIP_MODES = ("FAIL", "SKIP", "KEEP")
SELECT_MODES = ("FAIL", "SKIP", "KEEP")
CONFLICT_MODES = ("FAIL", "LEFT", "RIGHT")
LENGTH_MODES = ("FAIL", "SKIP", "DROP")
ERROR = "_error"


def input_lengths(
    inputs: Sequence[DataFrame], within: str | Sequence[str] = ()
) -> DataFrame:
    """Count each input's rows per group: ``length1``, ``length2``, ..., ``ok``, ``message``."""
    order = RowOrder((), tuple(as_names(within)))
    counts = {f"length{n + 1}": f"count_if(_input = {n})" for n in range(len(inputs))}
    grouped = order.keys_of(inputs).groupBy(*quote_identifiers(order.within))
    lengths_df = grouped.agg(*map(expr, alias_expressions(counts)))
    all_equal = " AND ".join(f"length1 = {name}" for name in counts)
    template = ", ".join(f"input{n + 1}=%d" for n in range(len(inputs)))
    message = f"format_string('inputs must have same length: {template}', {', '.join(counts)})"
    status_columns = {"ok": all_equal, "message": when(f"NOT ({all_equal})", message)}
    return lengths_df.selectExpr("*", *alias_expressions(status_columns))


@dataclass(frozen=True)
class _LengthCheckResult:
    """The result of comparing row counts across inputs.

    Attributes:
        unequal: The ``input_lengths`` rows for groups with mismatched lengths.
        example: A sample error message from one mismatched group.
    """

    unequal: DataFrame
    rows: int
    unequal_groups: int
    unequal_bytes: int | None
    example: str | None

    @classmethod
    def of(cls, inputs: Sequence[DataFrame], order: RowOrder) -> _LengthCheckResult:
        lengths_df = input_lengths(inputs, order.within)
        if order.within:
            lengths_df = checkpoint_dataframe(lengths_df)
        stats_df = lengths_df.selectExpr(
            f"coalesce(sum({' + '.join(f'length{n + 1}' for n in range(len(inputs)))}), 0)",
            "count_if(NOT ok)",
            f"sum({when('NOT ok', estimate_row_bytes(order.within))})",
            "min(message)",
        )
        return cls(lengths_df.where("NOT ok"), *stats_df.collect()[0])

    def equal_groups(self, df: DataFrame, order: RowOrder) -> DataFrame:
        """Filter out groups with mismatched lengths."""
        if not order.within:
            return df.where("false")
        mismatched_keys_df = self.unequal.select(*quote_identifiers(order.within))
        return join_keys(
            df, mismatched_keys_df, "left_anti", order.order_by, self.unequal_bytes
        )


def _prefix_columns(
    number: int, df: DataFrame, names: Sequence[str], **keys: str
) -> DataFrame:
    """Select the key expressions, followed by the input's fields renamed with its prefix."""
    scope = Scope(df)
    fields = {
        input_prefix(number) + name: sql for name, sql in scope.columns(names).items()
    }
    return scope.frame().selectExpr(*alias_expressions({**keys, **fields}))


@dataclass(frozen=True)
class Alignment:
    """Inputs joined by position: the key columns, followed by each input's prefixed fields.

    Attributes:
        refused: The ``input_lengths`` rows for groups dropped due to a length mismatch, or
            ``None`` if lengths were not compared.
        counts: Counter values known before any rows are merged.
    """

    frame: DataFrame
    keys: list[str]
    fields: dict[int, list[str]]
    refused: DataFrame | None = None
    counts: Mapping[str, int] | None = None

    def stored(self) -> Alignment:
        """Return a checkpointed copy that multiple merges can reuse without recomputation."""
        return replace(self, frame=checkpoint_dataframe(self.frame))

    def zip(
        self,
        on_conflict: str = "FAIL",
        on_error: str = "FAIL",
        counters: Counters | None = None,
    ) -> DataFrame:
        """Merge the records at each position; see ``zip_records``."""
        on_conflict = validate_choice("on_conflict", on_conflict, *CONFLICT_MODES)
        on_error = validate_choice("on_error", on_error, *ZIP_MODES)
        scope = Scope(self.frame)
        columns = self._merged(
            scope, sorted(self.fields, reverse=on_conflict == "RIGHT")
        )
        conflict_error = self._conflict(scope) if on_conflict == "FAIL" else None
        error = coalesce_sql(self._unreadable(scope), conflict_error)
        verdict = Verdict(error and scope.let(error), on_error)
        if on_error == "KEEP":
            columns[ERROR] = verdict.error or "string(NULL)"
        return self._finish(scope, verdict, columns, counters)

    def select(
        self,
        where: Operand = None,
        fields: Fields | None = None,
        keep_input_fields: Sequence[int] = (),
        on_error: str = "FAIL",
        counters: Counters | None = None,
    ) -> DataFrame:
        """Filter and project the records at each position; see ``select_records``."""
        on_error = validate_choice("on_error", on_error, *SELECT_MODES)
        if unknown_inputs := set(keep_input_fields) - self.fields.keys():
            raise DefinitionError(
                f"keep_input_fields: {unknown_inputs} is not within 1..{len(self.fields)}"
            )
        input_scope = Scope(self.frame)
        merged_columns = self._merged(input_scope, sorted(self.fields, reverse=True))
        select_exprs = alias_expressions(
            {**input_scope.columns(input_scope.types), **merged_columns}
        )
        scope = _MergedScope(input_scope.frame().selectExpr(*select_exprs))
        columns = record_columns = scope.columns(merged_columns)

        verdict = Verdict(None, on_error)
        if where is not None:
            verdict = filter_verdict(scope, where, on_error)
        verdict = replace(
            verdict, error=coalesce_sql(self._unreadable(scope), verdict.error)
        )
        if fields is not None:
            values = resolve_fields(scope, fields)
            field_error = first_error(values)
            if field_error and verdict.wanted:
                field_error = when(verdict.wanted, field_error)
            verdict = replace(verdict, error=coalesce_sql(verdict.error, field_error))
            columns = self._merged(scope, list(reversed(keep_input_fields)))
            columns.update({name: value.sql for name, value in values.items()})
            if on_error == "KEEP":
                has_error = scope.let(verdict.failed)
                projected = {
                    name: when(f"NOT {has_error}", sql) for name, sql in columns.items()
                }
                columns = {
                    "kept": has_error,
                    **projected,
                    "raw": when(has_error, named_struct(record_columns)),
                }
        return self._finish(scope, verdict, columns, counters)

    def _finish(
        self,
        scope: Scope,
        verdict: Verdict,
        columns: Mapping[str, str],
        counters: Counters | None,
    ) -> DataFrame:
        if counters and self.counts:
            counters.note(**self.counts)
        return verdict.apply(
            scope.frame(), {**scope.columns(self.keys), **columns}, counters
        )

    def _merged(self, scope: Scope, precedence: Sequence[int]) -> dict[str, str]:
        """Merge inputs, taking each field from the first input that has it, even if it is null."""
        names = [name for number in sorted(precedence) for name in self.fields[number]]
        columns = {
            name: self._winner(scope, name, precedence) for name in names if name != RAW
        }
        if raw_columns := [
            self._raw(scope, n) for n in precedence if RAW in self.fields[n]
        ]:
            columns[RAW] = reduce(variants.merge_objects, raw_columns)
        return columns

    def _unreadable(self, scope: Scope) -> str | None:
        """Build the error SQL for rows where an input retained a malformed record."""
        return coalesce_sql(
            *(unreadable(scope, input_prefix(number)) for number in self.fields)
        )

    def _conflict(self, scope: Scope) -> str | None:
        """Build the error SQL that reports a field present in more than one input."""
        conflicts = []
        for left, right in combinations(self.fields, 2):
            for name in dict.fromkeys(self.fields[left] + self.fields[right]):
                absent_checks = [
                    scope.field(name, input_prefix(n)).absent for n in (left, right)
                ]
                if name != RAW and "true" not in absent_checks:
                    in_both = " AND ".join(
                        f"NOT {absent or 'false'}" for absent in absent_checks
                    )
                    conflicts.append(when(in_both, quoted(name)))
            if RAW in self.fields[left] and RAW in self.fields[right]:
                left_map, right_map = (
                    variants.entries(self._raw(scope, n)) for n in (left, right)
                )
                conflicts.append(
                    f"array_min(array_intersect(map_keys({left_map}), map_keys({right_map})))"
                )
        name = coalesce_sql(*conflicts)
        return name and f"concat('conflict: two inputs have the field ', {name})"

    def _raw(self, scope: Scope, number: int) -> str:
        return scope.column(input_prefix(number) + RAW)

    def _winner(self, scope: Scope, name: str, precedence: Sequence[int]) -> str:
        """Resolve a field by precedence, keeping its type unless a schemaless input may override it."""
        candidates = []
        for number in precedence:
            value = scope.field(name, input_prefix(number))
            if value.is_variant:
                candidates.append(value.sql)
            elif not value.absent:
                fallbacks = [as_variant(scope, value).sql, variants.JSON_NULL]
                return (
                    coalesce_sql(*candidates, *fallbacks) if candidates else value.sql
                )
        return coalesce_sql(*candidates)


class _MergedScope(Scope):
    """Resolves schemaless fields directly from the inputs to avoid merging entire records."""

    def field(self, name: str, prefix: str = "") -> Value:
        prefixes = [
            column.removesuffix(RAW)
            for column in self.types
            if column.endswith(f".{RAW}")
        ]
        if prefix or name in self.types or len(prefixes) < 2:
            return super().field(name, prefix)
        coalesced = self.let(
            coalesce_sql(*(self.field(name, p).sql for p in reversed(prefixes)))
        )
        return Value(coalesced, VARIANT, absent=f"({coalesced} IS NULL)")


def align_records(
    inputs: Sequence[DataFrame],
    order_by: str | Sequence[str],
    *,
    within: str | Sequence[str] = (),
    position: str = "pos",
    on_length_mismatch: str = "FAIL",
) -> Alignment:
    """Join the inputs by row position; see ``zip_records`` for the arguments.

    Each input's fields are shuffled once. Everything else is computed from the key columns.
    """
    on_mismatch = validate_choice(
        "on_length_mismatch", on_length_mismatch, *LENGTH_MODES
    )
    order = RowOrder.of(order_by, within)
    fields = {
        number: [name for name in df.columns if name not in order.columns]
        for number, df in enumerate(inputs, start=1)
    }
    if any(position in names for names in fields.values()):
        raise DefinitionError(
            f"an input has a field {position!r}; name the position otherwise"
        )
    length_check = (
        None if on_mismatch == "SKIP" else _LengthCheckResult.of(inputs, order)
    )
    mismatch_count = length_check.unequal_groups if length_check else 0
    if mismatch_count and on_mismatch == "FAIL":
        raise LengthMismatchError(length_check.example)
    numberings = RowNumbering.by_positions(
        inputs, order, length_check and length_check.rows
    )
    if mismatch_count:
        log.warning(
            "refused %d group(s) of unequal lengths; in one, %s",
            mismatch_count,
            length_check.example,
        )
        inputs = [length_check.equal_groups(df, order) for df in inputs]

    join_columns = {"_position": "_position", RANGE_COLUMN: RANGE_COLUMN}
    if order.within:
        # Wrap the group key in a struct to make the join null-safe.
        join_columns["_group"] = named_struct(order.group)
    numbered_dfs = [
        _prefix_columns(
            number, numbering.apply(df, "_position"), fields[number], **join_columns
        )
        for number, df, numbering in zip(fields, inputs, numberings)
    ]
    # Each side has as many rows as the result, so avoid a broadcast even if it compresses well.
    scope = Scope(
        reduce(
            lambda left, right: left.join(right.hint("merge"), list(join_columns)),
            numbered_dfs,
        )
    )
    keys = {
        name: f"_group.{group_field}"
        for name, group_field in zip(order.within, order.group)
    }
    keys[position] = "_position"
    columns = {
        **keys,
        **scope.columns(name for name in scope.types if name not in join_columns),
    }
    aligned_df = scope.frame().selectExpr(*alias_expressions(columns))
    counts = {"refused_groups": mismatch_count} if on_mismatch == "DROP" else None
    return Alignment(
        aligned_df, list(keys), fields, length_check and length_check.unequal, counts
    )


def zip_records(
    inputs: Sequence[DataFrame],
    order_by: str | Sequence[str],
    *,
    within: str | Sequence[str] = (),
    position: str = "pos",
    on_conflict: str = "FAIL",
    on_length_mismatch: str = "FAIL",
    on_error: str = "FAIL",
    counters: Counters | None = None,
) -> DataFrame:
    """Merge the i-th records of two or more inputs into a single record.

    Prefer parsing JSON inputs with ``on_error="KEEP"``. A malformed line then keeps its position
    and is reported as an error here, and the initial row count does not require parsing.

    Args:
        order_by: The sort columns of each input. They are used only for ordering, not merged.
        within: Grouping columns, such as an export ID. Each group is aligned independently.
        on_conflict: How to handle a field present in two inputs: use the LEFT or RIGHT value, or
            treat the row as an error with FAIL.
        on_length_mismatch: FAIL before anything is merged, SKIP the rows beyond the shortest
            input, or DROP the whole group.
        on_error: How to handle a conflicting or malformed row: FAIL, SKIP, or KEEP it. With KEEP,
            the first input takes precedence and the message goes in an extra ``_error`` column.
    """
    if len(inputs) < 2:
        raise DefinitionError("a zip needs at least two inputs")
    alignment = align_records(
        inputs,
        order_by,
        within=within,
        position=position,
        on_length_mismatch=on_length_mismatch,
    )
    return alignment.zip(on_conflict, on_error, counters)


def select_records(
    inputs: Sequence[DataFrame],
    order_by: str | Sequence[str] = (),
    *,
    within: str | Sequence[str] = (),
    position: str = "pos",
    where: Operand = None,
    fields: Fields | None = None,
    keep_input_fields: Sequence[int] = (),
    on_length_mismatch: str = "FAIL",
    on_error: str = "FAIL",
    counters: Counters | None = None,
) -> DataFrame:
    """Align inputs by position, then filter and project them in a single pass.

    Expressions can reference the merged record, where later inputs take precedence, or individual
    inputs as ``$1``, ``$2`` and so on. See ``zip_records`` for the alignment arguments.

    Args:
        order_by: May be omitted for a single input, in which case no position column is added.
        where: The filter condition. By default all rows pass.
        fields: The projection. Defaults to the merged record.
        keep_input_fields: 1-based indexes of the inputs whose fields the projection starts from.
        on_error: How to handle an error in the condition or a field: FAIL, SKIP, or KEEP the
            merged record. A kept record does not match the projected schema, so with ``fields``
            it is returned in an extra ``raw`` struct column, flagged by a ``kept`` column, and
            its projected fields are null.
    """
    if not inputs:
        raise DefinitionError("a select needs at least one input")
    if len(inputs) == 1 and not order_by:
        alignment = Alignment(
            _prefix_columns(1, inputs[0], inputs[0].columns), [], {1: inputs[0].columns}
        )
    else:
        options = {
            "within": within,
            "position": position,
            "on_length_mismatch": on_length_mismatch,
        }
        alignment = align_records(inputs, order_by, **options)
    return alignment.select(where, fields, keep_input_fields, on_error, counters)
