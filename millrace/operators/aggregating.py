"""Group records and compute strictly typed aggregates in a single shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.errors import DefinitionError
from millrace.functions.aggregates import Aggregate, Group
from millrace.functions.casts import resolve_cast
from millrace.functions.records import Operand
from millrace.functions.sqltext import (
    alias_expressions,
    coalesce_sql,
    quote_identifiers,
    when,
)
from millrace.functions.values import Scope, Value
from millrace.operators.mapping import first_error, optional, resolve_fields
from millrace.operators.outcomes import (
    Counters,
    Verdict,
    as_names,
    validate_choice,
    require_batch,
)

AGGREGATE_MODES = ("FAIL", "SKIP", "NULL")
KEY_MODES = ("FAIL", "SKIP")

GroupKeys = str | Sequence[str] | Mapping[str, Operand]


def resolve_group_keys(scope: Scope, group_by: GroupKeys) -> dict[str, Value]:
    """Resolve the group keys by output name. A bare field path is used as its own output name."""
    if not isinstance(group_by, Mapping):
        group_by = {path: path for path in as_names(group_by)}
    if not group_by:
        raise DefinitionError("an aggregation needs at least one group key")
    return resolve_fields(
        scope, {name: optional(key) for name, key in group_by.items()}
    )


def to_groupable_sql(key: Value) -> str:
    """Return a key's grouping SQL. Spark cannot group by variants, so they use canonical JSON."""
    return when(key.present, f"to_json({key.sql})") if key.is_variant else key.sql


def _resolve_arguments(
    scope: Scope, aggregates: Mapping[str, Aggregate]
) -> dict[str, Value]:
    if not aggregates:
        raise DefinitionError("an aggregation needs at least one aggregate")
    return resolve_fields(
        scope, {name: optional(agg.argument) for name, agg in aggregates.items()}
    )


def aggregate_verdict(
    scope: Scope, aggregates: Mapping[str, Aggregate], on_error: str = "FAIL"
) -> Verdict:
    """Return the per-row verdict that ``aggregate_records`` would apply."""
    on_error = validate_choice("on_error", on_error, *AGGREGATE_MODES)
    return Verdict(first_error(_resolve_arguments(scope, aggregates)), on_error)


def _nullify_after_errors(arguments: Mapping[str, Value]) -> dict[str, Value]:
    """Set each argument to null in rows where an earlier argument failed."""
    masked, prior_errors = {}, []
    for name, value in arguments.items():
        sql = (
            when(f"{coalesce_sql(*prior_errors)} IS NULL", value.sql)
            if prior_errors
            else value.sql
        )
        masked[name] = replace(value, sql=sql)
        prior_errors += [value.error] if value.error else []
    return masked


class _ColumnRegistry(dict):
    """Maps generated column names to deduplicated SQL expressions."""

    def __init__(self, prefix: str):
        super().__init__()
        self._prefix = prefix

    def add(self, sql: str) -> str:
        name = next(
            (alias for alias in self if self[alias] == sql),
            f"{self._prefix}{len(self)}",
        )
        self[name] = sql
        return name


def aggregate_records(
    df: DataFrame,
    group_by: GroupKeys,
    aggregates: Mapping[str, Aggregate],
    *,
    order_by: str | Sequence[str] | None = None,
    on_error: str = "FAIL",
    on_key_error: str = "FAIL",
    counters: Counters | None = None,
) -> DataFrame:
    """Aggregate to one record per group. Null and absent keys are grouped together.

    Args:
        group_by: Field paths, or a mapping of output name to key expression.
        aggregates: Mapping of output name to a function from ``millrace.functions.aggregates``.
        order_by: The sort columns, required by ``first`` and ``last``.
        on_error: FAIL stops the job. SKIP excludes an invalid record from the failing aggregate
            and all aggregates defined after it, and drops any group whose result fails. NULL sets
            only the failing aggregate to null for that group.
        on_key_error: How to handle a record with an invalid key: FAIL, or SKIP it before grouping.
    """
    on_error = validate_choice("on_error", on_error, *AGGREGATE_MODES)
    on_key_error = validate_choice("on_key_error", on_key_error, *KEY_MODES)
    scope = Scope(df)
    keys = resolve_group_keys(scope, group_by)
    arguments = _resolve_arguments(scope, aggregates)
    if on_error == "SKIP":
        arguments = _nullify_after_errors(arguments)

    # Per-row expressions evaluated before the shuffle, and the aggregates computed over them.
    input_exprs = _ColumnRegistry("_input")
    agg_exprs = _ColumnRegistry("_fold")
    needs_order = any(aggregate.needs_order for aggregate in aggregates.values())
    group = Group(
        agg_exprs.add,
        input_exprs.add(_row_order(df, order_by)) if needs_order else None,
    )
    key_columns = {
        name: input_exprs.add(to_groupable_sql(key)) for name, key in keys.items()
    }
    results = {}
    for name, argument in arguments.items():
        column = Value(input_exprs.add(argument.sql), argument.dtype)
        results[name] = aggregates[name].fold(group, column)
        if on_error == "NULL" and argument.error:
            all_valid = agg_exprs.add(
                f"bool_and({input_exprs.add(f'{argument.error} IS NULL')})"
            )
            results[name] = replace(
                results[name], sql=when(all_valid, results[name].sql)
            )

    key_verdict = Verdict(first_error(keys), on_key_error)
    value_verdict = Verdict(first_error(arguments), on_error)
    input_df = _filter_input_rows(
        scope.frame(), input_exprs, key_verdict, value_verdict, counters
    )
    aggregated_df = input_df.groupBy(*dict.fromkeys(key_columns.values())).agg(
        *map(expr, alias_expressions(agg_exprs))
    )
    for name, key in keys.items():
        if key.is_variant:
            key_columns[name] = f"parse_json({key_columns[name]})"
    return _finalize_groups(
        aggregated_df, key_columns, aggregates, results, on_error, counters
    )


def _row_order(df: DataFrame, order_by: str | Sequence[str] | None) -> str:
    require_batch(df, "first or last")
    if not order_by:
        raise DefinitionError(
            "first and last need order_by, since a table has no row order"
        )
    return f"struct({', '.join(quote_identifiers(as_names(order_by)))})"


def _filter_input_rows(
    df: DataFrame,
    input_exprs: Mapping[str, str],
    key_verdict: Verdict,
    value_verdict: Verdict,
    counters: Counters | None,
) -> DataFrame:
    """Return the rows to group. Rows with skipped values are kept so their groups still appear."""
    if counters:
        counts = {
            "processed": "count(1)",
            "failed": f"count_if({key_verdict.failed} OR {value_verdict.failed})",
            "dropped": f"count_if(NOT ({key_verdict.passes} AND {value_verdict.passes}))",
        }
        df = counters.observe(df, counts)
    if value_verdict.error and value_verdict.on_error == "FAIL":
        fatal_errors = [key_verdict.error] if key_verdict.on_error == "FAIL" else []
        fatal_errors.append(when(key_verdict.passes, value_verdict.error))
        return Verdict(
            coalesce_sql(*fatal_errors), "FAIL", wanted=key_verdict.passes
        ).apply(df, input_exprs)
    return key_verdict.apply(df, input_exprs)


def _finalize_groups(
    aggregated_df: DataFrame,
    keys: Mapping[str, str],
    aggregates: Mapping[str, Aggregate],
    results: Mapping[str, Value],
    on_error: str,
    counters: Counters | None,
) -> DataFrame:
    """Cast the aggregate results and apply ``on_error`` to groups whose result fails."""
    scope, typed_results = Scope(aggregated_df), {}
    for name, result in results.items():
        type_name = aggregates[name].type
        typed_results[name] = (
            resolve_cast(type_name)(scope, result) if type_name else result
        )
    verdict = Verdict(first_error(typed_results), on_error)
    aggregated_df = scope.frame()
    if counters and not aggregated_df.isStreaming:
        counts = verdict.counts()
        counts = {
            "groups": counts["passed"],
            "failed": counts["failed"],
            "dropped": counts["dropped"],
        }
        aggregated_df = counters.observe(aggregated_df, counts)
    return verdict.apply(
        aggregated_df,
        {**keys, **{name: value.sql for name, value in typed_results.items()}},
    )
