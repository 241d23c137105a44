"""Filter records by a condition."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from millrace.functions.records import Operand, pushdown_predicate, to_boolean
from millrace.functions.sqltext import alias_expressions, coalesce_sql
from millrace.functions.values import RAW, Scope, Value, error_message
from millrace.operators.outcomes import Counters, Verdict, validate_choice

FILTER_MODES = ("FAIL", "SKIP", "KEEP")


def filter_verdict(scope: Scope, where: Operand, on_error: str = "FAIL") -> Verdict:
    """Return the per-row verdict that ``filter_records`` would apply."""
    return _build_verdict(scope, to_boolean(where).resolve(scope), on_error)


def _build_verdict(scope: Scope, condition: Value, on_error: str) -> Verdict:
    on_error = validate_choice("on_error", on_error, *FILTER_MODES)
    error_sql = coalesce_sql(
        condition.error, error_message("null", "it is neither true nor false")
    )
    condition = scope.settle(
        replace(condition, error=f"concat('condition: ', {error_sql})")
    )
    return Verdict(condition.error, on_error, wanted=condition.sql)


def _can_push_down(filtered_df: DataFrame) -> bool:
    """Return whether the filter can be pushed down to the scan.

    Pushing down a filter on derived columns would only recompute them.
    """
    plan = filtered_df._jdf.queryExecution().analyzed()
    return plan.references().subsetOf(plan.collectLeaves().head().outputSet())


def filter_records(
    df: DataFrame,
    where: Operand,
    *,
    on_error: str = "FAIL",
    failed_column: str | None = None,
    counters: Counters | None = None,
) -> DataFrame:
    """Return the records that satisfy a condition, unchanged.

    Unlike in SQL, a null condition is an error. A non-boolean condition is also an error.

    A condition on typed columns is pushed down to the scan to prune the rows and partitions for
    which it is false. Counters disable predicate pushdown because they must observe every row.

    Args:
        on_error: How to handle a condition error: FAIL, SKIP the record as SQL would, or KEEP it.
        failed_column: Add a boolean column that flags the records kept despite an error.
    """
    scope = Scope(df)
    condition = to_boolean(where).resolve(scope)
    verdict = _build_verdict(scope, condition, on_error)
    columns = scope.columns(df.columns)
    if failed_column:
        columns[failed_column] = verdict.failed
    skip_errors = verdict.on_error == "SKIP"
    input_df = scope.frame()
    predicate = (
        (condition.holds or condition.sql)
        if skip_errors
        else pushdown_predicate(condition)
    )
    if not counters and RAW not in scope.types and not scope.needs_helpers(predicate):
        filtered_df = input_df.where(predicate)
        if skip_errors:
            return filtered_df.selectExpr(*alias_expressions(columns))
        if _can_push_down(filtered_df):
            input_df = filtered_df
    return verdict.apply(input_df, columns, counters)
