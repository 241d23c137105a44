"""Data quality profiling: per-field statistics and dry-run task metrics."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, zeroifnull

from millrace.functions import variants
from millrace.functions.casts import resolve_cast
from millrace.functions.sqltext import (
    alias_expressions,
    quote_identifiers,
    named_struct,
    quoted,
    when,
)
from millrace.functions.values import RAW, Scope
from millrace.operators.aggregating import (
    GroupKeys,
    resolve_group_keys,
    to_groupable_sql,
)
from millrace.operators.outcomes import Verdict, as_names
from millrace.session import checkpoint_dataframe

PROFILED_CASTS = ("INT", "DECIMAL", "BOOLEAN", "TIMESTAMP", "LIST", "STRUCT")


def profile_fields(df: DataFrame, casts: Sequence[str] = PROFILED_CASTS) -> DataFrame:
    """Count missing, null and castable values for each top-level field of schemaless records.

    The output columns are field, n_absent, n_null, n_values and one ``n_<cast>`` per cast. The
    input is scanned once: each record is counted under its first key, and those counts are summed
    to get the total record count.
    """
    explode_sql = f"posexplode_outer({variants.entries(RAW)}) AS (place, field, member)"
    scope = Scope(df.selectExpr(explode_sql))
    field_value = scope.field("member")
    field_conditions = {
        "n_null": "is_variant_null(member)",
        "n_values": field_value.present,
    }
    for name in casts:
        field_conditions[f"n_{name.lower()}"] = (
            f"{resolve_cast(name)(scope, field_value).sql} IS NOT NULL"
        )
    conditions = {"n_records": "coalesce(place, 0) = 0", **field_conditions}
    count_exprs = alias_expressions(
        {name: f"count_if({condition})" for name, condition in conditions.items()}
    )
    stats_df = checkpoint_dataframe(
        scope.frame().groupBy("field").agg(*map(expr, count_exprs))
    )
    total_records = stats_df.agg(F.sum("n_records")).scalar()
    absent_count = (total_records - col("n_null") - col("n_values")).alias("n_absent")
    return stats_df.where("field IS NOT NULL").select(
        "field", absent_count, *field_conditions
    )


@dataclass(frozen=True, eq=False)
class Audit:
    """A task to dry-run, collecting row counts without producing its output.

    Attributes:
        verdict: An operator's verdict function with all arguments bound except the scope.
        group_by: The group keys, if the task emits one record per group.
    """

    verdict: Callable[[Scope], Verdict]
    group_by: GroupKeys | None = None

    def effect(self, scope: Scope) -> str:
        """Return SQL for a row's outcome: its status, and its ``rows`` count or ``group`` key."""
        verdict = self.verdict(scope)
        row_count = when(verdict.passes, verdict.size or "1")
        group_key = "string(NULL)"
        if self.group_by is not None:
            keys = {
                name: to_groupable_sql(key)
                for name, key in resolve_group_keys(scope, self.group_by).items()
            }
            row_count = "0"
            group_key = f"to_json({named_struct(keys)})"
        status_flags = {"failed": verdict.failed, "dropped": f"NOT {verdict.passes}"}
        return named_struct({**status_flags, "rows": row_count, "group": group_key})


def audit_tasks(
    df: DataFrame, by: str | Sequence[str], tasks: Mapping[str, Audit]
) -> DataFrame:
    """Compute exact processed, failed, dropped and emitted counts per task and ``by`` value.

    All tasks are evaluated in a single pass. Unreadable rows are excluded from every count, but
    their ``by`` value still appears in the output.
    """
    scope = Scope(df)
    by = quote_identifiers(as_names(by))
    is_readable = f"{RAW} IS NOT NULL" if RAW in scope.types else "true"
    task_outcomes = ", ".join(
        named_struct(
            {"task": quoted(name), "effect": when(is_readable, task.effect(scope))}
        )
        for name, task in tasks.items()
    )
    outcomes_df = scope.frame().selectExpr(*by, f"inline(array({task_outcomes}))")
    return outcomes_df.groupBy(*by, "task").agg(
        count("effect").alias("processed"),
        count_if("effect.failed").alias("failed"),
        count_if("effect.dropped").alias("dropped"),
        (zeroifnull(F.sum("effect.rows")) + count_distinct("effect.group")).alias(
            "emitted"
        ),
    )
