"""Row-level error handling and row count metrics for operators."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from millrace.errors import DefinitionError, MillraceError
from millrace.functions.sqltext import alias_expressions, case, quote_identifiers, when

# Column names for an exploded element and its array index.
ITEM = "_item"
INDEX = "_index"

EVENT_QUEUE_TIMEOUT_MS = 600_000


def validate_choice(option: str, value: str, *allowed: str) -> str:
    """Validate an option against its allowed values, ignoring case, and return it uppercased."""
    if str(value).upper() not in allowed:
        raise DefinitionError(
            f"{option} must be one of {', '.join(allowed)}, not {value!r}"
        )
    return value.upper()


def as_names(columns: str | Sequence[str] | None) -> list[str]:
    """Normalize a column name, a sequence of names or ``None`` to a list."""
    return [columns] if isinstance(columns, str) else list(columns or ())


def require_batch(df: DataFrame, feature: str) -> None:
    if df.isStreaming:
        raise DefinitionError(
            f"{feature} needs a total order of rows, which a stream does not have"
        )


def _has_observed_metrics(observation: Observation) -> bool:
    """Return whether an action has reported the observed metrics.

    Metrics arrive asynchronously, so wait for Spark's listener bus to drain if necessary.
    """
    metrics_future = observation._jo.future()
    listener_bus = SparkSession.active()._jsc.sc().listenerBus()
    if not metrics_future.isCompleted():
        listener_bus.waitUntilEmpty(EVENT_QUEUE_TIMEOUT_MS)
    return metrics_future.isCompleted()


class Counters:
    """Row counts for one task, collected while its output is computed, without an extra pass.

    Use them for monitoring only: Spark double-counts a stage that is retried after executor loss.
    For streaming queries, the counts appear in each micro-batch's progress under the task name.
    """

    def __init__(self, task: str):
        self.task = task
        self._known: dict[str, int] = {}
        self._observations: dict[str, Observation] = {}

    def observe(self, df: DataFrame, counts: Mapping[str, str]) -> DataFrame:
        """Attach aggregate SQL expressions to a DataFrame as observed metrics."""
        columns = [expr(count) for count in alias_expressions(counts)]
        if df.isStreaming:
            return df.observe(self.task, *columns)
        name = f"counters-{uuid.uuid4().hex}"
        self._observations[name] = Observation(name)
        return df.observe(self._observations[name], *columns)

    def occur_in(self, plan: str) -> bool:
        """Return whether executing the query plan, given as text, produces these counts."""
        return bool(self._observations) and all(
            name in plan for name in self._observations
        )

    def note(self, **counts: int) -> None:
        """Record counts that are known before the output is computed."""
        self._known.update(counts)

    def result(self) -> dict[str, int]:
        """Return the counts from the first action on the task's output.

        A task that Spark pruned from the plan because it could produce no rows has no counts.

        Raises:
            MillraceError: If no action on the output has completed.
        """
        counts = dict(self._known)
        for observation in self._observations.values():
            if not _has_observed_metrics(observation):
                raise MillraceError(
                    f"{self.task} has no counts until its output is computed"
                )
            # PySpark cannot convert the empty metrics row of a pruned task.
            with suppress(Py4JJavaError):
                for name, count in observation.get.items():
                    counts[name] = counts.get(name, 0) + count
        return counts


@dataclass(frozen=True)
class Verdict:
    """An operator's per-row filtering and error handling, as SQL expressions.

    Attributes:
        error: The row's error message, or null. ``None`` if no row can fail.
        on_error: FAIL stops the job on a failed row, SKIP drops it, and any other mode keeps it.
        wanted: The filter predicate for rows without errors. ``None`` if they all pass.
        size: The number of output rows per passing row. ``None`` for exactly one.
    """

    error: str | None
    on_error: str
    wanted: str | None = None
    size: str | None = None

    @property
    def failed(self) -> str:
        return f"({self.error} IS NOT NULL)" if self.error else "false"

    @property
    def passes(self) -> str:
        predicate = f"coalesce({self.wanted}, false)" if self.wanted else "true"
        if self.error and self.on_error in ("FAIL", "SKIP"):
            return f"(NOT {self.failed} AND {predicate})"
        return (
            f"({self.failed} OR {predicate})"
            if self.error and self.wanted
            else predicate
        )

    def counts(self) -> dict[str, str]:
        """Return the aggregate SQL expressions for the task's counters."""
        counts = {
            "processed": "count(1)",
            "passed": f"count_if({self.passes})",
            "failed": f"count_if({self.failed})",
            "dropped": f"count_if(NOT {self.passes})",
        }
        if self.size:
            counts["emitted"] = f"coalesce(sum({when(self.passes, self.size)}), 0)"
        return counts

    def apply(
        self,
        df: DataFrame,
        columns: Mapping[str, str],
        counters: Counters | None = None,
    ) -> DataFrame:
        """Select the given columns from the rows that pass."""
        if self.passes == "true":
            return self.counted(df, counters).selectExpr(*alias_expressions(columns))
        return self.explode(df, "array(true)", columns, counters)

    def explode(
        self,
        df: DataFrame,
        array_sql: str,
        columns: Mapping[str, str],
        counters: Counters | None = None,
    ) -> DataFrame:
        """Explode an array for each passing row. Columns can reference ``ITEM`` and ``INDEX``.

        Rows are dropped by the generator rather than by a filter. Spark pushes a filter below its
        upstream projections and inlines their expressions, which would parse every record once
        per reference. A generator is not pushed down, and because it determines the row count,
        it raises its error even when no failing column is read.

        Making columns depend on the generator's output blocks pushdown of downstream filters. Only
        filters on passthrough columns can reach the scan, and only if no row can fail the job.
        """
        if self.passes != "true":
            can_raise = self.error and self.on_error == "FAIL"
            error_branches = (
                [(self.failed, f"raise_error({self.error})")] if can_raise else []
            )
            array_sql = case([*error_branches, (self.passes, array_sql)])
            unguarded = {
                ITEM,
                INDEX,
                *([] if can_raise else quote_identifiers(df.columns)),
            }
            guarded = {
                name: sql for name, sql in columns.items() if sql not in unguarded
            }
            columns = {
                **columns,
                **{name: when(f"{INDEX} >= 0", guarded[name]) for name in guarded},
            }
        explode_expr = f"posexplode({array_sql}) AS ({INDEX}, {ITEM})"
        return (
            self.counted(df, counters)
            .selectExpr("*", explode_expr)
            .selectExpr(*alias_expressions(columns))
        )

    def counted(self, df: DataFrame, counters: Counters | None) -> DataFrame:
        return counters.observe(df, self.counts()) if counters else df
