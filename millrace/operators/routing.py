"""Route accepted and rejected rows to separate outputs in a single pass over the input."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from millrace.functions.sqltext import (
    alias_expressions,
    quote_identifiers,
    quoted,
    passthrough_columns,
    when,
)
from millrace.operators.outcomes import Counters, Verdict

ROUTE_COLUMN = "route"
ACCEPTED = "accepted"
REJECTED = "rejected"


@dataclass(frozen=True)
class Quarantine:
    """Tags rows with a ``route`` column, so one write partitioned by it produces both tables.

    Attributes:
        reject_if: The SQL condition that marks a row as rejected.
        keys: The columns retained in both accepted and rejected rows.
        evidence: Diagnostic columns retained only in rejected rows, such as the input text and the
            rejection reason. All other columns are results, retained only in accepted rows.
    """

    reject_if: str
    keys: Sequence[str]
    evidence: Sequence[str] = ()

    def route(self, df: DataFrame, counters: Counters | None = None) -> DataFrame:
        """Add the ``route`` column. Rejected rows are counted as both failed and dropped."""
        verdict = Verdict(when(self.reject_if, quoted(REJECTED)), "SKIP")
        columns = passthrough_columns(df.columns)
        for name in columns.keys() - set(self.keys):
            keep_condition = verdict.failed if name in self.evidence else verdict.passes
            columns[name] = when(keep_condition, columns[name])
        columns[ROUTE_COLUMN] = f"coalesce({verdict.error}, {quoted(ACCEPTED)})"
        return verdict.counted(df, counters).selectExpr(*alias_expressions(columns))

    def accepted(self, routed_df: DataFrame) -> DataFrame:
        return routed_df.where(f"{ROUTE_COLUMN} = {quoted(ACCEPTED)}").drop(
            ROUTE_COLUMN, *self.evidence
        )

    def rejected(self, routed_df: DataFrame) -> DataFrame:
        rejected_df = routed_df.where(f"{ROUTE_COLUMN} = {quoted(REJECTED)}")
        return rejected_df.selectExpr(*quote_identifiers([*self.keys, *self.evidence]))
