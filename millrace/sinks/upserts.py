"""A persisted table maintained through incremental upserts."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.functions.sqltext import quote_identifier, quote_identifiers
from millrace.operators.outcomes import as_names
from millrace.sinks.runs import Run


class MergedTable:
    """A merge-on-read table with one row per key, built from numbered increments.

    Each increment is written as a delta layer containing only the changed keys. A layer is
    compacted together with all newer layers only once their combined row count reaches its own.
    Write volume therefore scales with the changes rather than the table size, and the number of
    layers grows logarithmically. Every merge creates a new output version, so an interrupted merge
    leaves the previous table readable.

    Args:
        keys: The merge key columns.
        combine: Maps each non-key column to the SQL aggregate that merges rows with the same key.
            It may reference ``_increment``, the number of the increment a row came from.
        max_layers: How many similarly sized layers may accumulate before compaction.
        keep_versions: How many recent versions to retain. Layers written by this run are deleted
            once no retained version references them. Defaults to all; see also ``obsolete``.
    """

    def __init__(
        self,
        run: Run,
        name: str,
        keys: str | Sequence[str],
        combine: Mapping[str, str],
        max_layers: int = 8,
        keep_versions: int | None = None,
    ):
        self.run, self.name = run, name
        self._keys = as_names(keys)
        self._combine = combine
        self._max_layers = max_layers
        self._current = run.latest(name)
        self._keep_versions, self._readable = keep_versions, deque([self._layers()])

    @property
    def last_increment(self) -> int | None:
        """The number of the last merged increment, or ``None`` before the first merge."""
        return self._current.notes["increment"] if self._current else None

    def merge(self, updates_df: DataFrame, increment: int) -> bool:
        """Upsert a batch with at most one row per key. Skip a replayed increment, returning False."""
        if self._current and increment <= self.last_increment:
            return False
        layer_df = updates_df.selectExpr("*", f"{increment}L AS _increment")
        layers = self._layers()
        to_compact = _select_layers_to_compact(layers, self._max_layers)
        if to_compact:
            layer_df = self._fold(self._current.read(to_compact).unionByName(layer_df))
        retained = {
            path.rpartition("/")[2]: n
            for path, n in layers.items()
            if path not in to_compact
        }
        notes = {"increment": increment, "beneath": retained}
        self._current = self.run.store(
            self.name, layer_df, notes=notes, after=self._current
        )
        self._expire()
        return True

    def read(self) -> DataFrame:
        """Read the current snapshot. Requires at least one merged increment, which may be empty."""
        df = self._current.read(list(self._layers()))
        return (self._fold(df) if len(self._layers()) > 1 else df).drop("_increment")

    def obsolete(self) -> list[str]:
        """List the version paths, from any run, that the current snapshot no longer references."""
        return [
            path for path in self.run.versions(self.name) if path not in self._layers()
        ]

    def _layers(self) -> dict[str, int]:
        """Return each layer's row count keyed by path, oldest first."""
        if not self._current:
            return {}
        table_dir = self._current.path.rpartition("/")[0]
        older_layers = {
            f"{table_dir}/{name}": n
            for name, n in self._current.notes["beneath"].items()
        }
        return {**older_layers, self._current.path: self._current.rows}

    def _expire(self) -> None:
        if self._keep_versions is None:
            return
        self._readable.append(self._layers())
        while len(self._readable) > max(self._keep_versions, 1):
            for path in self._readable.popleft().keys() - self._readable[0].keys():
                self.run.discard(path)

    def _fold(self, df: DataFrame) -> DataFrame:
        agg_sql = {**self._combine, "_increment": "max(_increment)"}
        agg_cols = (
            expr(sql).cast(df.schema[n].dataType).alias(n) for n, sql in agg_sql.items()
        )
        return df.groupBy(*quote_identifiers(self._keys)).agg(*agg_cols)


def _select_layers_to_compact(layers: Mapping[str, int], min_layers: int) -> list[str]:
    """Return the paths of the layers to compact, or an empty list if fewer than ``min_layers``.

    Selects the oldest layer with no more rows than all newer layers combined, plus those layers.
    """
    paths, sizes = list(layers), list(layers.values())
    candidates = (
        i for i in range(len(paths) - min_layers + 1) if sizes[i] <= sum(sizes[i + 1 :])
    )
    return paths[next(candidates, len(paths)) :]


def latest_value(column: str) -> str:
    """Build a SQL aggregate that keeps the latest non-null value by increment."""
    value = quote_identifier(column)
    return f"max_by({value}, _increment) FILTER (WHERE {value} IS NOT NULL)"


def earliest_value(column: str) -> str:
    """Build a SQL aggregate that keeps the earliest non-null value by increment."""
    value = quote_identifier(column)
    return f"min_by({value}, _increment) FILTER (WHERE {value} IS NOT NULL)"
