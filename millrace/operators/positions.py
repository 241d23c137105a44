"""Assign consecutive row positions without a single-partition window.

``row_number`` over a whole table, or over one large group, runs in a single task. This module
range-partitions the rows at sampled sort keys, numbers each range in parallel, and offsets each
range by the number of preceding rows. Computing the ranges reads only the key columns, and the full
rows are shuffled once. A large group simply spans multiple ranges.

Inputs to be joined by position are each split at their own keys for a shared set of positions. A
range then covers the same positions in every input, so the join needs no additional shuffle.

The range boundaries are literals in the query plan, so a row's position depends only on the data.
Nothing is cached, and a task retried after executor loss produces the same positions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from millrace.errors import DefinitionError, TiedOrderError
from millrace.functions.sqltext import (
    alias_expressions,
    quote_identifiers,
    named_struct,
    options,
    quoted,
    when,
)
from millrace.functions.values import Scope
from millrace.operators.outcomes import as_names, require_batch

RANGE_COLUMN = "_range"
ROWS_PER_RANGE = 100_000
MAX_RANGES = 32_768
# Enough samples to estimate a range's size to within about 20%.
SAMPLES_PER_RANGE = 24

_LOSSLESS_JSON_OPTIONS = options(
    {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timeZone": "UTC",
    }
)


@dataclass(frozen=True)
class RowOrder:
    """An ascending, nulls-last sort order within each group.

    Attributes:
        order_by: The sort columns. They must uniquely identify a row within its group.
        within: The grouping columns; empty to number the whole table.
    """

    order_by: tuple[str, ...]
    within: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, order_by: str | Sequence[str], within: str | Sequence[str] = ()
    ) -> RowOrder:
        if not order_by:
            raise DefinitionError(
                "positions need order_by, since a table has no row order"
            )
        return cls(tuple(as_names(order_by)), tuple(as_names(within)))

    @property
    def columns(self) -> tuple[str, ...]:
        return self.within + self.order_by

    @property
    def group(self) -> dict[str, str]:
        """The grouping columns, keyed by their field names in the sort key."""
        return {
            f"group{i}": name for i, name in enumerate(quote_identifiers(self.within))
        }

    @property
    def sort_key(self) -> str:
        """SQL for a row's struct sort key. Null flags are needed as structs sort nulls first."""
        fields = self.group
        for i, name in enumerate(quote_identifiers(self.order_by)):
            fields.update({f"null{i}": f"int({name} IS NULL)", f"key{i}": name})
        return named_struct(fields)

    @property
    def as_json(self) -> list[str]:
        """SQL for a row's sort key and a sentinel key that sorts after its group, both as JSON."""
        group_end_key = named_struct({**self.group, "null0": "2"})
        return [
            f"to_json({key}, {_LOSSLESS_JSON_OPTIONS})"
            for key in (self.sort_key, group_end_key)
        ]

    @property
    def tie_message(self) -> str:
        return f"rows are tied in {list(self.order_by)}; order by columns that tell them apart"

    def keys_of(self, dfs: Sequence[DataFrame]) -> DataFrame:
        """Union the key columns of all inputs, tagging rows with their input index, ``_input``."""
        for df in dfs:
            require_batch(df, "a row position")
        keys = quote_identifiers(self.columns)
        tagged_dfs = (
            df.selectExpr(f"{i} AS _input", *keys) for i, df in enumerate(dfs)
        )
        return reduce(DataFrame.union, tagged_dfs)


def _bigint_array_sql(values: Sequence[int | None]) -> str:
    return f"from_json('{json.dumps(values)}', 'array<bigint>')"


def _range_count(spark: SparkSession, rows: int) -> int:
    """Use one range per shuffle partition, or for small inputs just enough to occupy all cores."""
    target_ranges = max(spark.sparkContext.defaultParallelism, rows // ROWS_PER_RANGE)
    return min(
        target_ranges, int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_RANGES
    )


@dataclass(frozen=True)
class _RangeBounds:
    """Ascending range boundaries. A row is in range n if n boundaries sort at or before it.

    Attributes:
        key_type: The SQL type of a sort key.
        keys: The boundary sort keys as JSON.
        groups: The group of each boundary, as the JSON of a sentinel key that sorts after all of
            the group's rows. Only that group can have rows on both sides of the boundary.
    """

    order: RowOrder
    key_type: str
    keys: list[str]
    groups: list[str]

    @classmethod
    def sample(cls, keys: DataFrame, order: RowOrder, rows: int) -> _RangeBounds:
        """Pick boundaries from a bounded sample. They affect partition sizes, never positions."""
        num_ranges = _range_count(keys.sparkSession, rows)
        sample_size = num_ranges * SAMPLES_PER_RANGE
        sample_df = keys.sample(min(1.0, sample_size / max(rows, 1)), seed=0).limit(
            2 * sample_size
        )
        sample_df = sample_df.selectExpr("*", f"{order.sort_key} AS _cut")
        samples = (
            sample_df.orderBy("_cut").selectExpr(*order.as_json, "_input").collect()
        )
        # A duplicate key frequent enough to overload a task shows up here, before any shuffle.
        if len(set(samples)) < len(samples):
            raise TiedOrderError(order.tie_message)
        step = math.ceil(len(samples) / num_ranges) or 1
        bounds = samples[step::step]
        key_type = sample_df.schema["_cut"].dataType.simpleString()
        return cls(
            order,
            key_type,
            [bound[0] for bound in bounds],
            [bound[1] for bound in bounds],
        )

    def range_of(self, scope: Scope) -> str:
        """Return SQL for a row's range ID, using a binary search that resolves one bit per step."""
        key = scope.let(f"CAST({self.order.sort_key} AS {self.key_type})")
        range_id = "0"
        for bit in reversed(range(len(self.keys).bit_length())):
            midpoints = self._constant(self.keys[2**bit - 1 :: 2 ** (bit + 1)])
            range_id = scope.let(
                f"2 * {range_id} + IF(get({midpoints}, {range_id}) <= {key}, 1, 0)"
            )
        return range_id

    def in_group_of(self, cut: str) -> str:
        """Return a SQL predicate for rows in the same group as the boundary at index ``cut``."""
        group = f"get({self._constant(self.groups)}, {cut})"
        conditions = [
            f"{group}.{field} <=> {column}"
            for field, column in self.order.group.items()
        ]
        return " AND ".join(conditions) or "true"

    def _constant(self, keys: list[str]) -> str:
        json_array = f"[{','.join(keys)}]"
        array_type = f"array<{self.key_type}>"
        return f"from_json({quoted(json_array)}, {quoted(array_type)}, {_LOSSLESS_JSON_OPTIONS})"


@dataclass(frozen=True)
class RowNumbering:
    """The range boundaries and offsets used to number one input.

    Attributes:
        offsets: For each range, the number of rows of its first group in earlier ranges. ``None``
            drops that group's rows from the range.
    """

    cuts: _RangeBounds
    offsets: list[int | None]

    @classmethod
    def by_keys(
        cls, dfs: Sequence[DataFrame], order: RowOrder, rows: int | None = None
    ) -> list[RowNumbering]:
        """Partition all inputs at the same keys, using one sampling job and one counting job.

        Args:
            rows: The total row count across all inputs, if already known.
        """
        keys_df = order.keys_of(dfs)
        bounds = _RangeBounds.sample(
            keys_df, order, keys_df.count() if rows is None else rows
        )
        scope = Scope(keys_df)
        range_id = bounds.range_of(scope)
        group_exprs = {
            "input": "_input",
            "range": range_id,
            "spans_next_cut": bounds.in_group_of(range_id),
        }
        range_counts = (
            scope.frame()
            .selectExpr(*alias_expressions(group_exprs))
            .groupBy(*group_exprs)
            .count()
            .collect()
        )
        spanning_counts = {
            (row.input, row.range): row["count"]
            for row in range_counts
            if row.spans_next_cut
        }
        offsets = [[0] for _ in dfs]
        for input_index, input_offsets in enumerate(offsets):
            for i, group in enumerate(bounds.groups):
                same_group = i > 0 and group == bounds.groups[i - 1]
                input_offsets.append(
                    spanning_counts.get((input_index, i), 0)
                    + (input_offsets[i] if same_group else 0)
                )
        return [cls(bounds, input_offsets) for input_offsets in offsets]

    @classmethod
    def by_positions(
        cls, dfs: Sequence[DataFrame], order: RowOrder, rows: int | None = None
    ) -> list[RowNumbering]:
        """Partition all inputs at the same row positions.

        The boundary keys are found by numbering only the key columns. If a group ends before a
        boundary in one input, its rows from that boundary onward in the other inputs have no
        match and are dropped before the shuffle.
        """
        key_numberings = cls.by_keys(dfs, order, rows)
        bounds = key_numberings[0].cuts
        positions = [
            sum(range_offsets) // len(range_offsets)
            for range_offsets in zip(
                *(numbering.offsets[1:] for numbering in key_numberings)
            )
        ]
        if not positions:
            return key_numberings
        keys_df = order.keys_of(dfs)
        numbered_dfs = (
            numbering.apply(keys_df.where(f"_input = {i}"), "_position")
            for i, numbering in enumerate(key_numberings)
        )
        key_sql, group_sql = order.as_json
        bound_ids = [
            f"{position}{group}" for position, group in zip(positions, bounds.groups)
        ]
        bound_id_sql = f"concat(string(_position), {group_sql})"
        bounds_df = reduce(DataFrame.union, numbered_dfs).where(
            f"_position IN ({', '.join(map(str, positions))})"
            f" AND {bound_id_sql} IN ({', '.join(map(quoted, bound_ids))})"
        )
        bound_keys = {
            (i, bound_id): key
            for i, bound_id, key in bounds_df.selectExpr(
                "_input", bound_id_sql, key_sql
            ).collect()
        }
        input_indices = range(len(dfs))
        in_all_inputs = [
            all((i, bound_id) in bound_keys for i in input_indices)
            for bound_id in bound_ids
        ]
        offsets = [
            0,
            *(
                position if is_shared else None
                for position, is_shared in zip(positions, in_all_inputs)
            ),
        ]
        group_ends = list(zip(bound_ids, bounds.groups))
        keys_per_input = (
            [bound_keys.get((i, bound_id), end_key) for bound_id, end_key in group_ends]
            for i in input_indices
        )
        return [
            cls(replace(bounds, keys=input_keys), offsets)
            for input_keys in keys_per_input
        ]

    def apply(self, df: DataFrame, position: str) -> DataFrame:
        """Add each row's partition ID as ``RANGE_COLUMN``, along with its zero-based position.

        The input may have had entire groups filtered out.
        """
        order, scope = self.cuts.order, Scope(df)
        range_id = self.cuts.range_of(scope)
        range_offset = f"get({_bigint_array_sql(self.offsets)}, {range_id})"
        offset = scope.let(
            f"IF({self.cuts.in_group_of(f'{range_id} - 1')}, {range_offset}, 0L)"
        )
        if None in self.offsets:
            # Drop rows with explode: filter pushdown would duplicate the binary search many times.
            offset = f"explode({when(f'{offset} IS NOT NULL', f'array({offset})')})"
        ranged_df = scope.frame().selectExpr(
            "*", f"{range_id} AS {RANGE_COLUMN}", f"{offset} AS _offset"
        )

        partition_sql = ", ".join([RANGE_COLUMN, *quote_identifiers(order.within)])
        order_sql = ", ".join(
            f"{name} NULLS LAST" for name in quote_identifiers(order.order_by)
        )
        window = f"OVER (PARTITION BY {partition_sql} ORDER BY {order_sql})"
        tie_error = f"raise_error({quoted(order.tie_message)})"
        position_sql = f"IF(rank() {window} = row_number() {window}, _offset + rank() {window} - 1, {tie_error})"
        retained_columns = scope.columns(
            name for name in df.columns if name != position
        )
        ranged_df = ranged_df.repartitionById(len(self.offsets), RANGE_COLUMN)
        return ranged_df.selectExpr(
            *alias_expressions({**retained_columns, position: position_sql}),
            RANGE_COLUMN,
        )


def with_position(
    df: DataFrame,
    order_by: str | Sequence[str],
    *,
    within: str | Sequence[str] = (),
    position: str = "pos",
) -> DataFrame:
    """Number the rows consecutively from 0, in ascending order with nulls last.

    Computing the ranges takes three extra scans of the key columns, so the input must be
    deterministic, and an expensive input should be materialized first.

    Args:
        order_by: The sort columns. They must uniquely identify a row within its group, or the job
            fails, because tied rows could swap positions between retries.
        within: The grouping columns. Numbering restarts for each group.
    """
    (numbering,) = RowNumbering.by_keys([df], RowOrder.of(order_by, within))
    return numbering.apply(df, position).drop(RANGE_COLUMN)
