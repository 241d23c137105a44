"""Helpers for running NumPy code on the Arrow batches of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Batches = Iterator[pa.RecordBatch]


def map_texts(
    function: Callable[..., Iterable], result_type: str, *texts: Column
) -> Column:
    """Apply a function to text columns, one batch at a time, as an Arrow UDF.

    The function receives one iterator of UTF-8 bytes per column, with nulls replaced by empty
    bytes, and must return one value per row.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(list(function(*map(each_text, arrays))), arrow_type)

    return arrow_udf(apply, spark_type)(*(text.cast("binary") for text in texts))


def each_text(array: pa.Array) -> Iterator[bytes]:
    """Iterate over a binary array, copying one value at a time. Nulls become empty bytes."""
    return (value.as_py() or b"" for value in array)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size up to ``limit``. An oversized item gets its own."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        max_end = ends[start] - sizes[start] + limit
        stop = max(start + 1, int(np.searchsorted(ends, max_end, "right")))
        yield slice(start, stop)
        start = stop


def repartition_for_compute(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition small, compute-heavy rows with an explicit count so AQE cannot coalesce them."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def sum_partition_arrays(
    df: DataFrame,
    compute_arrays: Callable[[Batches], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays that ``compute_arrays`` produces from each partition's batches.

    Each task computes a partial sum and Spark aggregates those element-wise, so the driver
    collects a single array regardless of the number of partitions.
    """

    def sum_partition(batches: Batches) -> Batches:
        total = sum(compute_arrays(batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(sum_partition, "cell long, value double")
    cell_sums = (
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.zeros(shape)
    total.flat[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return total
