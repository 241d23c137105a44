"""Run operators on streams and write the results to tables with exactly-once semantics.

A query processes the available data and then stops, unless its ``Run`` sets a trigger interval.
When restarted with the same output folder, it resumes from the checkpoint stored there.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from millrace.operators.outcomes import as_names
from millrace.session import default_settings
from millrace.sinks.runs import Run
from millrace.sinks.upserts import MergedTable

log = logging.getLogger(__name__)

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(
    stream: DataFrame, key: str, state_ttl: str | None = None
) -> DataFrame:
    """Deduplicate a stream by key, always keeping the first delivery however late it arrives.

    Uses a single disk-backed state store that holds only keys, evenly hash-partitioned. Spark does
    no map-side deduplication before the shuffle, so a frequently redelivered message would cause
    skew. A stateless filter therefore reduces the duplicates first.

    Args:
        state_ttl: An interval such as '7 days' after which a key expires. Use it to bound the state
            if the source never redelivers later than that. Measured in processing time, since an
            event-time watermark would drop late rows. By default, keys never expire.
    """
    stream = stream.where(_is_first_in_batch(key))
    if state_ttl is None:
        return stream.dropDuplicates([key])
    timestamped = stream.withColumn("_seen_at", current_timestamp())
    deduplicated = timestamped.withWatermark(
        "_seen_at", state_ttl
    ).dropDuplicatesWithinWatermark([key])
    return deduplicated.drop("_seen_at")


def _is_first_in_batch(key: str) -> Column:
    """Flag the first row for each key within an Arrow batch. Only the keys leave the JVM."""

    @arrow_udf("boolean")
    def is_first(keys: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(keys, keys), pa.array(range(len(keys)), pa.int32()))

    return is_first.asNondeterministic()(key)


def _run_to_completion(run: Run, name: str, writer: DataStreamWriter) -> None:
    writer = writer.option(
        "checkpointLocation", f"{run.folder.path}/checkpoints/{name}"
    )
    trigger = {"processingTime": run.every} if run.every else {"availableNow": True}
    with default_settings(run.spark, _ROCKSDB_STATE_SETTINGS):
        query = writer.trigger(**trigger).start()
    last_logged_batch_id, finished = -1, False
    try:
        while not finished:
            finished = query.awaitTermination(10)
            for progress in query.recentProgress:
                if progress.batchId > last_logged_batch_id:
                    counts = {
                        task: row.asDict()
                        for task, row in progress.observedMetrics.items()
                    }
                    log.info(
                        "%s batch %d: counters: %s", name, progress.batchId, counts
                    )
                    last_logged_batch_id = progress.batchId
    finally:
        query.stop()


def append_stream(
    run: Run, name: str, stream: DataFrame, *, route_by: str | None = None
) -> DataFrame:
    """Append a stream to a Parquet table and return the full table.

    Args:
        route_by: Partition column. Each value gets its own table in a subfolder. A single commit
            covers all partitions, so they stay consistent and the stream is computed only once.
    """
    path = f"{run.folder.path}/{name}"
    writer = stream.writeStream.format("parquet").option("path", path)
    _run_to_completion(run, name, writer.partitionBy(*as_names(route_by)))
    log.info("appended to %s", path)
    return run.spark.read.schema(stream.schema).parquet(path)


def merge_stream(
    stream: DataFrame, aggregate: Callable[[DataFrame], DataFrame], table: MergedTable
) -> DataFrame:
    """Aggregate each micro-batch, upsert the result into a table by key, and return the table.

    Totals are stored in the table rather than in streaming state, so late rows are never dropped.
    The batch ID identifies the increment, so a batch replayed after a restart is ignored.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.merge(aggregate(batch_df), batch_id):
            # The batch must still be computed so that the stream can commit its own state.
            batch_df.write.format("noop").mode("append").save()

    _run_to_completion(
        table.run, table.name, stream.writeStream.foreachBatch(upsert_batch)
    )
    if table.last_increment is None:
        return aggregate(table.run.spark.createDataFrame([], stream.schema))
    return table.read()
