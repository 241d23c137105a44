"""Load uploaded event or order files of any layout into a single flat table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.records import list_count, to_decimal, to_string
from millrace.jobs.tables import EVENT_BATCHES
from millrace.operators.mapping import map_records
from millrace.operators.parsing import split_record_files
from millrace.operators.routing import ROUTE_COLUMN, Quarantine
from millrace.sinks.runs import Run
from millrace.sources.record_files import read_record_files

EVENT = {
    "event_id": to_string("eventId"),
    "value": to_decimal("value"),
    "currency": to_string("currency"),
}
ORDER = {
    "order_id": to_string("order_id"),
    "note": to_string("note"),
    "total_spent": to_decimal("total_spent"),
    "n_items": list_count("items"),
}


def record_file_layouts(
    spark: SparkSession,
    data: str,
    run: Run | None = None,
    *,
    from_files: bool = False,
    compression: str | None = None,
) -> DataFrame:
    """Read events from JSON array, single-object or JSON Lines files and write them as JSON Lines.

    A malformed file is rejected entirely, so it can be resent without duplicating events. Rejected
    files are recorded alongside the events in the same pass.

    Args:
        from_files: Treat ``data`` as a directory of event files rather than tables. Rows then have
            a file name instead of a batch id. Files can be any size and need no line breaks.
        compression: Output compression codec, such as 'gzip'.
    """
    run = run or Run(spark)
    key = "file_name" if from_files else "batch_id"
    split_options = {
        "position": "pos",
        "on_error": "KEEP",
        "counters": run.counters("files"),
    }
    if from_files:
        records = read_record_files(spark, data, file_column=key, **split_options)
    else:
        records = split_record_files(
            EVENT_BATCHES.read(spark, data), "body", **split_options
        )
    events = map_records(records, EVENT, carry=[key, "pos"], on_error="NULL")
    router = Quarantine("pos IS NULL", keys=[key])
    output = run.store(
        "events",
        router.route(events),
        "JSON",
        compression=compression,
        partition_by=ROUTE_COLUMN,
    )
    return router.accepted(output.read())


def load_order_files(
    spark: SparkSession, data: str, run: Run | None = None
) -> DataFrame:
    """Convert order files of any size and layout to JSON Lines and return typed orders.

    ``data`` is the input directory. Each order keeps its source file name and position. The
    ``files`` output reports the order count per file and flags files rejected as malformed.
    """
    run = run or Run(spark)
    key_columns = ["file_name", "pos"]
    report_options = {
        "counters": run.counters("files"),
        "report": partial(run.store, "files"),
    }
    records = read_record_files(
        spark, data, position="pos", on_error="KEEP", **report_options
    )
    orders = records.where("pos IS NOT NULL")
    output = run.store("orders", orders, "JSON", drop_nulls=False, beside=key_columns)
    return map_records(output.read(), ORDER, carry=key_columns, on_error="NULL")
