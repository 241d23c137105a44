"""Streaming jobs over broker messages, order files and log lines.

Each call processes all available files and returns the stored result. Given a ``Run`` with the
same output directory, the next call resumes where the last one finished or was interrupted, with
exactly-once output. No job uses an event-time watermark, so late data is never dropped.

``files_per_batch`` limits the files per micro-batch; by default, batches are limited by bytes.
``remember_for`` sets how long topic jobs retain message IDs for deduplication; see
``deduplicate_stream``. ``keep_versions`` limits how many versions of a merged table are retained;
see ``MergedTable``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from millrace.functions import documents as D
from millrace.functions import times
from millrace.functions.aggregates import count, maximum, minimum, total
from millrace.functions.records import field, to_decimal, to_string, to_timestamp
from millrace.grok.matching import Grok
from millrace.jobs.app_logs import APP_ENTRY
from millrace.jobs.documents import CHECKOUT_LINES, CHECKOUT_TOTAL
from millrace.jobs.tables import LOG_LINES, ORDER_RECORDS, TOPIC_MESSAGES
from millrace.operators.aggregating import aggregate_records
from millrace.operators.extracting import decode_lines, parse_text
from millrace.operators.filtering import filter_records
from millrace.operators.mapping import map_records
from millrace.operators.outcomes import Counters
from millrace.operators.parsing import parse_records
from millrace.operators.reshaping import reshape_values
from millrace.operators.routing import ACCEPTED, REJECTED, ROUTE_COLUMN, Quarantine
from millrace.operators.unnesting import unnest_records
from millrace.sinks.runs import Run
from millrace.sinks.upserts import MergedTable
from millrace.streaming.queries import append_stream, merge_stream, deduplicate_stream


def _read_topic(
    spark: SparkSession, data: str, name: str, files_per_batch: int | None
) -> DataFrame:
    messages = TOPIC_MESSAGES.stream(spark, data, files_per_batch).where(
        col("topic") == name
    )
    sent_at = f"{times.as_utc('sent_at')} AS sent_at"
    return messages.selectExpr("message_id", "msg_key", sent_at, "payload")


def stream_error_alerts(
    spark: SparkSession,
    data: str,
    run: Run | None = None,
    *,
    files_per_batch: int | None = None,
    remember_for: str | None = None,
) -> DataFrame:
    """Append an alert for each ERROR entry on the log topic, deduplicated by message ID.

    Deduplication runs after the filter, so state grows only with the number of alerts.
    """
    messages = _read_topic(spark, data, "app_logs", files_per_batch)
    entries = parse_text(
        messages.where("contains(payload, 'ERROR')"), "payload", Grok(APP_ENTRY)
    )
    errors = filter_records(entries, field("loglevel") == "ERROR")
    alerts = errors.select("message_id", "msg_key", "sent_at", "logdate", "message")
    deduplicated = deduplicate_stream(alerts, "message_id", remember_for)
    return append_stream(run or Run(spark), "alerts", deduplicated)


def stream_order_items(
    spark: SparkSession,
    data: str,
    run: Run | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the typed items of active orders as files arrive, logging each batch's counts."""
    payloads = ORDER_RECORDS.stream(spark, data, files_per_batch)
    orders = parse_records(
        payloads, "payload", on_error="SKIP", counters=Counters("parse")
    )
    active_orders = filter_records(
        orders, "active", on_error="SKIP", counters=Counters("filter")
    )
    order_fields = {
        "customer_id": to_string("user.id"),
        "created_at": to_timestamp("createdAt"),
    }
    typed = map_records(
        active_orders,
        {**order_fields, "items": D.value("items")},
        carry="record_id",
        on_error="NULL",
        counters=Counters("type_orders"),
    )
    items = unnest_records(
        typed,
        "items[]",
        "item",
        position="pos",
        on_error="SKIP",
        counters=Counters("explode"),
    )
    typed_items = map_records(
        items,
        {"sku": to_string("item.sku"), "price": to_decimal("item.price")},
        carry=["record_id", "pos", *order_fields],
        on_error="NULL",
        counters=Counters("type_items"),
    )
    return append_stream(run or Run(spark), "order_items", typed_items)


def stream_checkout_totals(
    spark: SparkSession,
    data: str,
    run: Run | None = None,
    *,
    files_per_batch: int | None = None,
    remember_for: str | None = None,
) -> DataFrame:
    """Append each checkout's total, routing malformed messages to a dead-letter table."""
    messages = _read_topic(spark, data, "checkouts", files_per_batch)
    summary_fields = {
        "order_id": D.text("order_id"),
        "n_lines": D.count(CHECKOUT_LINES),
        "total_price": CHECKOUT_TOTAL,
    }
    totals = reshape_values(
        parse_records(messages, "payload", keep_text=True, on_error="KEEP"),
        summary_fields,
        carry=["message_id", "payload"],
        on_error="NULL",
        valid_column="valid",
    )
    quarantine = Quarantine("NOT valid", keys=["message_id"], evidence=["payload"])
    routed = quarantine.route(totals, Counters("reshape")).drop("valid")
    deduplicated = deduplicate_stream(routed, "message_id", remember_for)
    stored = append_stream(
        run or Run(spark), "checkouts", deduplicated, route_by=ROUTE_COLUMN
    )
    return quarantine.accepted(stored)


def stream_level_counts(
    spark: SparkSession,
    data: str,
    run: Run | None = None,
    *,
    files_per_batch: int | None = None,
    remember_for: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Maintain a table of log message counts per hour and level, deduplicated by message ID.

    Messages that fail to parse are counted under a null level.
    """
    run = run or Run(spark)
    entries = parse_text(
        _read_topic(spark, data, "app_logs", files_per_batch),
        "payload",
        Grok(APP_ENTRY),
        fields={"loglevel": "loglevel"},
        keep_unmatched=True,
    )
    levels = entries.selectExpr(
        "message_id", f"{times.hour_start('sent_at')} AS hour_start", "loglevel"
    )
    keys = ["hour_start", "loglevel"]
    merge_exprs = {"n_messages": "sum(n_messages)"}
    return merge_stream(
        deduplicate_stream(levels, "message_id", remember_for),
        lambda batch: aggregate_records(batch, keys, {"n_messages": count()}),
        MergedTable(
            run, "level_counts", keys, merge_exprs, keep_versions=keep_versions
        ),
    )


def stream_customer_totals(
    spark: SparkSession,
    data: str,
    run: Run | None = None,
    *,
    files_per_batch: int | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Maintain a table of each customer's order count, total spent, and first and last order times.

    Each micro-batch upserts only the affected customers.
    """
    run = run or Run(spark)
    payloads = ORDER_RECORDS.stream(spark, data, files_per_batch)
    fields = {
        "customer_id": to_string("user.id"),
        "total_spent": to_decimal("total_spent"),
        "created_at": to_timestamp("createdAt"),
    }
    orders = parse_records(payloads, "payload", on_error="KEEP")
    batch_aggregates = {
        "order_count": count(),
        "total_spent": total("total_spent"),
        "first_order_at": minimum("created_at"),
        "last_order_at": maximum("created_at"),
    }
    merge_exprs = {
        "order_count": "sum(order_count)",
        "total_spent": "sum(total_spent)",
        "first_order_at": "min(first_order_at)",
        "last_order_at": "max(last_order_at)",
    }
    return merge_stream(
        map_records(orders, fields, on_error="SKIP", counters=Counters("validate")),
        lambda batch: aggregate_records(batch, "customer_id", batch_aggregates),
        MergedTable(
            run,
            "customer_totals",
            "customer_id",
            merge_exprs,
            keep_versions=keep_versions,
        ),
    )


def stream_log_ingest(
    spark: SparkSession,
    data: str,
    run: Run | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append parsed and rejected application log lines to separate tables as they arrive.

    Returns per-file counts for reconciliation: every line is in exactly one of the two tables.
    """
    lines = LOG_LINES.stream(spark, data, files_per_batch).where("log_type = 'app'")
    keys = ["line_id", "file_name"]
    entries = parse_text(
        decode_lines(lines, "line_text"),
        "line_text",
        Grok(APP_ENTRY),
        carry=[*keys, "line_text"],
        keep_unmatched=True,
    )
    quarantine = Quarantine("logdate IS NULL", keys, evidence=["line_text"])
    routed = quarantine.route(entries, Counters("parse"))
    stored = append_stream(
        run or Run(spark), "app_lines", routed, route_by=ROUTE_COLUMN
    )
    return stored.groupBy("file_name").agg(
        count_if(col(ROUTE_COLUMN) == ACCEPTED).alias("n_written"),
        count_if(col(ROUTE_COLUMN) == REJECTED).alias("n_rejected"),
        count_if(col("loglevel") == "ERROR").alias("n_errors"),
    )
