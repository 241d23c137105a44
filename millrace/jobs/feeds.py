"""Merge the order, customer and score feeds by row position, since they share no join key.

Each feed is ordered by row id. Some jobs align entire feeds; others align within each export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.errors import LengthMismatchError
from millrace.functions.records import (
    cast,
    concat,
    field,
    lit,
    to_decimal,
    to_int,
    to_string,
)
from millrace.functions.values import RAW
from millrace.jobs.tables import FEED_CUSTOMERS, FEED_ORDERS, FEED_SCORES
from millrace.operators.aligning import (
    align_records,
    input_lengths,
    select_records,
    zip_records,
)
from millrace.operators.filtering import filter_records
from millrace.operators.mapping import map_records
from millrace.operators.parsing import parse_records
from millrace.sinks.runs import Run

EXPORT_KEY = ["export_id", "pos"]
FEED_LENGTHS = {"length1": "n_orders", "length2": "n_customers", "length3": "n_scores"}
MERGED_SCHEMA = """pos bigint, order_no string, amount string, status string, active boolean,
    customer_name string, country string"""
PAYMENT = {"customer": "customer_name", "amount": to_decimal("amount")}
PAYMENT_SCHEMA = "pos bigint, customer string, amount decimal(18, 4)"


def _read_orders_and_customers(spark: SparkSession, data: str) -> list[DataFrame]:
    """Read orders and customers without ``export_id``, for alignment across all exports."""
    return [
        feed.read(spark, data).drop("export_id")
        for feed in (FEED_ORDERS, FEED_CUSTOMERS)
    ]


def _read_scores(spark: SparkSession, data: str) -> DataFrame:
    """Parse the score feed, keeping malformed rows as empty records to preserve alignment."""
    return parse_records(FEED_SCORES.read(spark, data), "payload", on_error="EMPTY")


def zip_length_check(spark: SparkSession, data: str) -> DataFrame:
    """Report whether each export's three feeds have equal row counts, as required for merging.

    Only the export ids are read, so this is cheap enough to run before every merge.
    """
    feeds = [
        feed.read(spark, data) for feed in (FEED_ORDERS, FEED_CUSTOMERS, FEED_SCORES)
    ]
    return input_lengths(feeds, "export_id").withColumnsRenamed(FEED_LENGTHS)


def zip_feeds_store(
    spark: SparkSession, data: str, run: Run | None = None
) -> DataFrame:
    """Merge orders and customers by position and write the result.

    Customer values take precedence on shared fields. If the row counts differ, the feeds are
    rejected: both counts are logged and the result is empty.
    """
    run = run or Run(spark)
    try:
        return run.store("merged", _merged(run, data)).read()
    except LengthMismatchError as error:
        return run.refuse(error, MERGED_SCHEMA)


def _merged(run: Run, data: str) -> DataFrame:
    feeds = _read_orders_and_customers(run.spark, data)
    return zip_records(
        feeds, "row_id", on_conflict="RIGHT", counters=run.counters("zip")
    )


def zip_filter_map_chain(
    spark: SparkSession, data: str, run: Run | None = None, *, fused: bool = False
) -> DataFrame:
    """Return active customers' order amounts using three checkpointed steps: zip, filter and map.

    A resumed run continues from the last checkpoint. Feeds with different row counts are
    rejected and produce an empty result.

    Args:
        fused: Compute the same rows in a single pass without writing any output.
    """
    run = run or Run(spark)

    def filter_active() -> DataFrame:
        merged_df = run.step("merged", lambda: _merged(run, data)).read()
        return filter_records(
            merged_df, "active", on_error="SKIP", counters=run.counters("filter")
        )

    def build_payments() -> DataFrame:
        active_df = run.step("active", filter_active).read()
        return map_records(
            active_df,
            PAYMENT,
            carry="pos",
            on_error="SKIP",
            counters=run.counters("map"),
        )

    try:
        if fused:
            feeds = _read_orders_and_customers(spark, data)
            return select_records(
                feeds, "row_id", where="active", fields=PAYMENT, on_error="SKIP"
            )
        return run.step("payments", build_payments).read()
    except LengthMismatchError as error:
        return run.refuse(error, PAYMENT_SCHEMA)


def zip_left_wins(spark: SparkSession, data: str) -> DataFrame:
    """Merge the three feeds of each complete export, preferring the leftmost on shared fields."""
    merged_df = zip_records(
        [
            FEED_ORDERS.read(spark, data),
            FEED_CUSTOMERS.read(spark, data),
            _read_scores(spark, data),
        ],
        "row_id",
        within="export_id",
        on_conflict="LEFT",
        on_length_mismatch="DROP",
    )
    return map_records(
        merged_df, {"model": to_string("model")}, keep_original=True
    ).drop(RAW)


def zip_skip_conflicts(
    spark: SparkSession, data: str, run: Run | None = None, *, strict: bool = False
) -> DataFrame:
    """Write each complete export's orders with their scores, skipping pairs with field conflicts.

    A score record with its own status or amount could overwrite the order's value, so the
    pair is dropped and counted as failed.

    Args:
        strict: Fail on the first conflict and report the field name.
    """
    run = run or Run(spark)
    merged_df = zip_records(
        [FEED_ORDERS.read(spark, data), _read_scores(spark, data)],
        "row_id",
        within="export_id",
        on_length_mismatch="DROP",
        on_error="FAIL" if strict else "SKIP",
        counters=run.counters("zip"),
    )
    columns = [*EXPORT_KEY, "order_no", "amount", "status"]
    orders = map_records(
        merged_df, {"score": to_decimal("score")}, carry=columns, on_error="NULL"
    )
    return run.store("orders", orders).read()


def select_scored_orders(
    spark: SparkSession, data: str, run: Run | None = None
) -> DataFrame:
    """Write orders with an amount above 100 and a score above 0.8, including the customer name.

    If the score record has its own amount, the filter uses that value. Exports whose feeds differ
    in length are rejected and written to ``refused_exports`` with their row counts.
    """
    run = run or Run(spark)
    aligned = align_records(
        [
            FEED_ORDERS.read(spark, data),
            FEED_CUSTOMERS.read(spark, data),
            _read_scores(spark, data),
        ],
        "row_id",
        within="export_id",
        on_length_mismatch="DROP",
    )
    run.store("refused_exports", aligned.refused.withColumnsRenamed(FEED_LENGTHS))
    score = to_decimal("$3.score")
    selected_df = aligned.select(
        where=(to_decimal("amount") > 100) & (score > 0.8),
        fields={
            "order_no": to_int("$1.order_no"),
            "customer": "$2.customer_name",
            "amount": to_decimal("$1.amount"),
            "score": score,
        },
        on_error="SKIP",
        counters=run.counters("select"),
    )
    return run.store("scored_orders", selected_df).read()


def select_store_read_back(
    spark: SparkSession,
    data: str,
    run: Run | None = None,
    *,
    format: str = "PARQUET",
    compression: str | None = "zstd",
) -> DataFrame:
    """Write orders merged with all their score fields, then read them back as typed columns.

    Each export is truncated to its shorter feed. Score values take precedence on shared fields.

    Args:
        format: PARQUET for binary storage, or JSON for text.
        compression: A codec supported by the format, or 'none'.
    """
    run = run or Run(spark)
    merged_df = select_records(
        [FEED_ORDERS.read(spark, data), _read_scores(spark, data)],
        "row_id",
        within="export_id",
        on_length_mismatch="SKIP",
    )
    output = run.store(
        "merged", merged_df, format, compression=compression, beside=EXPORT_KEY
    )
    column_types = {
        "order_no": "STRING",
        "amount": "DECIMAL",
        "status": "STRING",
        "score": "DECIMAL",
        "model": "STRING",
    }
    fields = {name: cast(name, type_name) for name, type_name in column_types.items()}
    return map_records(output.read(), fields, carry=EXPORT_KEY, on_error="NULL")


def select_keep_input_fields(spark: SparkSession, data: str) -> DataFrame:
    """Enrich each order from the customer at the same position, keeping all order fields."""
    return select_records(
        _read_orders_and_customers(spark, data),
        "row_id",
        fields={
            "amount": to_decimal("$1.amount"),
            "label": concat("customer_name", lit(" / "), "status"),
            "both_active": field("$1.active") & field("$2.active"),
        },
        keep_input_fields=[1],
        on_length_mismatch="SKIP",
        on_error="SKIP",
    )


def select_keep_on_error(
    spark: SparkSession, data: str, run: Run | None = None
) -> DataFrame:
    """Write typed orders above 100, passing through rows with an invalid amount or order number.

    Invalid rows are flagged as ``kept``, hold the unchanged merged row in ``raw``, and count as
    both failed and passed.
    """
    run = run or Run(spark)
    selected_df = select_records(
        _read_orders_and_customers(spark, data),
        "row_id",
        where=to_decimal("amount") > 100,
        fields={
            "order_no": to_int("order_no"),
            "amount": to_decimal("amount"),
            "customer": "customer_name",
        },
        on_length_mismatch="SKIP",
        on_error="KEEP",
        counters=run.counters("select"),
    )
    return run.store("orders", selected_df).read()
