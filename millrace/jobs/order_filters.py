"""Filter raw orders on fields that may be null, missing or of the wrong type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.documents import choose
from millrace.functions.records import (
    field,
    is_text,
    lit,
    to_boolean,
    to_decimal,
    to_string,
)
from millrace.jobs.inputs import read_raw_orders
from millrace.operators.filtering import filter_records
from millrace.operators.mapping import map_records
from millrace.sinks.runs import Run

ACTIVE = to_boolean("active")
BIG_SPENDER = to_decimal("total_spent") > 100


def active_big_spenders(
    spark: SparkSession, data: str, run: Run | None = None
) -> DataFrame:
    """Write the unmodified order payloads of active customers who spent more than 100.

    Orders for which the predicate cannot be evaluated are skipped and counted as failed.
    """
    run = run or Run(spark)
    orders = read_raw_orders(
        spark, data, keep_text=True, counters=run.counters("parse")
    )
    filtered_df = filter_records(
        orders, ACTIVE & BIG_SPENDER, on_error="SKIP", counters=run.counters("filter")
    )
    return run.store("big_spenders", filtered_df.select("record_id", "payload")).read()


def filter_keep_on_error(
    spark: SparkSession, data: str, run: Run | None = None
) -> DataFrame:
    """Write orders above 100 that are active or high priority.

    Orders for which the predicate cannot be evaluated are kept for review. They are flagged as
    ``failed`` and count as both failed and passed.
    """
    run = run or Run(spark)
    filtered_df = filter_records(
        read_raw_orders(spark, data, keep_text=True),
        (ACTIVE | (to_decimal("priority") >= 4)) & BIG_SPENDER,
        on_error="KEEP",
        failed_column="failed",
        counters=run.counters("filter"),
    )
    return run.store(
        "orders", filtered_df.select("record_id", "failed", "payload")
    ).read()


def filter_mixed_compare(spark: SparkSession, data: str) -> DataFrame:
    """Select orders from FR, DE or AT whose total exceeds the price of their first item.

    Two raw strings are compared lexicographically, so "9.50" exceeds "10.00". ``compared_as``
    marks those rows, which helps identify producers that send numbers as strings.
    """
    total = field("total_spent")
    first_price = field("items[0].price")
    both_strings = is_text(total) & is_text(first_price)
    string_gt, numeric_gt = (
        cast(total) > cast(first_price) for cast in (to_string, to_decimal)
    )
    filtered_df = filter_records(
        read_raw_orders(spark, data),
        field("country").isin("FR", "DE", "AT")
        & choose(both_strings, string_gt, numeric_gt),
        on_error="SKIP",
    )
    fields = {
        "country": to_string("country"),
        "compared_as": choose(both_strings, lit("text"), lit("number")),
    }
    return map_records(filtered_df, fields, carry="record_id")
