"""Aggregate raw orders using each error handling mode.

All aggregates use map-side partial aggregation, so a skewed customer or country key shuffles only
one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.aggregates import (
    count,
    first,
    last,
    maximum,
    mean,
    minimum,
    total,
)
from millrace.functions.records import (
    and_,
    field,
    is_present,
    is_text,
    to_decimal,
    to_int,
    to_string,
    to_timestamp,
)
from millrace.jobs.inputs import read_raw_orders
from millrace.operators.aggregating import aggregate_records
from millrace.operators.filtering import filter_records
from millrace.operators.mapping import map_records
from millrace.operators.unnesting import unnest_records
from millrace.sinks.runs import Run

MEAN_TYPE = "DECIMAL(38, 10)"


def customer_country_totals(
    spark: SparkSession, data: str, run: Run | None = None
) -> DataFrame:
    """Write the order count, total spent and latest order time per customer and country.

    Orders are validated before grouping, so an invalid order is excluded from every aggregate.
    The totals are written to ``run.outputs["totals"].path``.
    """
    run = run or Run(spark)
    fields = {
        "customer_id": to_string("user.id"),
        "country": to_string("country"),
        "total_spent": to_decimal("total_spent"),
        "created_at": to_timestamp("createdAt"),
    }
    orders = read_raw_orders(spark, data, on_error="KEEP")
    valid_orders = map_records(
        orders, fields, on_error="SKIP", counters=run.counters("validate")
    )
    aggregates = {
        "order_count": count(),
        "total_spent": total("total_spent"),
        "last_order_at": maximum("created_at"),
    }
    totals = aggregate_records(
        valid_orders,
        ["customer_id", "country"],
        aggregates,
        counters=run.counters("aggregate"),
    )
    return run.store("totals", totals).read()


def aggregate_first_last(spark: SparkSession, data: str) -> DataFrame:
    """Return the first status, last status and last coupon across each order's versions.

    A field missing from a later version does not overwrite its earlier value.
    """
    aggregates = {
        "n_records": count(),
        "first_status": first(to_string("status")),
        "last_status": last(to_string("status")),
        "last_coupon": last(to_string("coupon")),
    }
    return aggregate_records(
        read_raw_orders(spark, data),
        {"order_id": to_string("order_id")},
        aggregates,
        order_by="record_id",
    )


def aggregate_min_max_kinds(spark: SparkSession, data: str) -> DataFrame:
    """Return the min and max raw total per file, and whether the values are numeric or text.

    Values are compared without casting, so a file with mixed types has no min or max and is
    reported as an error.
    """
    aggregates = {
        "n_values": count("total_spent"),
        "least": minimum("total_spent"),
        "greatest": maximum("total_spent"),
    }
    min_max = aggregate_records(
        read_raw_orders(spark, data), "file_name", aggregates, on_error="NULL"
    )
    fields = {
        "textual": is_text("least"),
        "min_number": to_decimal("least"),
        "max_number": to_decimal("greatest"),
        "min_text": to_string("least"),
        "max_text": to_string("greatest"),
    }
    file_stats = map_records(
        min_max, fields, carry=["file_name", "n_values"], on_error="NULL"
    )
    is_numeric = "NOT textual AND min_number IS NOT NULL AND max_number IS NOT NULL"
    return file_stats.selectExpr(
        "file_name",
        f"""CASE WHEN n_values = 0 THEN 'none'
                WHEN textual THEN 'text'
                WHEN {is_numeric} THEN 'number'
                ELSE 'error' END AS kind""",
        f"IF({is_numeric}, min_number, NULL) AS min_number",
        f"IF({is_numeric}, max_number, NULL) AS max_number",
        "IF(textual, min_text, NULL) AS min_text",
        "IF(textual, max_text, NULL) AS max_text",
    )


def aggregate_skip_bad_values(
    spark: SparkSession, data: str, run: Run | None = None
) -> DataFrame:
    """Write aggregates per country, skipping invalid values.

    An invalid order is excluded from the aggregate it fails and from all those defined after it.
    The first count therefore includes every order, and the last includes only valid orders.
    """
    run = run or Run(spark)
    aggregates = {
        "n_seen": count(),
        "total_spent": total(to_decimal("total_spent")),
        "last_order_at": maximum(to_timestamp("createdAt")),
        "avg_priority": mean(to_decimal("priority")).cast(MEAN_TYPE),
        "n_clean": count(),
    }
    country_totals = aggregate_records(
        read_raw_orders(spark, data),
        {"country": to_string("country")},
        aggregates,
        on_error="SKIP",
        counters=run.counters("aggregate"),
    )
    return run.store("countries", country_totals).read()


def aggregate_null_on_error(
    spark: SparkSession, data: str, *, strict: bool = False
) -> DataFrame:
    """Aggregate orders per customer, returning null for any aggregate with an invalid input.

    Each result is either complete or null, never silently understated.

    Args:
        strict: Fail on an order with an invalid customer ID instead of skipping it.
    """
    aggregates = {
        "n_orders": count(),
        "total_spent": total(to_decimal("total_spent")),
        "avg_priority": mean(to_decimal("priority")).cast(MEAN_TYPE),
        "first_order_at": minimum(to_timestamp("createdAt")),
    }
    return aggregate_records(
        read_raw_orders(spark, data),
        {"customer_id": to_string("user.id")},
        aggregates,
        on_error="NULL",
        on_key_error="FAIL" if strict else "SKIP",
    )


def sku_revenue(spark: SparkSession, data: str, run: Run | None = None) -> DataFrame:
    """Write the units sold, revenue and average price per SKU for paid and shipped orders.

    Incomplete or invalid items are dropped; other items in the same order are still included.
    """
    run = run or Run(spark)
    sold_orders = filter_records(
        read_raw_orders(spark, data, counters=run.counters("parse")),
        field("status").isin("paid", "shipped"),
        on_error="SKIP",
        counters=run.counters("sold"),
    )
    items = unnest_records(
        sold_orders,
        "items[]",
        "item",
        carry=(),
        on_error="SKIP",
        counters=run.counters("explode"),
    )
    fields = {
        "sku": to_string("item.sku"),
        "price": to_decimal("item.price"),
        "qty": to_int("item.qty"),
    }
    typed = map_records(items, fields, on_error="SKIP", counters=run.counters("type"))
    lines = filter_records(
        typed, and_(*map(is_present, fields)), counters=run.counters("complete")
    )
    aggregates = {
        "n_lines": count(),
        "units": total("qty").cast("INT"),
        "revenue": total(field("price") * field("qty")),
        "avg_price": mean("price").cast(MEAN_TYPE),
    }
    sku_totals = aggregate_records(
        lines, "sku", aggregates, on_error="NULL", counters=run.counters("aggregate")
    )
    return run.store("sku_revenue", sku_totals).read()
