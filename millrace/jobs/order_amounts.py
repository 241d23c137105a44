"""Exact decimal arithmetic on the monetary amounts in each raw order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.records import (
    list_avg,
    list_count,
    list_max,
    list_min,
    list_sum,
    or_null,
    to_decimal,
)
from millrace.jobs.inputs import read_raw_orders
from millrace.operators.mapping import Field, map_records


def decimal_arithmetic(spark: SparkSession, data: str) -> DataFrame:
    """Derive amounts from each order's total and first line item, without floating-point error.

    Numeric strings are cast to decimals. An invalid operand or division by a zero quantity yields
    null instead of an error.
    """
    total = or_null(to_decimal("total_spent"))
    price = or_null(to_decimal("items[0].price"))
    quantity = or_null(to_decimal("items[0].qty"))
    fields = {
        "negated": -total,
        "added": total + price,
        "first_line": Field(price * quantity, "DECIMAL(38, 8)"),
        "remainder": total - price * quantity,
        "per_unit": Field(total / quantity, "DECIMAL(38, 10)"),
    }
    return map_records(
        read_raw_orders(spark, data), fields, carry="record_id", on_error="NULL"
    )


def list_folds(spark: SparkSession, data: str) -> DataFrame:
    """Compute the count, sum, mean, minimum and maximum of each order's item prices.

    Arrays are aggregated within each row, with no explode or shuffle. Orders with an invalid price
    are dropped.
    """
    price_args = "items[].price", "DECIMAL"
    fields = {
        "n_prices": list_count("items"),
        "sum_price": Field(list_sum(*price_args), "DECIMAL(38, 4)"),
        "avg_price": Field(list_avg(*price_args), "DECIMAL(38, 10)"),
        "min_price": list_min(*price_args),
        "max_price": list_max(*price_args),
    }
    return map_records(
        read_raw_orders(spark, data), fields, carry="record_id", on_error="SKIP"
    )
