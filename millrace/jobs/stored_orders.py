"""Project, explode and aggregate orders that already have a typed, nested schema."""

from __future__ import annotations

from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.aggregates import count, maximum, mean, minimum, total
from millrace.functions.records import coalesce, concat, field, lit
from millrace.jobs.tables import STORED_ORDERS
from millrace.operators.aggregating import aggregate_records
from millrace.operators.mapping import map_records, optional
from millrace.operators.unnesting import unnest_records
from millrace.plans.flows import Flow
from millrace.sinks.runs import Run


def nested_list_expand(spark: SparkSession, data: str) -> DataFrame:
    """Extract the SKUs in each order and in each of its parcels.

    Element order, nulls and nesting are preserved, so the arrays stay aligned with their sources.
    """
    fields = {
        "skus": "line_items[].sku",
        "third_sku": optional("line_items[2].sku"),
        "parcel_skus": "shipping.parcels[].contents[].sku",
    }
    return map_records(STORED_ORDERS.read(spark, data), fields, carry="row_id")


def null_aware_logic(spark: SparkSession, data: str) -> DataFrame:
    """Derive flags and fallback text for each order using the null semantics of record expressions.

    Unlike in SQL, AND returns null whenever its left operand is null, and two nulls compare equal.
    """
    active, trial = field("active"), field("trial")
    fields = {
        "and_flag": active & trial,
        "or_flag": active | trial,
        "not_flag": ~active,
        "eq_flag": active == trial,
        "ne_flag": active != trial,
        "in_flag": field("country").isin("FR", "DE", "AT"),
        "big_flag": field("total_spent") >= 100,
        "place": coalesce("country", "shipping.carrier", lit("unknown")),
        "tag": concat("customer_id", "country", "status"),
    }
    return map_records(STORED_ORDERS.read(spark, data), fields, carry="row_id")


def unnest_nested_parcels(spark: SparkSession, data: str) -> DataFrame:
    """Return one row per parcel, with the order's line items and remaining shipping fields."""
    passthrough_columns = ["order_id", "customer_id", "line_items", "shipping"]
    orders = STORED_ORDERS.read(spark, data).select("row_id", *passthrough_columns)
    parcels = unnest_records(orders, "shipping.parcels[]", "parcel", position="pos")
    return parcels.select("row_id", "pos", *passthrough_columns, "parcel")


def unnest_inner_lists(spark: SparkSession, data: str) -> DataFrame:
    """Return a two-level packing list with a header row per parcel and a detail row per item.

    Header and detail rows are exploded together, so the table is scanned only once.
    """
    parcels = unnest_records(
        STORED_ORDERS.read(spark, data),
        "shipping.parcels[].contents[]",
        "contents",
        carry="row_id",
        position="parcel_pos",
    )
    with_header = parcels.selectExpr(
        "*", "concat(array(NULL), coalesce(contents, array())) AS entries"
    )
    return unnest_records(
        with_header, "entries[]", "entry", position="place"
    ).selectExpr(
        "row_id",
        "IF(place = 0, 1, 2) AS level",
        "parcel_pos",
        "IF(place > 0, place - 1, NULL) AS content_pos",
        "IF(place = 0, contents, NULL) AS contents",
        "entry.sku",
        "entry.qty",
    )


def aggregate_typed_results(
    spark: SparkSession, data: str, *, on_error: str = "NULL"
) -> DataFrame:
    """Aggregate each customer's large and small orders separately, with strictly typed results.

    Args:
        on_error: How to handle a fractional total, which is never truncated to fit ``total_int``.
            NULL sets the column to null, SKIP drops the group and FAIL fails the job.
    """
    group_keys = {"customer_id": "customer_id", "big": field("total_spent") > 100}
    aggregates = {
        "n_orders": count(),
        "avg_spent": mean("total_spent").cast("DECIMAL(38, 10)"),
        "min_status": minimum("status"),
        "max_status": maximum("status"),
        "last_order_at": maximum("created_at").cast("TIMESTAMP"),
        "total_float": total("total_spent").cast("FLOAT"),
        "total_int": total("total_spent").cast("INT"),
    }
    return aggregate_records(
        STORED_ORDERS.read(spark, data), group_keys, aggregates, on_error=on_error
    )


def declared_flow_run(
    spark: SparkSession, data: str, run: Run | None = None, *, flow: str | None = None
) -> DataFrame:
    """Run a flow from its definition file and return the output of its last task.

    Args:
        flow: Path to the definition file. Defaults to ``flows/country_revenue.toml``, which
            explodes, filters, maps and aggregates the stored orders into revenue per country.
    """
    flow_path = (
        Path(flow)
        if flow
        else resources.files(__package__) / "flows/country_revenue.toml"
    )
    *_, last_output = Flow.load(flow_path).run(run or Run(spark), data).values()
    return last_output.read()
