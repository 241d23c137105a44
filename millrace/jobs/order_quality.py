"""Data quality reports on raw orders, used to design mappings and fix source data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.aggregates import total
from millrace.functions.records import to_decimal, to_string
from millrace.jobs.inputs import read_raw_orders
from millrace.operators.aggregating import aggregate_verdict
from millrace.operators.filtering import filter_verdict
from millrace.operators.mapping import Field, field_errors, map_verdict
from millrace.operators.profiling import Audit, audit_tasks, profile_fields
from millrace.operators.unnesting import unnest_verdict

REQUIRED_FIELDS = {
    "customer_id": Field("user.id", "STRING"),
    "created_at": Field("createdAt", "TIMESTAMP"),
    "total_spent": Field("total_spent", "DECIMAL"),
    "is_active": Field("active", "BOOLEAN"),
    "priority": Field("priority", "INT"),
}


def map_field_errors(spark: SparkSession, data: str) -> DataFrame:
    """List each order's invalid fields and failure reasons so the producer can fix them."""
    orders = read_raw_orders(spark, data, on_error="KEEP")
    return field_errors(orders, REQUIRED_FIELDS, carry="record_id")


def field_cast_profile(spark: SparkSession, data: str) -> DataFrame:
    """Count missing, null and castable values for each field found in the orders.

    Use the profile to choose each field's type and decide whether it can be required.
    """
    return profile_fields(read_raw_orders(spark, data))


def task_quality_counters(spark: SparkSession, data: str) -> DataFrame:
    """Count the records that five typical tasks would process, fail, drop and emit per order file.

    The counts show the impact of each error mode and which files cause the errors.
    """
    fields = {name: REQUIRED_FIELDS[name] for name in ("created_at", "total_spent")}
    aggregates = {"total_spent": total(to_decimal("total_spent"))}
    tasks = {
        "map_null": Audit(partial(map_verdict, fields=fields, on_error="NULL")),
        "filter_skip": Audit(partial(filter_verdict, where="active", on_error="SKIP")),
        "filter_keep": Audit(partial(filter_verdict, where="active", on_error="KEEP")),
        "unnest_skip": Audit(partial(unnest_verdict, path="items[]", on_error="SKIP")),
        "aggregate_skip": Audit(
            partial(aggregate_verdict, aggregates=aggregates, on_error="SKIP"),
            group_by={"country": to_string("country")},
        ),
    }
    return audit_tasks(
        read_raw_orders(spark, data, on_error="KEEP"), "file_name", tasks
    )
