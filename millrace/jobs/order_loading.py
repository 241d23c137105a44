"""Load raw JSON orders into typed records using each error handling mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, isnull, struct, when

from millrace.functions import objects
from millrace.functions.records import (
    concat,
    list_sum,
    lit,
    to_decimal,
    to_int,
    to_string,
)
from millrace.functions.values import RAW
from millrace.jobs.inputs import read_raw_orders
from millrace.operators.mapping import WHOLE_RECORD, Field, map_records, optional
from millrace.operators.routing import ROUTE_COLUMN, Quarantine
from millrace.operators.skew import join_keys
from millrace.operators.unnesting import unnest_records
from millrace.sinks.formats import RECORD
from millrace.sinks.runs import Run
from millrace.sources.files import read_json_lines

CUSTOMER_ID = Field("user.id", "STRING")
CREATED_AT = Field("createdAt", "TIMESTAMP")
ITEM_TOTAL = Field(list_sum("items[].price", "DECIMAL"), "DECIMAL(38, 4)")
IS_ACTIVE = Field("active", "BOOLEAN")

CUSTOMER_ROW = {
    "customer_id": CUSTOMER_ID,
    "full_name": concat("user.name.first", lit(" "), "user.name.last"),
    "created_at": CREATED_AT,
    "total_spent": ITEM_TOTAL,
    "is_active": IS_ACTIVE,
}
ORDER_ROW = {
    "customer_id": CUSTOMER_ID,
    "created_at": CREATED_AT,
    "total": ITEM_TOTAL,
    "is_active": IS_ACTIVE,
}


def normalize_api_records(
    spark: SparkSession, data: str, run: Run | None = None, *, from_files: bool = False
) -> DataFrame:
    """Map raw orders to typed customer rows and quarantine records that fail the mapping.

    Accepted and rejected rows are written as JSON Lines in a single pass. Quarantined rows keep
    their payload and first error so they can be fixed and replayed.

    Args:
        from_files: Read ``data`` as a directory of JSON Lines files instead of tables. Rows then
            include the source file name instead of a record ID.
    """
    run = run or Run(spark)
    key = "file_name" if from_files else "record_id"
    if from_files:
        orders = read_json_lines(
            spark, data, file_column=key, text_column="payload", on_error="KEEP"
        )
    else:
        orders = read_raw_orders(spark, data, on_error="KEEP", keep_text=True)
    mapped = map_records(
        orders,
        CUSTOMER_ROW,
        carry=[key, "payload"],
        on_error="NULL",
        error_column="error",
    )
    quarantine = Quarantine(
        "error IS NOT NULL", keys=[key], evidence=["payload", "error"]
    )
    routed = quarantine.route(mapped, run.counters("normalize"))
    return quarantine.accepted(
        run.store("customers", routed, "JSON", partition_by=ROUTE_COLUMN).read()
    )


def normalize_files_fail_fast(
    spark: SparkSession, data: str, run: Run | None = None, *, strict: bool = False
) -> DataFrame:
    """Load only fully valid order files and report the first error in each rejected file.

    Payloads are parsed once into a narrow staging table, which is aggregated to build the report.
    Rows from valid files are then written to ``orders``.

    Args:
        strict: Fail the job on the first error in any file, reporting the invalid field.
    """
    run = run or Run(spark)
    mapped = map_records(
        read_raw_orders(spark, data, on_error="KEEP"),
        ORDER_ROW,
        carry=["record_id", "file_name", "line_no"],
        on_error="FAIL" if strict else "NULL",
        error_column="error",
    )
    with run.scratch() as scratch:
        staged = scratch.store("mapped", mapped).read()
        report = run.store("file_report", _file_report(staged))
        valid_files = report.read().where("ok").select("file_name")
        valid_orders = join_keys(
            staged, valid_files, "left_semi", spread_by=["record_id"]
        )
        run.store("orders", valid_orders.drop("error"))
    return report.read()


def _file_report(mapped: DataFrame) -> DataFrame:
    check_order = array_position(F.lit([WHOLE_RECORD, *ORDER_ROW]), col("error.field"))
    failure = struct("line_no", check_order.alias("check_order"), "error.field")
    file_stats = mapped.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        F.min(when(col("error.field").isNotNull(), failure)).alias("failure"),
    )
    return file_stats.selectExpr(
        "file_name",
        "n_lines",
        "failure IS NULL AS ok",
        "failure.line_no AS first_bad_line",
        "failure.field AS bad_field",
        "IF(failure IS NULL, n_lines, 0) AS n_written",
    )


def map_null_on_error(spark: SparkSession, data: str) -> DataFrame:
    """Cast raw order fields to each target type, setting failed fields to null.

    An invalid field never drops the order. ``n_errors`` counts the failed fields in each row.
    """
    fields = {
        "customer_id": CUSTOMER_ID,
        "priority": Field("priority", "INT"),
        "total_spent": Field("total_spent", "DECIMAL"),
        "total_float": Field("total_spent", "FLOAT"),
        "active": IS_ACTIVE,
        "created_at": CREATED_AT,
        "items": Field("items", "LIST"),
        "user": Field("user", "STRUCT"),
    }
    mapped = map_records(
        read_raw_orders(spark, data),
        fields,
        carry="record_id",
        on_error="NULL",
        error_column="error",
    )
    return mapped.selectExpr(
        "* EXCEPT (items, user, error)",
        "array_size(items) AS n_items",
        "IF(`user` IS NOT NULL, true, NULL) AS has_user",
        "coalesce(error.failed_fields, 0) AS n_errors",
    )


def map_keep_original(
    spark: SparkSession, data: str, run: Run | None = None
) -> DataFrame:
    """Add and cast selected fields of raw orders, passing all other fields through.

    Full records are written as JSON Lines with null fields omitted, so new upstream fields need
    no code change. The result lists each record's field names.
    """
    run = run or Run(spark)
    targets = {
        "customer_id": CUSTOMER_ID,
        "created_at": CREATED_AT,
        "total_spent": Field("total_spent", "DECIMAL"),
    }
    orders = read_raw_orders(spark, data).select("record_id", RAW)
    enriched = map_records(
        orders,
        targets,
        keep_original=True,
        on_error="NULL",
        counters=run.counters("enrich"),
    )
    stored = read_json_lines(
        spark, run.store("orders", enriched, "JSON", beside=["record_id"]).path
    )
    output_fields = {
        "record_id": Field("record_id", "INT"),
        **{
            name: optional(f"{RECORD}.{name}", target.type)
            for name, target in targets.items()
        },
        "field_names": objects.keys(RECORD),
    }
    return map_records(stored, output_fields)


def map_required_optional(spark: SparkSession, data: str) -> DataFrame:
    """Extract each order's required coupon and its optional note and loyalty tier.

    A missing field is distinct from an explicit null: orders without a coupon field are skipped,
    while orders with a null coupon are kept.
    """
    fields = {
        "coupon": Field("coupon", "STRING"),
        "note": optional("note", "STRING"),
        "tier": optional('user["loyalty tier"]', "STRING"),
    }
    return map_records(
        read_raw_orders(spark, data), fields, carry="record_id", on_error="SKIP"
    )


def explode_order_items(
    spark: SparkSession, data: str, run: Run | None = None, *, format: str = "PARQUET"
) -> DataFrame:
    """Write one record per order item, including all other order fields, and return typed rows.

    An order whose ``items`` is not an array produces a single row flagged as failed.
    """
    run = run or Run(spark)
    items = unnest_records(
        read_raw_orders(spark, data).select("record_id", RAW),
        "items[]",
        "item",
        position="pos",
        on_error="NULL",
        counters=run.counters("explode"),
    )
    fields = {
        "order_id": to_string("order_id"),
        "country": to_string("country"),
        "sku": to_string("item.sku"),
        "price": to_decimal("item.price"),
        "qty": to_int("item.qty"),
    }
    stored = run.store("order_items", items, format, beside=["record_id", "pos"]).read()
    typed = map_records(stored, fields, carry=["record_id", "pos"], on_error="NULL")
    return typed.withColumn("failed", isnull("pos"))
