"""Parse pages downloaded from a shop's API into typed products, carts and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from millrace.functions.aggregates import count, first, last, maximum
from millrace.functions.records import (
    field,
    is_present,
    list_max,
    outcome,
    to_decimal,
    to_int,
    to_string,
)
from millrace.jobs.inputs import read_api_pages
from millrace.jobs.tables import API_PAGES
from millrace.operators.aggregating import aggregate_records
from millrace.operators.filtering import filter_records
from millrace.operators.mapping import Field, map_records
from millrace.operators.unnesting import unnest_records
from millrace.sinks.runs import Run
from millrace.sinks.upserts import MergedTable, earliest_value, latest_value

ELEMENT_KEY = ["download_id", "pos"]

PRODUCT = {
    "id": Field("product.id", "INT"),
    "title": Field("product.title", "STRING"),
    "price": Field("product.price", "DECIMAL"),
}
CART = {
    "id": Field("cart.id", "INT"),
    "user_id": Field("cart.userId", "INT"),
    "total": Field("cart.total", "DECIMAL"),
    "discounted_total": Field("cart.discountedTotal", "DECIMAL"),
    "total_products": Field("cart.totalProducts", "INT"),
    "total_quantity": Field("cart.totalQuantity", "INT"),
    "products": Field("cart.products", "LIST"),
    "max_product_total": list_max("cart.products[].total", "DECIMAL"),
}
USER = {
    "id": Field("person.id", "INT"),
    "first_name": Field("person.firstName", "STRING"),
    "last_name": Field("person.lastName", "STRING"),
    "age": Field("person.age", "INT"),
    "country": Field("person.address.country", "STRING"),
    "company": Field("person.company.name", "STRING"),
}

# Aggregate expressions that merge a product's rows across increments.
CATALOG_COLUMNS = {
    "title": latest_value("title"),
    "brand": latest_value("brand"),
    "price": latest_value("price"),
    "stock": latest_value("stock"),
    "first_price": earliest_value("first_price"),
    "n_seen": "sum(n_seen)",
    "last_download_id": "max(last_download_id)",
}


def _explode_endpoint_records(
    run: Run, data: str, endpoint: str, alias: str
) -> DataFrame:
    """Explode each page's array named after the endpoint into one record per element."""
    return unnest_records(
        read_api_pages(run.spark, data, endpoint, counters=run.counters("parse")),
        f"{endpoint}[]",
        alias,
        carry="download_id",
        position="pos",
        on_error="SKIP",
        counters=run.counters("explode"),
    )


def _products_above(run: Run, data: str, price_threshold: int) -> DataFrame:
    return filter_records(
        _explode_endpoint_records(run, data, "products", "product"),
        to_decimal("product.price") > price_threshold,
        on_error="SKIP",
        counters=run.counters("filter"),
    )


def products_typed_store(
    spark: SparkSession, data: str, run: Run | None = None
) -> DataFrame:
    """Write products priced above 10 as typed JSON Lines; an invalid id or title becomes null.

    The output path is ``run.outputs["products"].path``.
    """
    run = run or Run(spark)
    filtered_df = _products_above(run, data, 10)
    typed_df = map_records(
        filtered_df,
        PRODUCT,
        carry=ELEMENT_KEY,
        on_error="NULL",
        counters=run.counters("type"),
    )
    return run.store("products", typed_df, "JSON").read()


def expensive_products(
    spark: SparkSession, data: str, run: Run | None = None
) -> DataFrame:
    """Checkpoint the raw products priced above 500, then map them to typed columns.

    A resumed run starts from the checkpoint, so the mapping can change without rereading the pages.
    """
    run = run or Run(spark)
    checkpoint = run.step("expensive", lambda: _products_above(run, data, 500))
    return map_records(checkpoint.read(), PRODUCT, carry=ELEMENT_KEY, on_error="SKIP")


def large_carts(spark: SparkSession, data: str, run: Run | None = None) -> DataFrame:
    """Write carts with a line item total above 10,000 and return their summary columns.

    The stored carts retain their product arrays for further analysis.
    """
    run = run or Run(spark)

    def filter_large_carts() -> DataFrame:
        carts = _explode_endpoint_records(run, data, "carts", "cart")
        typed_df = map_records(
            carts,
            CART,
            carry=ELEMENT_KEY,
            on_error="SKIP",
            counters=run.counters("type"),
        )
        is_large = field("max_product_total") > 10_000
        return filter_records(
            typed_df, is_large, on_error="SKIP", counters=run.counters("filter")
        )

    checkpoint = run.step("large_carts", filter_large_carts)
    return checkpoint.read().drop("total_products", "total_quantity", "products")


def senior_us_users(
    spark: SparkSession, data: str, run: Run | None = None
) -> DataFrame:
    """Store all users as flat typed rows, and apart those of 40 or more in the United States."""
    run = run or Run(spark)

    def build_typed_users() -> DataFrame:
        users = _explode_endpoint_records(run, data, "users", "person")
        return map_records(
            users,
            USER,
            carry=ELEMENT_KEY,
            on_error="SKIP",
            counters=run.counters("type"),
        )

    seniors = filter_records(
        run.step("users", build_typed_users).read(),
        (field("age") >= 40) & (field("country") == "United States"),
        on_error="SKIP",
        counters=run.counters("filter"),
    )
    return run.store("seniors", seniors).read()


def page_first_title(spark: SparkSession, data: str) -> DataFrame:
    """Extract the first product title of each page as a sanity check on the endpoint's responses.

    ``outcome`` distinguishes between a value, a null, a missing title and a malformed page.
    """
    title_path = "products[0].title"
    titles = map_records(
        read_api_pages(spark, data, "products", on_error="KEEP"),
        {"outcome": outcome(title_path), "first_title": to_string(title_path)},
        carry="download_id",
        on_error="NULL",
        error_column="error",
    )
    return titles.selectExpr(
        "download_id", "IF(error IS NULL, outcome, 'error') AS outcome", "first_title"
    )


def product_catalog_upsert(
    spark: SparkSession, data: str, run: Run | None = None, *, increments: int = 3
) -> DataFrame:
    """Incrementally upsert unprocessed downloads into the product catalog.

    Each field keeps its latest valid value, so a corrupt download cannot erase existing data. An
    increment is identified by its highest download id, which makes reruns on the same output
    directory idempotent.

    Args:
        increments: Number of download id ranges to split the backlog into. Each is committed
            separately, so an interrupted run loses at most one.
    """
    run = run or Run(spark)
    catalog = MergedTable(run, "catalog", "id", CATALOG_COLUMNS)
    for low, high in _pending_id_ranges(
        spark, data, catalog.last_increment, increments
    ):
        pages = read_api_pages(spark, data, "products").where(
            col("download_id").between(low, high)
        )
        catalog.merge(_catalog_changes(pages), high)
    if catalog.last_increment is None:
        return _catalog_changes(read_api_pages(spark, data, "products"))
    return catalog.read()


def _pending_id_ranges(
    spark: SparkSession, data: str, last_loaded_id: int | None, num_ranges: int
) -> list[tuple[int, int]]:
    """Return ascending, inclusive id ranges covering the product pages not yet loaded."""
    pages = API_PAGES.read(spark, data).where("endpoint = 'products'")
    if last_loaded_id is not None:
        pages = pages.where(col("download_id") > last_loaded_id)
    min_id, max_id = pages.agg(F.min("download_id"), F.max("download_id")).first()
    if min_id is None:
        return []
    stride = (max_id - min_id) // num_ranges + 1
    return [
        (low, min(low + stride - 1, max_id))
        for low in range(min_id, max_id + 1, stride)
    ]


def _catalog_changes(pages: DataFrame) -> DataFrame:
    """Aggregate the pages into one row per product, matching the catalog schema."""
    products = unnest_records(
        pages,
        "products[]",
        "product",
        carry="download_id",
        position="pos",
        on_error="SKIP",
    )
    fields = {
        "id": to_int("product.id"),
        "title": to_string("product.title"),
        "brand": to_string("product.brand"),
        "price": to_decimal("product.price"),
        "stock": to_int("product.stock"),
    }
    typed_df = map_records(products, fields, carry=ELEMENT_KEY, on_error="NULL")
    aggregations = {
        **{name: last(name) for name in ("title", "brand", "price", "stock")},
        "first_price": first("price"),
        "n_seen": count(),
        "last_download_id": maximum("download_id"),
    }
    products_with_id = filter_records(typed_df, is_present("id"))
    return aggregate_records(products_with_id, "id", aggregations, order_by=ELEMENT_KEY)
