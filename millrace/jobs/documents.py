"""Reshape nested JSON documents: product pages, accounts, checkouts, search facets and events."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from importlib import resources
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.errors import DefinitionError
from millrace.functions import documents as D
from millrace.functions.jsontext import restore_marked_text
from millrace.functions.records import field, lit
from millrace.functions.values import RAW
from millrace.jobs.inputs import read_documents, read_api_pages
from millrace.jobs.tables import API_PAGES, EVENT_BATCHES, JSON_DOCUMENTS
from millrace.operators.parsing import parse_records
from millrace.operators.reshaping import reshape_items, reshape_values
from millrace.plans.expressions import document_expression
from millrace.plans.flows import read_definition
from millrace.plans.tasks import parse_settings, mapping_of
from millrace.session import time_limit
from millrace.sinks.runs import Run

ACCOUNT_PRODUCTS = D.reach("Account.Order.Product")
PRODUCT_VALUE = D.number("Price") * D.number("Quantity")
CHECKOUT_LINES = D.reach("items")
CHECKOUT_TOTAL = D.total(
    D.each(CHECKOUT_LINES, D.number("quantity") * D.number("price_per_unit"))
)

# Source tables for user-defined expressions, as (table, ID column, kind column).
EXPRESSION_SOURCES = {
    "documents": (JSON_DOCUMENTS, "document_id", "kind"),
    "pages": (API_PAGES, "download_id", "endpoint"),
}


def product_labels(spark: SparkSession, data: str, run: Run | None = None) -> DataFrame:
    """Write a display label and price for each product on each page as JSON Lines."""
    run = run or Run(spark)
    fields = {
        "label": D.concat("title", lit(" by "), "brand"),
        "price": D.number_or_null("price"),
    }
    labels_df = reshape_items(
        read_api_pages(spark, data, "products"),
        D.each(D.reach("products"), fields),
        carry="download_id",
        position="pos",
    )
    return run.store("labels", labels_df, "JSON").read()


def page_price_summary(
    spark: SparkSession, data: str, run: Run | None = None
) -> DataFrame:
    """Store for each product page its product count and its prices before and after discounts.

    A page with a price or discount that is no number is rejected, since its sums would mislead.
    """
    run = run or Run(spark)
    products = D.reach("products")
    price = D.number("price")
    discounted_price = price - price * D.number("discountPercentage") / 100
    summary_fields = {
        "total_products": D.count(products).cast("INT"),
        "total_price": D.total(D.each(products, price)),
        "total_discounted_price": D.total(D.each(products, discounted_price)),
    }
    pages_df = read_api_pages(spark, data, "products", counters=run.counters("parse"))
    summaries_df = reshape_items(
        pages_df,
        summary_fields,
        carry="download_id",
        on_error="SKIP",
        counters=run.counters("summarize"),
    )
    return run.store("summaries", summaries_df, "JSON").read()


def account_order_totals(
    spark: SparkSession, data: str, run: Run | None = None
) -> DataFrame:
    """Write the total of each order in the account documents, rounded half-even to two decimals.

    An account with a non-numeric price or quantity is rejected along with all of its orders.
    """
    run = run or Run(spark)
    order_fields = {
        "order_id": D.text("OrderID"),
        "total": D.round_even(D.total(D.each(D.reach("Product"), PRODUCT_VALUE)), 2),
    }
    totals_df = reshape_items(
        read_documents(spark, data, "account", counters=run.counters("parse")),
        D.each(D.reach("Account.Order"), order_fields),
        carry="document_id",
        position="pos",
        on_error="SKIP",
        counters=run.counters("total"),
    )
    return run.store("order_totals", totals_df, "JSON").read()


def account_products_explode(
    spark: SparkSession, data: str, run: Run | None = None
) -> DataFrame:
    """Write one JSON line per account product, with its typed key fields and the full object."""
    run = run or Run(spark)
    product_fields = {
        "sku": D.text("SKU"),
        "colour": D.text("Description.Colour"),
        "price": D.number_or_null("Price"),
        "quantity": D.number_or_null("Quantity"),
        "product": D.current(),
    }
    products_df = reshape_items(
        read_documents(spark, data, "account"),
        D.each(ACCOUNT_PRODUCTS, product_fields),
        carry="document_id",
        position="pos",
    )
    return run.store("products", products_df, "JSON").read().drop("product")


def account_products_as_list(spark: SparkSession, data: str) -> DataFrame:
    """List the SKUs that each account has ordered, along with their grand total.

    The total is null if a price or quantity is non-numeric; the list is still returned.
    """
    purchase_fields = {
        "skus": D.each(ACCOUNT_PRODUCTS, D.text("SKU")),
        "total": D.number_or_null(D.total(D.each(ACCOUNT_PRODUCTS, PRODUCT_VALUE))),
    }
    return reshape_items(
        read_documents(spark, data, "account"),
        D.choose(D.count(ACCOUNT_PRODUCTS), purchase_fields),
        carry="document_id",
    )


def checkout_summary(
    spark: SparkSession, data: str, *, strict: bool = False
) -> DataFrame:
    """Return each checkout's customer name, address and total, flagging malformed ones as invalid.

    Args:
        strict: Fail the job on the first malformed checkout.
    """
    summary_fields = {
        "order_id": D.text("order_id"),
        "customer_name": D.concat("first_name", lit(" "), "last_name"),
        "address": D.concat("address.city", lit(", "), "address.country"),
        "total_price": CHECKOUT_TOTAL,
    }
    return reshape_values(
        read_documents(spark, data, "checkout", on_error="KEEP"),
        summary_fields,
        carry="document_id",
        on_error="FAIL" if strict else "NULL",
        valid_column="valid",
    )


def event_batch_fold(
    spark: SparkSession, data: str, run: Run | None = None
) -> DataFrame:
    """Write each uploaded event batch as one document with a deposit per event.

    Each batch is processed within its own row, in linear time, and is never truncated.
    """
    run = run or Run(spark)
    deposit_fields = {
        "value": D.number_or_null("value"),
        "currency": D.text("currency"),
    }
    entry_fields = {"event_id": D.text("eventId"), "deposit": [deposit_fields]}
    events = D.reach()
    batches_df = parse_records(
        EVENT_BATCHES.read(spark, data),
        "body",
        accept="CONTAINER",
        on_error="SKIP",
        counters=run.counters("parse"),
    )
    batch_fields = {
        "n_entries": D.count(events),
        "entries": D.empty_if_null(D.each(events, entry_fields)),
    }
    return run.store(
        "batches", reshape_items(batches_df, batch_fields, carry="batch_id")
    ).read()


def facet_paths_nested(spark: SparkSession, data: str) -> DataFrame:
    """Format each search filter as grandparent/parent/node, with one inner array per filter tuple."""
    path = D.concat(
        "parent.parent.nodeId", lit("/"), "parent.nodeId", lit("/"), "nodeId"
    )
    tuple_paths = D.empty_if_null(D.each(D.reach("filter"), path))
    return reshape_values(
        read_documents(spark, data, "facets"),
        D.empty_if_null(D.each(D.reach("filterTuples"), tuple_paths)),
        carry="document_id",
        as_="paths",
    )


def facet_root_paths(
    spark: SparkSession, data: str, *, depth_limit: int = 100
) -> DataFrame:
    """Return each search filter's full path and depth by following its parent links to the root.

    Args:
        depth_limit: Paths with more nodes are flagged as too deep, without affecting other paths.
    """
    key_cols = ["document_id", "pos"]
    nodes_df = reshape_items(
        read_documents(spark, data, "facets"),
        D.reach("filterTuples.filter"),
        carry="document_id",
        position="pos",
        as_=RAW,
    )
    ids_from_root = D.reverse(
        D.each(D.ancestors("parent", depth_limit), D.text("nodeId"))
    )
    return reshape_values(
        nodes_df, ids_from_root, carry=key_cols, as_="ids"
    ).selectExpr(
        *key_cols,
        "ids IS NULL AS too_deep",
        "array_size(ids) AS depth",
        "ids[0] AS root_id",
        "array_join(ids, '/', '') AS path",
    )


def json_expression_run(
    spark: SparkSession,
    data: str,
    run: Run | None = None,
    *,
    expressions: Mapping[str, Mapping[str, Any]] | None = None,
    max_depth: int = 100,
    seconds: float | None = 12 * 3600,
) -> DataFrame:
    """Apply user-defined expressions to documents and pages, and write the results as JSON strings.

    A document with no match produces no rows, and an array is exploded to one row per element.
    Documents that cannot be parsed, or whose expression fails, are skipped and counted.

    Args:
        expressions: One expression per kind under 'documents', and one per endpoint under 'pages';
            see ``millrace.plans.expressions``. Defaults to the expressions in
            ``flows/document_shapes.toml``.
        max_depth: The maximum nesting depth of an expression. Document depth is not limited.
        seconds: The timeout after which the job is cancelled; ``None`` for no limit.
    """
    run = run or Run(spark)
    if expressions is None:
        expressions = read_definition(
            resources.files(__package__) / "flows/document_shapes.toml"
        )
    parser = mapping_of(partial(document_expression, max_depth=max_depth))
    exprs_by_source = parse_settings(
        expressions, {}, dict.fromkeys(EXPRESSION_SOURCES, parser)
    )
    if not exprs_by_source:
        raise DefinitionError("there is no expression to run")
    result_dfs = [
        _transform_documents(run, data, source, exprs_by_source[source])
        for source in exprs_by_source
    ]
    with time_limit(spark, seconds):
        return run.store("results", reduce(DataFrame.union, result_dfs)).read()


def _transform_documents(
    run: Run, data: str, source: str, exprs_by_kind: Mapping[str, D.DocumentOperand]
) -> DataFrame:
    """Transform a table's documents in one pass, applying the expression for each one's kind."""
    table, id_column, kind_column = EXPRESSION_SOURCES[source]
    source_df = table.read(run.spark, data).where(col(kind_column).isin(*exprs_by_kind))
    # Prefix metadata columns with an underscore so they don't shadow document fields.
    documents_df = source_df.selectExpr(
        f"{id_column} AS _source_id", f"{kind_column} AS _kind", "body"
    )
    dispatch_expr = None
    for kind, expr in exprs_by_kind.items():
        dispatch_expr = D.choose(
            field("_kind") == kind, D.schemaless(expr), dispatch_expr
        )
    parse_counters = run.counters(f"parse_{source}")
    items_df = reshape_items(
        parse_records(
            documents_df, "body", accept="ANY", on_error="SKIP", counters=parse_counters
        ),
        dispatch_expr,
        carry=["_source_id", "_kind"],
        position="pos",
        on_error="SKIP",
        counters=run.counters(source),
    )
    return items_df.selectExpr(
        f"'{source}' AS source",
        "_kind AS kind",
        "_source_id AS source_id",
        "pos",
        f"{restore_marked_text('to_json(value)')} AS result",
    )
