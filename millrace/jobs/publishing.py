"""Transform raw documents into statements, search documents and profiles for downstream use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions import documents as D
from millrace.functions import lists, objects, strings
from millrace.functions.records import and_, is_present, lit, to_int, to_string
from millrace.functions.values import RAW
from millrace.jobs.inputs import read_documents, read_api_pages
from millrace.operators.mapping import map_records
from millrace.operators.reshaping import reshape_items
from millrace.sinks.runs import Run

TEASER_LENGTH = 20
SPECIAL_WORD = "édition"
PROFILE_DEFAULTS = {"country": lit("unknown")}
UNPUBLISHED_KEYS = ("firstName", "lastName", "email", "address", "company")


def account_statements(
    spark: SparkSession, data: str, run: Run | None = None
) -> DataFrame:
    """Write one statement per account and return its lines, one per SKU, highest price first.

    Numeric strings are cast to numbers. Products missing a string SKU, a price or a quantity are
    dropped. Grouping happens within each account's row, so no shuffle is needed.
    """
    run = run or Run(spark)
    product = {
        "sku": strings.string_or_null("SKU"),
        "price": D.or_null(D.to_number("Price")),
        "quantity": D.or_null(D.to_number("Quantity")),
        "order_id": D.outer(strings.string_or_null("OrderID")),
    }
    products = lists.flatten(
        D.each(D.reach("Account.Order"), D.each(D.reach("Product"), product))
    )
    valid_products = D.where(
        products, and_(*map(is_present, ("sku", "price", "quantity")))
    )
    line = {
        "sku": "[0].sku",
        "n_products": D.count(D.current()).cast("INT"),
        "quantity": D.total("[].quantity"),
        "amount": D.total(D.each(D.current(), D.multiply("price", "quantity"))),
        "top_price": D.maximum("[].price"),
        "order_ids": D.empty_if_null(
            lists.distinct(D.where("[].order_id", is_present(D.current())))
        ),
    }
    lines = lists.sort(
        D.each(lists.group(valid_products, "sku"), line), "top_price", descending=True
    )
    accounts = read_documents(spark, data, "account", counters=run.counters("parse"))
    statements = reshape_items(
        accounts, lines, carry="document_id", explode=False, as_="lines"
    )
    stored = run.store("statements", statements).read()
    exploded = stored.selectExpr("document_id", "posexplode(lines) AS (pos, line)")
    return exploded.select("document_id", "pos", "line.*")


def _clean_text(key: str) -> D.DocumentExpression:
    return strings.trim(D.concat(strings.string_or_null(key)))


def _tokenize(text: D.DocumentExpression) -> D.DocumentExpression:
    return D.choose(text, strings.split(strings.lower(text), " "))


def page_search_documents(
    spark: SparkSession, data: str, run: Run | None = None
) -> DataFrame:
    """Write one search document per product page, with normalized entries and the page vocabulary.

    Missing or non-string text fields are treated as empty, and non-numeric prices become null.
    """
    run = run or Run(spark)
    title = _clean_text("title")
    description = _clean_text("description")
    entry = {
        "slug": strings.replace(strings.lower(title), " ", "-"),
        "brand": strings.upper(_clean_text("brand")),
        "teaser": strings.substring(description, 0, TEASER_LENGTH),
        "special": strings.contains(strings.lower(title), SPECIAL_WORD),
        "price": D.or_null(D.to_number("price")),
        "words": D.append(_tokenize(title), _tokenize(description)),
    }
    pages = reshape_items(
        read_api_pages(spark, data, "products", counters=run.counters("parse")),
        D.each(D.reach("products"), entry),
        carry="download_id",
        explode=False,
        as_="entries",
    )
    vocabulary = lists.sort(lists.distinct(lists.flatten("entries[].words")))
    documents = map_records(pages, {"vocabulary": vocabulary}, keep_original=True)
    return run.store("search_documents", documents, "JSON").read()


def user_profiles_publish(
    spark: SparkSession, data: str, run: Run | None = None
) -> DataFrame:
    """Write flattened user profiles without names or email addresses, and return a summary of each.

    Address fields override user fields, and company fields override both. Unknown fields and nulls
    are preserved. Only the domain of the email address is published.
    """
    run = run or Run(spark)
    key_columns = ["download_id", "pos"]
    email = strings.string_or_null("email")
    domain = D.choose(
        strings.contains(email, "@"), {"email_domain": strings.after(email, "@")}
    )
    flattened = objects.merge(
        PROFILE_DEFAULTS, D.current(), "address", "company", domain
    )
    profiles = reshape_items(
        read_api_pages(spark, data, "users", counters=run.counters("parse")),
        D.each(D.reach("users"), objects.without(flattened, *UNPUBLISHED_KEYS)),
        carry="download_id",
        position="pos",
        as_=RAW,
    )
    stored = run.store(
        "profiles", profiles, "JSON", drop_nulls=False, beside=key_columns
    ).read()
    string_fields = {
        name: to_string(name) for name in ("city", "country", "email_domain")
    }
    fields = {
        "id": to_int("id"),
        **string_fields,
        "field_names": objects.keys(D.current()),
    }
    return map_records(stored, fields, carry=key_columns, on_error="NULL")
