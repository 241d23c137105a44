"""Reference implementations of the jobs that parse API pages and event files into typed rows."""

from contextlib import suppress

from tests.model import values as v
from tests.model.values import BadValueError, get_or_none, optional, required


def pages(tables, endpoint):
    rows = [row for row in tables["api_pages"] if row["endpoint"] == endpoint]
    return [(row["download_id"], page) for row, page in v.records(rows, "body")]


def _page_elements(tables, endpoint):
    for download_id, page in pages(tables, endpoint):
        for pos, element in enumerate(get_or_none(page, endpoint, v.listed) or []):
            yield (download_id, pos), element


def _products_above_price(tables, threshold):
    for key, product in _page_elements(tables, "products"):
        if (price := get_or_none(product, "price", v.decimal) or 0) > threshold:
            yield key, product, price


def products_typed_store(tables):
    for key, product, price in _products_above_price(tables, 10):
        yield *key, get_or_none(product, "id", v.integer), get_or_none(
            product, "title", v.string
        ), price


def expensive_products(tables):
    for key, product, price in _products_above_price(tables, 500):
        with suppress(BadValueError):
            required_fields = required(product, "id", v.integer), required(
                product, "title", v.string
            )
            yield *key, *required_fields, price


def large_carts(tables):
    casts = {
        "id": v.integer,
        "userId": v.integer,
        "total": v.decimal,
        "discountedTotal": v.decimal,
        "totalProducts": v.integer,
        "totalQuantity": v.integer,
        "products": v.listed,
    }
    for key, cart in _page_elements(tables, "carts"):
        with suppress(BadValueError):
            fields = [required(cart, name, cast) for name, cast in casts.items()]
            max_line_total = max(optional(cart, "products.*.total", v.decimals) or [0])
            if max_line_total > 10_000:
                yield *key, *fields[:4], max_line_total


def senior_us_users(tables):
    casts = {
        "id": v.integer,
        "firstName": v.string,
        "lastName": v.string,
        "age": v.integer,
        "address.country": v.string,
        "company.name": v.string,
    }
    for key, user in _page_elements(tables, "users"):
        with suppress(BadValueError):
            fields = {path: required(user, path, cast) for path, cast in casts.items()}
            if (fields["age"] or 0) >= 40 and fields[
                "address.country"
            ] == "United States":
                yield *key, *fields.values()


def page_first_title(tables):
    for row in tables["api_pages"]:
        page = v.record(row["body"])
        if row["endpoint"] != "products":
            continue
        error_reason = (
            "path"
            if page is None
            else v.reason(required, page, "products.0.title", v.string)
        )
        title = get_or_none(page, "products.0.title", v.string)
        outcome_by_reason = {
            "path": "error",
            "missing": "absent",
            None: "null" if title is None else "value",
        }
        yield row["download_id"], outcome_by_reason[error_reason], title


def product_catalog_upsert(tables):
    casts = dict(
        id=v.integer, title=v.string, brand=v.string, price=v.decimal, stock=v.integer
    )
    updates = [
        [*(get_or_none(product, name, cast) for name, cast in casts.items()), key[0]]
        for key, product in _page_elements(tables, "products")
    ]
    for product_id, titles, brands, prices, stocks, download_ids in v.group_by_key(
        updates
    ):
        if product_id is not None:
            latest = map(v.last, (titles, brands, prices, stocks))
            yield product_id, *latest, v.first(prices), len(download_ids), max(
                download_ids
            )


def record_file_layouts(tables):
    casts = {"eventId": v.string, "value": v.decimal, "currency": v.string}
    for row in tables["event_batches"]:
        parsed = [v.parse(row["body"])]
        if parsed[0] is v.MALFORMED:
            parsed = [
                v.parse(line)
                for line in (row["body"] or "").split("\n")
                if line.strip(" \t\r")
            ]
        events = [
            e
            for value in parsed
            for e in (value if isinstance(value, list) else [value])
        ]
        if all(isinstance(event, dict) for event in events):
            for pos, event in enumerate(events):
                yield row["batch_id"], pos, *(
                    get_or_none(event, *field) for field in casts.items()
                )
