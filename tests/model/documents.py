"""Reference implementations of the jobs that transform JSON documents."""

from contextlib import suppress
from decimal import ROUND_HALF_EVEN, Decimal
from functools import reduce
from operator import add, mul

from tests.model import values as v
from tests.model.downloads import pages
from tests.model.values import BadValueError, get_or_none


def reach(value, *keys):
    if isinstance(value, list):
        return [obj for element in value for obj in reach(element, *keys)]
    if not isinstance(value, dict):
        return []
    return reach(value.get(keys[0]), *keys[1:]) if keys else [value]


def _to_number(value):
    if isinstance(value, bool) or not isinstance(value, (int, Decimal)):
        raise BadValueError("cast")
    return float(value)


def _sum_terms(objects, keys, term_fn=mul):
    operands = [[v.optional(obj, key, _to_number) for key in keys] for obj in objects]
    terms = [term_fn(*numbers) for numbers in operands if None not in numbers]
    return reduce(add, terms) if terms else None


def _get_text(value, path):
    return get_or_none(value, path, v.string)


def _join_text_fields(separator, value, *paths):
    return separator.join(_get_text(value, path) or "" for path in paths)


def documents_by_kind(tables, kind):
    rows = [row for row in tables["json_documents"] if row["kind"] == kind]
    return [(row["document_id"], document) for row, document in v.records(rows, "body")]


def _checkout_total(checkout):
    if checkout is None:
        raise BadValueError("unreadable")
    return _sum_terms(reach(checkout, "items"), ("quantity", "price_per_unit"))


def product_labels(tables):
    for download_id, page in pages(tables, "products"):
        for pos, product in enumerate(reach(page, "products")):
            label = _join_text_fields(" by ", product, "title", "brand")
            yield download_id, pos, label, get_or_none(product, "price", _to_number)


def page_price_summary(tables):
    for download_id, page in pages(tables, "products"):
        products = reach(page, "products")
        with suppress(BadValueError):
            net_total = _sum_terms(
                products,
                ("price", "discountPercentage"),
                lambda price, discount_pct: price - price * discount_pct / 100,
            )
            yield download_id, len(products), _sum_terms(
                products, ("price",), float
            ), net_total


def account_order_totals(tables):
    def round_to_cents(total):
        cent = Decimal("0.01")
        return total and float(
            Decimal(repr(total)).quantize(cent, ROUND_HALF_EVEN, v.EXACT_CONTEXT)
        )

    for document_id, account in documents_by_kind(tables, "account"):
        orders = reach(account, "Account", "Order")
        with suppress(BadValueError):
            totals = [
                _sum_terms(reach(order, "Product"), ("Price", "Quantity"))
                for order in orders
            ]
            for pos, order in enumerate(orders):
                yield document_id, pos, _get_text(order, "OrderID"), round_to_cents(
                    totals[pos]
                )


def account_products_explode(tables):
    for document_id, account in documents_by_kind(tables, "account"):
        for pos, product in enumerate(reach(account, "Account", "Order", "Product")):
            text_fields = _get_text(product, "SKU"), _get_text(
                product, "Description.Colour"
            )
            numeric_fields = get_or_none(product, "Price", _to_number), get_or_none(
                product, "Quantity", _to_number
            )
            yield document_id, pos, *text_fields, *numeric_fields


def account_products_as_list(tables):
    for document_id, account in documents_by_kind(tables, "account"):
        if products := reach(account, "Account", "Order", "Product"):
            total = None
            with suppress(BadValueError):
                total = _sum_terms(products, ("Price", "Quantity"))
            yield document_id, [
                _get_text(product, "SKU") for product in products
            ], total


def checkout_summary(tables):
    for row in (row for row in tables["json_documents"] if row["kind"] == "checkout"):
        checkout = v.record(row["body"])
        name = _join_text_fields(" ", checkout, "first_name", "last_name")
        address = _join_text_fields(", ", checkout, "address.city", "address.country")
        try:
            summary = (
                True,
                _get_text(checkout, "order_id"),
                name,
                address,
                _checkout_total(checkout),
            )
        except BadValueError:
            summary = False, None, None, None, None
        yield row["document_id"], *summary


def stream_checkout_totals(tables):
    messages = {row["message_id"]: row for row in tables["topic_messages"]}
    for row in (row for row in messages.values() if row["topic"] == "checkouts"):
        checkout = v.record(row["payload"])
        with suppress(BadValueError):
            metrics = len(reach(checkout, "items")), _checkout_total(checkout)
            yield row["message_id"], _get_text(checkout, "order_id"), *metrics


def event_batch_fold(tables):
    for row in tables["event_batches"]:
        if isinstance(batch := v.parse(row["body"]), (list, dict)):
            entries = [
                (
                    _get_text(event, "eventId"),
                    [
                        (
                            get_or_none(event, "value", _to_number),
                            _get_text(event, "currency"),
                        )
                    ],
                )
                for event in reach(batch)
            ]
            yield row["batch_id"], len(entries), entries


def facet_paths_nested(tables):
    levels = ("parent.parent.nodeId", "parent.nodeId", "nodeId")
    for document_id, search in documents_by_kind(tables, "facets"):
        filter_groups = [
            reach(filter_tuple, "filter")
            for filter_tuple in reach(search, "filterTuples")
        ]
        yield document_id, [
            [_join_text_fields("/", node, *levels) for node in nodes]
            for nodes in filter_groups
        ]


def facet_root_paths(tables):
    for document_id, search in documents_by_kind(tables, "facets"):
        for pos, node in enumerate(reach(search, "filterTuples", "filter")):
            ids = []
            while isinstance(node, dict):
                ids.insert(0, _get_text(node, "nodeId"))
                node = node.get("parent")
            path_fields = len(ids), ids[0], "/".join(node_id or "" for node_id in ids)
            yield document_id, pos, len(ids) > 100, *(
                path_fields if len(ids) <= 100 else [None] * 3
            )
