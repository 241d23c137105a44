"""Reference implementations of the account statement, search document and user profile jobs."""

import re

from tests.model import values as v
from tests.model.documents import documents_by_kind, reach
from tests.model.downloads import pages
from tests.model.values import get_or_none


def _get_string(value, key):
    return value.get(key) if isinstance(value.get(key), str) else None


def account_statements(tables):
    for document_id, account in documents_by_kind(tables, "account"):
        products = []
        for order in reach(account, "Account", "Order"):
            for product in reach(order, "Product"):
                measures = [
                    get_or_none(product, key, v.floating)
                    for key in ("Price", "Quantity")
                ]
                if None not in (sku := _get_string(product, "SKU"), *measures):
                    products.append((sku, *measures, _get_string(order, "OrderID")))
        sku_groups = sorted(
            v.group_by_key(products), key=lambda group: (-max(group[1]), group[0])
        )
        for pos, (sku, prices, quantities, order_ids) in enumerate(sku_groups):
            amount = sum(
                price * quantity for price, quantity in zip(prices, quantities)
            )
            distinct_order_ids = list(dict.fromkeys(v.present(order_ids)))
            aggregates = len(prices), sum(quantities), amount, max(prices)
            yield document_id, pos, sku, *aggregates, distinct_order_ids


def _build_search_entry(product):
    title, brand, description = (
        " ".join(re.findall(r"[^ \t\r\n]+", _get_string(product, key) or ""))
        for key in ("title", "brand", "description")
    )
    tokens = re.findall("[^ ]+", f"{title} {description}".lower())
    text_fields = title.lower().replace(" ", "-"), brand.upper(), description[:20]
    return (
        *text_fields,
        "édition" in title.lower(),
        get_or_none(product, "price", v.floating),
        tokens,
    )


def page_search_documents(tables):
    for download_id, page in pages(tables, "products"):
        if entries := list(map(_build_search_entry, reach(page, "products"))):
            yield download_id, entries, sorted(
                {token for entry in entries for token in entry[-1]}
            )


def user_profiles_publish(tables):
    for download_id, page in pages(tables, "users"):
        for pos, user in enumerate(reach(page, "users")):
            profile = {"country": "unknown", **user}
            for key in ("address", "company"):
                profile |= get_or_none(user, key, v.struct) or {}
            for key in ("firstName", "lastName", "email", "address", "company"):
                profile.pop(key, None)
            if "@" in (_get_string(user, "email") or ""):
                profile["email_domain"] = user["email"].partition("@")[2]
            text_fields = (
                get_or_none(profile, key, v.string)
                for key in ("city", "country", "email_domain")
            )
            yield download_id, pos, get_or_none(
                profile, "id", v.integer
            ), *text_fields, sorted(profile)
