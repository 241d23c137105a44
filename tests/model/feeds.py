"""Reference implementations of the jobs that align typed feeds with schemaless score records."""

from contextlib import suppress

from tests.model import values as v
from tests.model.values import BadValueError, get_or_none, optional

ORDER_FIELDS = ("order_no", "amount", "status", "active")


def _align_feeds(tables, *feeds, equal_lengths=True):
    """Join feeds by position within each export, yielding the key, feed rows and score record."""
    grouped_feeds = [
        dict(v.group_by_key((row["export_id"], row) for row in tables[feed]))
        for feed in (*feeds, "feed_scores")
    ]
    for export_id in grouped_feeds[0]:
        rows_per_feed = [
            rows_by_export.get(export_id, []) for rows_by_export in grouped_feeds
        ]
        if len(set(map(len, rows_per_feed))) == 1 or not equal_lengths:
            for pos, (*typed_rows, score_row) in enumerate(zip(*rows_per_feed)):
                yield (export_id, pos), *typed_rows, v.record(
                    score_row["payload"]
                ) or {}


def select_scored_orders(tables):
    for key, order, customer, score_record in _align_feeds(
        tables, "feed_orders", "feed_customers"
    ):
        amount = get_or_none({**order, **score_record}, "amount", v.decimal) or 0
        score = get_or_none(score_record, "score", v.decimal) or 0
        with suppress(BadValueError):
            if amount > 100 and score * 10 > 8:
                order_no = optional(order, "order_no", v.integer)
                order_amount = optional(order, "amount", v.decimal)
                yield *key, order_no, customer["customer_name"], order_amount, score


def select_store_read_back(tables):
    for key, order, score_record in _align_feeds(
        tables, "feed_orders", equal_lengths=False
    ):
        names = ("order_no", "amount", "status", "score", "model")
        casts = (v.string, v.decimal, v.string, v.decimal, v.string)
        yield *key, *(
            get_or_none({**order, **score_record}, *field)
            for field in zip(names, casts)
        )


def zip_left_wins(tables):
    for key, order, customer, score_record in _align_feeds(
        tables, "feed_orders", "feed_customers"
    ):
        joined_fields = (
            customer["customer_name"],
            customer["country"],
            get_or_none(score_record, "model", v.string),
        )
        yield *key, *(order[name] for name in ORDER_FIELDS), *joined_fields


def zip_skip_conflicts(tables):
    for key, order, score_record in _align_feeds(tables, "feed_orders"):
        if score_record.keys().isdisjoint(ORDER_FIELDS):
            order_values = order["order_no"], order["amount"], order["status"]
            yield *key, *order_values, get_or_none(score_record, "score", v.decimal)
