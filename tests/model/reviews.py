"""Reference implementations of the review feed jobs."""

from contextlib import suppress

from tests.model import values as v
from tests.model.values import BadValueError, get_or_none, optional


def review_fees_exact(tables):
    paid_reviews = []
    for _, review in v.records(tables["feed_reviews"], "payload"):
        with suppress(BadValueError):
            keys = ("units", "unit_fee", "checked_us")
            units, unit_fee, checked_us = (
                optional(review, key, v.exact) for key in keys
            )
            fee = (
                None
                if None in (units, unit_fee)
                else v.exact(v.EXACT_CONTEXT.multiply(units, unit_fee))
            )
            if (unit_fee or 0) > 0:
                paid_reviews.append(
                    (optional(review, "account", v.string), fee, unit_fee, checked_us)
                )
    for account, fees, unit_fees, timestamps in v.group_by_key(paid_reviews):
        total = get_or_none(v.exact_sum(fees), "", v.exact)
        yield account, len(fees), total, min(unit_fees), v.greatest(timestamps)


def _extract_fields_and_score(record):
    def format_value(value):
        return v.string(value) if isinstance(value, (str, int)) else None

    fields = [(key, format_value(record[key])) for key in sorted(record)]
    return fields, get_or_none(record, "score", v.decimal)


def zip_schemaless_feeds(tables):
    scores, reviews = (
        dict(
            v.group_by_key(
                (row["export_id"], v.record(row["payload"]) or {})
                for row in tables[feed]
            )
        )
        for feed in ("feed_scores", "feed_reviews")
    )
    for export_id in (
        key for key in scores if len(scores[key]) == len(reviews.get(key, ()))
    ):
        pairs = list(zip(scores[export_id], reviews[export_id]))
        conflicts = [left.keys() & right.keys() for left, right in pairs]
        for pos, (left, right) in enumerate(pairs):
            yield "LEFT", export_id, pos, *_extract_fields_and_score(right | left)
            keep_by_mode = {
                "RIGHT": True,
                "SKIP": not conflicts[pos],
                "FAIL": not any(conflicts),
            }
            for mode in filter(keep_by_mode.get, keep_by_mode):
                yield mode, export_id, pos, *_extract_fields_and_score(left | right)
