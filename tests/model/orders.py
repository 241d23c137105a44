"""Reference implementations of the raw order jobs."""

from contextlib import suppress

from tests.model import values as v
from tests.model.values import (
    BadValueError,
    group_by_key,
    get_or_none,
    optional,
    reason,
    required,
)


def _parse_orders(tables):
    return v.records(tables["order_records"], "payload")


def _item_total(order):
    return optional(
        order, "items.*.price", lambda prices: v.exact_sum(v.decimals(prices))
    )


def _get_items(order):
    return get_or_none(order, "items", v.listed) or []


def _valid_orders(tables):
    for _, order in _parse_orders(tables):
        with suppress(BadValueError):
            yield (
                optional(order, "user.id", v.string),
                optional(order, "country", v.string),
                optional(order, "total_spent", v.decimal),
                optional(order, "createdAt", v.timestamp),
            )


def normalize_api_records(tables):
    for row, order in _parse_orders(tables):
        with suppress(BadValueError):
            names = [
                optional(order, f"user.name.{part}", v.string)
                for part in ("first", "last")
            ]
            yield (
                row["record_id"],
                required(order, "user.id", v.string),
                " ".join(name or "" for name in names),
                required(order, "createdAt", v.timestamp),
                _item_total(order),
                required(order, "active", v.boolean),
            )


def normalize_files_fail_fast(tables):
    def find_first_error(row):
        order = v.record(row["payload"])
        reasons = {
            "record": order is None,
            "customer_id": reason(required, order, "user.id", v.string),
            "created_at": reason(required, order, "createdAt", v.timestamp),
            "total": reason(_item_total, order),
            "is_active": reason(required, order, "active", v.boolean),
        }
        return v.least(
            (row["line_no"], i, name) for i, name in enumerate(reasons) if reasons[name]
        )

    line_errors = [
        (row["file_name"], find_first_error(row)) for row in tables["order_records"]
    ]
    for file_name, errors in group_by_key(line_errors):
        line_no, _, failed_field = v.least(errors) or (None, None, None)
        yield file_name, len(errors), not failed_field, line_no, failed_field, (
            0 if failed_field else len(errors)
        )


def map_null_on_error(tables):
    fields = [
        ("user.id", v.string),
        ("priority", v.integer),
        ("total_spent", v.decimal),
        ("total_spent", v.floating),
        ("active", v.boolean),
        ("createdAt", v.timestamp),
        ("items", lambda items: len(v.listed(items))),
        ("user", lambda user: v.struct(user) is not None),
    ]
    for row, order in _parse_orders(tables):
        error_count = sum(
            reason(required, order, *field) is not None for field in fields
        )
        yield row["record_id"], *(
            get_or_none(order, *field) for field in fields
        ), error_count


def map_keep_original(tables):
    for row, order in _parse_orders(tables):
        mapped_fields = {
            "customer_id": get_or_none(order, "user.id", v.string),
            "created_at": get_or_none(order, "createdAt", v.timestamp),
            "total_spent": get_or_none(order, "total_spent", v.decimal),
        }
        field_names = sorted(
            name
            for name, value in {**order, **mapped_fields}.items()
            if value is not None
        )
        yield row["record_id"], *mapped_fields.values(), field_names


def map_required_optional(tables):
    for row, order in _parse_orders(tables):
        with suppress(BadValueError):
            optional_values = [
                optional(order, path, v.string)
                for path in ("note", "user.loyalty tier")
            ]
            yield row["record_id"], required(
                order, "coupon", v.string
            ), *optional_values


def explode_order_items(tables):
    for row, order in _parse_orders(tables):
        header = get_or_none(order, "order_id", v.string), get_or_none(
            order, "country", v.string
        )
        if reason(optional, order, "items", v.listed):
            yield row["record_id"], None, *header, None, None, None, True
        for pos, item in enumerate(_get_items(order)):
            yield row["record_id"], pos, *header, *_cast_item_fields(item), False


def _cast_item_fields(item):
    casts = {"sku": v.string, "price": v.decimal, "qty": v.integer}
    return [get_or_none(item, name, cast) for name, cast in casts.items()]


def active_big_spenders(tables):
    for row, order in _parse_orders(tables):
        total_spent = get_or_none(order, "total_spent", v.decimal) or 0
        if get_or_none(order, "active", v.boolean) and total_spent > 100:
            yield row["record_id"], row["payload"]


def filter_keep_on_error(tables):
    def require_non_null(order, name, cast):
        if (value := optional(order, name, cast)) is None:
            raise BadValueError("null")
        return value

    for row, order in _parse_orders(tables):
        try:
            is_urgent = (
                require_non_null(order, "active", v.boolean)
                or require_non_null(order, "priority", v.decimal) >= 4
            )
            if is_urgent and require_non_null(order, "total_spent", v.decimal) > 100:
                yield row["record_id"], False, row["payload"]
        except BadValueError:
            yield row["record_id"], True, row["payload"]


def filter_mixed_compare(tables):
    for row, order in _parse_orders(tables):
        operands = [
            get_or_none(order, "total_spent"),
            get_or_none(order, "items.0.price"),
        ]
        if order.get("country") not in ("FR", "DE", "AT") or None in operands:
            continue
        all_strings = all(isinstance(operand, str) for operand in operands)
        with suppress(BadValueError):
            total, price = operands if all_strings else v.decimals(operands)
            if total > price:
                yield row["record_id"], order["country"], (
                    "text" if all_strings else "number"
                )


def decimal_arithmetic(tables):
    def apply_null_safe(func, *operands):
        return None if None in operands else func(*operands)

    for row, order in _parse_orders(tables):
        paths = ("total_spent", "items.0.price", "items.0.qty")
        total, price, quantity = (get_or_none(order, path, v.decimal) for path in paths)
        line_total = apply_null_safe(v.EXACT_CONTEXT.multiply, price, quantity)
        yield (
            row["record_id"],
            apply_null_safe(v.EXACT_CONTEXT.minus, total),
            apply_null_safe(v.EXACT_CONTEXT.add, total, price),
            line_total,
            apply_null_safe(v.EXACT_CONTEXT.subtract, total, line_total),
            apply_null_safe(v.quotient, total, quantity),
        )


def list_folds(tables):
    for row, order in _parse_orders(tables):
        with suppress(BadValueError):
            prices = optional(order, "items.*.price", v.decimals)
            if prices is None:
                yield row["record_id"], None, None, None, None, None
            else:
                agg_funcs = (v.exact_sum, v.mean, v.least, v.greatest)
                yield row["record_id"], len(order["items"]), *(
                    agg_func(prices) for agg_func in agg_funcs
                )


def customer_country_totals(tables):
    for customer_id, country, amounts, timestamps in group_by_key(
        _valid_orders(tables), 2
    ):
        yield customer_id, country, len(amounts), v.exact_sum(amounts), v.greatest(
            timestamps
        )


def stream_customer_totals(tables):
    for customer_id, _, amounts, timestamps in group_by_key(_valid_orders(tables)):
        yield customer_id, len(amounts), v.exact_sum(amounts), v.least(
            timestamps
        ), v.greatest(timestamps)


def stream_order_items(tables):
    for row, order in _parse_orders(tables):
        if get_or_none(order, "active", v.boolean):
            header = get_or_none(order, "user.id", v.string), get_or_none(
                order, "createdAt", v.timestamp
            )
            for pos, item in enumerate(_get_items(order)):
                yield row["record_id"], pos, *header, *_cast_item_fields(item)[:2]


def aggregate_first_last(tables):
    field_names = ("order_id", "status", "coupon")
    versions = [
        [optional(order, name, v.string) for name in field_names]
        for _, order in _parse_orders(tables)
    ]
    for order_id, statuses, coupons in group_by_key(versions):
        yield order_id, len(statuses), v.first(statuses), v.last(statuses), v.last(
            coupons
        )


def aggregate_min_max_kinds(tables):
    totals = [
        (row["file_name"], order.get("total_spent"))
        for row, order in _parse_orders(tables)
    ]
    for file_name, values in group_by_key(totals):
        values = v.present(values)
        if not values:
            yield file_name, "none", None, None, None, None
        elif all(isinstance(value, str) for value in values):
            yield file_name, "text", None, None, min(values), max(values)
        elif any(isinstance(value, str) for value in values) or reason(
            v.decimals, values
        ):
            yield file_name, "error", None, None, None, None
        else:
            yield file_name, "number", min(v.decimals(values)), max(
                v.decimals(values)
            ), None, None


def aggregate_skip_bad_values(tables):
    def cast_until_error(order):
        casts = {
            "total_spent": v.decimal,
            "createdAt": v.timestamp,
            "priority": v.decimal,
        }
        values = []
        with suppress(BadValueError):
            values.extend(optional(order, name, cast) for name, cast in casts.items())
            values.append("clean")
        return (
            optional(order, "country", v.string),
            *values,
            *[None] * (4 - len(values)),
        )

    rows = [cast_until_error(order) for _, order in _parse_orders(tables)]
    for country, amounts, timestamps, priorities, clean_flags in group_by_key(rows):
        aggregates = v.exact_sum(amounts), v.greatest(timestamps), v.mean(priorities)
        yield country, len(clean_flags), *aggregates, len(v.present(clean_flags))


def aggregate_null_on_error(tables):
    def aggregate_or_none(orders, name, cast, agg_func):
        with suppress(BadValueError):
            return agg_func([optional(order, name, cast) for order in orders])
        return None

    valid_key_orders = [
        order
        for _, order in _parse_orders(tables)
        if not reason(optional, order, "user.id")
    ]
    for customer_id, orders in group_by_key(
        (optional(o, "user.id", v.string), o) for o in valid_key_orders
    ):
        yield (
            customer_id,
            len(orders),
            aggregate_or_none(orders, "total_spent", v.decimal, v.exact_sum),
            aggregate_or_none(orders, "priority", v.decimal, v.mean),
            aggregate_or_none(orders, "createdAt", v.timestamp, v.least),
        )


def sku_revenue(tables):
    revenue_orders = [
        order
        for _, order in _parse_orders(tables)
        if order.get("status") in ("paid", "shipped")
    ]
    items = [
        _cast_item_fields(item)
        for order in revenue_orders
        for item in _get_items(order)
    ]
    for sku, prices, quantities in group_by_key(
        item for item in items if None not in item
    ):
        units = sum(quantities) if -(2**63) <= sum(quantities) < 2**63 else None
        revenue = v.exact_sum(map(v.EXACT_CONTEXT.multiply, prices, quantities))
        yield sku, len(prices), units, revenue, v.mean(prices)


def map_field_errors(tables):
    """Yield one row per field error, omitting the message because its wording is unspecified."""
    fields = {
        "customer_id": ("user.id", v.string),
        "created_at": ("createdAt", v.timestamp),
        "total_spent": ("total_spent", v.decimal),
        "is_active": ("active", v.boolean),
        "priority": ("priority", v.integer),
    }
    for row in tables["order_records"]:
        order = v.record(row["payload"])
        if order is None:
            yield row["record_id"], "record", "unreadable"
        for name, field in fields.items():
            if error_reason := reason(required, order, *field):
                yield row["record_id"], name, error_reason


def field_cast_profile(tables):
    orders = [order for _, order in _parse_orders(tables)]
    casts = (v.integer, v.decimal, v.boolean, v.timestamp, v.listed, v.struct)
    for name, values in group_by_key(
        field for order in orders for field in order.items()
    ):
        non_null = v.present(values)
        castable_counts = [
            sum(not reason(cast, value) for value in non_null) for cast in casts
        ]
        yield name, len(orders) - len(values), len(values) - len(non_null), len(
            non_null
        ), *castable_counts


def task_quality_counters(tables):
    parsed_lines = [
        (row["file_name"], v.record(row["payload"])) for row in tables["order_records"]
    ]
    for file_name, orders in group_by_key(parsed_lines):
        orders = v.present(orders)
        input_count = len(orders)
        typed_fields = [("createdAt", v.timestamp), ("total_spent", v.decimal)]
        map_errors = sum(
            any(reason(required, order, *field) for field in typed_fields)
            for order in orders
        )
        flags = [get_or_none(order, "active", v.boolean) for order in orders]
        true_count = flags.count(True)
        false_count = flags.count(False)
        null_count = flags.count(None)
        unnest_errors = sum(
            bool(reason(optional, order, "items", v.listed)) for order in orders
        )
        agg_errors = sum(
            bool(reason(optional, order, "total_spent", v.decimal)) for order in orders
        )
        countries = {optional(order, "country", v.string) for order in orders}
        yield file_name, "map_null", input_count, map_errors, 0, input_count
        yield file_name, "filter_skip", input_count, null_count, null_count + false_count, true_count
        yield file_name, "filter_keep", input_count, null_count, false_count, null_count + true_count
        yield file_name, "unnest_skip", input_count, unnest_errors, unnest_errors, sum(
            len(_get_items(o)) for o in orders
        )
        yield file_name, "aggregate_skip", input_count, agg_errors, agg_errors, len(
            countries
        )
