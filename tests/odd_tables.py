"""Small edge-case tables: nulls, type mismatches, boundary values, duplicates and malformed text.

All names, addresses, passwords and log lines are synthetic test data, and much of the text is
intentionally malformed.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import cycle, product

NOON = datetime(2025, 3, 9, 12, 0, 0, 123456)

# JSON-encoded values at the boundaries of what the strict casts accept.
EDGE_CASE_VALUES = [
    *"null true false 0 -7 2.0 1.7 1e1 100 100.00005 100.00004 -0.00005 12000.5 [] {} [1]".split(),
    *"9223372036854775807 9223372036854775808 99999999999999.9999 99999999999999.99995".split(),
    *["9007199254740993e0", "1234567890" * 4, "4E-5"],
    '{"id": 3}',
    '[null, {"price": 4}]',
    *map(
        json.dumps,
        ["", " ", "TRUE", "fAlse", "yes", "1", "1e1", "1e-9999", "1e400", "+5."],
    ),
    *map(
        json.dumps,
        [".5", " 120.50", "120.50\n", "120.50", "9.50", "1,5", "NaN", "0x10", "5d"],
    ),
    *map(
        json.dumps,
        ["-9223372036854775808", "1.000000000000000000000000000000000000000001"],
    ),
    *map(
        json.dumps,
        ["١٢", "FR", "fr", "paid", "Zoë 🙂", 'a"b\\c\t', "2024", "2024-01-01"],
    ),
    *map(
        json.dumps,
        ["2024-01-01T00:00:00", "2024-02-30T00:00:00Z", "2024-01-01T24:00:00Z"],
    ),
    *map(
        json.dumps, ["2024-02-29T23:59:59.999999999-08:00", "1969-12-31T23:59:59.9995Z"]
    ),
    *map(
        json.dumps,
        ["2024-01-01t00:00:00z", "2024-01-01 00:00:00Z", "2024-01-01T00:00Z"],
    ),
]
INVALID_RECORDS = [
    None,
    *[
        "",
        "  ",
        "null",
        "7",
        '"text"',
        "<html></html>",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
    ],
    *[
        '{"a": 1}{"b": 2}',
        '{"a": 1},{"b": 2}',
        '{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ],
    *[
        '{"a": 01}',
        '{"a": "tab\there"}',
        '{"a": "\\q"}',
        '{"a": tru, "b": 1}',
        '[{"a": 1}]',
    ],
]


def _mutate_document(document, paths, values=EDGE_CASE_VALUES):
    """Yield the document as JSON, then copies with the value at each path replaced or removed."""
    yield json.dumps(document)
    yield f" \n{json.dumps(document, indent=2, ensure_ascii=False)}\r\n"
    for path in paths.split():
        mutated = parent = json.loads(json.dumps(document))
        *parent_keys, leaf_key = [
            int(key) if key.isdigit() else key for key in path.split(".")
        ]
        for key in parent_keys:
            parent = parent[key]
        parent[leaf_key] = "\0"
        yield from (json.dumps(mutated).replace('"\\u0000"', value) for value in values)
        del parent[leaf_key]
        yield json.dumps(mutated)


def _add_row_ids(rows):
    return [(3 * n + 1, *row) for n, row in enumerate(rows)]


def _make_order_records():
    order = {
        "order_id": "o-1",
        "user": {
            "id": "u-1",
            "name": {"first": "Ada", "last": "Oak"},
            "loyalty tier": "gold",
        },
        "country": "DE",
        "createdAt": "2024-03-10T02:30:00.1239+05:30",
        "active": True,
        "status": "paid",
        "total_spent": 120.5,
        "priority": 4,
        "items": [
            {"sku": "A", "price": "10.00", "qty": 3},
            {"sku": "B", "price": 0.125, "qty": 1},
        ],
        "coupon": None,
    }
    paths = """order_id user user.id user.name user.name.last country createdAt active status
        total_spent priority items items.0 items.0.sku items.0.price items.0.qty coupon"""
    inactive_order = {
        **order,
        "active": "false",
        "Status": "new",
        "": 1,
        "a.b": {"c": None},
    }
    inactive_order |= dict.fromkeys(["record_id", "_record_id", "pos", "record"], 7)
    payloads = [
        *_mutate_document(order, paths),
        *_mutate_document(inactive_order, "priority"),
        "{}",
        *INVALID_RECORDS,
    ]
    return _add_row_ids(
        (f"f{n // 2}.jsonl", n % 2 + 1, NOON, payload)
        for n, payload in enumerate(payloads)
    )


def _make_api_pages():
    endpoint_samples = {
        "products": (
            dict(id=1, title=" Kettle\t ÉDITION", brand="Straße", price=600.5, stock=3)
            | dict(
                discountPercentage=12.5,
                description="🙂 A kettle  that boils\nand boils",
            ),
            "id title brand price discountPercentage stock",
        ),
        "carts": (
            {
                **dict(
                    id=1,
                    userId=2,
                    total=9,
                    discountedTotal=8,
                    totalProducts=2,
                    totalQuantity=5,
                ),
                "products": [{"total": "9000"}, {"total": 10000.01}],
            },
            "id total totalQuantity products products.0 products.0.total",
        ),
        "users": (
            {
                **dict(
                    id=1,
                    firstName="Ada",
                    lastName="Oak",
                    age=40,
                    email="ada@example.test",
                ),
                "address": {"country": "United States"},
                "company": {"name": "Oakworks", "city": None, "email": "x@oak.test"},
            },
            "age lastName email address address.country company",
        ),
    }
    rows = []
    for endpoint, (sample, paths) in endpoint_samples.items():
        mutations = list(_mutate_document(sample, paths))
        bodies = [
            *_mutate_document({endpoint: [sample]}, f"{endpoint} {endpoint}.0"),
            *INVALID_RECORDS,
        ]
        bodies += [
            json.dumps({endpoint: value})
            for value in (sample, [[sample], 4, [[sample]]])
        ]
        bodies += [
            f'{{"{endpoint}": [{",".join(mutations[n : n + 2])}]}}'
            for n in range(len(mutations))
        ]
        rows += [(endpoint, NOON, 200, body) for body in bodies]
    return _add_row_ids(
        [*rows, ("Products", NOON, 500, '{"products": [{"price": 700}]}')]
    )


def _make_nested_chain(length):
    node = {"nodeId": "root"}
    for n in range(length - 1):
        node = {"nodeId": f"{{n{n}", "parent": node}
    return node


CHECKOUT = {
    "order_id": "c-1",
    "first_name": "Ada",
    "last_name": "Oak",
    "address": {"city": "Elm", "country": "FR"},
    "items": [
        {"quantity": 5, "price_per_unit": 0.5},
        {"quantity": 3, "price_per_unit": 0.3},
    ],
}
CHECKOUTS = [
    *_mutate_document(
        CHECKOUT, "order_id last_name address items items.0 items.0.quantity"
    ),
    json.dumps({"items": CHECKOUT["items"][0]}),
    json.dumps({"items": [{"quantity": None, "price_per_unit": "2"}]}),
    *INVALID_RECORDS,
]


def _make_json_documents():
    hat = {
        "SKU": "hat",
        "Description": {"Colour": "red"},
        "Price": 34.45,
        "Quantity": 2,
    }
    cap = {"SKU": "cap", "Price": 0.125, "Quantity": 1}
    account = {
        "Account": {
            "Order": [{"OrderID": "a", "Product": [hat, cap]}, {"Product": cap}]
        }
    }
    product_path = "Account.Order.0.Product"
    paths = f"Account Account.Order {product_path} {product_path}.0.Price {product_path}.0.Description {product_path}.0.SKU"
    accounts = [
        *_mutate_document(account, paths),
        json.dumps({"Account": [[account["Account"]], 1]}),
    ]
    search = {
        "filterTuples": [
            {"filter": [_make_nested_chain(3), _make_nested_chain(1)]},
            {"filter": _make_nested_chain(4)},
            {},
        ]
    }
    node_path = "filterTuples.0.filter.0"
    searches = [
        *_mutate_document(
            search,
            f"filterTuples {node_path} {node_path}.parent {node_path}.parent.nodeId",
        )
    ]
    searches.append(
        json.dumps(
            {
                "filterTuples": {
                    "filter": [_make_nested_chain(n) for n in (99, 100, 101, 140)]
                }
            }
        )
    )
    searches.append(
        json.dumps({"filterTuples": {"filter": {"parent": [_make_nested_chain(2)]}}})
    )
    bodies_by_kind = {"account": accounts, "checkout": CHECKOUTS, "facets": searches}
    return _add_row_ids(
        (kind, NOON, body)
        for kind in bodies_by_kind
        for body in [*bodies_by_kind[kind], *INVALID_RECORDS]
    )


def _make_event_batches():
    event = {"eventId": "e-1", "value": 2.5, "currency": "EUR"}
    event_json = json.dumps(event)
    bodies = [
        *[
            event_json,
            f"[{event_json},{event_json}]",
            f"{event_json}\n\n{event_json}\r\n",
            f"[{event_json}]\n{event_json}\n[]",
            "[]",
            "\n \n",
        ],
        *[
            f"[{event_json},null]",
            f"[[{event_json}],3,[[{event_json}]]]",
            f"{event_json}\n{event_json[:-1]}",
            f"{event_json} {event_json}",
        ],
        json.dumps([event, event], indent=1),
        json.dumps([event] * 3000),
        f"[{','.join(_mutate_document(event, 'eventId value currency'))}]",
    ]
    return _add_row_ids(
        ("uploader", NOON, body) for body in [*bodies, *INVALID_RECORDS]
    )


_APP_TIMESTAMP = "2025-03-01T10:00:00.250Z"
_ACCESS_LOG_LINE = (
    '192.0.2.7 - ada [01/Mar/2025:23:30:00 -0530] "GET /a?b=1 HTTP/1.1" 503 5000000000'
)
_SYSLOG_PREFIX = "Mar  1 10:00:00 web-1.example.test"
_HAPROXY_LOG_LINE = (
    f"{_SYSLOG_PREFIX} haproxy[7]: 192.0.2.7:4000 [01/Mar/2025:10:00:00.100] fe be/srv1 0/0/3/34/+41 200 49 "
    '- - ---- 2/1/4/2/0 0/0 {a|b} "GET /x?y=1 HTTP/1.1"'
)
_ASA_PREFIX = "<164>Mar 01 2025 10:00:00 fw.example.test : %ASA-4-106023:"
LOG_SAMPLES = {
    "app": [
        f"{_APP_TIMESTAMP} ERROR mail to ada.oak+x@mail.example.test failed status=-007 after 3 tries ",
        f"prefix {_APP_TIMESTAMP} error é\u2028\x85\r and $1 \\ \x1f go on",
        f"{_APP_TIMESTAMP} ERROR \n\tat a.b.C$D.<init>(C.java:12)\n{_APP_TIMESTAMP} INFO later",
        f"{_APP_TIMESTAMP} INFO an ERROR inside {_APP_TIMESTAMP} ERROR again",
        f"{_APP_TIMESTAMP} INFO session moved from 192.0.2.7 ticket ABC-12",
        f"{_APP_TIMESTAMP} INFO session moved via gw.example.test",
        f"{_APP_TIMESTAMP} INFO payment PAY-00AF-12345 for o-7 by ada1+tag -12.50 EUR.",
        f"{_APP_TIMESTAMP} INFO payment PAY-00AF-12345 for o-7 by ada 12.50 EURé",
        f'{_APP_TIMESTAMP} WARN audit {{"action": "refund", "currency": "EUR", "amount": "9.5"}} ',
        f'{_APP_TIMESTAMP} WARN audit {{"action": "", "amount": "x"}}',
        "\tat a.B.run(Native Method)",
        "\tat a.B.run(B.java:99999999999)",
    ],
    "access": [
        f'{_ACCESS_LOG_LINE} "https://example.test/" "Agent \\"x\\" 1.0"',
        '2001:db8::1 - - [30/Feb/2025:10:00:00 +0000] "\\x16junk" - - "-" "-"',
        _ACCESS_LOG_LINE.replace("Mar", "mar"),
        _ACCESS_LOG_LINE.replace("5000000000", "9" * 20),
    ],
    "httpd_error": [
        "[Sat Mar 01 10:00:00 2025] [error] [client 192.0.2.7] no file: /a",
        "[Sat Mar 01 10:00:00.25 2025] [ssl:warn] [pid 3:tid 9] [client 192.0.2.7:80] AH1: a: b",
    ],
    "syslog": [
        f"{_SYSLOG_PREFIX} sshd[12]: pam_unix(sshd:session): session opened for user ada by (uid=0)",
        f"{_SYSLOG_PREFIX} CRON[13]: (root) CMD (run (now) please)",
        f"{_APP_TIMESTAMP} web-1 CRON[99999999999]: (root) CMD (run)",
        f"{_SYSLOG_PREFIX} kernel: IN=eth0 OUT= SRC=192.0.2.7 DST=192.0.2.8 LEN=60 TOS=0x00 PREC=0x00 TTL=64 "
        "ID=1 DF PROTO=TCP SPT=4000 DPT=22 WINDOW=100 RES=0x00 SYN URGP=0",
    ],
    "syslog5424": [
        f'<34>1 {_APP_TIMESTAMP} web-1  app 12 ID4 [a b="c"][d] text',
        "<0>1 - - - - - - ",
    ],
    "haproxy": [
        _HAPROXY_LOG_LINE,
        _HAPROXY_LOG_LINE.replace("srv1 0/0/3/34", "<NOSRV> -1/-1/-1/-1").replace(
            "GET /x?y=1", "<BADREQ>"
        ),
    ],
    "elb": [
        f'{_APP_TIMESTAMP} lb 192.0.2.7:1 192.0.2.8:80 0.1 0.000026 0.3 200 200 0 5000000000 "GET '
        'https://example.test:443/a?b HTTP/1.1" "Agent/1" AES TLSv1.2',
        f'{_APP_TIMESTAMP} lb 192.0.2.7:1 - -1 -1 -1 503 0 0 0 "GET http://example.test HTTP/1.1" "-" - -',
    ],
    "s3": [
        'owner bucket [01/Mar/2025:10:00:00 +0000] 192.0.2.7 - ID1 REST.GET.OBJECT a%20b "GET /a '
        'HTTP/1.1" 404 NoSuchKey - 5000000000 9 - "-" "Agent/1" - extra'
    ],
    "squid": [
        "1740.099    434 192.0.2.7 TCP_MISS/000 992 GET http://example.test/ ada NONE/- a/b"
    ],
    "conn": [
        "1740.35\tC1\t2001:db8::1\t5\t192.0.2.7\t443\ttcp\t-\t0.1\t5000000000\t-\tS0\tT\tF\t0\tS"
        "\t1\t60\t0\t0\t-",
        "#fields\tts\tuid",
    ],
    "dns": [
        "01-Mar-2025 10:00:00.801 queries: info: client @0x7f 192.0.2.7#53 (A.test): query: A.test "
        f"IN {record_type} (2001:db8::1)"
        for record_type in ("AAAA +E(0)", "A", "HTTPS +")
    ],
    "asa": [
        f'{_ASA_PREFIX} Deny udp src out:192.0.2.7/53 dst in:192.0.2.8 by access-group "lab" [0x0, 0x0]',
        f"{_ASA_PREFIX} Deny TCP (no link) from 192.0.2.7/1 to 192.0.2.8/2 flags RST on interface out",
        f"{_ASA_PREFIX[:-7]}302014: Teardown TCP connection 7 for out:192.0.2.7/1 to in:192.0.2.8/2 "
        "duration 0:00:01 bytes 5000000000",
        f"{_ASA_PREFIX[:-7]}106100: access-list a permitted tcp in/192.0.2.7(1) -> out/192.0.2.8(2) "
        "hit-cnt 1 first hit [0x0, 0x0]",
        f"{_ASA_PREFIX[:-7]}106102: access-list a denied udp for user 'ada' in/192.0.2.7(1) -> "
        "out/192.0.2.8(99999999999) hit-cnt 1 first hit [0x0, 0x0]",
        f"{_ASA_PREFIX[:-7]}999999: no pattern knows this",
    ],
    "gateway": [
        "192.0.2.7 GET /a 1.5 4096 TRUE +3 P1DT2H3M0.5S",
        "192.0.2.7 /a 1 1.5 yes 0",
        f"192.0.2.7 /a {'9' * 40} 1 true 0",
        "192.0.2.7 /a 1 9223372036854775808 true 0",
        "::1 /a 1 1 false 32768 5min",
    ],
}


def _make_log_lines():
    invalid_lines = [
        None,
        "",
        " ",
        '""',
        ' "a\\u00e9\\ud83d\\ude42\\n"\t',
        '"a" "b"',
        '"open',
        '"\\q"',
        "12",
    ]
    rows = []
    for log_type, samples in LOG_SAMPLES.items():
        truncated_lines = [
            sample[:end] for sample in samples for end in range(len(sample), 0, -7)
        ]
        lines = [
            *samples,
            *map(json.dumps, samples),
            *truncated_lines,
            *invalid_lines,
            f"{samples[0]} {'word ' * 4000}",
        ]
        rows += [
            (f"{log_type}-{n % 3}.log", n + 1, f"host-{n % 2}", log_type, NOON, line)
            for n, line in enumerate(lines)
        ]
    return _add_row_ids(rows)


def _make_topic_messages():
    log_entries = [
        *LOG_SAMPLES["app"],
        json.dumps(LOG_SAMPLES["app"][0]),
        None,
        "junk",
    ] * 2
    payloads = [*product(["app_logs"], log_entries), *product(["checkouts"], CHECKOUTS)]
    keys = cycle(["a", None, ""])
    hour_offsets = cycle([0, 1, -900])
    rows = _add_row_ids(
        (topic, 0, n, next(keys), NOON + timedelta(hours=next(hour_offsets)), payload)
        for n, (topic, payload) in enumerate(payloads)
    )
    return rows + rows[::2]


def _make_pattern_files():
    lines = [
        *[
            "# comment",
            "",
            "money .*",
            "  MONEY .*",
            "DIGIT [0-9]",
            "ORDER_REF\to-%{DIGIT}+",
        ],
        *[
            "PAY_REF PAY-[0-9A-F]{4}-%{DIGIT}{5}",
            "MONEY %{DIGIT}+",
            "USER [a-z]+[0-9]*([+][a-z]+)?",
        ],
        *[
            "CURRENCY .*",
            "MONEY   -?%{DIGIT}+[.]%{DIGIT}{2}",
            "LOOP a%{LOOP}",
            "LOST %{NOWHERE}",
        ],
    ]
    return _add_row_ids(("common", "shop", n + 1, line) for n, line in enumerate(lines))


def _make_feeds(pick):
    """Generate the feed tables.

    Orders and customers have matching row counts; some exports have fewer, more or no score rows.
    """
    numbers = [
        None,
        "7",
        "2.0",
        "1.7",
        "100",
        "100.00005",
        "250.5",
        " 120",
        "n/a",
        "1e3",
        "",
    ]
    statuses = [None, "paid", ""]
    flags = [None, True, False]
    export_ids = [1] * 150 + [2] * 30 + [3] * 30 + [4, 5, 5, 1, 1]
    orders = [
        (e, pick(numbers), pick(numbers), pick(statuses), pick(flags))
        for e in export_ids
    ]
    names, countries = [None, "Ada", ""], [None, "FR"]
    customers = [
        (e, pick(names), pick(countries), pick(statuses), pick(flags))
        for e in export_ids
    ]
    extra_fields = [
        "",
        "",
        '"status": null,',
        '"Status": 1,',
        '"amount": 500,',
        '"amount": null,',
    ]
    score_values = ["0.9", "0.9", '"0.95"', "0.8", "null", '"high"']
    payloads = [
        f'{{{extra} "score": {value}, "model": "m1"}}'
        for extra in extra_fields
        for value in score_values
    ]
    payloads += ['{"active": true, "pos": 1}', "{}", *INVALID_RECORDS[:4]]
    scores = [(e, pick(payloads)) for e in [1] * 152 + [2] * 29 + [3] * 31 + [5, 5, 6]]
    review = {
        "account": 7,
        "units": 3,
        "unit_fee": 0.00004,
        "checked_us": 1740000000000000,
    }
    reviews = [*_mutate_document(review, " ".join(review)), *INVALID_RECORDS]
    reviews += [json.dumps({"account": "rich", "units": 9 * 10**19, "unit_fee": 1})] * 2
    conflict_cases = [
        '{"score": null, "Status": 2.0, "mode": "x", "export_id": 1, "": false}',
        "{}",
    ]
    reviews = [
        *zip([1] * 152 + [9] * 999, conflict_cases * 9 + reviews),
        (5, conflict_cases[1]),
        (5, None),
    ]
    return {
        "feed_reviews": _add_row_ids(reviews),
        "feed_orders": _add_row_ids(orders),
        "feed_customers": [(7 * n, *row) for n, row in enumerate(customers)],
        "feed_scores": [(n * n, *row) for n, row in enumerate(scores)],
    }


def _make_nullable_list(pick, make_item):
    """Randomly return null, an empty list, or a list of generated items and nulls."""
    return pick(
        [
            None,
            [],
            *(
                [pick([None, make_item(), make_item()]) for _ in range(n)]
                for n in (1, 3, 4)
            ),
        ]
    )


def _make_stored_orders(pick):
    strings = [None, "", "FR", "fr", "FR ", "AT", "é", "🙂", "～"]
    amounts = [None, *map(Decimal, ["0", "-5.25", "100", "100.01", "9999999999.99"])]
    timestamps = [
        None,
        NOON,
        datetime(1969, 12, 31, 23, 59, 59, 999500),
        datetime(2025, 3, 9, 2, 30),
    ]

    def make_parcel():
        return (
            pick(strings),
            pick([None, 5]),
            _make_nullable_list(pick, lambda: (pick(strings), pick([None, 2]))),
        )

    def make_order():
        flags = [pick([None, True, False]) for _ in range(2)]
        header = (
            pick([1, 2]),
            pick(strings[:4]),
            pick(strings),
            pick(timestamps),
            *flags,
        )
        items = _make_nullable_list(
            pick,
            lambda: (pick(strings), pick(amounts), pick([None, -1, 0, 2, 2**31 - 1])),
        )
        shipping = pick(
            [None, *[(pick(strings), _make_nullable_list(pick, make_parcel))] * 3]
        )
        return (
            *header,
            pick(["paid", "shipped"] * 3 + strings),
            pick(amounts),
            items,
            shipping,
        )

    return _add_row_ids([make_order() for _ in range(150)] * 2)


def _make_directory_entries(pick):
    def make_attributes():
        return tuple(
            _make_nullable_list(pick, lambda: pick(["", " ", "a", "b", "🙂"]))
            for _ in range(14)
        )

    names = [
        None,
        "",
        "cn=a",
        "CN=A",
        "cn=🙂",
        "cn=～",
        *(f"cn={n}" for n in range(30)),
    ]
    return _add_row_ids(
        (NOON, pick(names), pick([None, *[make_attributes()] * 5])) for _ in range(150)
    )


def _make_warehouse_tables(pick):
    doubles = [
        None,
        *map(float, "nan inf -inf -0.0 2.0 1.00005 -1.00005 0.3 1e14 9.3e18".split()),
    ]
    doubles += [
        2.0**63,
        -(2.0**63),
        99999999999999.98,
        1e-7,
        0.1 + 0.2,
        123456789012.34565,
    ]
    timestamps = [
        None,
        NOON,
        datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999500),
    ]

    def make_line_item():
        quantity = pick([1.0, 23.99994, 23.99995, 24.0, pick(doubles)])
        discount = pick([0.05, 0.05004, 0.05005, 0.07, 0.07, pick(doubles)])
        flags = pick(["R", "A", "r", None]), pick(["F", None])
        return (
            1,
            quantity,
            pick([19.99, pick(doubles)]),
            discount,
            *flags,
            pick(timestamps),
        )

    def make_event(ts, value):
        return 1, ts, pick([None, -5, 2**63 - 1]), value

    urls = [
        *[
            None,
            "",
            "no url",
            "https://example.test",
            "HTTP://ada:pw@example.test:8080/a%20b#c",
        ],
        *[
            "see ftp://192.0.2.7/a?b=1#c d",
            "http://example.test:99999999999/",
            "http://a.test?",
        ],
    ]
    return {
        "orders": _add_row_ids((pick([*timestamps, NOON, NOON]),) for _ in range(400)),
        "lineitem": [make_line_item() for _ in range(600)],
        "events": [make_event(ts, value) for ts, value in product(timestamps, doubles)]
        * 2,
        "pages": _add_row_ids((url,) for url in urls),
    }


def make_edge_case_tables():
    """Return a mapping of table name to row tuples, in shuffled order."""
    rng = random.Random(7)
    tables = {
        "order_records": _make_order_records(),
        "api_pages": _make_api_pages(),
        "json_documents": _make_json_documents(),
        "event_batches": _make_event_batches(),
        "log_lines": _make_log_lines(),
        "topic_messages": _make_topic_messages(),
        "pattern_files": _make_pattern_files(),
        "stored_orders": _make_stored_orders(rng.choice),
        "directory_entries": _make_directory_entries(rng.choice),
        **_make_feeds(rng.choice),
        **_make_warehouse_tables(rng.choice),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
