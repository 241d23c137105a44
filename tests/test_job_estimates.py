"""Property checks for jobs with approximate or free-form results."""

import json
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from millrace import DefinitionError
from millrace.jobs import documents, log_reports
from tests.model import logs
from tests.model import values as v
from tests.model.documents import account_order_totals, product_labels
from tests.odd_tables import LOG_SAMPLES, NOON
from tests.support import collect_rows, write_table


def write_lines(folder, log_type, lines, part="part-0"):
    """Write synthetic (host, text) pairs to the ``log_lines`` table."""
    rows = [
        (n, "a.log", n, host, log_type, NOON, text)
        for n, (host, text) in enumerate(lines)
    ]
    write_table(folder, "log_lines", rows, part)


def test_distinct_client_estimates_are_accurate_and_ignore_duplicates_and_order(
    spark, tmp_path
):
    sizes = {"tiny": 1, "small": 700, "large": 40_000}
    request = LOG_SAMPLES["access"][0].partition(" ")[2]
    lines = [
        (host, f"c{n}.{host}.test {request}")
        for host in sizes
        for n in range(sizes[host])
    ]
    write_lines(tmp_path, "access", lines)
    baseline = collect_rows(log_reports.access_distinct_clients(spark, str(tmp_path)))
    assert {host: requests for host, requests, _ in baseline} == {
        **sizes,
        None: len(lines),
    }
    assert all(abs(estimate - exact) <= 0.03 * exact for _, exact, estimate in baseline)
    write_lines(tmp_path, "access", lines[::-1], "repeated")
    actual = collect_rows(log_reports.access_distinct_clients(spark, str(tmp_path)))
    assert set(actual) == {
        (host, 2 * requests, clients) for host, requests, clients in baseline
    }


def test_distinct_client_estimates_approximate_exact_counts(spark, tables):
    requests = logs.web_requests(tables, "source_address")
    clients = dict(
        v.group_by_key([*requests, *((None, client) for _, client in requests)])
    )
    actual = collect_rows(log_reports.access_distinct_clients(spark, tables.folder))
    assert {host: n for host, n, _ in actual} == {
        host: len(clients[host]) for host in clients
    }
    for host, _, estimate in actual:
        assert estimate == pytest.approx(len(set(clients[host])), rel=0.03)


def test_latency_stats_are_observed_values_for_each_backend(spark, tables):
    requests = [(row[4], row[7]) for row in logs.haproxy_http_parse(tables)]
    latencies = dict(
        v.group_by_key(request for request in requests if request[1] is not None)
    )
    actual = collect_rows(log_reports.proxy_latency_quantiles(spark, tables.folder))
    assert {backend: n for backend, n, *_ in actual} == {
        name: len(latencies[name]) for name in latencies
    }
    for backend, _, *stats in actual:
        assert stats == sorted(stats) and stats[-1] == max(latencies[backend])
        assert set(stats) <= set(latencies[backend])


def test_latency_quantiles_are_within_rank_error_bound(spark, tmp_path):
    rng = random.Random(3)
    latencies = {
        "busy": [int(rng.lognormvariate(8, 1)) for _ in range(30_000)],
        "rare": [5, 9],
    }
    template = LOG_SAMPLES["haproxy"][0].replace("be/srv1 0/0/3/34", "%s/srv1 0/0/3/%d")
    lines = [
        ("h", template % (backend, ms))
        for backend in latencies
        for ms in [*latencies[backend], -1]
    ]
    for part in range(4):
        write_lines(
            tmp_path, "haproxy", [*lines[part::4], ("h", template % ("down", -1))], part
        )
    actual = collect_rows(log_reports.proxy_latency_quantiles(spark, str(tmp_path)))
    assert {backend for backend, *_ in actual} == set(latencies)
    for backend, n, *estimates, max_latency in actual:
        ranked = sorted(latencies[backend])
        assert (n, max_latency) == (len(ranked), ranked[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = range(
                bisect_left(ranked, estimate) + 1, bisect_right(ranked, estimate) + 1
            )
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.002 * n + 1


def test_any_standard_format_parse_returns_all_captures_for_matching_lines(
    spark, tables
):
    parsed_by_id = {
        r.line_id: r
        for r in log_reports.any_standard_format_parse(spark, tables.folder).collect()
    }
    for row, text in logs.lines(tables, *logs.PATTERNS_BY_LOG_TYPE):
        if match := logs.search(logs.PATTERNS_BY_LOG_TYPE[row["log_type"]], text):
            parsed = parsed_by_id.pop(row["line_id"])
            fields = {
                k.replace(".", "_"): value
                for k, value in json.loads(parsed.fields).items()
            }
            captured = {name: text for name, text in match.groupdict().items() if text}
            assert fields == pytest.approx(
                {k: type(fields[k])(captured[k]) for k in fields}
            )
            assert (fields.keys() != captured.keys()) == bool(parsed.bad_field)
            assert isinstance(fields.get("source_port", 0), int)
    assert not parsed_by_id


def test_template_mining_accounts_for_all_unparsed_lines(spark, tables):
    def is_parseable(log_type, text):
        return log_type in logs.PATTERNS_BY_LOG_TYPE and logs.search(
            logs.PATTERNS_BY_LOG_TYPE[log_type], text
        )

    templates = log_reports.log_template_mining(spark, tables.folder).collect()
    lines = [(row["log_type"], text) for row, text in logs.lines(tables)]
    unparsed = [
        line
        for line in lines
        if logs.search(r"\S", line[1]) and not is_parseable(*line)
    ]
    for log_type, texts in v.group_by_key(unparsed):
        by_pattern = {row.pattern: row for row in templates if row.log_type == log_type}
        assert sum(row.n_lines for row in by_pattern.values()) == len(texts)
        unmatched_count = by_pattern.pop(None).n_lines if None in by_pattern else 0
        assert (
            sum(not any(logs.search(p, text) for p in by_pattern) for text in texts)
            <= unmatched_count
        )
        for pattern, row in by_pattern.items():
            matched = [text for text in texts if logs.search(pattern, text)]
            assert row.example in matched and 3 <= row.n_lines <= len(matched)


def test_mined_templates_classify_held_out_lines(spark, tmp_path):
    rng = random.Random(5)
    log_formats = [
        "user {word} logged in from 10.0.{n}.{n}",
        "disk /dev/sd{n} (slot{n}) is {n}% full",
        "cache miss key={word}",
        "cache hit key={word}",
        "queue drained {word}",
    ]

    def generate_line(fmt):
        return fmt.format(
            word="".join(rng.sample("abcdefghijk", 6)), n=rng.randrange(200)
        )

    write_lines(
        tmp_path, "new", [("h", generate_line(fmt)) for fmt in log_formats * 200]
    )
    templates = log_reports.log_template_mining(spark, str(tmp_path)).collect()
    held_out = [(fmt, generate_line(fmt)) for fmt in log_formats * 20]
    match_counts = Counter(
        (fmt, template.pattern)
        for fmt, text in held_out
        for template in templates
        if logs.search(template.pattern, text)
    )
    assert len(templates) == len(log_formats)
    assert list(match_counts.values()) == [20] * len(log_formats)


def test_default_expressions_match_dedicated_jobs(spark, tables):
    results = sorted(collect_rows(documents.json_expression_run(spark, tables.folder)))
    by_kind = dict(
        v.group_by_key(
            (kind, (id_, pos, json.loads(text))) for _, kind, id_, pos, text in results
        )
    )
    assert by_kind.keys() == {
        "account",
        "checkout",
        "facets",
        "products",
        "carts",
        "users",
    }
    assert by_kind["products"] == [row[:3] for row in product_labels(tables)]
    totals = [(id_, pos, order["total"]) for id_, pos, order in by_kind["account"]]
    assert totals == [
        (id_, pos, total) for id_, pos, _, total in account_order_totals(tables)
    ]


def test_enforces_limits_on_user_expressions(spark, run, odd):
    expressions = {"documents": {"facets": {"count": {"reach": "filterTuples.filter"}}}}
    documents.json_expression_run(
        spark, odd.folder, run, expressions=expressions, max_depth=2
    )
    bodies = [
        v.parse(row["body"]) for row in odd["json_documents"] if row["kind"] == "facets"
    ]
    malformed_count = bodies.count(v.MALFORMED)
    output = run.outputs["results"]
    assert output.rows == len(bodies) - malformed_count
    assert output.counters["parse_documents"]["dropped"] == malformed_count
    with pytest.raises(DefinitionError, match="nests deeper"):
        documents.json_expression_run(
            spark, "nowhere", expressions=expressions, max_depth=1
        )
    with pytest.raises(TimeoutError):
        documents.json_expression_run(spark, odd.folder, seconds=0)
    with pytest.raises(
        DefinitionError, match="documents: facets: unknown function 'eval'"
    ):
        documents.json_expression_run(
            spark, "nowhere", expressions={"documents": {"facets": {"eval": 1}}}
        )
