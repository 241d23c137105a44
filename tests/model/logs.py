"""Reference implementations of the log parsing jobs, using a different regex engine from Spark."""

import math
import re
from collections import Counter
from contextlib import suppress
from datetime import UTC, datetime
from functools import cache
from importlib import resources

import numpy
import regex

from tests.model import values as v
from tests.model.values import BadValueError, group_by_key

APP_LOG_PATTERN = (
    "%{TIMESTAMP_ISO8601:logdate} %{LOGLEVEL:loglevel} %{GREEDYDATA:message}"
)
PATTERNS_BY_LOG_TYPE = {
    "app": APP_LOG_PATTERN,
    "access": "%{HTTPD_COMMONLOG}",
    "httpd_error": "%{HTTPD_ERRORLOG}",
    "syslog": "%{SYSLOGLINE}",
    "syslog5424": "%{SYSLOG5424LINE}",
    "haproxy": "%{HAPROXYHTTP}",
    "elb": "%{ELB_ACCESS_LOG}",
    "s3": "%{S3_ACCESS_LOG}",
    "squid": "%{SQUID3}",
    "conn": "%{ZEEK_CONN}",
    "dns": "%{BIND9_QUERYLOG}",
    "asa": "%{CISCO_TAGGED_SYSLOG}",
}


@cache
def _compile_pattern(pattern, more_definitions=""):
    standard = (
        resources.files("millrace.grok")
        .joinpath("standard.patterns")
        .read_text("utf-8")
    )
    definitions = dict(
        re.findall(r"^([A-Z0-9_]+)[ \t]*(.*)", standard + more_definitions, re.M)
    )

    def expand_reference(reference):
        name, field = [*reference[1].split(":"), None][:2]
        return (
            f"(?<{field}>{definitions[name]})" if field else f"(?:{definitions[name]})"
        )

    replaced = True
    while replaced:
        pattern, replaced = re.subn(
            r"%\{([A-Z0-9_]+(?::[^}]+)?)\}", expand_reference, pattern
        )
    pattern = re.sub(
        r"\(\?<(\[.*?\])>",
        lambda m: f"(?<{'_'.join(re.findall(r'\w+', m[1]))}>",
        pattern,
    )
    return regex.compile(pattern.replace("(?m:", "(?s:"), regex.ASCII | regex.MULTILINE)


def search(pattern, text, more_definitions=""):
    return (
        None
        if text is None
        else _compile_pattern(pattern, more_definitions).search(text)
    )


def lines(tables, *log_types):
    """Yield (row, decoded text) pairs for the given log types, or for all if none are given."""
    for row in tables["log_lines"]:
        if not log_types or row["log_type"] in log_types:
            content = v.parse(row["line_text"])
            yield row, content if isinstance(content, str) else row["line_text"]


def _make_int_parser(bits):
    limit = 2 ** (bits - 1)

    def parse_int(text):
        if not re.fullmatch(r"[+-]?\d+", text) or not -limit <= int(text) < limit:
            raise BadValueError("cast")
        return int(text)

    return parse_int


def _parse_float32(text):
    if abs(float(text)) > float(numpy.finfo("float32").max):
        raise BadValueError("cast")
    return float(numpy.float32(text))


def _parse_duration_seconds(text):
    match = re.fullmatch(
        r"P(?=.)(?:(\d+)D)?(?:T(?=.)(?:(\d+)H)?(?:(\d+)M)?(?:([\d.]+)S)?)?", text
    )
    if not match:
        raise BadValueError("cast")
    return math.sumprod(map(float, match.groups("0")), (86400, 3600, 60, 1))


_CONVERSIONS = {
    "": str,
    "short": _make_int_parser(16),
    "int": _make_int_parser(32),
    "long": _make_int_parser(64),
    "float": _parse_float32,
    "boolean": v.boolean,
    "duration": _parse_duration_seconds,
}


def _column(match, spec):
    """Extract and cast a capture such as ``pid:int``; ``a|b`` takes the first non-empty capture."""
    names, _, type_name = spec.partition(":")
    text = next(
        filter(None, (match.groupdict().get(name) for name in names.split("|"))), None
    )
    return None if text is None else _CONVERSIONS[type_name](text)


def _parse(tables, log_types, patterns, columns, labels=None, more_definitions=""):
    for row, text in lines(tables, *log_types.split()):
        for i, pattern in enumerate(patterns):
            if match := search(pattern, text, more_definitions):
                with suppress(BadValueError):
                    values = [_column(match, spec) for spec in columns.split()]
                    yield row["line_id"], *([labels[i]] if labels else []), *values
                break


def app_log_parse(tables):
    return _parse(tables, "app", [APP_LOG_PATTERN], "logdate loglevel message")


def quoted_line_decode(tables):
    for row, text in lines(tables):
        yield row["line_id"], isinstance(v.parse(row["line_text"]), str), text


def grok_keep_empty_captures(tables):
    for row, _ in lines(tables, "gateway"):
        match = search(
            r"%{IP:client}(?:\s+%{WORD:method})? %{NOTSPACE:url}", row["line_text"]
        )
        yield row["line_id"], bool(match), *(
            match.groupdict("").values() if match else [None] * 3
        )


def grok_typed_captures(tables):
    pattern = (
        "%{IP:client}(?: %{WORD})? %{URIPATH:url} %{NUMBER:duration} %{NUMBER:bytes} "
        "%{WORD:cached} %{INT:retries}(?: %{NOTSPACE:ttl})?"
    )
    specs = [
        "duration:float",
        "bytes:long",
        "cached:boolean",
        "retries:short",
        "ttl:duration",
    ]
    for row, text in lines(tables, "gateway"):
        if match := search(pattern, text):
            invalid_field = v.first(
                spec.split(":")[0] for spec in specs if v.reason(_column, match, spec)
            )
            values = [None if invalid_field else _column(match, spec) for spec in specs]
            yield row["line_id"], match["client"], match["url"], *values, invalid_field


def grok_merge_all_matches(tables):
    for row, text in lines(tables, "app"):
        number_match = search("status=%{INT:n}", text) or search("%{INT:n}", text)
        email_match = search("%{EMAILLOCALPART:local}@%{HOSTNAME:host}", text)
        if number_match or email_match:
            email_parts = (
                email_match.group(0, "local", "host") if email_match else [None] * 3
            )
            yield row["line_id"], number_match and number_match["n"], *email_parts


def grok_custom_patterns(tables):
    pattern = (
        "payment %{PAY_REF:a} for %{ORDER_REF:b} by %{USER:c} %{MONEY:d} %{CURRENCY:e}"
    )
    custom_definitions = [
        *(row["line_text"] for row in tables["pattern_files"]),
        r"CURRENCY [A-Z]{3}\b",
    ]
    return _parse(
        tables,
        "app",
        [pattern],
        "a b c d e",
        more_definitions="\n".join(custom_definitions),
    )


def grok_repeated_names(tables):
    pattern = "session moved (?:from %{IPV4:a}|via %{HOSTNAME:b})(?: ticket (?<c>[A-Z]{3}-[0-9]+))?"
    return _parse(tables, "app", [pattern], "a|b c")


def page_url_pieces(tables):
    pattern = (
        r"%{URIPROTO:scheme}://(?:%{USER}(?::[^@]*)?@)?%{IPORHOST:host}(?::%{POSINT:port})?"
        r"(?:%{URIPATH:path})?(?:\?%{URIQUERY:query})?"
    )
    for row in tables["pages"]:
        url_parts = [None] * 5
        with suppress(BadValueError):
            if match := search(pattern, row["url"]):
                url_parts = [
                    _column(match, spec)
                    for spec in ("scheme", "host", "port:int", "path", "query")
                ]
        yield row["page_id"], *url_parts


def java_stack_frames(tables):
    columns = """java_log_origin_class_name log_origin_function log_origin_file_name
        log_origin_file_line:int"""
    frames = _parse(tables, "app", ["%{JAVASTACKTRACEPART}"], columns)
    for *location, ids in group_by_key(
        ((*location, line_id) for line_id, *location in frames), 4
    ):
        yield *location, len(ids), min(ids), max(ids)


def log_embedded_json_totals(tables):
    pattern = "%{TIMESTAMP_ISO8601} %{LOGLEVEL} audit %{GREEDYDATA:body}"
    audits = v.present(
        v.record(body) for _, body in _parse(tables, "app", [pattern], "body")
    )
    keyed_events = [
        (*(v.optional(a, key, v.string) for key in ("action", "currency")), a)
        for a in audits
    ]
    for action, currency, events in group_by_key(keyed_events, 2):
        amounts = [v.get_or_none(event, "amount", v.decimal) for event in events]
        invalid_count = sum(
            bool(v.reason(v.optional, event, "amount", v.decimal)) for event in events
        )
        yield action, currency, len(events), invalid_count, v.exact_sum(
            amounts
        ), v.greatest(amounts)


def access_log_parse(tables):
    columns = """source_address user_name timestamp http_request_method url_original http_version
        http_response_status_code:int http_response_body_bytes:long http_request_referrer
        user_agent_original"""
    return _parse(
        tables, "access", ["%{HTTPD_COMBINEDLOG}", "%{HTTPD_COMMONLOG}"], columns
    )


def httpd_error_log_parse(tables):
    columns = """timestamp apache_error_module log_level process_pid:int source_address
        source_port:int error_code message"""
    return _parse(tables, "httpd_error", ["%{HTTPD_ERRORLOG}"], columns)


def syslog_first_match(tables):
    columns = """timestamp host_hostname process_name process_pid:int user_name
        system_auth_pam_session_state|system_cron_action message"""
    patterns = ["%{SYSLOGPAMSESSION}", "%{CRONLOG}", "%{SYSLOGLINE}"]
    return _parse(tables, "syslog", patterns, columns, labels=[1, 2, 3])


def syslog5424_parse(tables):
    columns = """log_syslog_priority:int timestamp host_hostname process_name process_pid:int
        event_code system_syslog_structured_data message"""
    return _parse(tables, "syslog5424", ["%{SYSLOG5424LINE}"], columns)


def haproxy_http_parse(tables):
    columns = """source_address haproxy_request_date haproxy_frontend_name haproxy_backend_name
        haproxy_server_name haproxy_connection_wait_time_ms:int
        haproxy_http_request_time_wait_without_data_ms:int haproxy_total_time_ms
        http_response_status_code:int source_bytes:long haproxy_termination_state
        http_request_method url_original"""
    return _parse(tables, "haproxy", ["%{HAPROXYHTTP}"], columns)


def load_balancer_log_parse(tables):
    columns = """timestamp aws_elb_name source_ip aws_elb_backend_ip
        aws_elb_backend_processing_time_sec:float http_response_status_code:int
        http_response_body_bytes:long http_request_method url_domain url_path user_agent_original
        aws_elb_ssl_protocol"""
    return _parse(tables, "elb", ["%{ELB_ACCESS_LOG}"], columns)


def object_store_log_parse(tables):
    columns = """aws_s3access_bucket timestamp client_ip client_user_id aws_s3access_operation
        aws_s3access_key http_response_status_code:int aws_s3access_error_code
        aws_s3access_bytes_sent:long aws_s3access_object_size:long aws_s3access_total_time:int"""
    return _parse(tables, "s3", ["%{S3_ACCESS_LOG}"], columns)


def firewall_events(tables):
    columns = """cisco_asa_network_transport|network_transport source_ip source_port:int
        destination_ip destination_port:int cisco_asa_rule_name"""
    names = ["CISCOFW106023", "CISCOFW106015", "IPTABLES"]
    return _parse(
        tables, "asa syslog", [f"%{{{name}}}" for name in names], columns, labels=names
    )


def connection_log_parse(tables):
    columns = """timestamp zeek_session_id source_ip source_port:int destination_ip
        destination_port:int network_transport network_protocol zeek_connection_duration:float
        zeek_connection_orig_bytes:long zeek_connection_resp_bytes:long zeek_connection_state"""
    return _parse(tables, "conn", ["%{ZEEK_CONN}"], columns)


def dns_query_log_parse(tables):
    columns = """timestamp client_ip client_port:int dns_question_name dns_question_type
        bind_log_question_flags server_ip"""
    return _parse(tables, "dns", ["%{BIND9_QUERYLOG}"], columns)


def cache_proxy_log_parse(tables):
    columns = """timestamp squid_request_duration:int source_ip event_action
        http_response_status_code:int http_response_bytes:long http_request_method url_original
        user_name destination_address http_response_mime_type"""
    return _parse(tables, "squid", ["%{SQUID3}"], columns)


def web_requests(tables, columns):
    hosts = {row["line_id"]: row["host"] for row in tables["log_lines"]}
    parsed = _parse(tables, "access", ["%{HTTPD_COMMONLOG}"], columns)
    return [(hosts[line_id], *values) for line_id, *values in parsed]


def access_traffic_hourly(tables):
    def parse_utc_hour(text):
        with suppress(ValueError):
            if re.fullmatch(
                r"\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:[0-5]\d [+-]\d{4}", text
            ):
                timestamp = datetime.strptime(text, "%d/%b/%Y:%H:%M:%S %z").astimezone(
                    UTC
                )
                return timestamp.replace(minute=0, second=0, tzinfo=None)
        return None

    columns = "timestamp http_response_status_code:int http_response_body_bytes:long"
    requests = [
        (host, parse_utc_hour(time), *rest)
        for host, time, *rest in web_requests(tables, columns)
    ]
    for host, hour, statuses, sizes in group_by_key(requests, 2):
        error_count = sum(500 <= status <= 599 for status in v.present(statuses))
        yield host, hour, len(sizes), error_count, sum(v.present(sizes)), v.greatest(
            sizes
        )


def pattern_coverage(tables):
    match_results = [
        (
            row["host"],
            row["log_type"],
            None if search(PATTERNS_BY_LOG_TYPE[row["log_type"]], text) else row,
        )
        for row, text in lines(tables, *PATTERNS_BY_LOG_TYPE)
    ]
    for host, log_type, rows in group_by_key(match_results, 2):
        unmatched_ids = [row["line_id"] for row in v.present(rows)]
        yield host, log_type, len(rows), len(rows) - len(unmatched_ids), len(
            unmatched_ids
        ), v.least(unmatched_ids)


def _parse_log_messages(tables):
    messages = {row["message_id"]: row for row in tables["topic_messages"]}
    log_messages = [row for row in messages.values() if row["topic"] == "app_logs"]
    return [(row, search(APP_LOG_PATTERN, row["payload"])) for row in log_messages]


def stream_error_alerts(tables):
    for row, entry in _parse_log_messages(tables):
        if entry and entry["loglevel"] == "ERROR":
            envelope = row["message_id"], row["msg_key"], row["sent_at"]
            yield *envelope, entry["logdate"], entry["message"] or None


def stream_level_counts(tables):
    keyed_rows = [
        (
            row["sent_at"].replace(minute=0, second=0, microsecond=0),
            entry and entry["loglevel"],
            row,
        )
        for row, entry in _parse_log_messages(tables)
    ]
    return [
        (hour, level, len(rows)) for hour, level, rows in group_by_key(keyed_rows, 2)
    ]


def stream_log_ingest(tables):
    parsed = [
        (row["file_name"], search(APP_LOG_PATTERN, text))
        for row, text in lines(tables, "app")
    ]
    for file_name, entries in group_by_key(parsed):
        levels = [entry["loglevel"] for entry in v.present(entries)]
        yield file_name, len(levels), len(entries) - len(levels), levels.count("ERROR")


FIREWALL_MESSAGES = {
    "106015": ["CISCOFW106015"],
    "106023": ["CISCOFW106023"],
    "106100": ["CISCOFW106100_2_3", "CISCOFW106100"],
    "106102": ["CISCOFW106100_2_3"],
    "302014": ["CISCOFW302013_302014_302015_302016"],
}


def firewall_traffic_report(tables):
    specs = (
        "cisco_asa_outcome cisco_asa_network_transport destination_port:int source_ip"
    )
    messages = []
    for _, text in lines(tables, "asa"):
        if header := search("%{CISCO_TAGGED_SYSLOG}", text):
            message_id, captures = header["cisco_asa_tag"].rpartition("-")[2], None
            matches = (
                search(f"%{{{name}}}", text)
                for name in FIREWALL_MESSAGES.get(message_id, ())
            )
            if match := next(filter(None, matches), None):
                with suppress(BadValueError):
                    captures = [
                        _column(match, s)
                        for s in (*specs.split(), "network_bytes:long")
                    ]
            messages.append((message_id, bool(captures), *(captures or [None] * 5)))
    for *key, source_ips, sizes in group_by_key(messages, 5):
        yield *key, len(source_ips), len(set(v.present(source_ips))), sum(
            v.present(sizes)
        )


def log_files_detect_and_load(tables):
    formats = """HAPROXYHTTP HAPROXYTCP CISCO_TAGGED_SYSLOG SYSLOG5424LINE ELB_ACCESS_LOG
        S3_ACCESS_LOG CLOUDFRONT_ACCESS_LOG HTTPD_COMBINEDLOG HTTPD_COMMONLOG HTTPD_ERRORLOG
        ZEEK_HTTP ZEEK_DNS ZEEK_CONN BIND9_QUERYLOG SQUID3 RUBY_LOGGER APP SYSLOGLINE""".split()

    def matches_format(name, text):
        return bool(search(APP_LOG_PATTERN if name == "APP" else f"%{{{name}}}", text))

    for file_name, texts in group_by_key(
        (row["file_name"], text) for row, text in lines(tables)
    ):
        votes = Counter(
            next((name for name in formats if matches_format(name, text)), None)
            for text in texts
        )
        detected_format = max(filter(votes.get, formats), key=votes.get, default=None)
        parsed_count = sum(
            matches_format(detected_format, text) for text in texts if detected_format
        )
        vote_count = votes[detected_format] if detected_format else 0
        yield file_name, detected_format, len(texts), vote_count, parsed_count, len(
            texts
        ) - parsed_count
