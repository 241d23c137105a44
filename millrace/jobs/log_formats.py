"""Parse server, proxy and network device logs with the standard Grok patterns.

Each format declares the captures it returns, and only those are extracted. A line counts as
unmatched if a numeric capture does not fit its column type.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import elt, lit

from millrace.grok.matching import Capture, Captures, Grok
from millrace.jobs.inputs import read_log_lines
from millrace.operators.extracting import parse_text
from millrace.sinks.runs import Run


@dataclass(frozen=True)
class LogFormat:
    """The log types to parse, the Grok patterns to try in order, and the output columns."""

    log_types: Sequence[str]
    pattern_names: Sequence[str]
    columns: Captures

    def parse(
        self,
        spark: SparkSession,
        data: str,
        *column_names: str,
        carry: str | Sequence[str] = "line_id",
        **parse_options: Any,
    ) -> DataFrame:
        """Return one row per matching line, with ``column_names`` or all columns by default."""
        return parse_text(
            read_log_lines(spark, data, *self.log_types),
            "line_text",
            Grok([f"%{{{name}}}" for name in self.pattern_names]),
            fields={name: self.columns[name] for name in column_names or self.columns},
            carry=carry,
            on_error="SKIP",
            **parse_options,
        )


WEB_ACCESS = LogFormat(
    ["access"],
    ["HTTPD_COMBINEDLOG", "HTTPD_COMMONLOG"],
    {
        "client": "source.address",
        "user_name": "user.name",
        "time_text": "timestamp",
        "method": "http.request.method",
        "url": "url.original",
        "http_version": "http.version",
        "status": "http.response.status_code",
        "bytes": Capture("http.response.body.bytes", type="long"),
        "referrer": "http.request.referrer",
        "agent": "user_agent.original",
    },
)
WEB_ERRORS = LogFormat(
    ["httpd_error"],
    ["HTTPD_ERRORLOG"],
    {
        "time_text": "timestamp",
        "module": "apache.error.module",
        "level": "log.level",
        "pid": "process.pid",
        "client": "source.address",
        "client_port": "source.port",
        "error_code": "error.code",
        "message": "message",
    },
)
SYSLOG = LogFormat(
    ["syslog"],
    ["SYSLOGPAMSESSION", "CRONLOG", "SYSLOGLINE"],
    {
        "time_text": "timestamp",
        "logged_host": "host.hostname",
        "program": "process.name",
        "pid": "process.pid",
        "user_name": "user.name",
        "action": Capture("system.auth.pam.session_state", "system.cron.action"),
        "message": "message",
    },
)
STRUCTURED_SYSLOG = LogFormat(
    ["syslog5424"],
    ["SYSLOG5424LINE"],
    {
        "priority": "log.syslog.priority",
        "time_text": "timestamp",
        "logged_host": "host.hostname",
        "program": "process.name",
        "pid": "process.pid",
        "msg_id": "event.code",
        "structured_data": "system.syslog.structured_data",
        "message": "message",
    },
)
HTTP_PROXY = LogFormat(
    ["haproxy"],
    ["HAPROXYHTTP"],
    {
        "client": "source.address",
        "request_date": "haproxy.request_date",
        "frontend": "haproxy.frontend_name",
        "backend": "haproxy.backend_name",
        "server": "haproxy.server_name",
        "connect_ms": "haproxy.connection_wait_time_ms",
        "response_ms": "haproxy.http.request.time_wait_without_data_ms",
        "total_text": "haproxy.total_time_ms",
        "status": "http.response.status_code",
        "bytes": Capture("source.bytes", type="long"),
        "termination_state": "haproxy.termination_state",
        "method": "http.request.method",
        "url": "url.original",
    },
)
LOAD_BALANCER = LogFormat(
    ["elb"],
    ["ELB_ACCESS_LOG"],
    {
        "time_text": "timestamp",
        "balancer": "aws.elb.name",
        "client": "source.ip",
        "backend": "aws.elb.backend.ip",
        "backend_seconds": "aws.elb.backend_processing_time.sec",
        "status": "http.response.status_code",
        "sent_bytes": Capture("http.response.body.bytes", type="long"),
        "method": "http.request.method",
        "url_host": "url.domain",
        "url_path": "url.path",
        "agent": "user_agent.original",
        "tls_protocol": "aws.elb.ssl_protocol",
    },
)
OBJECT_STORE = LogFormat(
    ["s3"],
    ["S3_ACCESS_LOG"],
    {
        "bucket": "aws.s3access.bucket",
        "time_text": "timestamp",
        "client": "client.ip",
        "requester": "client.user.id",
        "operation": "aws.s3access.operation",
        "object_key": "aws.s3access.key",
        "status": "http.response.status_code",
        "error_code": "aws.s3access.error_code",
        "bytes_sent": Capture("aws.s3access.bytes_sent", type="long"),
        "object_size": Capture("aws.s3access.object_size", type="long"),
        "total_ms": "aws.s3access.total_time",
    },
)
FIREWALL = LogFormat(
    ["asa", "syslog"],
    ["CISCOFW106023", "CISCOFW106015", "IPTABLES"],
    {
        "transport": Capture("cisco.asa.network.transport", "network.transport"),
        "src_ip": "source.ip",
        "src_port": "source.port",
        "dst_ip": "destination.ip",
        "dst_port": "destination.port",
        "rule_name": "cisco.asa.rule_name",
    },
)
CONNECTIONS = LogFormat(
    ["conn"],
    ["ZEEK_CONN"],
    {
        "time_text": "timestamp",
        "session_id": "zeek.session_id",
        "src_ip": "source.ip",
        "src_port": "source.port",
        "dst_ip": "destination.ip",
        "dst_port": "destination.port",
        "transport": "network.transport",
        "service": "network.protocol",
        "duration": "zeek.connection.duration",
        "orig_bytes": Capture("zeek.connection.orig_bytes", type="long"),
        "resp_bytes": Capture("zeek.connection.resp_bytes", type="long"),
        "state": "zeek.connection.state",
    },
)
DNS_QUERIES = LogFormat(
    ["dns"],
    ["BIND9_QUERYLOG"],
    {
        "time_text": "timestamp",
        "client": "client.ip",
        "client_port": "client.port",
        "question": "dns.question.name",
        "question_type": "dns.question.type",
        "flags": "bind.log.question.flags",
        "server": "server.ip",
    },
)
CACHE_PROXY = LogFormat(
    ["squid"],
    ["SQUID3"],
    {
        "time_text": "timestamp",
        "duration_ms": "squid.request.duration",
        "client": "source.ip",
        "action": "event.action",
        "status": "http.response.status_code",
        "bytes": Capture("http.response.bytes", type="long"),
        "method": "http.request.method",
        "url": "url.original",
        "user_name": "user.name",
        "destination": "destination.address",
        "mime_type": "http.response.mime_type",
    },
)


def access_log_parse(
    spark: SparkSession, data: str, run: Run | None = None
) -> DataFrame:
    """Parse access logs in Combined or Common Log Format and write them as typed requests."""
    run = run or Run(spark)
    requests = WEB_ACCESS.parse(spark, data, counters=run.counters("parse"))
    return run.store("requests", requests).read()


def httpd_error_log_parse(spark: SparkSession, data: str) -> DataFrame:
    """Parse both versions of the Apache httpd error log format into a common schema."""
    return WEB_ERRORS.parse(spark, data)


def syslog_first_match(
    spark: SparkSession, data: str, run: Run | None = None
) -> DataFrame:
    """Parse syslog lines as PAM sessions, cron runs or generic messages, and write the result.

    More specific patterns are tried first, and matching stops at the first match.
    """
    run = run or Run(spark)
    entries = SYSLOG.parse(
        spark, data, pattern_column="pattern_no", counters=run.counters("parse")
    )
    return run.store("entries", entries).read()


def syslog5424_parse(spark: SparkSession, data: str) -> DataFrame:
    """Parse RFC 5424 syslog lines into priority, origin, structured data and message."""
    return STRUCTURED_SYSLOG.parse(spark, data)


def haproxy_http_parse(
    spark: SparkSession, data: str, run: Run | None = None
) -> DataFrame:
    """Parse HAProxy HTTP logs and write each request's routing, timing and response fields."""
    run = run or Run(spark)
    requests = HTTP_PROXY.parse(spark, data, counters=run.counters("parse"))
    return run.store("requests", requests).read()


def load_balancer_log_parse(spark: SparkSession, data: str) -> DataFrame:
    """Parse ELB access logs into requests with backend, backend latency and URL components."""
    return LOAD_BALANCER.parse(spark, data)


def object_store_log_parse(spark: SparkSession, data: str) -> DataFrame:
    """Parse S3 access logs into an audit trail of requester, operation, object key and status."""
    return OBJECT_STORE.parse(spark, data)


def firewall_events(
    spark: SparkSession, data: str, run: Run | None = None
) -> DataFrame:
    """Write Cisco ASA deny events and iptables log lines to one table of network endpoints."""
    run = run or Run(spark)
    events = FIREWALL.parse(
        spark, data, pattern_column="pattern_no", counters=run.counters("parse")
    )
    pattern_name = elt("pattern_no", *map(lit, FIREWALL.pattern_names)).alias(
        "pattern_name"
    )
    return run.store(
        "events", events.select("line_id", pattern_name, *FIREWALL.columns)
    ).read()


def connection_log_parse(spark: SparkSession, data: str) -> DataFrame:
    """Parse tab-separated Zeek connection logs into typed network flows, skipping header lines."""
    return CONNECTIONS.parse(spark, data)


def dns_query_log_parse(spark: SparkSession, data: str) -> DataFrame:
    """Parse BIND 9 query logs into client, DNS question and server columns."""
    return DNS_QUERIES.parse(spark, data)


def cache_proxy_log_parse(spark: SparkSession, data: str) -> DataFrame:
    """Parse Squid logs into requests with cache result, size, duration and destination."""
    return CACHE_PROXY.parse(spark, data)
