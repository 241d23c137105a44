"""Reports on parsed logs: traffic, latency and Grok pattern coverage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    try_sum,
    when,
    zeroifnull,
)

from millrace.functions import times
from millrace.grok.matching import Grok
from millrace.grok.vocabulary import Vocabulary
from millrace.jobs.app_logs import APP_ENTRY
from millrace.jobs.inputs import read_all_log_lines, read_log_lines
from millrace.jobs.log_formats import HTTP_PROXY, WEB_ACCESS
from millrace.operators.extracting import flag_matches, parse_mixed
from millrace.operators.templates import propose_patterns
from millrace.sinks.runs import Run

# Match only the prefix shared by the Common and Combined Log Formats.
WEB_REQUESTS = replace(WEB_ACCESS, pattern_names=["HTTPD_COMMONLOG"])

# The expected Grok pattern for each log type.
CONFIGURED_PATTERNS = {
    "app": APP_ENTRY,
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

# A HyperLogLog sketch with 2^14 buckets takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14
# The quantile rank error is at most 1 / QUANTILE_ACCURACY of a backend's request count.
QUANTILE_ACCURACY = 1000


def access_traffic_hourly(
    spark: SparkSession, data: str, run: Run | None = None
) -> DataFrame:
    """Write hourly request, server error and byte counts for each host.

    Requests are grouped by event time in UTC, so late-arriving files count toward the correct
    hour. Requests with an invalid timestamp are grouped under a null hour.
    """
    run = run or Run(spark)
    requests = WEB_REQUESTS.parse(
        spark, data, "time_text", "status", "bytes", carry="host"
    )
    with_time_df = requests.withColumn(
        "time", expr(times.parse_access_log_time("time_text"))
    )
    traffic = with_time_df.groupBy(
        "host", expr(times.hour_start("time")).alias("hour_start")
    ).agg(
        count("*").alias("n_requests"),
        count_if(col("status").between(500, 599)).alias("n_server_errors"),
        try_sum(zeroifnull("bytes")).alias("total_bytes"),
        F.max("bytes").alias("max_bytes"),
    )
    return run.store("hourly_traffic", traffic).read()


def access_distinct_clients(spark: SparkSession, data: str) -> DataFrame:
    """Estimate distinct clients per host, with the overall estimate under a null host.

    Bounded-size HyperLogLog sketches are shuffled instead of the client values.
    """
    requests = WEB_REQUESTS.parse(spark, data, "client", carry="host")
    host_sketches = requests.groupBy("host").agg(
        count("*").alias("n_requests"),
        hll_sketch_agg("client", SKETCH_BITS).alias("clients"),
    )
    rollup_df = host_sketches.rollup("host").agg(
        F.sum("n_requests").alias("n_requests"),
        hll_union_agg("clients").alias("clients"),
    )
    # An unmerged sketch's estimate depends on update order. Union it with itself to force a
    # bucket-based estimate, which depends only on the set of clients.
    estimate = hll_sketch_estimate(hll_union("clients", "clients"))
    return rollup_df.select("host", "n_requests", estimate.alias("n_clients"))


def proxy_latency_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Estimate p50, p95 and p99 response times for each HAProxy backend.

    Requests with no response are excluded. Each task shuffles one small summary per backend, so
    the busiest backend's response times are never sorted in a single partition.
    """
    requests = HTTP_PROXY.parse(spark, data, "backend", "response_ms", carry=())
    backend_stats = requests.groupBy("backend").agg(
        count("response_ms").alias("n_requests"),
        percentile_approx("response_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
        F.max("response_ms").alias("max_ms"),
    )
    return backend_stats.where("n_requests > 0").selectExpr(
        "backend",
        "n_requests",
        "quantiles[0] AS p50_ms",
        "quantiles[1] AS p95_ms",
        "quantiles[2] AS p99_ms",
        "max_ms",
    )


def _flag_pattern_matches(lines: DataFrame) -> DataFrame:
    patterns = {
        log_type: Grok(pattern) for log_type, pattern in CONFIGURED_PATTERNS.items()
    }
    return flag_matches(lines, "line_text", "log_type", patterns)


def pattern_coverage(spark: SparkSession, data: str) -> DataFrame:
    """Count the lines that match the configured pattern, per host and log type.

    Parsing silently drops unmatched lines, so use this report to detect format drift. The id of
    the first unmatched line is included as a starting point for debugging.
    """
    lines = _flag_pattern_matches(read_log_lines(spark, data, *CONFIGURED_PATTERNS))
    return lines.groupBy("host", "log_type").agg(
        count("*").alias("n_lines"),
        count_if("matched").alias("n_matched"),
        count_if(~col("matched")).alias("n_unmatched"),
        F.min(when(~col("matched"), col("line_id"))).alias("first_unmatched_id"),
    )


def any_standard_format_parse(
    spark: SparkSession,
    data: str,
    *,
    patterns: Mapping[str, str | Sequence[str]] | None = None,
    pattern_folders: Sequence[str] = (),
) -> DataFrame:
    """Parse every log type in a single pass, returning all fields captured by its pattern.

    Fields are returned as one JSON object per line, with their dotted names and declared types.
    A capture that cannot be cast to its type is omitted and reported in ``bad_field``. Use
    ``parse_text`` to get a single pattern's fields as columns.

    Args:
        patterns: One or more patterns per log type. Defaults to ``CONFIGURED_PATTERNS``.
        pattern_folders: Directories of additional pattern files for formats that are not built in.
    """
    vocabulary = Vocabulary.standard().with_folders(pattern_folders)
    pattern_items = (patterns or CONFIGURED_PATTERNS).items()
    groks_by_type = {
        log_type: Grok(pattern, vocabulary) for log_type, pattern in pattern_items
    }
    lines = read_all_log_lines(spark, data).where(col("log_type").isin(*groks_by_type))
    return parse_mixed(
        lines, "line_text", "log_type", groks_by_type, carry=["line_id", "log_type"]
    )


def log_template_mining(spark: SparkSession, data: str) -> DataFrame:
    """Propose patterns, with line counts, for lines that match no configured pattern.

    This includes log types with no configured pattern. The patterns with the highest counts are
    the best candidates to add. Lines with no recurring template are counted under a null pattern.
    """
    lines = _flag_pattern_matches(read_all_log_lines(spark, data))
    unparsed = lines.selectExpr(
        "line_id", "log_type", "IF(matched, NULL, line_text) AS line_text"
    )
    return propose_patterns(unparsed, "line_text", within="log_type", line_id="line_id")
