"""Extract fields from application and gateway logs with custom Grok patterns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, when

from millrace.errors import PatternError
from millrace.functions.aggregates import count, maximum, minimum, total
from millrace.functions.records import to_decimal, to_string
from millrace.grok.matching import Grok
from millrace.grok.vocabulary import Vocabulary
from millrace.jobs.inputs import read_log_lines
from millrace.jobs.tables import LOG_LINES, PATTERN_FILES
from millrace.operators.aggregating import aggregate_records
from millrace.operators.extracting import decode_lines, parse_text
from millrace.operators.mapping import map_records
from millrace.operators.parsing import parse_records
from millrace.sinks.runs import Run
from millrace.sources.files import read_lines

APP_ENTRY = "%{TIMESTAMP_ISO8601:logdate} %{LOGLEVEL:loglevel} %{GREEDYDATA:message}"
AUDIT_ENTRY = "%{TIMESTAMP_ISO8601} %{LOGLEVEL} audit %{GREEDYDATA:body}"
SESSION_MOVE = (
    "session moved (?:from %{IPV4:peer}|via %{HOSTNAME:peer})"
    "(?: ticket (?<ticket_ref>[A-Z]{3}-[0-9]+))?"
)
PAYMENT = (
    "payment %{PAY_REF:reference} for %{ORDER_REF:order_ref} by %{USER:payer} "
    "%{MONEY:amount} %{CURRENCY:currency}"
)
PAYMENT_DEFINITIONS = {"CURRENCY": r"[A-Z]{3}\b"}
PAYMENT_FIELDS = ("reference", "order_ref", "payer", "amount", "currency")
GATEWAY_TARGET = r"%{IP:client_ip}(?:\s+%{WORD:method})? %{NOTSPACE:url}"
GATEWAY_REQUEST = (
    "%{IP:client_ip}(?: %{WORD})? %{URIPATH:url} %{NUMBER:duration:float} %{NUMBER:bytes:long} "
    "%{WORD:cached:boolean} %{INT:retries:short}(?: %{NOTSPACE:ttl:duration})?"
)


def app_log_parse(
    spark: SparkSession,
    data: str,
    run: Run | None = None,
    *,
    pattern: str = APP_ENTRY,
    from_files: bool = False,
) -> DataFrame:
    """Write the timestamp, level and message of each application log line as JSON Lines.

    Unmatched lines, such as stack trace lines, are dropped and counted.

    Args:
        pattern: The Grok pattern to match. It is validated before any line is read.
        from_files: Treat ``data`` as a directory of UTF-8 log files instead of tables. Rows then
            include the source file name instead of a line ID.
    """
    grok, run = Grok(pattern), run or Run(spark)
    key = "file_name" if from_files else "line_id"
    lines_df = (
        read_lines(spark, data, file_column=key)
        if from_files
        else read_log_lines(spark, data, "app")
    )
    entries_df = parse_text(
        lines_df, "line_text", grok, carry=key, counters=run.counters("parse")
    )
    return run.store("entries", entries_df, "JSON").read()


def decode_quoted_lines(spark: SparkSession, data: str) -> DataFrame:
    """Decode lines that a log shipper encoded as JSON strings, and flag them as quoted."""
    lines_df = decode_lines(
        LOG_LINES.read(spark, data), "line_text", quoted_column="quoted"
    )
    return lines_df.selectExpr("line_id", "quoted", "line_text AS decoded")


def grok_keep_empty_captures(spark: SparkSession, data: str) -> DataFrame:
    """Extract the client IP, method and URL from gateway lines, keeping unmatched lines.

    A missing method is an empty string, which distinguishes it from the null of an unmatched line.
    """
    parsed_df = parse_text(
        LOG_LINES.read(spark, data).where("log_type = 'gateway'"),
        "line_text",
        Grok(GATEWAY_TARGET, keep_empty=True),
        keep_unmatched=True,
        pattern_column="pattern_no",
    )
    return parsed_df.selectExpr(
        "line_id", "pattern_no IS NOT NULL AS matched", "client_ip", "method", "url"
    )


def grok_typed_captures(
    spark: SparkSession, data: str, *, strict: bool = False
) -> DataFrame:
    """Parse gateway lines into numbers, booleans and durations, reporting the first failed cast.

    If a cast fails, the line's fields may be misaligned, so all its typed values are set to null.

    Args:
        strict: Fail on the first cast error, reporting the field's name, value and type.
    """
    parsed_df = parse_text(
        read_log_lines(spark, data, "gateway"),
        "line_text",
        Grok(GATEWAY_REQUEST),
        carry="line_id",
        on_error="FAIL" if strict else "NULL",
        bad_field_column="bad_field",
    )
    typed_cols = {
        name: F.col(name) for name in ("duration", "bytes", "cached", "retries")
    }
    typed_cols["ttl_seconds"] = F.col("ttl").cast("decimal(19, 6)").cast("double")
    masked_cols = [
        when(isnull("bad_field"), col).alias(name) for name, col in typed_cols.items()
    ]
    return parsed_df.select("line_id", "client_ip", "url", *masked_cols, "bad_field")


def grok_merge_all_matches(spark: SparkSession, data: str) -> DataFrame:
    """Extract an email address and an integer from anywhere in each application log line.

    Every pattern is tried, so a status code overrides the first integer in the line.
    """
    grok = Grok(
        ["%{INT}", "%{EMAILADDRESS}", "status=%{INT}"],
        named_only=False,
        first_match=False,
    )
    fields = {
        "int_text": "INT",
        "emailaddress": "EMAILADDRESS",
        "emaillocalpart": "EMAILLOCALPART",
        "hostname": "HOSTNAME",
    }
    lines_df = read_log_lines(spark, data, "app")
    return parse_text(lines_df, "line_text", grok, fields=fields, carry="line_id")


def grok_custom_patterns(
    spark: SparkSession,
    data: str,
    run: Run | None = None,
    *,
    pattern_folders: Sequence[str] = (),
) -> DataFrame:
    """Extract payments from application log lines using custom pattern definitions.

    Custom definitions override the standard ones, and inline definitions override both. If a
    required definition is unknown, circular or invalid, the run is rejected: no log lines are read
    and the result is empty.

    Args:
        pattern_folders: Directories of pattern files to load instead of the pattern table.
    """
    standard = Vocabulary.standard()
    if pattern_folders:
        vocabulary = standard.with_folders(pattern_folders)
    else:
        vocabulary = standard.with_table(
            PATTERN_FILES.read(spark, data), "line_text", "row_id"
        )
    try:
        grok = Grok(PAYMENT, vocabulary.with_definitions(PAYMENT_DEFINITIONS))
        grok.check(spark)
    except PatternError as error:
        columns_ddl = ", ".join(f"{name} string" for name in PAYMENT_FIELDS)
        return (run or Run(spark)).refuse(error, f"line_id bigint, {columns_ddl}")
    lines_df = read_log_lines(spark, data, "app")
    fields = {name: name for name in PAYMENT_FIELDS}
    return parse_text(lines_df, "line_text", grok, fields=fields, carry="line_id")


def grok_repeated_names(spark: SparkSession, data: str) -> DataFrame:
    """Extract session move events, coalescing the peer's IP address or hostname into one column."""
    return parse_text(
        read_log_lines(spark, data, "app"),
        "line_text",
        Grok(SESSION_MOVE),
        carry="line_id",
    )


def java_stack_frames(spark: SparkSession, data: str) -> DataFrame:
    """Count Java stack frames by code location to identify error hotspots."""
    location_fields = {
        "class_name": "java.log.origin.class.name",
        "method": "log.origin.function",
        "source_file": "log.origin.file.name",
        "source_line": "log.origin.file.line",
    }
    frames_df = parse_text(
        read_log_lines(spark, data, "app"),
        "line_text",
        Grok("%{JAVASTACKTRACEPART}"),
        fields=location_fields,
        carry="line_id",
        on_error="SKIP",
    )
    aggregations = {
        "n_frames": count(),
        "first_line_id": minimum("line_id"),
        "last_line_id": maximum("line_id"),
    }
    return aggregate_records(frames_df, list(location_fields), aggregations)


def log_embedded_json_totals(spark: SparkSession, data: str) -> DataFrame:
    """Sum the amounts of JSON audit events embedded in log messages, by action and currency.

    Non-numeric amounts are counted separately and excluded from the sum.
    """
    audits_df = parse_text(
        read_log_lines(spark, data, "app"), "line_text", Grok(AUDIT_ENTRY), carry=()
    )
    fields = {
        "action": to_string("action"),
        "currency": to_string("currency"),
        "amount": to_decimal("amount"),
    }
    parsed_df = parse_records(audits_df, "body", on_error="SKIP")
    events_df = map_records(parsed_df, fields, on_error="NULL", error_column="error")
    aggregations = {
        "n_events": count(),
        "n_bad_amounts": count("error.field"),
        "total_amount": total("amount"),
        "max_amount": maximum("amount"),
    }
    return aggregate_records(events_df, ["action", "currency"], aggregations)
