"""Input readers shared by multiple jobs.

Filters are applied before parsing to allow predicate pushdown.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.jobs.tables import API_PAGES, JSON_DOCUMENTS, LOG_LINES, ORDER_RECORDS
from millrace.operators.extracting import decode_lines
from millrace.operators.parsing import parse_records


def read_raw_orders(
    spark: SparkSession, data_dir: str, on_error: str = "SKIP", **parse_options: Any
) -> DataFrame:
    """Read the order payloads as schemaless records."""
    payloads = ORDER_RECORDS.read(spark, data_dir)
    return parse_records(payloads, "payload", on_error=on_error, **parse_options)


def read_api_pages(
    spark: SparkSession,
    data_dir: str,
    endpoint: str,
    on_error: str = "SKIP",
    **parse_options: Any,
) -> DataFrame:
    """Read the responses downloaded from an endpoint as schemaless records."""
    pages = API_PAGES.read(spark, data_dir).where(col("endpoint") == endpoint)
    return parse_records(
        pages.select("download_id", "body"), "body", on_error=on_error, **parse_options
    )


def read_documents(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    on_error: str = "SKIP",
    **parse_options: Any,
) -> DataFrame:
    """Read JSON documents of the given kind as schemaless records."""
    documents = JSON_DOCUMENTS.read(spark, data_dir).where(col("kind") == kind)
    return parse_records(
        documents.select("document_id", "body"),
        "body",
        on_error=on_error,
        **parse_options,
    )


def read_all_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read log lines of all types, decoding quoted lines."""
    return decode_lines(LOG_LINES.read(spark, data_dir), "line_text")


def read_log_lines(spark: SparkSession, data_dir: str, *log_types: str) -> DataFrame:
    """Read log lines of the given types, decoding quoted lines."""
    lines = LOG_LINES.read(spark, data_dir).where(col("log_type").isin(*log_types))
    return decode_lines(lines, "line_text")
