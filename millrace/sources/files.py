"""Read records, documents and log lines from files or from memory."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, struct

from millrace.errors import DefinitionError
from millrace.operators.extracting import decode_lines
from millrace.operators.outcomes import Counters
from millrace.operators.parsing import parse_records


def _read_text_files(
    spark: SparkSession,
    path: str,
    as_: str,
    file_column: str | None,
    order_column: str | None = None,
    whole: bool = False,
) -> DataFrame:
    text_df = spark.read.text(path, wholetext=whole, recursiveFileLookup=True)
    file_path = text_df["_metadata.file_path"]
    split_start = text_df["_metadata.file_block_start"]
    sort_key = struct(
        file_path, split_start, monotonically_increasing_id().alias("line")
    )
    columns = {file_column: file_path, order_column: sort_key, as_: text_df["value"]}
    return text_df.select(
        *(column.alias(name) for name, column in columns.items() if name)
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read typed records from Parquet files."""
    return spark.read.parquet(path)


def read_lines(
    spark: SparkSession,
    path: str,
    *,
    as_: str = "line_text",
    file_column: str | None = None,
    order_column: str | None = None,
) -> DataFrame:
    """Read UTF-8 text files as one row per physical line, decoding lines that are a JSON string.

    Args:
        file_column: Optional output column for the source file path.
        order_column: Optional output column for a sort key (file path, then position in the file),
            for use by order-dependent operators.
    """
    return decode_lines(
        _read_text_files(spark, path, as_, file_column, order_column), as_
    )


def read_json_lines(
    spark: SparkSession,
    path: str,
    *,
    accept: str = "OBJECT",
    file_column: str | None = None,
    order_column: str | None = None,
    text_column: str | None = None,
    on_error: str = "FAIL",
    counters: Counters | None = None,
) -> DataFrame:
    """Read one schemaless record per non-blank line. Files are splittable, so any size works.

    See ``read_lines`` for the shared arguments.

    Args:
        text_column: Optional output column for each record's raw line.
    """
    line_col = text_column or "_line"
    lines_df = _read_text_files(spark, path, line_col, file_column, order_column)
    return parse_records(
        lines_df.where(lines_df[line_col].rlike(r"\S")),
        line_col,
        accept=accept,
        keep_text=text_column is not None,
        on_error=on_error,
        counters=counters,
    )


def read_json_documents(
    spark: SparkSession,
    path: str,
    *,
    file_column: str | None = None,
    on_error: str = "FAIL",
    counters: Counters | None = None,
) -> DataFrame:
    """Read one schemaless document per file, multiline or not. Each must fit in a task's memory."""
    documents_df = _read_text_files(spark, path, "_body", file_column, whole=True)
    return parse_records(
        documents_df, "_body", accept="ANY", on_error=on_error, counters=counters
    )


def _serialize_json(value: Any) -> str:
    """Serialize to JSON, preserving decimal precision and formatting timestamps as ISO 8601."""
    if isinstance(value, Mapping):
        members = (
            f"{json.dumps(str(key))}:{_serialize_json(item)}"
            for key, item in value.items()
        )
        return "{" + ",".join(members) + "}"
    if isinstance(value, (list, tuple)):
        return "[" + ",".join(map(_serialize_json, value)) + "]"
    if isinstance(value, datetime):
        return json.dumps(value.replace(tzinfo=value.tzinfo or UTC).isoformat())
    return (
        format(value, "f")
        if isinstance(value, Decimal)
        else json.dumps(value, default=str)
    )


def records_from(
    spark: SparkSession,
    records: Sequence[Mapping] | Mapping | None,
    *,
    position: str | None = None,
) -> DataFrame:
    """Create schemaless records from a list of dicts, a single dict, or ``None`` (no records).

    Args:
        position: Optional output column for the zero-based index, for order-dependent operators.
    """
    rows = [records] if isinstance(records, Mapping) else records or []
    if not isinstance(rows, (list, tuple)) or not all(
        isinstance(row, Mapping) for row in rows
    ):
        raise DefinitionError("records must be a dict, a list of dicts or None")
    json_df = spark.createDataFrame(
        list(enumerate(map(_serialize_json, rows))), "_n long, _json string"
    )
    json_df = (
        json_df.withColumnRenamed("_n", position) if position else json_df.drop("_n")
    )
    return parse_records(json_df, "_json")
