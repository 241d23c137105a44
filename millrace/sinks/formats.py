"""Write records as JSON Lines or Parquet, and read them back with the same schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from millrace.functions import jsontext, variants
from millrace.functions.sqltext import (
    alias_expressions,
    coalesce_sql,
    quote_identifier,
    quote_identifiers,
    named_struct,
    options,
    quoted,
    when,
)
from millrace.functions.values import RAW, VARIANT, Scope, Value
from millrace.operators.outcomes import as_names, validate_choice

FORMATS = ("JSON", "PARQUET")
# The key the record is nested under when a JSON line also has metadata columns.
RECORD = "record"

_NON_OBJECT_ERROR = (
    "raise_error('only objects can be written as JSON records; use PARQUET')"
)
_JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _contains_variant(dtype: DataType) -> bool:
    if isinstance(dtype, StructType):
        return any(_contains_variant(field.dataType) for field in dtype)
    inner_type = getattr(dtype, "elementType", None) or getattr(
        dtype, "valueType", None
    )
    return dtype == VARIANT if inner_type is None else _contains_variant(inner_type)


def _json_settings(drop_nulls: bool) -> dict[str, str]:
    return {**_JSON_TIMESTAMP_OPTIONS, "ignoreNullFields": str(drop_nulls).lower()}


def _json_members(scope: Scope, json_object: str) -> str:
    """Build SQL that strips a JSON object's outer braces, yielding null for an empty object."""
    json_object = scope.let(json_object)
    members_sql = f"substr({json_object}, 2, length({json_object}) - 2)"
    return scope.let(when(f"{json_object} != '{{}}'", members_sql))


def _json_object(
    scope: Scope, names: Sequence[str], drop_nulls: bool, *extra_members: str
) -> str:
    """Build SQL that serializes typed and schemaless columns and extra members as a JSON object."""
    typed, schemaless = {}, {}
    for name in names:
        value = scope.field(name)
        sql = (
            when(value.present, value.sql)
            if drop_nulls and value.is_variant
            else value.sql
        )
        (schemaless if _contains_variant(value.dtype) else typed)[name] = sql

    def to_json_exprs(fields: Mapping[str, str]) -> list[str]:
        settings = options(_json_settings(drop_nulls))
        return [f"to_json({named_struct(fields)}, {settings})"] if fields else []

    raw_sql = schemaless.pop(RAW, None)
    marked_exprs = to_json_exprs(schemaless)
    if raw_sql:
        raw_json = f"to_json({variants.entries_except(RAW, [*typed, *schemaless], drop_nulls)})"
        marked_exprs.append(
            coalesce_sql(raw_json, when(f"{RAW} IS NOT NULL", _NON_OBJECT_ERROR))
        )
    members = [_json_members(scope, expr) for expr in to_json_exprs(typed)]
    members += [
        jsontext.restore_marked_text(_json_members(scope, expr))
        for expr in marked_exprs
    ]
    return f"concat('{{', concat_ws({', '.join([quoted(','), *members, *extra_members])}), '}}')"


def write_records(
    df: DataFrame,
    path: str,
    format: str = "JSON",
    *,
    compression: str | None = None,
    drop_nulls: bool = True,
    partition_by: str | None = None,
    beside: Sequence[str] = (),
) -> None:
    """Write records to a new directory as JSON Lines (text) or Parquet (binary).

    JSON output combines a record's schemaless and typed fields in one flat object.

    Args:
        compression: A codec Spark supports for the format, such as 'gzip' or 'zstd'.
        drop_nulls: Omit null fields from JSON. Nulls inside schemaless values are always kept.
        partition_by: The column to partition the output by.
        beside: Metadata columns, such as a row ID, that are not part of the record. In JSON they
            are written at the top level, with the record nested under ``record`` to avoid name
            collisions.
    """
    format = validate_choice("format", format, *FORMATS)
    partition_cols = as_names(partition_by)
    if format == "PARQUET":
        writer = df.write.format("parquet")
    elif not (beside or _contains_variant(df.schema)):
        writer = df.write.format("json").options(**_json_settings(drop_nulls))
    else:
        scope = Scope(df)
        record_cols = [
            name for name in df.columns if name not in (*partition_cols, *beside)
        ]
        line = _json_object(scope, record_cols, drop_nulls)
        if beside:
            line = _json_object(
                scope, beside, drop_nulls, f"""concat('"{RECORD}":', {line})"""
            )
        lines_df = scope.frame().selectExpr(
            f"{line} AS value", *quote_identifiers(partition_cols)
        )
        writer = lines_df.write.format("text")
    if compression:
        writer = writer.option("compression", compression)
    writer.partitionBy(*partition_cols).save(path)


def read_written_records(
    spark: SparkSession,
    path: str | list[str],
    format: str,
    schema: StructType,
    partition_by: str | None = None,
    beside: Sequence[str] = (),
) -> DataFrame:
    """Read the output of ``write_records``, given the original DataFrame's schema."""
    format = validate_choice("format", format, *FORMATS)
    if format == "PARQUET" or not (beside or _contains_variant(schema)):
        return (
            spark.read.schema(schema)
            .option("mode", "FAILFAST")
            .load(path, format.lower())
        )
    partition_cols = as_names(partition_by)
    text_schema = StructType(
        [StructField("value", StringType()), *(schema[n] for n in partition_cols)]
    )
    scope = Scope(spark.read.load(path, "text", text_schema))
    record_schema = StructType(
        [field for field in schema if field.name not in (RAW, *partition_cols, *beside)]
    )
    json_schema = (
        StructType([schema[n] for n in beside]).add(RECORD, record_schema)
        if beside
        else record_schema
    )
    parsed_line = scope.let(
        f"from_json({jsontext.limit_nesting_depth(scope, 'value')}, {quoted(json_schema.json())})"
    )
    typed_record, raw_record = parsed_line, Value(
        jsontext.parse(scope, "value"), VARIANT
    )
    if beside:
        typed_record, raw_record = f"{parsed_line}.{RECORD}", raw_record.part(RECORD)

    def build_column_sql(name: str, dtype: DataType) -> str:
        if name in partition_cols:
            return quote_identifier(name)
        if name in beside:
            return f"{parsed_line}.{quote_identifier(name)}"
        if name == RAW:
            return f"to_variant_object({variants.entries_except(raw_record.sql, record_schema.names)})"
        if dtype in (VARIANT, ArrayType(VARIANT)):
            return raw_record.part(name).read(dtype.simpleString())
        return f"{typed_record}.{quote_identifier(name)}"

    columns = {
        field.name: build_column_sql(field.name, field.dataType) for field in schema
    }
    return scope.frame().selectExpr(*alias_expressions(columns))
