"""Jobs that apply the record operators to flat warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.aggregates import count, maximum, mean, total
from millrace.functions.records import (
    field,
    to_decimal,
    to_int,
    to_string,
    to_timestamp,
)
from millrace.grok.matching import Grok
from millrace.jobs.tables import EVENTS, LINEITEM, ORDERS, PAGES
from millrace.operators.aggregating import aggregate_records
from millrace.operators.extracting import parse_text
from millrace.operators.filtering import filter_records
from millrace.operators.mapping import map_records
from millrace.operators.positions import with_position

URL = Grok(
    r"%{URIPROTO:scheme}://(?:%{USER}(?::[^@]*)?@)?%{IPORHOST:host}(?::%{POSINT:port:int})?"
    r"(?:%{URIPATH:path})?(?:\?%{URIQUERY:query})?"
)


def lineitem_pricing_summary(spark: SparkSession, data: str) -> DataFrame:
    """Sum the exact revenue of low-quantity, high-discount line items per return flag and status.

    Doubles are cast to decimals before any arithmetic, so the sums are deterministic regardless of
    row order.
    """
    predicate = (field("l_discount") > 0.05) & (field("l_quantity") < 24)
    # Filter on the doubles first for predicate pushdown. Rounding cannot move a value across either
    # bound, so no matching row is lost. Filter again after casting for values that round to a bound.
    candidates = filter_records(
        LINEITEM.read(spark, data).where("l_extendedprice IS NOT NULL"),
        field("l_returnflag").isin("R", "A") & predicate,
        on_error="SKIP",
    )
    casts = {
        name: to_decimal(name)
        for name in ("l_quantity", "l_extendedprice", "l_discount")
    }
    lines = map_records(candidates, casts, keep_original=True, on_error="SKIP")
    aggregates = {
        "n_lines": count(),
        "quantity": total("l_quantity"),
        "revenue": total(field("l_extendedprice") * (1 - field("l_discount"))),
        "avg_price": mean("l_extendedprice").cast("DECIMAL(38, 10)"),
        "last_shipped": maximum("l_shipdate").cast("TIMESTAMP"),
    }
    return aggregate_records(
        filter_records(lines, predicate),
        ["l_returnflag", "l_linestatus"],
        aggregates,
        on_error="NULL",
    )


def stored_rows_retype(spark: SparkSession, data: str) -> DataFrame:
    """Cast events to a stricter schema, nulling values that do not fit instead of truncating."""
    fields = {
        "ts": to_timestamp("ts"),
        "user_text": to_string("user_id"),
        "value_int": to_int("value"),
        "value_decimal": to_decimal("value"),
    }
    return map_records(
        EVENTS.read(spark, data), fields, carry="event_id", on_error="NULL"
    )


def row_positions(spark: SparkSession, data: str) -> DataFrame:
    """Assign consecutive row numbers to orders by date and key, for alignment with other inputs."""
    numbered = with_position(ORDERS.read(spark, data), ["o_orderdate", "o_orderkey"])
    return numbered.select("o_orderkey", "pos")


def page_url_pieces(spark: SparkSession, data: str) -> DataFrame:
    """Parse each page's URL into scheme, host, port, path and query; invalid URLs yield nulls."""
    return parse_text(
        PAGES.read(spark, data),
        "url",
        URL,
        carry="page_id",
        keep_unmatched=True,
        on_error="SKIP",
    )
