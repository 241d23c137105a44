"""Extract fields from text columns with Grok patterns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.types import ArrayType

from millrace.functions import variants
from millrace.functions.sqltext import (
    alias_expressions,
    case,
    coalesce_sql,
    quote_identifier,
    named_struct,
    quoted,
    when,
)
from millrace.functions.values import STRING, ElementScope, Scope, Value
from millrace.grok.matching import Capture, Captures, Grok
from millrace.operators.outcomes import Counters, Verdict, as_names, validate_choice

CAPTURE_MODES = ("FAIL", "SKIP", "NULL")
PATTERNS_PER_SCAN = 128

_JSON_STRING_PATTERN = quoted(rf"\A[ \t\r\n]*+{variants.JSON_STRING}[ \t\r\n]*+\z")


def _passthrough_columns(
    scope: Scope, carry: str | Sequence[str] | None = None
) -> dict[str, str]:
    return scope.columns(scope.types if carry is None else as_names(carry))


def decode_lines(
    df: DataFrame, column: str, *, quoted_column: str | None = None
) -> DataFrame:
    """Decode lines that consist of a single JSON string, leaving other lines unchanged.

    Args:
        quoted_column: Add a boolean column that flags the decoded lines.
    """
    scope, line = Scope(df), quote_identifier(column)
    decoded = variants.read(f"try_parse_json({line})", "string")
    decoded = scope.let(when(f"{line} RLIKE {_JSON_STRING_PATTERN}", decoded))
    columns = {**_passthrough_columns(scope), column: coalesce_sql(decoded, line)}
    if quoted_column:
        columns[quoted_column] = f"{decoded} IS NOT NULL"
    return scope.frame().selectExpr(*alias_expressions(columns))


def parse_text(
    df: DataFrame,
    column: str,
    grok: Grok,
    *,
    fields: Captures | None = None,
    carry: str | Sequence[str] | None = None,
    keep_unmatched: bool = False,
    on_error: str = "FAIL",
    pattern_column: str | None = None,
    bad_field_column: str | None = None,
    counters: Counters | None = None,
) -> DataFrame:
    """Search a text column for Grok patterns and extract the captures as typed columns.

    Args:
        fields: Mapping of output name to capture. Other captures are neither extracted nor cast.
            By default all captures are returned under their dotted names, and a match that
            captures nothing is treated as unmatched.
        carry: The input columns to pass through. Defaults to all.
        keep_unmatched: Keep unmatched rows, with null fields.
        on_error: How to handle a capture that fails to cast: FAIL, SKIP the match and treat the
            row as unmatched, or set that field to NULL.
        pattern_column: Add a column with the 1-based index of the first matching pattern.
        bad_field_column: Add a column with the name of the first field that failed to cast.
    """
    on_error = validate_choice("on_error", on_error, *CAPTURE_MODES)
    grok.check(df.sparkSession)
    scope = Scope(df)
    match = grok.match(scope, quote_identifier(column), fields)
    match_marker = (
        match.pattern_no
        if fields is not None
        else coalesce_sql(*match.texts.values(), "NULL")
    )
    results = {pattern_column: match.pattern_no} if pattern_column else {}
    results.update(match.values)
    if match.error and on_error == "SKIP" and keep_unmatched:
        results = {
            name: when(f"{match.error} IS NULL", sql) for name, sql in results.items()
        }
        on_error = "NULL"
    if bad_field_column:
        results[bad_field_column] = match.bad_field or "string(NULL)"
    verdict = Verdict(
        match.error, on_error, None if keep_unmatched else f"{match_marker} IS NOT NULL"
    )
    return verdict.apply(
        scope.frame(), {**_passthrough_columns(scope, carry), **results}, counters
    )


def flag_matches(
    df: DataFrame,
    column: str,
    kind_column: str,
    patterns: Mapping[str, Grok],
    *,
    as_: str = "matched",
) -> DataFrame:
    """Flag whether each row matches the pattern for its kind, or null if the kind has no pattern."""
    branches = []
    for name, grok in patterns.items():
        grok.check(df.sparkSession)
        branches.append(
            (
                f"{quote_identifier(kind_column)} = {quoted(name)}",
                grok.found_in(quote_identifier(column)),
            )
        )
    return df.withColumn(as_, expr(case(branches)))


def first_matching(
    df: DataFrame,
    column: str,
    patterns: Mapping[str, Grok],
    *,
    as_: str = "first_match",
) -> DataFrame:
    """Add a column with the name of the first matching pattern, or null if none matches."""
    return df.withColumn(as_, expr(case(_build_match_conditions(df, column, patterns))))


def count_matches(
    df: DataFrame, column: str, patterns: Mapping[str, Grok], line_id_column: str
) -> DataFrame:
    """Return ``name``, ``n_matched`` and ``first_line_id`` for each pattern that has a match."""
    name_exprs = [
        when(*branch) for branch in _build_match_conditions(df, column, patterns)
    ] or ["string(NULL)"]
    scans = (
        df.selectExpr(
            f"explode(array({', '.join(batch)})) AS name",
            quote_identifier(line_id_column),
        )
        for batch in batched(name_exprs, PATTERNS_PER_SCAN)
    )
    matches_df = reduce(DataFrame.union, scans).where("name IS NOT NULL")
    first_line_id = F.min(quote_identifier(line_id_column)).alias("first_line_id")
    return matches_df.groupBy("name").agg(count("*").alias("n_matched"), first_line_id)


def _build_match_conditions(
    df: DataFrame, column: str, patterns: Mapping[str, Grok]
) -> list[tuple[str, str]]:
    """Return a (match condition, name literal) pair of SQL expressions for each pattern."""
    for grok in patterns.values():
        grok.check(df.sparkSession)
    return [
        (grok.found_in(quote_identifier(column)), quoted(name))
        for name, grok in patterns.items()
    ]


def parse_mixed(
    df: DataFrame,
    column: str,
    kind_column: str,
    patterns: Mapping[str, Grok],
    *,
    carry: str | Sequence[str] | None = None,
    types: Mapping[str, str] | None = None,
    keep_unmatched: bool = False,
    counters: Counters | None = None,
) -> DataFrame:
    """Parse mixed-format text in one pass, choosing each row's patterns by ``kind_column``.

    Each kind has its own fields, so the output uses a generic schema: ``pattern``, the pattern
    that matched; ``fields``, a JSON object of all non-empty captures in their declared types; and
    ``bad_field``, the first capture omitted because it failed to cast.

    Args:
        types: Type overrides by capture name. These captures are validated first.
        keep_unmatched: Keep unmatched rows, with a null ``pattern``.
    """
    scope, branches = Scope(df), []
    text_array = Value(f"array({quote_identifier(column)})", ArrayType(STRING))
    for grok in dict.fromkeys(patterns.values()):
        grok.check(df.sparkSession)
        kinds = ", ".join(quoted(name) for name in patterns if patterns[name] is grok)
        declared_fields = grok.fields
        type_overrides = {
            name: types[name] for name in types or () if name in declared_fields
        }
        captures = {
            name: Capture(name, type=type_overrides.get(name))
            for name in [*type_overrides, *declared_fields]
        }
        # Matching inside a lambda evaluates only the patterns for the row's kind, and keeps the
        # generated code small enough for the JVM to compile regardless of the number of kinds.
        lambda_scope = ElementScope(scope, text_array)
        match = grok.match(lambda_scope, lambda_scope.element.sql, captures)
        parsed = {
            "pattern": f"elt({match.pattern_no}, {', '.join(map(quoted, grok.patterns))})",
            "fields": f"to_json({named_struct(match.values)})",
            "bad_field": match.bad_field or "string(NULL)",
        }
        result = f"transform({text_array.sql}, {lambda_scope.function(named_struct(parsed))})[0]"
        branches.append((f"{quote_identifier(kind_column)} IN ({kinds})", result))
    parsed = scope.let(case(branches))
    results = {name: f"{parsed}.{name}" for name in ("pattern", "fields", "bad_field")}
    match_condition = None if keep_unmatched else f"{results['pattern']} IS NOT NULL"
    verdict = Verdict(results["bad_field"], "NULL", match_condition)
    return verdict.apply(
        scope.frame(), {**_passthrough_columns(scope, carry), **results}, counters
    )
