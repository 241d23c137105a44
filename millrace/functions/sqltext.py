"""Helpers for building Spark SQL expressions as strings.

The strict casts and their diagnostics are long CASE expressions. SQL strings reach Spark in one
call per projection, whereas Column objects would cost several JVM round trips per node. They
can also be declared at import time, before a SparkSession exists.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def quote_identifier(name: str) -> str:
    """Quote a column name so that dots and spaces in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def passthrough_columns(names: Iterable[str]) -> dict[str, str]:
    """Map each column name to an expression that selects it unchanged."""
    return {name: quote_identifier(name) for name in names}


def quoted(text: str) -> str:
    """Return a SQL string literal, escaping ``${`` to prevent Spark variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007b")
    return f"'{escaped}'"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Return ``selectExpr`` arguments that alias each expression to its name."""
    return [f"{sql} AS {quote_identifier(name)}" for name, sql in expressions.items()]


def named_struct(fields: Mapping[str, str]) -> str:
    args = ", ".join(f"{quoted(name)}, {sql}" for name, sql in fields.items())
    return f"named_struct({args})"


def options(settings: Mapping[str, str]) -> str:
    """Build the options map for ``from_json`` and ``to_json``."""
    return (
        "map("
        + ", ".join(f"{quoted(k)}, {quoted(v)}" for k, v in settings.items())
        + ")"
    )


def when(condition: str, result: str) -> str:
    """Return SQL that evaluates to ``result`` if the condition is true, and null otherwise."""
    return f"IF({condition}, {result}, NULL)"


def case(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from ordered (condition, result) branches."""
    clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {clauses} ELSE {otherwise} END" if clauses else otherwise


def coalesce_sql(*expressions: str | None) -> str | None:
    """Coalesce SQL expressions. ``None`` represents an expression that is always null."""
    unique_exprs = list(dict.fromkeys(filter(None, expressions)))
    if len(unique_exprs) > 1:
        return f"coalesce({', '.join(unique_exprs)})"
    return unique_exprs[0] if unique_exprs else None


def any_of(*conditions: str | None) -> str | None:
    """Combine conditions with OR. ``None`` represents a condition that is never true."""
    unique_conditions = list(dict.fromkeys(filter(None, conditions)))
    return f"({' OR '.join(unique_conditions)})" if unique_conditions else None
