"""SQL values with error tracking, and the scopes used to resolve field references.

A record is a DataFrame row. Its typed columns are fields; an optional VARIANT column named
``_raw`` holds additional schemaless fields. A typed column shadows a raw field of the same name.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from millrace.functions import variants
from millrace.functions.sqltext import (
    alias_expressions,
    coalesce_sql,
    quote_identifier,
    named_struct,
    quoted,
    when,
)

RAW = "_raw"

STRING = StringType()
BOOLEAN = BooleanType()
INTEGER = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
VARIANT = VariantType()

_TRIVIAL_EXPRESSION = re.compile(r"[\w.]+|`[^`]*`(?:\.`[^`]*`)*|'[^'\\]*'")
_BOUND_NAME = re.compile(r"\b_let\d+\b")


@dataclass(frozen=True)
class Value:
    """A resolved expression, represented as SQL that is evaluated per row.

    ``sql`` is null whenever ``error`` is non-null, so diagnostics only need to run on null results.

    Attributes:
        sql: The SQL expression for the value.
        dtype: Its Spark data type.
        error: SQL for a ``reason: detail`` message, or null. ``None`` if it cannot fail.
        absent: Whether a null is a missing field rather than an explicit null. ``None`` if never.
        origin: For a value nested in a variant, the root variant and the path to the value. This
            allows casting the value directly, without extracting a copy first.
        holds: For a condition, a simpler predicate that is true exactly when ``sql`` is, and
            that Spark can push down to a scan.
        undecided: For a condition, a pushdown predicate that is true whenever ``sql`` is null.
        mapped: For an array built by ``transform_elements``, its source array and conversion, so
            that a subsequent conversion can be fused into the same pass.
    """

    sql: str
    dtype: DataType
    error: str | None = None
    absent: str | None = None
    origin: tuple[str, str] | None = None
    holds: str | None = None
    undecided: str | None = None
    mapped: tuple[Value, Conversion] | None = None

    @property
    def is_variant(self) -> bool:
        return isinstance(self.dtype, VariantType)

    @property
    def present(self) -> str:
        """A SQL predicate that is true when the value is neither null nor absent."""
        if self.origin:
            return f"({self.read('string')} IS NOT NULL)"
        if self.is_variant:
            return f"({self.sql} IS NOT NULL AND NOT is_variant_null({self.sql}))"
        return f"({self.sql} IS NOT NULL)"

    def read(self, sql_type: str) -> str:
        """Cast a variant value to a SQL type using Spark's lenient rules."""
        root, path = self.origin or (self.sql, "$")
        return variants.read(root, sql_type, path)

    def part(self, key: str | int) -> Value:
        """Extract a field or element from a variant value; absent if it does not exist."""
        root, path = self.origin or (self.sql, "$")
        path += variants.path_step(key)
        sql = variants.read(root, path=path)
        return Value(sql, VARIANT, absent=f"({sql} IS NULL)", origin=(root, path))


NULL = Value("NULL", NullType())
ABSENT = replace(NULL, absent="true")


def error_message(reason: str, detail: str, value_sql: str | None = None) -> str:
    """Build SQL for an error message, optionally ending with the offending value."""
    message = f"{reason}: {detail}"
    return (
        f"concat({quoted(message + ', got ')}, {value_sql})"
        if value_sql
        else quoted(message)
    )


def guarded(sql: str, dtype: DataType, *operands: Value) -> Value:
    """Propagate operand errors and null the result on error, for SQL that does not do so itself."""
    error = coalesce_sql(*(operand.error for operand in operands))
    return Value(when(f"{error} IS NULL", sql) if error else sql, dtype, error)


class Scope:
    """The fields of a DataFrame's rows, and the intermediate results computed from them.

    Checks reference their operand several times. ``let`` binds the operand to a helper column,
    so that it is computed once per row no matter how often it is referenced.

    Field names are case-sensitive, but Spark's column names are not. Columns that differ only in
    case are therefore aliased in the scope's DataFrame, and ``column`` resolves those aliases.
    """

    depth = 0

    def __init__(self, df: DataFrame):
        self.types = {field.name: field.dataType for field in df.schema}
        name_counts = Counter(name.lower() for name in self.types)
        ambiguous_names = (name for name in self.types if name_counts[name.lower()] > 1)
        self._twins = {
            name: f"_twin{index}" for index, name in enumerate(ambiguous_names)
        }
        self._df = (
            df.toDF(*(self._twins.get(n, n) for n in df.columns)) if self._twins else df
        )
        self._names: dict[str, str] = {}
        self._levels: dict[str, int] = {}

    @property
    def root(self) -> Scope:
        """The row-level scope."""
        return self

    @property
    def outer(self) -> Scope:
        """The enclosing scope; the row-level scope returns itself."""
        return self

    def column(self, name: str) -> str:
        """Return the quoted SQL identifier for a column, using its alias if it has one."""
        return quote_identifier(self._twins.get(name, name))

    def columns(self, names: Iterable[str]) -> dict[str, str]:
        """Map each column name to an expression that selects it unchanged."""
        return {name: self.column(name) for name in names}

    def adopt(self, column: Column) -> Value:
        """Add a Spark Column to the scope's DataFrame and return a Value that references it."""
        name = f"_column{len(self._df.columns)}"
        self._df = self._df.withColumn(name, column)
        return Value(name, self._df.schema[name].dataType)

    def needs_helpers(self, sql: str) -> bool:
        return any(name in self._levels for name in _BOUND_NAME.findall(sql))

    def current(self) -> Value:
        """Return the whole record or document."""
        if RAW in self.types:
            return Value(RAW, VARIANT)
        fields = [StructField(name, dtype) for name, dtype in self.types.items()]
        return Value(named_struct(self.columns(self.types)), StructType(fields))

    def field(self, name: str, prefix: str = "") -> Value:
        """Resolve a top-level field. ``prefix`` disambiguates the columns of aligned inputs."""
        if prefix + name in self.types:
            value = Value(self.column(prefix + name), self.types[prefix + name])
            return (
                replace(value, absent=f"({value.sql} IS NULL)")
                if value.is_variant
                else value
            )
        if prefix + RAW in self.types:
            return Value(quote_identifier(prefix + RAW), VARIANT).part(name)
        return ABSENT

    def let(self, sql: str) -> str:
        """Bind a non-trivial expression to a name so that it is computed only once."""
        if _TRIVIAL_EXPRESSION.fullmatch(sql):
            return sql
        if sql not in self._names:
            self._names[sql] = self._new_name(sql)
        return self._names[sql]

    def settle(self, value: Value) -> Value:
        """Bind a value for cheap reuse, running its diagnostics only on null results."""
        if value.origin:
            return value
        sql = self.let(value.sql)
        error = value.error
        if error and not _TRIVIAL_EXPRESSION.fullmatch(error):
            error = self.let(when(f"{sql} IS NULL", error))
        return replace(value, sql=sql, error=error)

    def frame(self) -> DataFrame:
        """Return the DataFrame with helper columns added, one projection per dependency level."""
        df = self._df
        for level in sorted(set(self._levels.values())):
            helpers = {
                name: sql
                for sql, name in self._names.items()
                if self._levels[name] == level
            }
            df = df.selectExpr("*", *alias_expressions(helpers))
        return df

    def _new_name(self, sql: str) -> str:
        name = f"_let{len(self._names)}"
        dependency_levels = (
            self._levels.get(dep, 0) for dep in _BOUND_NAME.findall(sql)
        )
        self._levels[name] = 1 + max(dependency_levels, default=0)
        return name


class ElementScope(Scope):
    """The scope inside a lambda over the elements of an array."""

    def __init__(self, outer: Scope, items: Value):
        self.depth = outer.depth + 1
        self.element = Value(f"_each{self.depth}", items.dtype.elementType)
        self._outer = outer
        self._names = {}

    @property
    def root(self) -> Scope:
        return self._outer.root

    @property
    def outer(self) -> Scope:
        return self._outer

    def current(self) -> Value:
        return self.element

    def function(self, body: str) -> str:
        """Build the SQL lambda. It cannot add columns, so helpers bind via one-element arrays."""
        for sql, name in reversed(self._names.items()):
            name_pattern = re.compile(rf"\b{name}\b")
            fragments = name_pattern.split(body)
            if len(fragments) > 2:
                body = f"transform(array({sql}), {name} -> {body})[0]"
            else:
                body = f"({sql})".join(fragments)
        return f"{self.element.sql} -> {body}"

    def _new_name(self, sql: str) -> str:
        return f"{self.element.sql}_{len(self._names)}"


Conversion = Callable[[Scope, Value], Value]


def transform_elements(scope: Scope, items: Value, convert: Conversion) -> Value:
    """Convert every element of an array. An error in any element fails the whole array."""
    if items.mapped:
        source, prev_convert = items.mapped
        return transform_elements(
            scope, source, lambda inner, item: convert(inner, prev_convert(inner, item))
        )
    inner = ElementScope(scope, items)
    result = convert(inner, inner.element)
    converted = f"transform({items.sql}, {inner.function(result.sql)})"
    error = None
    if result.error:
        converted = scope.let(converted)
        errors = f"transform({items.sql}, {inner.function(inner.settle(result).error)})"
        has_nulls = f"exists({converted}, _result -> _result IS NULL)"
        error = scope.let(when(has_nulls, f"array_min({errors})"))
        converted = when(f"{error} IS NULL", converted)
    error = coalesce_sql(items.error, error)
    return Value(
        converted, ArrayType(result.dtype), error, items.absent, mapped=(items, convert)
    )
