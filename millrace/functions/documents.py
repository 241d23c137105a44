"""Expressions for transforming JSON documents.

Document expressions are more lenient than record expressions: path lookups never fail, lists are
treated as sequences of their elements, a single value is treated as a one-element list, and
arithmetic uses doubles. Null means "no match"::

    each(
        reach("Account.Order"),
        {"id": text("OrderID"), "total": total(each(reach("Product"), number("Price") * 1.2))},
    )

Inside ``each`` and ``where``, paths are relative to the current element; use ``outer`` and ``root``
to access enclosing scopes. Wherever an operand is expected, a string is a path, a dict builds an
object and a list builds a list.

See the ``strings``, ``lists`` and ``objects`` modules for more functions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql.types import (
    ArrayType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from millrace.errors import DefinitionError
from millrace.functions import casts, jsontext, records, variants
from millrace.functions.paths import Path, member
from millrace.functions.records import Expression, Operand
from millrace.functions.sqltext import coalesce_sql, named_struct, quoted, when
from millrace.functions.values import (
    BOOLEAN,
    DOUBLE,
    INTEGER,
    STRING,
    VARIANT,
    Scope,
    Value,
    transform_elements,
    guarded,
    error_message,
)


class DocumentExpression(Expression):
    """A document expression. Numbers are treated as doubles, and arithmetic rejects non-numbers."""

    @staticmethod
    def _compare(
        symbol: str, left: Expression, right: Expression
    ) -> DocumentExpression:
        return compare(symbol, left, right)

    @staticmethod
    def _calculate(
        symbol: str, left: Expression, right: Expression
    ) -> DocumentExpression:
        return _arithmetic(symbol, left, right)


DocumentOperand = Operand | Mapping | list


def shape(definition: DocumentOperand) -> Expression:
    """Convert a definition (a path, dict, list or literal) to an expression."""
    if isinstance(definition, Mapping):
        return record(definition)
    if isinstance(definition, list):
        return listing(*definition)
    return (
        records.or_null(definition)
        if isinstance(definition, str)
        else records.lit(definition)
    )


def make_document_expression(
    function: Callable[..., Value], *operands: DocumentOperand
) -> DocumentExpression:
    """Build an expression that calls ``function(scope, *values)`` with the resolved operands."""
    return DocumentExpression(
        records.make_expression(function, *map(shape, operands)).resolve
    )


def value(path: str) -> DocumentExpression:
    """Return the value at a path of keys and list indexes, or null if the path does not resolve."""
    return DocumentExpression(shape(path).resolve)


def current() -> DocumentExpression:
    """Return the current element, or the whole document outside ``each`` and ``where``."""
    return DocumentExpression(lambda scope: scope.current())


def root(operand: DocumentOperand) -> DocumentExpression:
    """Evaluate against the whole row, regardless of nesting within ``each`` or ``where``."""
    expr = shape(operand)
    return DocumentExpression(lambda scope: scope.root.settle(expr.resolve(scope.root)))


def outer(operand: DocumentOperand) -> DocumentExpression:
    """Evaluate in the parent scope: the enclosing ``each`` element, or the row if there is none."""
    expr = shape(operand)
    return DocumentExpression(
        lambda scope: scope.outer.settle(expr.resolve(scope.outer))
    )


def null_if_empty(items: str) -> str:
    return when(f"size({items}) > 0", items)


def as_sequence(scope: Scope, source: Value) -> Value:
    """Return a list unchanged, and wrap any other value in a one-element list."""
    if isinstance(source.dtype, ArrayType):
        return source
    source = scope.settle(source)
    singleton = when(source.present, f"array({source.sql})")
    sql = (
        coalesce_sql(source.read("array<variant>"), singleton)
        if source.is_variant
        else singleton
    )
    return Value(sql, ArrayType(source.dtype), source.error)


def bind_sequence(scope: Scope, source: Value) -> Value:
    """Bind the result of ``as_sequence`` in the scope so that it is evaluated only once."""
    return replace(scope.settle(as_sequence(scope, source)), mapped=None)


def _flatten_values(scope: Scope, source: Value, objects_only: bool) -> Value:
    """Flatten a value into a single list, expanding nested lists of any depth."""
    items = as_sequence(scope, source)
    while isinstance(items.dtype.elementType, ArrayType):
        items = Value(f"flatten(array_compact({items.sql}))", items.dtype.elementType)
    element_type = items.dtype.elementType
    if not isinstance(element_type, VariantType):
        type_matches = (
            isinstance(element_type, (StructType, MapType)) or not objects_only
        )
        filtered = (
            f"array_compact({items.sql})"
            if type_matches
            else f"slice({items.sql}, 1, 0)"
        )
        return Value(filtered, items.dtype)
    items_ref = scope.let(items.sql)
    flattened = variants.flatten_lists(items_ref)
    if objects_only:
        predicate = f"_found -> {variants.is_object('_found')}"
        flattened = f"filter({flattened}, {predicate})"
    else:
        predicate = f"_found -> {variants.array_elements('_found')} IS NULL"
    return Value(
        f"IF(NOT forall({items_ref}, {predicate}), {flattened}, {items_ref})",
        items.dtype,
    )


def _walk(path: str | None, objects_only: bool) -> DocumentExpression:
    keys = Path.parse(path).steps if path else ()
    if not all(isinstance(key, str) for key in keys):
        raise DefinitionError(
            f"a document path has only keys; use at() to index: {path!r}"
        )

    def resolve_step(scope: Scope, parents: Value, key: str) -> Value:
        def get_children(inner: Scope, parent: Value) -> Value:
            return as_sequence(inner, replace(member(parent, key), error=None))

        return transform_elements(
            scope, _flatten_values(scope, parents, objects_only=True), get_children
        )

    def resolve(scope: Scope) -> Value:
        matches = (
            replace(Path(keys[:1]).resolve(scope), error=None)
            if keys
            else scope.current()
        )
        for key in keys[1:]:
            matches = resolve_step(scope, matches, key)
        matches = _flatten_values(scope, matches, objects_only)
        return Value(null_if_empty(scope.let(matches.sql)), matches.dtype)

    return DocumentExpression(resolve)


def reach(path: str | None = None) -> DocumentExpression:
    """The objects found along a path, with lists flattened at every step; null if there are none.

    Without a path, the objects that the current value itself stands for.
    """
    return _walk(path, objects_only=True)


def gather(path: str) -> DocumentExpression:
    """Like ``reach``, but return values of any type: ``total(gather("products.price"))``."""
    return _walk(path, objects_only=False)


def each(items: DocumentOperand, element: DocumentOperand) -> DocumentExpression:
    """Evaluate ``element`` for each item and return the list of results."""
    element_expr = shape(element)

    def build(scope: Scope, source: Value) -> Value:
        return transform_elements(
            scope,
            as_sequence(scope, source),
            lambda inner, _: element_expr.resolve(inner),
        )

    return make_document_expression(build, items)


def where(items: DocumentOperand, condition: DocumentOperand) -> DocumentExpression:
    """Return the elements for which the condition is truthy, or null if there are none.

    An error evaluating the condition on any element propagates to the whole list.
    """
    predicate = truthy(condition)

    def build(scope: Scope, source: Value) -> Value:
        source = bind_sequence(scope, source)
        mask = transform_elements(
            scope, source, lambda inner, _: predicate.resolve(inner)
        )
        pair = named_struct({"it": "_it", "kept": "_kept"})
        pairs = f"zip_with({source.sql}, {mask.sql}, (_it, _kept) -> {pair})"
        filtered = scope.let(f"filter({pairs}, _pair -> _pair.kept).it")
        return Value(null_if_empty(filtered), source.dtype, mask.error)

    return make_document_expression(build, items)


def at(items: DocumentOperand, index: int) -> DocumentExpression:
    """Return the element at a zero-based index (from the end if negative); null if out of range."""

    def build(scope: Scope, source: Value) -> Value:
        source = as_sequence(scope, source)
        sql = f"try_element_at({source.sql}, {index + 1 if index >= 0 else index})"
        return Value(sql, source.dtype.elementType, source.error)

    return make_document_expression(build, items)


def record(fields: Mapping[str, DocumentOperand]) -> DocumentExpression:
    """Build an object. It counts as a match even if all of its fields are null."""
    if not fields:
        raise DefinitionError("an object needs at least one field")

    def build(scope: Scope, *values: Value) -> Value:
        field_values = dict(
            zip(fields, (scope.settle(v) if v.error else v for v in values))
        )
        dtype = StructType(
            [StructField(name, v.dtype) for name, v in field_values.items()]
        )
        sql = named_struct({name: v.sql for name, v in field_values.items()})
        return guarded(sql, dtype, *field_values.values())

    return make_document_expression(build, *fields.values())


def listing(*elements: DocumentOperand) -> DocumentExpression:
    """Build a list from the given elements, without flattening nested lists."""

    def build(scope: Scope, *values: Value) -> Value:
        if not values:
            return Value("CAST(array() AS array<variant>)", ArrayType(VARIANT))
        values = records.unify_types(scope, values)
        sql = f"array({', '.join(v.sql for v in values)})"
        return guarded(sql, ArrayType(values[0].dtype), *values)

    return make_document_expression(build, *elements)


def append(first: DocumentOperand, *more: DocumentOperand) -> DocumentExpression:
    """Concatenate lists, returning an empty list if all of them are null."""

    def build(scope: Scope, *values: Value) -> Value:
        lists = [as_sequence(scope, v) for v in values]
        if any(
            items.dtype.elementType != lists[0].dtype.elementType for items in lists
        ):
            lists = [
                transform_elements(scope, items, casts.as_variant) for items in lists
            ]
        sql = (
            f"concat({', '.join(f'coalesce({items.sql}, array())' for items in lists)})"
        )
        return guarded(sql, lists[0].dtype, *lists)

    return make_document_expression(build, first, *more)


def empty_if_null(items: DocumentOperand) -> DocumentExpression:
    """Return the items as a list, replacing null with an empty list."""
    return append(items)


def reverse(items: DocumentOperand) -> DocumentExpression:
    def build(scope: Scope, source: Value) -> Value:
        source = as_sequence(scope, source)
        return Value(f"reverse({source.sql})", source.dtype, source.error)

    return make_document_expression(build, items)


def ancestors(key: str, limit: int) -> DocumentExpression:
    """Return the current object and the objects found by recursively following ``key``.

    The result is null if the chain exceeds ``limit`` objects. The limit applies only to depth,
    regardless of how many chains a document contains.
    """

    def build(scope: Scope, start: Value) -> Value:
        node = scope.let(casts.as_variant(scope, start).sql)
        # Depth cannot exceed the number of nested objects, so small nodes need fewer iterations.
        max_steps = f"least(regexp_count(to_json({node}), '[{{]') - 1, {limit})"
        parent = Value("element_at(_chain, -1)", VARIANT).part(key)
        no_parent = f"{parent.read('struct<>')} IS NULL"
        next_chain = f"IF({no_parent}, _chain, array_append(_chain, {parent.sql}))"
        chain = scope.let(
            f"aggregate(array_repeat(0, {max_steps}), array({node}), (_chain, _link) -> {next_chain})"
        )
        return Value(when(f"size({chain}) <= {limit}", chain), ArrayType(VARIANT))

    return make_document_expression(build, current())


def schemaless(operand: DocumentOperand) -> DocumentExpression:
    """Cast any value to a variant, so that results with different schemas can share a column."""
    return make_document_expression(casts.as_variant, operand)


def text(operand: DocumentOperand) -> DocumentExpression:
    """Cast a value to a string, serializing lists and objects as JSON."""
    return make_document_expression(casts.as_string, operand)


def concat(first: DocumentOperand, *more: DocumentOperand) -> DocumentExpression:
    """Concatenate values as strings, treating missing values as empty strings."""
    return DocumentExpression(records.concat(*map(shape, (first, *more))).resolve)


def join(items: DocumentOperand, separator: str = "") -> DocumentExpression:
    """Cast the non-null elements to strings and join them with a separator."""

    def build(scope: Scope, source: Value) -> Value:
        strings = as_sequence(scope, source)
        if strings.dtype.elementType != STRING:
            strings = transform_elements(scope, strings, casts.as_string)
        return Value(
            f"array_join({strings.sql}, {quoted(separator)})", STRING, strings.error
        )

    return make_document_expression(build, items)


def _to_number(scope: Scope, source: Value) -> Value:
    if source.dtype == DOUBLE:
        return source
    if isinstance(source.dtype, (NumericType, NullType)):
        return Value(f"CAST({source.sql} AS DOUBLE)", DOUBLE, source.error)
    raw_text = casts.variant_non_string_text(source) if source.is_variant else "NULL"
    cast_error = when(source.present, error_message("cast", "expected a number"))
    sql = f"try_cast({raw_text} AS DOUBLE)"
    return scope.settle(Value(sql, DOUBLE, coalesce_sql(source.error, cast_error)))


def number(operand: DocumentOperand) -> DocumentExpression:
    """Cast a number to a double. Any other non-null value, even a numeric string, is an error."""
    return make_document_expression(_to_number, operand)


def number_or_null(operand: DocumentOperand) -> DocumentExpression:
    """Cast a number to a double, returning null for any other value."""
    return or_null(number(operand))


def to_number(operand: DocumentOperand) -> DocumentExpression:
    """Cast a number or numeric string to a finite double. Any other non-null value is an error."""
    return make_document_expression(casts.as_float, operand)


def or_null(operand: DocumentOperand) -> DocumentExpression:
    """Return the value, or null if its evaluation fails."""
    return DocumentExpression(records.or_null(shape(operand)).resolve)


def compare(
    symbol: str, left: DocumentOperand, right: DocumentOperand
) -> DocumentExpression:
    """Compare two strings or two doubles using ``>``, ``>=``, ``<`` or ``<=``."""
    return DocumentExpression(
        records.comparison(symbol, shape(left), shape(right), doubles=True).resolve
    )


def _arithmetic(
    symbol: str, left: DocumentOperand, right: DocumentOperand
) -> DocumentExpression:
    def build(scope: Scope, a: Value, b: Value) -> Value:
        sql = (
            f"try_divide({a.sql}, {b.sql})"
            if symbol == "/"
            else f"({a.sql} {symbol} {b.sql})"
        )
        return Value(sql, DOUBLE, coalesce_sql(a.error, b.error))

    return make_document_expression(build, number(left), number(right))


def add(left: DocumentOperand, right: DocumentOperand) -> DocumentExpression:
    return _arithmetic("+", left, right)


def subtract(left: DocumentOperand, right: DocumentOperand) -> DocumentExpression:
    return _arithmetic("-", left, right)


def multiply(left: DocumentOperand, right: DocumentOperand) -> DocumentExpression:
    return _arithmetic("*", left, right)


def divide(left: DocumentOperand, right: DocumentOperand) -> DocumentExpression:
    return _arithmetic("/", left, right)


def round_even(operand: DocumentOperand, places: int = 0) -> DocumentExpression:
    """Round a number to ``places`` decimal places using half-even rounding."""

    def build(scope: Scope, source: Value) -> Value:
        return Value(f"bround({source.sql}, {places})", DOUBLE, source.error)

    return make_document_expression(build, number(operand))


def count(items: DocumentOperand) -> DocumentExpression:
    """Return the number of elements, or 0 if nothing matches."""

    def build(scope: Scope, source: Value) -> Value:
        source = as_sequence(scope, source)
        return guarded(f"coalesce(array_size({source.sql}), 0)", INTEGER, source)

    return make_document_expression(build, items)


def _fold(
    items: DocumentOperand, aggregate: Callable[[str], str]
) -> DocumentExpression:
    def build(scope: Scope, source: Value) -> Value:
        numbers = as_sequence(scope, source)
        if numbers.dtype.elementType != DOUBLE:
            numbers = transform_elements(scope, numbers, _to_number)
        return Value(aggregate(scope.let(numbers.sql)), DOUBLE, numbers.error)

    return make_document_expression(build, items)


def _sum(numbers: str) -> str:
    merge = "(_sum, _term) -> coalesce(_sum + _term, _sum, _term)"
    return f"aggregate({numbers}, CAST(NULL AS DOUBLE), {merge})"


def total(items: DocumentOperand) -> DocumentExpression:
    """Sum the numbers in list order, returning null if there are none."""
    return _fold(items, _sum)


def average(items: DocumentOperand) -> DocumentExpression:
    return _fold(
        items,
        lambda numbers: f"try_divide({_sum(numbers)}, size(array_compact({numbers})))",
    )


def minimum(items: DocumentOperand) -> DocumentExpression:
    return _fold(items, lambda numbers: f"array_min({numbers})")


def maximum(items: DocumentOperand) -> DocumentExpression:
    return _fold(items, lambda numbers: f"array_max({numbers})")


def _is_truthy(scope: Scope, source: Value) -> Value:
    if isinstance(source.dtype, ArrayType):
        sql = (
            f"array_contains({transform_elements(scope, source, _is_truthy).sql}, true)"
        )
    elif source.is_variant:
        # Match JSON text that contains only falsy values and list punctuation.
        falsy_pattern = quoted(
            r'\A(?:[\[\],]|""|\{\}|null|false|-?0[.0]*+(?:[eE][+-]?\d++)?)*+\z'
        )
        sql = f"NOT {jsontext.restore_marked_text(scope.let(f'to_json({source.sql})'))} RLIKE {falsy_pattern}"
    elif isinstance(source.dtype, StringType):
        sql = f"{source.sql} != ''"
    elif isinstance(source.dtype, NumericType):
        sql = f"{source.sql} != 0"
    else:
        sql = source.sql if source.dtype == BOOLEAN else source.present
    return guarded(f"coalesce({sql}, false)", BOOLEAN, source)


def truthy(operand: DocumentOperand) -> DocumentExpression:
    """Return false for null, false, 0, '', an empty object or a list of only such values."""
    return make_document_expression(_is_truthy, operand)


def falsy(operand: DocumentOperand) -> DocumentExpression:
    return DocumentExpression(records.not_(truthy(operand)).resolve)


def all_truthy(
    first: DocumentOperand, second: DocumentOperand, *more: DocumentOperand
) -> DocumentExpression:
    return DocumentExpression(
        records.and_(*map(truthy, (first, second, *more))).resolve
    )


def any_truthy(
    first: DocumentOperand, second: DocumentOperand, *more: DocumentOperand
) -> DocumentExpression:
    return DocumentExpression(records.or_(*map(truthy, (first, second, *more))).resolve)


def choose(
    condition: DocumentOperand, then: DocumentOperand, otherwise: DocumentOperand = None
) -> DocumentExpression:
    """Return ``then`` if the condition is truthy, else ``otherwise``.

    Errors in the unselected branch are ignored.
    """

    def build(scope: Scope, predicate: Value, *branches: Value) -> Value:
        predicate = scope.settle(predicate)
        if_true, if_false = records.unify_types(scope, branches)
        sql = f"CASE {predicate.sql} WHEN true THEN {if_true.sql} WHEN false THEN {if_false.sql} END"
        branch_error = if_true.error or if_false.error
        branch_error = (
            branch_error
            and f"IF({predicate.sql}, {if_true.error or 'NULL'}, {if_false.error or 'NULL'})"
        )
        return Value(sql, if_true.dtype, coalesce_sql(predicate.error, branch_error))

    return make_document_expression(build, truthy(condition), then, otherwise)


def first_truthy(first: DocumentOperand, *more: DocumentOperand) -> DocumentExpression:
    """Return the first truthy value, or null if there is none."""
    return choose(first, first, first_truthy(*more) if more else None)
