"""Compile Grok patterns to built-in Spark regex expressions, one search per input and pattern."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

from millrace.errors import PatternError
from millrace.functions.sqltext import (
    case,
    coalesce_sql,
    quote_identifier,
    quoted,
    when,
)
from millrace.functions.values import Scope
from millrace.grok.conversions import CONVERSIONS
from millrace.grok.dialect import JavaRegex, field_names, to_java
from millrace.grok.vocabulary import Vocabulary

_SEPARATOR = "\x1f"
# Inputs over this many bytes use the guarded regex: same matches, more predictable run time.
LONG_TEXT = 1000


class Capture:
    """An output field: the first non-empty of the named captures, with an optional type override."""

    def __init__(self, *names: str, type: str | None = None):
        self.names = names
        self.type = type


Captures = Mapping[str, Capture | str]


@dataclass(frozen=True)
class Match:
    """SQL expressions for the result of matching patterns against an input string.

    Attributes:
        pattern_no: The 1-based index of the first matching pattern; null if none matches.
        texts: The captured string for each output field.
        converted: The cast values of the non-string fields.
        bad_field: The first field whose cast fails, or null. ``None`` if no field needs a cast.
        error: An error message with that field's name, expected type and captured string.
    """

    pattern_no: str
    texts: dict[str, str]
    converted: dict[str, str]
    bad_field: str | None
    error: str | None

    @property
    def values(self) -> dict[str, str]:
        return {**self.texts, **self.converted}


class Grok:
    """A matcher for one or more Grok patterns. Fails fast on unknown or circular references.

    Args:
        patterns: A pattern, or a sequence of patterns to try in order.
        vocabulary: The definitions used to resolve references. Defaults to the standard ones.
        named_only: If false, references without a field are captured under their pattern names.
        first_match: If false, every pattern is tried and later captures overwrite earlier ones.
        keep_empty: Return '' instead of null for an empty or non-participating string capture.
    """

    def __init__(
        self,
        patterns: str | Sequence[str],
        vocabulary: Vocabulary | None = None,
        *,
        named_only: bool = True,
        first_match: bool = True,
        keep_empty: bool = False,
    ):
        self.patterns = (
            [patterns] if isinstance(patterns, str) else list(patterns or ())
        )
        if not self.patterns or not all(self.patterns):
            raise PatternError("a pattern is missing")
        vocabulary = vocabulary or Vocabulary.standard()
        self._expansions = [
            vocabulary.expand(pattern, named_only) for pattern in self.patterns
        ]
        self.first_match = first_match
        self.keep_empty = keep_empty

    @property
    def fields(self) -> dict[str, str]:
        """The declared type of every field that the patterns capture, in pattern order."""
        types: dict[str, str] = {}
        for expansion in self._expansions:
            for name in field_names(expansion.regex):
                declared_type = expansion.types.get(name)
                types.setdefault(
                    name, declared_type if declared_type in CONVERSIONS else "string"
                )
        return types

    @property
    def schema(self) -> str:
        """The schema of the captured fields, as a DDL string."""
        sql_types = {"duration": "interval day to second"}
        columns = (
            (quote_identifier(name), sql_types.get(dtype, dtype))
            for name, dtype in self.fields.items()
        )
        return ", ".join(map(" ".join, columns))

    def check(self, spark: SparkSession) -> None:
        """Validate each regex on the driver, so an invalid one fails before any task runs."""
        for pattern, expansion in zip(self.patterns, self._expansions):
            try:
                spark._jvm.java.util.regex.Pattern.compile(
                    to_java(expansion.regex, ()).source
                )
            except IllegalArgumentException as error:
                reason = str(error).splitlines()[0]
                raise PatternError(
                    f"{pattern!r} is no valid expression: {reason}"
                ) from None

    def found_in(self, text: str) -> str:
        """Return a SQL predicate for whether any pattern matches, without capturing or casting."""
        predicates = []
        for regex in (to_java(expansion.regex, ()) for expansion in self._expansions):
            predicates.append(
                _search_sql(
                    regex, text, lambda source: f"{text} RLIKE {quoted(source)}"
                )
            )
        return f"coalesce({' OR '.join(predicates)}, false)"

    def match(self, scope: Scope, text: str, fields: Captures | None = None) -> Match:
        """Build the SQL that matches ``text`` and extracts the given fields, or all by default."""
        captures = self._captures(fields)
        selected_fields = {
            name for capture in captures.values() for name in capture.names
        }
        text = scope.let(text)
        searches, match_conditions = [], []
        for expansion in self._expansions:
            regex = to_java(expansion.regex, selected_fields)
            skip_conditions = match_conditions if self.first_match else []
            group_array = _search(
                scope, regex, text, [f"NOT {cond}" for cond in skip_conditions]
            )
            searches.append((regex, group_array))
            match_conditions.append(f"coalesce(array_size({group_array}) > 1, false)")
        pattern_no = case(
            (cond, str(number)) for number, cond in enumerate(match_conditions, start=1)
        )

        texts, converted, cast_errors = {}, {}, {}
        for name, capture in captures.items():
            candidates = (
                self._captured(capture, *search) for search in reversed(searches)
            )
            texts[name] = coalesce_sql(*candidates)
            if capture.type in CONVERSIONS:
                raw_value = (
                    _null_if_empty(texts[name]) if self.keep_empty else texts[name]
                )
                converted[name] = CONVERSIONS[capture.type](raw_value)
                message = quoted(f"field {name}: cast: expected {capture.type}, got ")
                failed = f"{converted[name]} IS NULL AND {raw_value} IS NOT NULL"
                cast_errors[name] = (failed, f"concat({message}, {raw_value})")
        if not cast_errors:
            return Match(pattern_no, texts, converted, None, None)
        bad_field = case(
            (failed, quoted(name)) for name, (failed, _) in cast_errors.items()
        )
        return Match(
            pattern_no,
            texts,
            converted,
            bad_field,
            scope.let(case(cast_errors.values())),
        )

    def _captures(self, fields: Captures | None) -> dict[str, Capture]:
        field_types, captures = self.fields, {}
        for name, capture in (
            dict(zip(field_types, field_types)) if fields is None else fields
        ).items():
            capture = Capture(capture) if isinstance(capture, str) else capture
            if unknown := [
                source for source in capture.names if source not in field_types
            ]:
                raise PatternError(
                    f"no pattern captures {unknown[0]!r}; they have {[*field_types]}"
                )
            captures[name] = Capture(
                *capture.names, type=capture.type or field_types[capture.names[0]]
            )
        return captures

    def _captured(
        self, capture: Capture, regex: JavaRegex, group_array: str
    ) -> str | None:
        """Return SQL for a field's first non-empty capture group in one pattern."""
        group_numbers = [
            number for name in capture.names for number in regex.groups.get(name, ())
        ]
        groups = [f"get({group_array}, {number})" for number in group_numbers]
        return coalesce_sql(
            *map(_null_if_empty, groups), *(groups[:1] if self.keep_empty else ())
        )


def _null_if_empty(text: str) -> str:
    return when(f"{text} != ''", text)


def _search_sql(regex: JavaRegex, text: str, search: Callable[[str], str]) -> str:
    """Return search SQL that uses guards on long inputs and is null if a prefilter fails."""
    return case(
        [
            (f"NOT contains({text}, {quoted(regex.literal)})", "NULL"),
            (f"octet_length({text}) <= {LONG_TEXT}", search(regex.source)),
            (f"{text} RLIKE {quoted(regex.precondition)}", search(regex.guarded)),
        ]
    )


def _search(
    scope: Scope, regex: JavaRegex, text: str, conditions: Sequence[str]
) -> str:
    """Return SQL for an array with capture group n of the leftmost match at index n.

    If there is no match, the array is null or has a single element.

    Spark extracts one group per search. To get all groups in a single search, the match and the
    rest of the input are replaced with the delimited groups, and the result is split. If the input
    contains the separator, the input's own hash is appended to the separator to avoid collisions.
    """
    base_sep = quoted(_SEPARATOR)
    separator = scope.let(
        f"IF(contains({text}, {base_sep}), concat({base_sep}, md5({text})), {base_sep})"
    )
    group_count = sum(map(len, regex.groups.values()))
    replacement = quoted(
        _SEPARATOR.join(["", *(f"${n}" for n in range(1, group_count + 1)), ""])
    )
    replacement = f"IF({separator} = {base_sep}, {replacement}, replace({replacement}, {base_sep}, {separator}))"

    def build_replace_sql(source: str) -> str:
        return (
            f"regexp_replace({text}, {quoted(f'(?:{source})(?s:.*)')}, {replacement})"
        )

    group_array = f"split({_search_sql(regex, text, build_replace_sql)}, {separator})"
    return scope.let(
        when(" AND ".join(conditions), group_array) if conditions else group_array
    )
