"""Named Grok definitions, and the expansion of ``%{NAME:field:type}`` references."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cache
from graphlib import CycleError, TopologicalSorter
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from millrace.errors import PatternError
from millrace.folders import Folder

MAX_DEFINITIONS = 100_000
MAX_EXPANDED_LENGTH = 2_000_000

_DEFINITION = re.compile(r"([A-Z0-9_]+)\s*(.*)", re.ASCII | re.DOTALL)
_REFERENCE = re.compile(
    r"%\{(?P<name>[A-Z0-9_]+)(?::(?P<field>[\w@.\[\]-]+)\??)?(?::(?P<type>[\w-]+))?\}",
    re.ASCII,
)


def to_dotted_name(field: str) -> str:
    """A field name in dotted form: ``[source][ip]`` becomes ``source.ip``."""
    return ".".join(re.findall(r"[^\[\]]+", field))


@dataclass(frozen=True)
class Expansion:
    """A pattern whose references have become groups, and the declared types of its fields."""

    regex: str
    types: dict[str, str]


@dataclass(frozen=True)
class Vocabulary:
    """Definitions by name. Each ``with_`` method gives a vocabulary in which the new ones win."""

    definitions: Mapping[str, str]

    @staticmethod
    @cache
    def standard() -> Vocabulary:
        text = (
            resources.files(__package__)
            .joinpath("standard.patterns")
            .read_text("utf-8")
        )
        return Vocabulary({}).with_lines(text.split("\n"))

    def with_definitions(self, definitions: Mapping[str, str]) -> Vocabulary:
        return Vocabulary({**self.definitions, **definitions})

    def with_lines(self, lines: Iterable[str]) -> Vocabulary:
        """Add the lines of the form ``NAME pattern``; all others are ignored."""
        matches = filter(None, map(_DEFINITION.match, lines))
        return self.with_definitions(dict(match.groups() for match in matches))

    def with_folders(self, folders: Iterable[str]) -> Vocabulary:
        """Add every pattern file in some folders, in folder order and then by file name.

        They are read through the active session, so they can lie wherever its input can.
        """
        vocabulary = self
        for folder in (Folder(SparkSession.active(), path) for path in folders):
            if not folder.exists():
                raise PatternError(f"not a pattern folder: {folder.path}")
            for text in folder.texts():
                vocabulary = vocabulary.with_lines(re.split(r"\r\n?|\n", text))
        return vocabulary

    def with_table(self, lines: DataFrame, column: str, order_by: str) -> Vocabulary:
        """Add the lines of pattern files that are kept in a small table."""
        defining = lines.where(lines[column].rlike("^[A-Z0-9_]")).orderBy(order_by)
        found = defining.limit(MAX_DEFINITIONS + 1).select(column).collect()
        if len(found) > MAX_DEFINITIONS:
            raise PatternError(
                f"a pattern table may hold at most {MAX_DEFINITIONS} definitions"
            )
        return self.with_lines(line for (line,) in found)

    def fault_of(self, name: str) -> str | None:
        """'unknown' if a name leads to an undefined one, else 'circular' if it leads to a cycle."""
        reached, pending = {}, [name]
        while pending:
            current = pending.pop()
            if current not in self.definitions:
                return "unknown"
            if current not in reached:
                references = _REFERENCE.finditer(self.definitions[current])
                reached[current] = {reference["name"] for reference in references}
                pending += reached[current]
        try:
            TopologicalSorter(reached).prepare()
        except CycleError:
            return "circular"
        return None

    def expand(self, pattern: str, named_only: bool = True) -> Expansion:
        """Replace references by their definitions, to any depth.

        Only the definitions that the pattern needs are looked at, so broken ones elsewhere are
        harmless. Unless ``named_only``, a reference without a field is captured under its name.
        """
        types: dict[str, str] = {}

        def substitute(text: str, chain: tuple[str, ...]) -> str:
            expanded = _REFERENCE.sub(lambda reference: group(reference, chain), text)
            if len(expanded) > MAX_EXPANDED_LENGTH:
                raise PatternError(
                    f"{pattern!r} expands to over {MAX_EXPANDED_LENGTH} characters"
                )
            return expanded

        def group(reference: re.Match, chain: tuple[str, ...]) -> str:
            name = reference["name"]
            if name in chain:
                raise PatternError(
                    f"circular pattern definition: {' -> '.join((*chain, name))}"
                )
            if name not in self.definitions:
                raise PatternError(f"unknown pattern name: {name}")
            field = reference["field"] or (None if named_only else name)
            if reference["type"]:
                types.setdefault(to_dotted_name(field), reference["type"].lower())
            body = substitute(self.definitions[name], (*chain, name))
            return f"(?<{field}>{body})" if field else f"(?:{body})"

        return Expansion(substitute(pattern, ()), types)
