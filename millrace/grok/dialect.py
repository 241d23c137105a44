"""Translate Grok's Ruby-style regular expressions to the Java syntax that Spark uses."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from itertools import pairwise

from millrace.errors import PatternError
from millrace.grok.guards import Token, guarded, precondition
from millrace.grok.vocabulary import to_dotted_name

# UNIX_LINES and MULTILINE: only a line feed ends a line, and ^ and $ match on every line.
_LINE_FLAGS = "(?dm)"

# Before Java 19, \b treats non-ASCII letters as word characters, although \w does not.
_ESCAPES = {
    r"\b": r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))",
    r"\B": r"(?:(?<=\w)(?=\w)|(?<!\w)(?!\w))",
    r"\h": r"\p{XDigit}",
    r"\H": r"\P{XDigit}",
}
_POSIX_CLASSES = {"ascii": r"\p{ASCII}", "word": r"\w", "xdigit": r"\p{XDigit}"}

_TOKEN = re.compile(
    r"""(?P<backreference>\\k<[^>]+>|\\[1-9])
      | (?P<escape>\\[pPx]\{[^}]*\}|\\x[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\0[0-7]{0,3}
                  |\\Q.*?\\E|\\[cpP].|\\[A-Za-z])
      | (?P<comment>\(\?\#[^)]*\))
      | (?P<flags>\(\?[imx-]+[:)])
      | (?P<lookaround>\(\?<?[=!])
      | (?P<named>\(\?P?<[^>]+>)
      | (?P<group>\((?:\?[:>])?)
      | (?P<close>\))
      | (?P<bar>\|)
      | (?P<repeat>[*+?]|\{(?:\d+,?\d*|,\d+)\})
      | (?P<set>\[\^?\]?)
      | (?P<special>[.^$])
      | (?P<literal>\\?.)""",
    re.VERBOSE | re.DOTALL,
)
_SET_TOKEN = re.compile(r"\[:(?P<negated>\^?)(?P<posix>[a-z]+):\]|\\.|.", re.DOTALL)

_END = ("end", "")


@dataclass(frozen=True)
class JavaRegex:
    """A regular expression translated to Java syntax for Spark.

    Attributes:
        source: The regex string.
        groups: The capture group numbers for each field, in pattern order.
        literal: A substring that every match contains, possibly empty. Prefiltering on it rejects
            most non-matching lines far more cheaply than running the regex.
        precondition: A regex that the input must match for ``source`` to be able to match.
        guarded: An equivalent regex with lookahead guards; see ``millrace.grok.guards``. This and
            ``precondition`` are worth their overhead on long inputs.
    """

    source: str
    groups: dict[str, list[int]]
    literal: str
    precondition: str
    guarded: str


def _tokenize(regex: str) -> Iterator[Token]:
    """Yield ``(kind, text)`` tokens. A character class is one token, already translated."""
    pos = 0
    while pos < len(regex):
        token = _TOKEN.match(regex, pos)
        text, pos = token.group(), token.end()
        depth = int(token.lastgroup == "set")
        while depth and pos < len(regex):
            member = _SET_TOKEN.match(regex, pos)
            depth += {"[": 1, "]": -1}.get(member.group(), 0)
            text = text + _translate_set_member(member)
            pos = member.end()
        if token.lastgroup != "comment":
            yield token.lastgroup, text


def _translate_set_member(member: re.Match) -> str:
    if name := member["posix"]:
        return (
            f"[{member['negated']}{_POSIX_CLASSES.get(name, rf'\p{{{name.title()}}}')}]"
        )
    return (
        _ESCAPES[member.group()] if member.group() in (r"\h", r"\H") else member.group()
    )


def _capture_field_name(token: str) -> str:
    return to_dotted_name(token[token.index("<") + 1 : -1])


def field_names(regex: str) -> list[str]:
    """Return the distinct field names that a regex captures, in pattern order."""
    return list(
        dict.fromkeys(
            _capture_field_name(text)
            for kind, text in _tokenize(regex)
            if kind == "named"
        )
    )


def to_java(regex: str, selected_fields: Collection[str]) -> JavaRegex:
    """Translate a regex to Java syntax, capturing only selected and backreferenced fields."""
    tokens = list(_tokenize(regex))
    backreferences = [text for kind, text in tokens if kind == "backreference"]
    if any("<" not in text for text in backreferences):
        raise PatternError(
            r"refer back to a group by its name, as in \k<name>, not by number"
        )
    tokens = _remove_unused_groups(
        tokens, {*selected_fields, *map(_capture_field_name, backreferences)}
    )
    groups: dict[str, list[int]] = {}
    java_tokens: list[Token] = []
    for kind, text in tokens:
        if kind == "named":
            group_number = 1 + sum(map(len, groups.values()))
            groups.setdefault(_capture_field_name(text), []).append(group_number)
            text = "("
        elif kind == "backreference" and _capture_field_name(text) in groups:
            text = rf"(?:\{groups[_capture_field_name(text)][-1]})"
        elif kind == "flags":
            text = text.replace("m", "s")
        elif kind == "repeat":
            text = text.replace("{,", "{0,")
        elif kind == "literal" and text == "{":
            text = r"\{"
        java_tokens.append((kind, _ESCAPES.get(text, text)))
    source = _LINE_FLAGS + "".join(text for _, text in java_tokens)
    literal = _required_literal(tokens)
    if any(kind in ("flags", "backreference") for kind, _ in java_tokens):
        # Skip guards: with flags or backreferences, a subpattern changes meaning in isolation.
        return JavaRegex(source, groups, literal, "", source)
    guards = _LINE_FLAGS + precondition(java_tokens), _LINE_FLAGS + guarded(java_tokens)
    return JavaRegex(source, groups, literal, *guards)


def _remove_unused_groups(
    tokens: list[Token], captured_fields: Collection[str]
) -> list[Token]:
    """Make unused groups non-capturing, and unwrap those without alternation or a quantifier.

    Every Grok reference expands to a group, and each costs Java's matcher two calls per attempt.
    """
    output_tokens: list[Token] = []
    removable_starts: list[int | None] = []
    for (kind, text), (next_kind, _) in pairwise([*tokens, _END]):
        if (
            text == "("
            or kind == "named"
            and _capture_field_name(text) not in captured_fields
        ):
            kind, text = "group", "(?:"
        if (
            kind in ("named", "group", "lookaround")
            or kind == "flags"
            and text.endswith(":")
        ):
            removable_starts.append(len(output_tokens) if text == "(?:" else None)
        elif kind in ("bar", "flags") and removable_starts:
            removable_starts[-1] = None
        elif kind == "close" and removable_starts:
            start = removable_starts.pop()
            if start is not None and next_kind != "repeat":
                del output_tokens[start]
                continue
        output_tokens.append((kind, text))
    return output_tokens


@dataclass
class _LiteralRuns:
    """The literal substrings collected for one group, and whether a match must contain them."""

    required: bool = True
    runs: list[str] = field(default_factory=lambda: [""])


def _required_literal(tokens: list[Token]) -> str:
    """Return the longest literal substring outside alternations, quantifiers and lookarounds."""
    if any(kind == "flags" for kind, _ in tokens):
        return ""
    stack = [_LiteralRuns()]
    for (kind, text), (next_kind, _) in pairwise([*tokens, _END]):
        if kind == "literal" and next_kind != "repeat":
            stack[-1].runs[-1] += text[-1]
            continue
        if kind in ("named", "group", "lookaround"):
            stack.append(_LiteralRuns(required=kind != "lookaround"))
        elif kind == "bar":
            stack[-1].required = False
        elif kind == "close" and len(stack) > 1:
            closed_group = stack.pop()
            if closed_group.required and next_kind != "repeat":
                stack[-1].runs += closed_group.runs
        stack[-1].runs.append("")
    return max(stack[0].runs, key=len) if stack[0].required else ""
