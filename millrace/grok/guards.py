"""Lookahead guards that prevent catastrophic backtracking on long lines.

With k wildcards such as ``.*``, a failing search tries every way to split a line among them, which
takes O(n^k) time for a line of length n. However, a match requires the subpatterns between the
wildcards to occur in order, which can be checked in one pass by taking the first occurrence of
each. A guard before every wildcard runs this check on the remaining subpatterns. It only prunes
attempts that would fail anyway, so matches and captures are unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import dropwhile, groupby

Token = tuple[str, str]

_SINGLE_CHARACTER_KINDS = ("literal", "set")


@dataclass
class _RegexNode:
    """A token or a group, with the quantifier that follows it."""

    kind: str
    text: str
    branches: list[list[_RegexNode]] = field(default_factory=list)
    repeat: str = ""

    @property
    def has_wildcard(self) -> bool:
        is_wildcard = self.text == "." and self.repeat in ("*", "*?")
        return is_wildcard or any(
            node.has_wildcard for branch in self.branches for node in branch
        )

    @property
    def commits(self) -> bool:
        """Whether the node is atomic: it keeps its first match, which an inner guard could alter."""
        return (
            self.kind == "lookaround"
            or self.text == "(?>"
            or self.repeat[1:].endswith("+")
        )

    def around(self, branches: Sequence[str], capturing: bool = True) -> str:
        prefix = "(?:" if self.text == "(" and not capturing else self.text
        return (
            prefix + (f"{'|'.join(branches)})" if self.branches else "") + self.repeat
        )


def _parse_branches(tokens: Iterator[Token]) -> list[list[_RegexNode]]:
    """Parse the alternation branches up to the end of the current group."""
    branches: list[list[_RegexNode]] = [[]]
    for kind, text in tokens:
        if kind == "close":
            break
        if kind == "bar":
            branches.append([])
        elif kind == "repeat" and branches[-1]:
            branches[-1][-1].repeat += text
        else:
            opens_group = kind in ("named", "group", "lookaround")
            branches[-1].append(
                _RegexNode(kind, text, _parse_branches(tokens) if opens_group else [])
            )
    return branches


def _render_regex(nodes: Sequence[_RegexNode], capturing: bool) -> str:
    return "".join(
        node.around(
            [_render_regex(branch, capturing) for branch in node.branches], capturing
        )
        for node in nodes
    )


def _split_wildcard_runs(
    nodes: Sequence[_RegexNode],
) -> list[tuple[bool, list[_RegexNode]]]:
    return [
        (has_wildcard, list(run))
        for has_wildcard, run in groupby(nodes, lambda node: node.has_wildcard)
    ]


def _next_occurrence(subpattern: Sequence[_RegexNode]) -> str:
    """Build a regex that skips to a subpattern's first match and consumes a minimum length."""
    min_length = sum(
        node.kind in _SINGLE_CHARACTER_KINDS and not node.repeat for node in subpattern
    )
    return f"(?>(?s:.*?)(?={_render_regex(subpattern, capturing=False)}))(?s:.{{{min_length}}})"


def _add_guards(nodes: Sequence[_RegexNode], lookahead: str) -> str:
    source = ""
    for has_wildcard, run in reversed(_split_wildcard_runs(nodes)):
        if has_wildcard:
            source = "".join(_add_node_guard(node, lookahead) for node in run) + source
        else:
            source, lookahead = (
                _render_regex(run, True) + source,
                _next_occurrence(run) + lookahead,
            )
    return source


def _add_node_guard(node: _RegexNode, lookahead: str) -> str:
    if node.commits:
        return _render_regex([node], True)
    guard = f"(?={lookahead})" if lookahead and not node.branches else ""
    return guard + node.around(
        [_add_guards(branch, lookahead) for branch in node.branches]
    )


def guarded(tokens: Sequence[Token]) -> str:
    """Render a regex with a guard before each wildcard. It must have no flags or backreferences."""
    return "|".join(_add_guards(branch, "") for branch in _parse_branches(iter(tokens)))


def precondition(tokens: Sequence[Token]) -> str:
    """Build a prefilter regex that checks that the subpatterns between wildcards occur in order.

    The tokens must have no flags or backreferences. Anything before the first literal is omitted,
    since it would be retried at every position.
    """
    branch_checks = []
    for branch in _parse_branches(iter(tokens)):
        anchored_nodes = list(
            dropwhile(lambda node: node.kind != "literal" or node.repeat, branch)
        )
        branch_checks.append(
            "".join(
                _next_occurrence(run)
                for has_wildcard, run in _split_wildcard_runs(anchored_nodes)
                if not has_wildcard
            )
        )
    return rf"\A(?:{'|'.join(branch_checks)})"
