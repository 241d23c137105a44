"""Detect license notices using conditional compression.

A block of text that contains a template compresses better with that template as a dictionary. The
bytes saved rank the templates cheaply, but cannot distinguish version 2 from version 3, or "may"
from "may not", so each match is verified with a word-level diff. Top-ranked templates are checked
first, followed by any others that could score higher. Rank alone never excludes a template.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from itertools import groupby, pairwise
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array, when

from millrace.errors import DefinitionError
from millrace.llm.batches import map_texts
from millrace.llm.columns import packed, text_of, unpack_columns
from millrace.llm.license_templates import LicenseTemplate, standard_templates

# Keyword prefixes. Every notice has at least one word that starts with one of these.
LICENSE_KEYWORDS = (
    *(
        "licens",
        "licenc",
        "unlicens",
        "rights",
        "permission",
        "redistribut",
        "unencumbered",
    ),
    *("commons", "apache", "bsd", "cc", "gpl", "lgpl", "agpl", "mpl"),
)
# Words that, like numbers, change the meaning of a notice when inserted.
NEGATIONS = frozenset({"not", "no", "non", "never", "neither", "nor", "except"})
QUALIFIERS = frozenset(
    "lesser library affero nc nd sa noncommercial noderivatives sharealike".split()
)
CANONICAL_SPELLINGS = {"licence": "license", "licenced": "licensed", "v": "version"}
# A number, a run of letters, or the "v" before a number, as in "GPLv2".
WORD = re.compile(r"\d+(?:\.\d+)*|(?:(?![vV]\d)[^\W\d_])++|[vV]")
# A preceding negation that invalidates a notice, and the lookback distance in characters.
DENIAL = re.compile(r"(?i)\b(?:not|never|no longer)\s+(?:\w+\s+)?\Z")
DENIAL_REACH = 40
PHRASE_WORDS = 4
COMPRESSION_LEVEL = 6
NOTICES_SCHEMA = (
    "array<struct<license: string, start: long, end: long, bytes_saved: int, "
    "missing: array<string>, added: array<string>>>"
)

Words = tuple[str, ...]


class LicenseNotice(NamedTuple):
    """A verified template match, with its span in word or character offsets (end exclusive)."""

    license: str
    start: int
    end: int
    bytes_saved: int
    missing: list[str]
    added: list[str]


def _match_score(notice: LicenseNotice) -> int:
    """Return matching words minus differing words, which is at most the template length."""
    return notice.end - notice.start - 2 * len(notice.added) - len(notice.missing)


def _best_match(notices: Iterable[LicenseNotice | None]) -> LicenseNotice | None:
    return max(filter(None, notices), key=_match_score, default=None)


def _normalize_word(word: str) -> str:
    word = word.lower().removesuffix(".0")
    return CANONICAL_SPELLINGS.get(word, word)


def tokenize_words(text: str) -> Words:
    """Split text into lowercase words and numbers, dropping punctuation and comment markers."""
    return tuple(map(_normalize_word, WORD.findall(text)))


class CompiledTemplate:
    """A template preprocessed for matching against text blocks."""

    def __init__(self, template: LicenseTemplate, tolerance: float):
        self.license = template.license
        self.words = tokenize_words(template.text)
        self.terms = frozenset(tokenize_words(template.terms))
        self.slack = max(2, int(tolerance * len(self.words)))
        content = f" {' '.join(self.words)} ".encode()
        self.size = len(content)
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        self.compressor = zstandard.ZstdCompressor(COMPRESSION_LEVEL, dictionary)

    def confirm(self, block: Words, bytes_saved: int) -> LicenseNotice | None:
        """Locate this template in the block, allowing a few insignificant word differences."""
        if not self.terms.issubset(block):
            return None
        anchor = SequenceMatcher(
            None, self.words, block, autojunk=False
        ).find_longest_match()
        anchor_offset = anchor.b - anchor.a
        if notice := self._confirm_at(block, anchor_offset, bytes_saved):
            return notice
        other_offsets = sorted(self._origins(block) - {anchor_offset})
        return _best_match(
            self._confirm_at(block, offset, bytes_saved) for offset in other_offsets
        )

    def _origins(self, block: Words) -> set[int]:
        """Return all candidate start offsets, accurate to within ``slack`` words.

        A match contains every required term and at least one of any ``slack + 1`` template words.
        It is therefore enough to locate the rarest term or, if there are no required terms, the
        ``slack + 1`` rarest words.
        """
        positions: dict[str, list[int]] = {word: [] for word in self.words}
        for position, word in enumerate(block):
            if word in positions:
                positions[word].append(position)
        rarest = sorted(
            enumerate(self.words), key=lambda entry: len(positions[entry[1]])
        )
        anchors = [entry for entry in rarest if entry[1] in self.terms][:1] or rarest[
            : self.slack + 1
        ]
        return {position - i for i, word in anchors for position in positions[word]}

    def _confirm_at(
        self, block: Words, offset: int, bytes_saved: int
    ) -> LicenseNotice | None:
        """Match the window at an offset, shrinking its margins if the match adds too many words."""
        for margin in range(self.slack, -1, -1):
            window_start = max(offset - margin, 0)
            window = block[window_start : offset + len(self.words) + margin]
            matcher = SequenceMatcher(None, self.words, window, autojunk=False)
            runs = matcher.get_matching_blocks()[:-1]
            if 2 * sum(run.size for run in runs) < len(self.words):
                return None
            template_indices = {run.a + i for run in runs for i in range(run.size)}
            block_indices = {
                window_start + run.b + i for run in runs for i in range(run.size)
            }
            start, end = min(block_indices), max(block_indices) + 1
            missing = [
                word for i, word in enumerate(self.words) if i not in template_indices
            ]
            added = [block[i] for i in range(start, end) if i not in block_indices]
            # Stop on a negation, since a narrower window could exclude it.
            if len(missing) > self.slack or NEGATIONS.intersection(missing + added):
                return None
            if len(added) <= self.slack:
                has_qualifier = any(
                    word in QUALIFIERS or word[0].isdigit() for word in added
                )
                if has_qualifier or self.terms.intersection(missing):
                    return None
                return LicenseNotice(
                    self.license, start, end, bytes_saved, missing, added
                )
        return None


class LicenseScanner:
    """A license notice scanner that can be reused across texts."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        keywords: Words,
        winners: int,
        tolerance: float,
    ):
        self.wordings = [
            CompiledTemplate(template, tolerance) for template in templates
        ]
        self.pairs = frozenset(
            bigram for t in self.wordings for bigram in pairwise(t.words)
        )
        self.reach = max(
            len(template.words) + template.slack for template in self.wordings
        )
        self.cues, self.winners = keywords, winners
        self.plain = zstandard.ZstdCompressor(COMPRESSION_LEVEL)

    def scan(self, text: str) -> list[LicenseNotice]:
        """Return the notices in a text with character offsets, sorted by position."""
        matches, notices = list(WORD.finditer(text)), []
        for notice in self._notices(
            tuple(_normalize_word(match[0]) for match in matches)
        ):
            start = matches[notice.start].start()
            end = matches[notice.end - 1].end()
            if not DENIAL.search(text, max(start - DENIAL_REACH, 0), start):
                notices.append(notice._replace(start=start, end=end))
        return sorted(notices, key=lambda notice: notice.start)

    def ranked(self, block: Words) -> list[tuple[int, CompiledTemplate]]:
        """Return (bytes saved, template) pairs, by descending savings relative to template size.

        Without normalizing, a long template could outrank a fully matched short one on common
        words alone.
        """
        # Pad the block because the compressor does not search for matches in the last bytes.
        data = f" {' * '.join(self._phrases(block))} ".encode() + bytes(32)
        baseline_size = len(self.plain.compress(data))
        savings = (
            (baseline_size - len(t.compressor.compress(data)), t) for t in self.wordings
        )
        return sorted(savings, key=lambda entry: -entry[0] / entry[1].size)

    def _phrases(self, block: Words) -> Iterator[str]:
        """Yield runs of template bigrams that are long enough or contain a keyword.

        The rest of the block offers negligible savings, and its noise would mask a short notice.
        """
        for is_known, bigrams in groupby(pairwise(block), self.pairs.__contains__):
            first_words, second_words = zip(*bigrams)
            words = (*first_words, second_words[-1])
            if is_known and (len(words) >= PHRASE_WORDS or self._has_cue(words)):
                yield " ".join(words)

    def _has_cue(self, words: Iterable[str]) -> bool:
        return any(word.startswith(self.cues) for word in words)

    def _notices(self, words: Words) -> Iterator[LicenseNotice]:
        """Search overlapping blocks that contain a keyword, continuing on both sides of a match."""
        pending = [(0, len(words))]
        while pending:
            start, end = pending.pop()
            block = words[start : min(end, start + 3 * self.reach)]
            notice = self._best_notice(block) if self._has_cue(block) else None
            is_last = start + len(block) == end
            if notice and (is_last or notice.start < 2 * self.reach):
                yield notice._replace(
                    start=start + notice.start, end=start + notice.end
                )
                pending += [(start, start + notice.start), (start + notice.end, end)]
            elif notice:
                # The block boundary may have truncated this notice, so start the next block before it.
                split_point = start + notice.start - 2
                pending += [(start, split_point), (split_point, end)]
            elif not is_last:
                pending.append((start + 2 * self.reach, end))

    def _best_notice(self, block: Words) -> LicenseNotice | None:
        """Return the highest-scoring verified match across all templates."""
        ranked = self.ranked(block)
        top_ranked = ranked[: self.winners]
        remaining = ranked[self.winners :]
        best = _best_match(
            template.confirm(block, bytes_saved) for bytes_saved, template in top_ranked
        )
        block_words = frozenset(block)
        other_matches = (
            template.confirm(block, bytes_saved)
            for bytes_saved, template in remaining
            if template.terms <= block_words
            and (not best or len(template.words) > _match_score(best))
        )
        return _best_match([best, *other_matches])


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
    winners: int = 12,
    tolerance: float = 0.1,
    text_column: str = "text",
) -> DataFrame:
    """Add the ``notices`` found anywhere in each text and their distinct, sorted ``licenses``.

    Each notice has a ``license``, zero-based ``start`` and ``end`` character offsets, the
    ``bytes_saved`` by its template, and its ``missing`` and ``added`` words. Notices that are
    negated or differ in a required term or number are not reported. Null or empty text yields empty
    arrays, and long texts are scanned in full. Duplicate rows are preserved, empty input gives
    empty output, and new columns overwrite any with the same name. No shuffle is needed, and only
    texts containing a keyword leave the JVM.

    Args:
        templates: Templates to match. Defaults to ``standard_templates()``.
        keywords: Lowercase word prefixes. Every template must contain a word starting with one.
        winners: Number of top-ranked templates to verify first for each block. The rest are checked
            if they could score higher, even if they save no bytes, so this affects performance
            rather than results. Ties go to the earlier candidate.
        tolerance: Fraction of a template's words that may be missing or added. At least two words
            are always allowed.
    """
    templates, keywords = list(
        standard_templates() if templates is None else templates
    ), tuple(keywords)
    without_keyword = [
        t.license
        for t in templates
        if not any(w.startswith(keywords) for w in tokenize_words(t.text))
    ]
    if without_keyword or not templates:
        raise DefinitionError(
            f"templates are needed, each with a cue; without one: {without_keyword}"
        )

    def scan(texts: Iterable[bytes]) -> Iterator[list[LicenseNotice]]:
        scanner = LicenseScanner(templates, keywords, winners, tolerance)
        return (scanner.scan(text.decode(errors="replace")) for text in texts)

    text = text_of(text_column)
    has_keyword = text.rlike(f"(?iu)(?<![a-z])(?:{'|'.join(map(re.escape, keywords))})")
    df = packed(docs, notices=map_texts(scan, NOTICES_SCHEMA, when(has_keyword, text)))
    licenses = sort_array(array_distinct("notices.license"))
    return unpack_columns(df.withColumn("licenses", licenses), "licenses", "notices")
