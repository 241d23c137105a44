import random
import re

import pytest
from pyspark.sql.functions import split

from millrace import DefinitionError
from millrace.llm import decontamination
from millrace.llm.decontamination import Decontaminator, winnow
from millrace.operators import skew
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan, collect_rows

ITEM_SCHEMA = "item_id long, text string"
QUESTION = " ".join(f"w{n}" for n in range(30))


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def overlap(text, items, passage_words):
    """Compute word count, matched word count, item IDs and contamination flag by brute force."""
    doc_words = words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words(item_text)
        size = min(passage_words, len(item_words))
        passages = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + size]) in passages:
                matched_positions.update(range(start, start + size))
                matched_ids.add("" if item_id is None else str(item_id))
    return (
        len(doc_words),
        len(matched_positions),
        sorted(matched_ids),
        bool(matched_positions),
    )


def generate_repetitive_text(seed, num_words):
    """Generate text from a two-word vocabulary so that n-grams repeat and hashes tie."""
    return " ".join(random.Random(seed).choices(["x", "y"], k=num_words))


ITEMS = [
    *[
        (9, QUESTION),
        (10, QUESTION[20:]),
        (10, "Und " * 12),
        (None, generate_repetitive_text(0, 14)),
        (3, None),
    ],
    *[
        (4, "?!"),
        (5, "nota"),
        (6, "same, row"),
        (7, "ÉCOLE İstanbul"),
        (8, "a b c d e f g"),
    ]
    * 2,
]
DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    *(
        (n, f"{generate_prose(n, n)} {QUESTION[:29]} {generate_prose(n, n % 3)}")
        for n in (0, 1, *range(240, 262))
    ),
    *((300 + n, generate_repetitive_text(n, 3 * n)) for n in range(1, 100, 7)),
    (400, QUESTION[:26]),
    (401, QUESTION.upper().replace(" ", ";\n")),
    (402, "und " * 600),
    (403, "école İstanbul a b c d e f"),
    (404, "a b c d e f g"),
    (405, f"{generate_prose(0, 30_000)} {QUESTION}"),
]


@pytest.mark.parametrize(
    ("length", "gram_words", "limit"), [(10, 5, 10**7), (6, 6, -1)]
)
def test_report_matches_brute_force_search(
    table, monkeypatch, length, gram_words, limit
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(decontamination, "FINGERPRINT_BROADCAST_BYTES", limit)
    report = Decontaminator(table(ITEMS, ITEM_SCHEMA), length, gram_words).report(
        table(DOCUMENTS)
    )
    expected = [(doc_id, *overlap(text, ITEMS, length)) for doc_id, text in DOCUMENTS]
    assert_rows(report.drop("text"), expected)


def test_winnowing_covers_every_window_at_expected_density(table):
    docs = table([(1, generate_prose(0, 3000))]).select(
        "*", split("text", " ").alias("words")
    )
    fingerprints = winnow(docs.withColumnRenamed("doc_id", "key"), 5, 10, 10)
    assert (
        "Python" not in get_physical_plan(fingerprints)
        and get_physical_plan(fingerprints).count("split(") == 1
    )
    positions = sorted(row.position for row in fingerprints.collect())
    gaps = {end - start for start, end in zip([0, *positions], [*positions, 2997])}
    assert gaps == set(range(1, 7))
    assert len(positions) == pytest.approx(3000 * 2 / 7, rel=0.1)


def test_drops_only_contaminated_rows(table):
    result = Decontaminator(with_conflicting_columns(table(ITEMS, ITEM_SCHEMA))).drop(
        with_conflicting_columns(table(DOCUMENTS))
    )
    expected = [row for row in DOCUMENTS if not overlap(row[1], ITEMS, 10)[-1]]
    assert_rows(result.select("doc_id", "text"), expected)
    assert preserves_conflicting_columns(result)


def test_spans_report_passage_positions(table):
    spans = Decontaminator(table([(1, "B c d")], ITEM_SCHEMA), 2, 2).spans(
        table([(7, "a b. C d")])
    )
    assert_rows(spans, [(7, 2, 2, "b c"), (7, 3, 2, "c d")])


def test_empty_tables(table):
    assert_rows(
        Decontaminator(table([], ITEM_SCHEMA)).drop(table([(1, "a")])), [(1, "a")]
    )
    assert (
        collect_rows(Decontaminator(table(ITEMS[:1], ITEM_SCHEMA)).report(table([])))
        == []
    )


def test_rejects_ngram_longer_than_passage(table):
    with pytest.raises(DefinitionError, match="gram_words"):
        Decontaminator(table([], ITEM_SCHEMA), passage_words=4)
