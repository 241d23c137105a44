import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from millrace.llm import piecewise
from millrace.llm.piecewise import (
    compare,
    edit_distance,
    piecewise_hash,
    rolling_hashes,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan, collect_rows

SIGNATURES = st.text("abc", max_size=70).map(str.encode)


def text_similarity(left, right):
    return compare(piecewise_hash(left.encode()), piecewise_hash(right.encode()))


@settings(deadline=None, derandomize=True, database=None)
@given(SIGNATURES, SIGNATURES)
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    row = list(range(len(right) + 1))
    for i, left_byte in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_byte in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_byte != right_byte),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    assert edit_distance(left, right) == row[-1]


def test_rolling_hash_depends_only_on_seven_byte_window():
    assert rolling_hashes(b"xx1234567")[-1] == rolling_hashes(b"y1234567")[-1]
    assert rolling_hashes(b"x1234567")[-1] != rolling_hashes(b"x0234567")[-1]


@pytest.mark.parametrize("size", [200, 7000, 2_000_000])
def test_block_size_scales_with_length_and_hash_covers_entire_input(size):
    text = random.Random(size).randbytes(size)
    _, *signatures = piecewise_hash(text).split(b":")
    assert 64 >= len(signatures[0]) > len(signatures[1]) > len(signatures[2]) > 0
    assert piecewise_hash(text[:-1] + b"!") != piecewise_hash(text)


@pytest.mark.parametrize("text", [b"a" * 100_000, b"\0" * 100_000, b"ab " * 50_000])
def test_fingerprint_length_is_bounded_for_repetitive_text(text):
    assert len(piecewise_hash(text)) < 220


def test_similarity_reflects_text_overlap():
    for seed in range(40):
        text = generate_prose(seed, 100 + 30 * seed)
        unrelated_text = generate_prose(-1 - seed, 100 + 30 * seed)
        half = len(text) // 2
        assert text_similarity(text, text) == 1
        assert text_similarity(text, f"{text[:half]} inserted {text[half:]}") > 0.8
        assert 0.15 < text_similarity(text, text[:half] + unrelated_text[:half]) < 0.85
        assert (
            0.15
            < text_similarity(text, text[:half])
            == text_similarity(text[:half], text)
            < 0.85
        )
        assert text_similarity(text, unrelated_text) == 0


@pytest.mark.parametrize(("words", "times"), [(1, 700), (1, 20_000), (9, 64), (9, 300)])
def test_similarity_reflects_overlap_for_repetitive_text(words, times):
    for seed in range(20):
        text, unrelated_text = (
            f"{generate_prose(n, words)}{n} " * times for n in (seed, seed + 20)
        )
        half = len(text) // 2
        assert 16 <= len(piecewise_hash(text.encode()).split(b":")[1]) <= 64
        assert 0.8 < text_similarity(text, f"{text[:half]} inserted {text[half:]}") < 1
        assert (
            0.15
            < text_similarity(text, text[:half] + generate_prose(99, half // 4)[:half])
            < 0.85
        )
        assert 0.15 < text_similarity(text, text[:half]) < 0.85
        assert text_similarity(text, unrelated_text) == 0


def test_similarity_is_zero_without_common_block_size():
    text = generate_prose(0, 20_000)
    assert (
        text_similarity(text, text[:500])
        == text_similarity(text, "")
        == text_similarity("a", "")
        == 0
    )


def test_compares_versions_row_wise_without_shuffle(table):
    docs = with_conflicting_columns(table(EDGE_CASE_DOCUMENTS)).withColumn(
        "cut", F.left("text", lit(12))
    )
    compared_df = piecewise.compare_versions(docs, ["cut"])
    assert "Exchange" not in get_physical_plan(
        compared_df
    ) and preserves_conflicting_columns(compared_df, "fingerprint")
    texts = [text or "" for _, text in EDGE_CASE_DOCUMENTS]
    expected = [
        (piecewise_hash(t.encode()).decode(), text_similarity(t, t[:12])) for t in texts
    ]
    assert_rows(compared_df.select("fingerprint", "near_cut"), expected)

    full_fingerprint, truncated_fingerprint = (
        piecewise.fingerprint(col(name)) for name in ("text", "cut")
    )
    assert_rows(
        docs.select(
            full_fingerprint,
            piecewise.fingerprint_similarity(full_fingerprint, truncated_fingerprint),
        ),
        expected,
    )


def test_compare_versions_handles_empty_input(table):
    assert collect_rows(piecewise.compare_versions(table([]), ["text"])) == []
