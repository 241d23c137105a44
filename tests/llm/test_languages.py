import math
import random
import tracemalloc
from functools import partial
from unittest.mock import patch

import numpy as np
import pytest

from millrace import DefinitionError
from millrace.llm.languages import SpectrumKernel, fit_language_identifier
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan, collect_rows

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def identifier(table):
    """Fit an identifier on one common and two rare languages, plus unusable and duplicate rows."""
    class_sizes = {"north": 600, "south": 30, "east": 5}
    rows = [
        (lang, generate_prose(n, 5 + n % 60, lang))
        for lang in class_sizes
        for n in range(class_sizes[lang])
    ]
    rows += [
        (None, generate_prose(1, 20)),
        ("digits", "123"),
        ("nothing", None),
        *[rows[0]] * 200,
    ]
    return fit_language_identifier(
        with_conflicting_columns(table(rows, LABELLED_SCHEMA)), 250, landmarks=24
    )


def spectrum(text):
    data = f" {text.lower()} ".encode()
    return {
        data[start : start + n]
        for n in range(1, 5)
        for start in range(len(data) - n + 1)
    }


def generate_random_text(seed, size):
    """Generate random printable ASCII bytes with almost no repeated 4-grams."""
    return bytes(random.Random(seed).choices(range(32, 127), k=size))


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_kernel_counts_shared_ngrams():
    texts = [
        *(generate_prose(n, n, lang) for n in (1, 9, 200) for lang in SYLLABLES),
        "",
        "a\0a\0a",
    ]
    kernel = SpectrumKernel([text.encode() for text in texts[::2]])
    for text, row in zip(texts, kernel.rows(map(str.encode, texts)), strict=True):
        ngrams, landmarks = spectrum(text), map(spectrum, texts[::2])
        expected = [
            len(ngrams & landmark) / math.sqrt(len(ngrams) * len(landmark))
            for landmark in landmarks
        ]
        assert row == pytest.approx(expected)


def test_kernel_is_exact_for_edge_case_duplicate_and_long_texts():
    # The last two are deliberately invalid UTF-8.
    texts = [
        *((text or "").encode() for _, text in EDGE_CASE_DOCUMENTS),
        b"a",
        b"\xff\xff",
        b"ab\xc3",
    ]
    texts = [
        *texts,
        generate_random_text(0, 150_000),
        generate_random_text(0, 300),
        *texts,
    ]
    spectra = [spectrum(text.decode(errors="replace")) for text in texts]
    for ngrams, row in zip(spectra, SpectrumKernel(texts).rows(texts), strict=True):
        norm = math.sqrt(len(ngrams))
        assert list(row) == [
            len(ngrams & other) / norm / math.sqrt(len(other)) for other in spectra
        ]


def test_dissimilar_texts_use_less_memory_than_presence_matrix():
    texts = [generate_random_text(n, 300) for n in range(256)]
    kernel = SpectrumKernel(texts)
    assert (
        measure_peak_memory(lambda: kernel.block(texts[:64])) < kernel.presence.nbytes
    )


def test_kernel_sorts_at_most_one_value_per_window():
    text = generate_random_text(0, 1000)
    kernel = SpectrumKernel([text])
    with patch.object(np, "sort", side_effect=np.sort) as sort_spy:
        kernel.block([text])
    assert sum(call.args[0].size for call in sort_spy.call_args_list) <= len(text) + 2


def test_peak_memory_does_not_grow_with_number_of_long_texts():
    texts = [generate_random_text(n, 200_000) for n in range(4)]
    kernel = SpectrumKernel([texts[0][:300]])
    assert kernel.block(texts).tolist() == [
        kernel.block([text])[0].tolist() for text in texts
    ]
    single_peak, batch_peak = (
        measure_peak_memory(partial(kernel.block, texts[:count])) for count in (1, 4)
    )
    assert batch_peak < 1.05 * single_peak


def test_identifies_language_of_held_out_texts(table, identifier):
    rows = [
        (lang, generate_prose(-n, n, lang))
        for lang in SYLLABLES
        for n in (*range(4, 40), 50_000)
    ]
    predictions = identifier.identify(table(rows, LABELLED_SCHEMA))
    assert (
        "Exchange" not in get_physical_plan(predictions)
        and get_physical_plan(predictions).count("EvalPython") == 1
    )
    for expected, predicted, score in collect_rows(predictions.drop("text")):
        assert expected == predicted and 0.5 < score <= 1


def test_identify_does_not_truncate_long_texts(table, identifier):
    text = "1 " * 100_000 + generate_prose(-1, 50, "south")
    assert identifier.identify(table([(1, text)])).first().lang_pred == "south"


def test_texts_without_letters_are_undetermined(table, identifier):
    predictions = identifier.identify(
        with_conflicting_columns(table(EDGE_CASE_DOCUMENTS))
    )
    rows = collect_rows(predictions.select("doc_id", "lang_pred", "score"))
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert {row for row in rows if "und" in row} == {
        (doc_id, "und", 0.0) for doc_id in range(900, 904)
    }
    assert preserves_conflicting_columns(predictions, "lang_pred", "score")


def test_keep_filters_by_confidence_and_language(table, identifier):
    texts = [
        generate_prose(-1, 30),
        generate_prose(-2, 30, "south"),
        None,
        "".join(map(chr, range(0x4E00, 0x4F00))),
    ]
    docs = with_conflicting_columns(table(list(enumerate(texts))))
    assert_rows(identifier.keep(docs).select("doc_id"), [(0,), (1,)])
    assert_rows(
        identifier.keep(docs, ["south"]).select("doc_id", "score"), [(1, "own")]
    )


def test_empty_training_set_predicts_undetermined(table, identifier):
    untrained_model = fit_language_identifier(table([], LABELLED_SCHEMA))
    assert_rows(
        untrained_model.identify(table([(1, "text")])), [(1, "text", "und", 0.0)]
    )
    assert collect_rows(untrained_model.keep(table([(1, "text")]))) == []
    assert collect_rows(identifier.identify(table([]))) == []


def test_breaks_language_ties_alphabetically(table):
    model = fit_language_identifier(
        table([("b", "same"), ("a", "same")], LABELLED_SCHEMA)
    )
    assert_rows(model.identify(table([(1, "same")])), [(1, "same", "a", 0.5)])


def test_rejects_more_labels_than_examples(table):
    with pytest.raises(DefinitionError, match="too many languages"):
        fit_language_identifier(
            table([(str(n), "a") for n in range(9)], LABELLED_SCHEMA), 8
        )
