"""Test license detection. The filler text, copyright holders and Oak license are fictional."""

import random
import textwrap

import pytest

from millrace import DefinitionError
from millrace.llm import license_templates as known
from millrace.llm.license_templates import LicenseTemplate, standard_templates
from millrace.llm.licenses import (
    LICENSE_KEYWORDS,
    LicenseScanner,
    scan_licenses,
    tokenize_words,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan, collect_rows

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
LGPL_GRANT = known.GNU_GRANT.format(
    name="GNU Lesser General Public License", version="3"
)


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(
        standard_templates(), LICENSE_KEYWORDS, winners=12, tolerance=0.1
    )


def licenses(scanner, text):
    return [notice.license for notice in scanner.scan(text)]


@pytest.mark.parametrize("between", [" ", "\n"])
def test_distinguishes_all_standard_templates(scanner, between):
    for seed, template in enumerate(standard_templates()):
        text = between.join(
            [generate_prose(seed, 5 * seed), template.text, generate_prose(-seed, 40)]
        )
        (notice,) = scanner.scan(text)
        assert (notice.license, notice.missing, notice.added) == (
            template.license,
            [],
            [],
        )
        assert tokenize_words(text[notice.start : notice.end]) == tokenize_words(
            template.text
        )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Released under the MIT Licence.", ["MIT"]),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["GPL-3.0"],
        ),
        ("Distributed under GPLv2", ["GPL-2.0"]),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("LICENSED UNDER THE APACHE LICENSE, VERSION 2.0.", ["Apache-2.0"]),
        (
            "(c) Ada Oak. All rights reserved. Released under the MIT License.",
            [ALL_RIGHTS_RESERVED, "MIT"],
        ),
        (textwrap.indent(textwrap.fill(LGPL_GRANT, 30), " * "), ["LGPL-3.0"]),
        ("Like it or not.\nAll rights reserved.", [ALL_RIGHTS_RESERVED]),
        ("This is not licensed under the MIT License.", []),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("Licensed under the GNU Library General Public License, version 2.", []),
        (known.MIT_GRANT.replace("hereby granted", "not granted"), []),
        (known.MIT_GRANT.replace("and/or sell", ""), []),
        (
            "The MIT campus shop sells a license plate. All seats reserved, human rights.",
            [],
        ),
    ],
)
def test_classifies_wording_variants(scanner, text, expected):
    assert licenses(scanner, text) == expected


def test_matching_template_saves_most_bytes(scanner):
    (bytes_saved, best_template), (runner_up_bytes_saved, _), *_ = scanner.ranked(
        tokenize_words(known.MIT_GRANT)
    )
    assert best_template.license == "MIT" and bytes_saved > 3 * runner_up_bytes_saved


def test_detects_short_notice_among_stop_words(scanner):
    stop_words = "the of and to in is that this with for or as by a be are from".split()
    for seed in range(200):
        text = " ".join(
            random.Random(seed).choices([*stop_words, *["other"] * 30], k=300)
        )
        assert licenses(scanner, f"{text}. All rights reserved.") == [
            ALL_RIGHTS_RESERVED
        ]


@pytest.mark.parametrize("conditions", ["", "-ShareAlike", "-NonCommercial"])
def test_detects_notice_after_unsupported_license_version(scanner, conditions):
    credit = f"Photo licensed under the Creative Commons Attribution{conditions} 2.0 license."
    assert licenses(scanner, credit) == []
    assert licenses(scanner, f"{credit} Ada Oak. All rights reserved.") == [
        ALL_RIGHTS_RESERVED
    ]


def test_detects_all_templates_with_candidate_limit_of_one():
    top1_scanner = LicenseScanner(
        standard_templates(), LICENSE_KEYWORDS, winners=1, tolerance=0.1
    )
    for template in standard_templates():
        assert licenses(top1_scanner, template.text) == [template.license]


@pytest.mark.parametrize("gap", [0, 1, 2, 30])
@pytest.mark.parametrize("name", ["Oak", "Oak terms", "GPL version 1"])
def test_detects_fuzzy_match_alongside_near_miss(scanner, name, gap):
    parts = [
        f"Photos are licensed under the {name}.",
        generate_prose(0, gap),
        "Distributed under GPLv2.",
    ]
    for text in (" ".join(parts), " ".join(reversed(parts))):
        (notice,) = scanner.scan(text)
        assert (notice.license, text[notice.start : notice.end]) == (
            "GPL-2.0",
            "under GPLv2",
        )


def test_template_without_terms_is_checked_at_every_position():
    custom_scanner = LicenseScanner(
        [LicenseTemplate("Oak", "shared under the Oak Garden license")],
        LICENSE_KEYWORDS,
        12,
        0.1,
    )
    near_miss = f"Shared under the Oak, not Garden, license. {generate_prose(0, 4)}"
    assert licenses(custom_scanner, near_miss) == []
    assert licenses(custom_scanner, f"{near_miss} Under Oak Garden license.") == ["Oak"]


@pytest.mark.parametrize("denial", ["in no case", "not in any way at all"])
def test_rejects_negated_grant_at_every_position(scanner, denial):
    negated_grant = known.MIT_GRANT.replace("hereby", denial)
    assert (
        licenses(scanner, f"Free to modify and sell. {negated_grant} Sell it free.")
        == []
    )


def test_reports_missing_and_added_words(scanner):
    (notice,) = scanner.scan(
        known.MIT_GRANT.replace("any person", "any friendly robot")
    )
    assert (notice.missing, notice.added) == (["person"], ["friendly", "robot"])


def test_detects_all_notices_in_long_line(scanner):
    bsd_notice = f"{known.BSD_GRANT} {known.BSD_THIRD_CLAUSE}".replace("\n", " ")
    text = " ".join(f"{generate_prose(n, n)} {bsd_notice}" for n in range(150, 450, 3))
    assert licenses(scanner, text) == ["BSD-3-Clause"] * 100


def test_scan_returns_licenses_per_row(table):
    long_text = (
        f"🙂 {generate_prose(0, 50_000)}\nAll rights reserved.\n{generate_prose(1, 9)}\n{known.ISC_GRANT} "
        * 2
    )
    scanned = scan_licenses(
        with_conflicting_columns(table([*EDGE_CASE_DOCUMENTS, (1, long_text)]))
    )
    assert "Exchange" not in get_physical_plan(
        scanned
    ) and preserves_conflicting_columns(scanned, "notices")
    expected = [
        *((doc_id, [], 0) for doc_id, _ in EDGE_CASE_DOCUMENTS),
        (1, ["ISC", ALL_RIGHTS_RESERVED], 4),
    ]
    assert_rows(scanned.selectExpr("doc_id", "licenses", "size(notices)"), expected)


def test_custom_templates_replace_defaults_and_break_ties_by_order(table):
    custom_templates = [
        LicenseTemplate(name, "shared under the Oak Garden license")
        for name in ("Oak", "Twin")
    ]
    docs = table(
        [(1, "Shared under the Oak Garden License."), (2, "All rights reserved.")]
    )
    assert_rows(
        scan_licenses(docs, custom_templates).select("doc_id", "licenses"),
        [(1, ["Oak"]), (2, [])],
    )
    with pytest.raises(DefinitionError, match="Elm"):
        scan_licenses(docs, [LicenseTemplate("Elm", "free for all")])


def test_empty_input_returns_no_rows(table):
    assert collect_rows(scan_licenses(table([]))) == []
