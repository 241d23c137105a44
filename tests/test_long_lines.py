"""Tests for long synthetic log lines designed to trigger worst-case regex performance."""

import re
import time

import pytest

from millrace import Grok, Vocabulary, parse_text
from millrace.grok import matching
from millrace.grok.dialect import to_java
from millrace.jobs.log_reports import CONFIGURED_PATTERNS
from tests.odd_tables import LOG_SAMPLES
from tests.support import collect_rows

SIZE = 20_000
FORMATS = [
    *CONFIGURED_PATTERNS.items(),
    ("access", "%{HTTPD_COMBINEDLOG}"),
    *(("asa", f"%{{CISCOFW{number}}}") for number in (106015, 106023)),
    *(
        ("syslog", f"%{{{name}}}")
        for name in ("SYSLOGPAMSESSION", "CRONLOG", "IPTABLES")
    ),
]


def make_long_lines(line, start, end, size=SIZE):
    """Return variants with line[start:end] repeated in place, replacing the tail, and appended."""
    filler = line[start:end] * (size // (end - start))
    return [line[:start] + filler + line[end:], line[:start] + filler, line + filler]


def parse_lines(spark, pattern, lines):
    df = spark.sql("SELECT explode(:lines) AS line", {"lines": lines})
    options = {"carry": (), "keep_unmatched": True, "on_error": "NULL"}
    return parse_text(df, "line", Grok(pattern), **options)


@pytest.mark.parametrize(("log_type", "pattern"), FORMATS)
def test_long_text_guards_preserve_captures(spark, monkeypatch, log_type, pattern):
    lines = [
        line
        for sample in LOG_SAMPLES[log_type][:4]
        for start in range(0, len(sample) - 9, 5)
        for line in make_long_lines(sample, start, start + 1 + start % 9, size=20)
    ]
    baseline = collect_rows(parse_lines(spark, pattern, lines))
    monkeypatch.setattr(matching, "LONG_TEXT", 0)
    assert collect_rows(parse_lines(spark, pattern, lines)) == baseline and any(
        map(any, baseline)
    )


@pytest.mark.parametrize(
    ("log_type", "name", "part"),
    [
        ("dns", "BIND9_QUERYLOG", "): query: A.test IN AAAA +E(0) ("),
        ("haproxy", "HAPROXYHTTP", "- "),
        ("haproxy", "HAPROXYHTTP", "---- 2/1/4/2/0 "),
        ("haproxy", "HAPROXYHTTP", "e/"),
        ("access", "HTTPD_COMBINEDLOG", '" 503 5000000000 "'),
        ("s3", "S3_ACCESS_LOG", '" "'),
        ("httpd_error", "HTTPD_ERRORLOG", "AH1:"),
        ("syslog5424", "SYSLOG5424LINE", "[d]"),
        ("syslog", "IPTABLES", "SYN "),
        ("asa", "CISCOFW106023", '" [0x0, '),
    ],
)
def test_long_line_parses_in_under_one_second(spark, log_type, name, part):
    sample = next(sample for sample in LOG_SAMPLES[log_type] if part in sample)
    lines = (
        make_long_lines(sample, sample.index(part), sample.index(part) + len(part)) * 3
    )
    df = parse_lines(spark, f"%{{{name}}}", lines)
    start_time = time.perf_counter()
    assert any(collect_rows(df)[0])
    assert time.perf_counter() - start_time < len(lines)


def test_repeated_groups_in_standard_patterns_do_not_overflow_stack(spark):
    """Match on the driver, where a stack overflow raises instead of killing an executor."""
    tokens = ["a.", "a ", "/a", "\\a", "%20a", "SYN ", " DF", "a+", "1"]
    texts = [
        f"{prefix}{token * 20_000}"
        for token in tokens
        for prefix in ("", '"', "urn:a:")
    ]
    vocabulary = Vocabulary.standard()
    compile_regex = spark._jvm.java.util.regex.Pattern.compile
    definitions = vocabulary.definitions.items()
    repeating_patterns = [
        name for name, text in definitions if re.search(r"\)[*+]", text)
    ]
    assert {"HOSTNAME", "URN", "IPTABLES_TCP_FLAGS"} < set(repeating_patterns)
    for name in [*repeating_patterns, "CISCO_REASON"]:
        pattern = compile_regex(
            to_java(vocabulary.expand(f"%{{{name}}}").regex, ()).source
        )
        assert any([pattern.matcher(f'{text}"').lookingAt() for text in texts]), name
