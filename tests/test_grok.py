"""Tests for Grok patterns. All log lines and addresses are synthetic."""

import random
import re
from datetime import timedelta
from itertools import product

import pytest
from pyspark.errors import PySparkException

from millrace import Capture, Grok, PatternError, Vocabulary, parse_text
from millrace.grok.dialect import to_java
from tests.support import collect_last_column


@pytest.fixture
def parse(spark):
    """Provide a parser that returns the non-null fields in a text, or ``None`` if unmatched."""

    def extract_fields(grok, text, **options):
        df = spark.sql("SELECT :text AS line", {"text": text})
        grok = grok if isinstance(grok, Grok) else Grok(grok)
        row = parse_text(df, "line", grok, carry=(), **options).first()
        return row and {
            name: value for name, value in row.asDict().items() if value is not None
        }

    return extract_fields


def test_all_standard_patterns_compile(spark):
    for name in Vocabulary.standard().definitions:
        Grok(f"%{{{name}}}").check(spark)


@pytest.mark.parametrize(
    ("name", "line", "some_fields"),
    [
        (
            "REDISMONLOG",
            '1740.25 [0 192.0.2.7:5000] "get" "key"',
            {"client.port": 5000, "redis.command.name": "get"},
        ),
        (
            "MONGO3_LOG",
            "2025-03-01T10:00:00.250+0100 I NETWORK [conn1] end",
            {"mongodb.component": "NETWORK", "message": "end"},
        ),
        (
            "RUBY_LOGGER",
            "W, [2025-03-01T10:00:00.25 #12]  WARN -- app: slow",
            {"process.pid": 12, "log.level": "WARN"},
        ),
        (
            "TOMCATLOG",
            "01-Mar-2025 10:00:00.250 INFO [main] a.b.Server.start up",
            {
                "java.log.origin.class.name": "a.b.Server",
                "log.origin.function": "start",
            },
        ),
        (
            "CISCOFW302013_302014_302015_302016",
            "Teardown TCP connection 7 for out:192.0.2.7/1 to in:192.0.2.8/2 "
            "duration 0:00:01 bytes 9",
            {"destination.port": 2, "network.bytes": 9},
        ),
        (
            "CISCOFW305011",
            "Built dynamic TCP translation from in:192.0.2.7/1 to out:192.0.2.8/2",
            {"observer.egress.interface.name": "out", "source.port": 1},
        ),
        (
            "CLOUDFRONT_ACCESS_LOG",
            "2025-03-01 10:00:00 FRA2 9 192.0.2.7 GET a.test /p 200 - A - - Hit r a.test https 5 "
            "0.5 - - - Hit".replace(" ", "\t"),
            {"destination.bytes": 9, "aws.cloudfront.time_taken": 0.5},
        ),
        (
            "ZEEK_DNS",
            "1.5 C1 192.0.2.7 1 192.0.2.8 53 udp 7 - a.test 1 IN 1 A 0 OK F F T T 0 - - F".replace(
                " ", "\t"
            ),
            {"dns.id": 7, "dns.question.name": "a.test"},
        ),
        (
            "ZEEK_HTTP",
            f"1.5 C1 192.0.2.7 1 192.0.2.8 80 1 GET a.test /p - 1.1 A - 0 9 200{' -' * 13}".replace(
                " ", "\t"
            ),
            {"http.response.status_code": 200, "url.original": "/p"},
        ),
    ],
)
def test_standard_formats_return_typed_fields_with_dotted_names(
    parse, name, line, some_fields
):
    assert parse(f"%{{{name}}}", line).items() >= some_fields.items()


@pytest.mark.parametrize(
    ("name", "piece_by_piece", "alphabet"),
    [
        ("URIPATH", r"(?:/[a-z.]*)+", "/a. "),
        ("UNIXPATH", r"(?:/[a-z.]*)+", "/a. "),
        ("WINPATH", r"(?>[a-z]+:|\\)(?:\\[^\\?*]*)+", "\\a:?"),
        ("JAVACLASS", r"(?:[a-z$][a-z$0-9]*\.)*[a-z$][a-z$0-9]*", "a1. "),
        ("HOSTNAME", r"\ba[a-]{0,62}(?:\.a[a-]{0,62})*(?:\.?|\b)", "a-. "),
        ("CISCO_REASON", r"(?:\b\w+\b\s*)*", "a_. "),
        ("IPTABLES_TCP_FLAGS", r"(?:SYN |ACK )*", ["SYN", "ACK ", " ", "a"]),
        ("IPTABLES4_FRAG", r"(?:(?<= )(?:DF|MF))*", ["DF", "MF", " ", "a"]),
        ("URN", r"urn:a:(?:%[a0-9]{2}|[a-z:.])+", ["urn:a:", "%", "a", "."]),
        ("QUOTEDSTRING", r'(?<!\\)"(?:\\.|[^\\"])*"', '"\\a.'),
    ],
)
def test_flattened_patterns_match_repeated_group_equivalents(
    spark, name, piece_by_piece, alphabet
):
    texts = ["".join(tokens) for tokens in product(alphabet, repeat=6)]
    df = spark.createDataFrame([(text,) for text in texts], "line string")
    for suffix in ("", "a", r"\."):
        grok = Grok(f"%{{{name}:v}}{suffix}", keep_empty=True)
        expected = [re.search(f"({piece_by_piece}){suffix}", text) for text in texts]
        actual = collect_last_column(parse_text(df, "line", grok, keep_unmatched=True))
        assert actual == [match and match[1] for match in expected]


def test_long_values_do_not_overflow_the_stack(parse):
    values = {
        "path": "/a" * 50_000,
        "name": "a." * 50_000 + "b",
        "text": '"' + r"a\n" * 50_000 + '"',
    }
    line = " ".join(values.values())
    assert parse("%{URIPATH:path} %{JAVACLASS:name} %{QS:text}", line) == values
    assert parse("%{HOSTNAME:host}", values["name"]) == {"host": values["name"]}


def test_hostname_allows_unlimited_labels_of_up_to_63_characters(parse):
    host, label = "a." * 129 + "test", "x" * 63
    url_pattern = "//%{HOSTNAME:host}(?::%{INT:port})?(?:%{URIPATH:path})?"
    assert parse(url_pattern, f"http://{host}:80/p") == {
        "host": host,
        "port": "80",
        "path": "/p",
    }
    assert parse(url_pattern, f"http://a.{label}.{label}x.b/p") == {
        "host": f"a.{label}.{label}"
    }


def test_captures_unnamed_references_when_named_only_is_false(parse):
    assert parse("%{EMAILADDRESS}", "ada@example.test") is None
    assert parse(Grok("%{EMAILADDRESS}", named_only=False), "to ada@example.test") == {
        "EMAILADDRESS": "ada@example.test",
        "EMAILLOCALPART": "ada",
        "HOSTNAME": "example.test",
    }


def test_uses_first_matching_pattern_unless_merging_all_matches(parse):
    patterns = ["none %{INT:n}", "%{INT:n} %{WORD:unit}", "of %{INT:n}"]
    assert parse(patterns, "3 kg of 7", pattern_column="by") == {
        "by": 2,
        "n": "3",
        "unit": "kg",
    }
    assert parse(Grok(patterns, first_match=False), "3 kg of 7") == {
        "n": "7",
        "unit": "kg",
    }


def test_empty_captures_are_null_unless_keep_empty_is_set(parse):
    pattern = "%{INT:n}(?: %{WORD:unit})?(?: x%{INT:times:int})?"
    assert parse(pattern, "3") == {"n": "3"}
    assert parse(Grok(pattern, keep_empty=True), "3") == {"n": "3", "unit": ""}


@pytest.mark.parametrize(
    ("type_name", "text", "expected"),
    [
        ("short", "-32768", -32768),
        ("short", "32768", None),
        ("INT", "+7", 7),
        ("long", "1.0", None),
        ("float", "1.5", 1.5),
        ("double", "1d", None),
        ("boolean", "tRUE", True),
        ("boolean", "1", None),
        (
            "duration",
            "P1DT2H3M4.5S",
            timedelta(days=1, hours=2, minutes=3, seconds=4.5),
        ),
        ("duration", "-PT1M-0.5S", timedelta(seconds=-59.5)),
        ("duration", "PT", None),
        ("duration", "P1M", None),
        ("duration", "P99999999999999D", None),
        ("colour", "7", "7"),
    ],
)
def test_typed_captures(parse, type_name, text, expected):
    actual = parse(
        f"%{{NOTSPACE:v:{type_name}}}", text, on_error="NULL", bad_field_column="bad"
    )
    assert actual == ({"bad": "v"} if expected is None else {"v": expected})


def test_cast_error_modes(parse):
    assert parse("%{WORD:size:int}", "big", on_error="SKIP") is None
    assert (
        parse(
            "%{WORD:size:int} %{WORD:w}", "big w", on_error="SKIP", keep_unmatched=True
        )
        == {}
    )
    with pytest.raises(
        PySparkException, match="field size: cast: expected int, got big"
    ):
        parse("%{WORD:size:int}", "big")


def test_casts_only_selected_captures(parse):
    fields = {"wide": Capture("b", type="long")}
    assert parse("%{WORD:a:int} %{INT:b:int}", "x 5000000000", fields=fields) == {
        "wide": 5 * 10**9
    }


@pytest.mark.parametrize(
    ("pattern", "text", "expected"),
    [
        (r"(?<v>\h+)", "xyz 0fA", "0fA"),
        (r"(?<v>[[:alpha:][:digit:]_]+)", "-a_1-", "a_1"),
        (r"^(?<v>b.*)$", "a\nb\r\u2028c\nd", "b\r\u2028c"),
        (r"(?m)(?<v>a.*)", "a\nb", "a\nb"),
        (r"(?<v>{a{,2})", "{aaa", "{aa"),
        (r"(?<v>\w)\k<v>", "abccd", "c"),
        (r"(?:(?i)a)(?<v>b+)", "ABB Abb", "bb"),
        (r"(?:ab)+(?:c|d)(?<v>e)", "ababde", "e"),
        (r"(?x) (?: a b ) + (?<v> c )", "ababc", "c"),
        (r"%{WORD:v}", "éab", "ab"),
        (r"<(?<v>.*)>", "\x1f<$1\x1f\\>\x1f", "$1\x1f\\"),
    ],
)
def test_regex_dialect(parse, pattern, text, expected):
    assert parse(pattern, text) == {"v": expected}


@pytest.mark.parametrize(
    ("regex", "literal"),
    [
        (r"\d+ paid (in full)? by\.?", " paid "),
        ("one|other", ""),
        ("a(?!bcd)", "a"),
        ("(?i)ab", ""),
    ],
)
def test_prefilter_is_a_required_literal_substring(regex, literal):
    assert to_java(regex, ()).literal == literal


def test_rewriting_preserves_matches_for_random_regexes():
    rng = random.Random(2)

    def generate_term(depth):
        if rng.random() < 0.2:
            return rng.choice([".*", ".*?"])
        atom = rng.choice(["a", "b", "ab", r"\.", ".", "[ab]", r"\w"])
        if depth and rng.random() < 0.5:
            atom = (
                rng.choice(["(", "(?:", "(?>", "(?=", "(?!"])
                + generate_regex(depth - 1)
                + ")"
            )
        return atom + rng.choice(["", "", "", "", "?", "*", "+?", "{2}", "{,1}", r"\b"])

    def generate_regex(depth):
        branches = range(rng.choice([1, 1, 2]))
        return "|".join(
            "".join(generate_term(depth) for _ in range(rng.randint(1, 3)))
            for _ in branches
        )

    texts = ["".join(chars) for chars in product("ab.", repeat=4)]
    for original in (generate_regex(2) for _ in range(2000)):
        rewritten = to_java(original, ())
        sources = rewritten.source, rewritten.guarded, rewritten.precondition
        *regexes, precondition = (
            re.compile(source.removeprefix("(?dm)")) for source in sources
        )
        for text in texts:
            expected = re.search(original, text)
            for actual in (regex.search(text) for regex in regexes):
                assert (actual and actual.span()) == (
                    expected and expected.span()
                ), original
            assert not expected or precondition.search(text), original
            assert not expected or rewritten.literal in text, original


def test_pattern_files_support_all_standard_pattern_syntax(parse, tmp_path):
    definitions = [
        r"TRACE (?<[trace][id]>\h{4})\t(?:-|%{INT:[@meta][try]:int})(:?%{WORD:[user][name]?})?",
        r"REQUEST (?m)%{TRACE} Parameters: {%{DATA:[request][params]}}(?<rest>(?:%{DATA}\n)*)",
    ]
    (tmp_path / "web").write_text("\n".join(definitions))
    grok = Grok("%{REQUEST}", Vocabulary.standard().with_folders([tmp_path]))
    expected = {
        "trace.id": "0aF9",
        "@meta.try": 2,
        "request.params": "a\nb",
        "rest": " c\n",
    }
    assert parse(grok, "0aF9\t2 Parameters: {a\nb} c\n") == expected


def test_later_definitions_override_earlier_ones(parse, tmp_path):
    for folder, text in (
        ("common", "WORD [a-z]+\nID \\d\nUNIT kg"),
        ("site", "# ids\r\nID \\d+\r\n"),
    ):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "patterns").write_text(text)
    vocabulary = Vocabulary.standard().with_folders(
        [tmp_path / "common", f"file:{tmp_path}/site"]
    )
    grok = Grok(
        "%{WORD:w}%{ID:id}%{UNIT:unit}", vocabulary.with_definitions({"UNIT": "lb"})
    )
    assert parse(grok, "ab12lb") == {"w": "ab", "id": "12", "unit": "lb"}


@pytest.mark.parametrize(
    ("pattern", "message"),
    [
        ([], "missing"),
        ("%{NOWHERE}", "unknown pattern name: NOWHERE"),
        ("%{PING}", "PING -> PONG -> PING"),
        ("(?<v>[a", "no valid expression"),
        ("(?<v>a))", "no valid expression"),
        (r"(a)\1", "by its name"),
    ],
)
def test_rejects_invalid_patterns(spark, pattern, message):
    with pytest.raises(PatternError, match=message):
        Grok(pattern, Vocabulary({"PING": "a%{PONG}", "PONG": "b%{PING}"})).check(spark)
