"""SQL builders for lossless conversion between JSON text and variants.

A variant stores a number with an exponent or more than 38 digits as a double, and Spark's parser
rejects deeply nested JSON. These fragments are therefore stored verbatim in marker-delimited
strings and restored by ``restore_marked_text``. All expressions still treat a marked number as a
number. A list or object nested deeper than ``MAX_NESTING_DEPTH`` is validated and preserved, but
its contents cannot be accessed by path.

The markers are noncharacters, which Unicode reserves for internal use. Any that appear in the input
are replaced with U+FFFD.
"""

from __future__ import annotations

from string import digits

from pyspark.sql.types import ArrayType

from millrace.functions import variants
from millrace.functions.sqltext import named_struct, options, quoted, when
from millrace.functions.values import STRING, ElementScope, Scope, Value

MAX_NESTING_DEPTH = 400
MARK = "\ufdd0"
_QUOTE = "\ufdd1"
_BACKSLASH = "\ufdd2"
_OPENING = quoted(f'"{MARK}')
_CLOSING = quoted(f'{MARK}"')

_STANDARD_JSON = options(
    {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
)

# Spark builds an unreadable value if two keys differ only in unpaired surrogates.
_HIGH = r"[dD][89abAB]\p{XDigit}{2}"
_LOW = r"[dD][c-fC-F]\p{XDigit}{2}"
_MARKS = f"{MARK}-{_BACKSLASH}"
_MARK_CODE = "(?i:fdd[0-2])"
_VALID_CHARACTERS = (
    rf"[^\\{_MARKS}]++|\\u{_HIGH}\\u{_LOW}|\\(?!u(?:{_HIGH}|{_LOW}|{_MARK_CODE}))."
)
_INVALID_CHARACTER = quoted(
    rf"\G((?:{_VALID_CHARACTERS})*+)(?:\\u\p{{XDigit}}{{4}}|[{_MARKS}])"
)
_INVALID_CHARACTER_PRECHECK = quoted(
    rf"\\u(?:{_HIGH}(?!\\u{_LOW})|(?<![^\\]\\u{_HIGH}\\u){_LOW}|{_MARK_CODE})"
)

_WIDE_NUMBER_PREFIX = r"-?(?:[\d.]*+[eE]|[\d.]{39})"
_WIDE_NUMBER = quoted(
    rf'\G((?:{variants.JSON_STRING}|[^"\d-]++|(?!{_WIDE_NUMBER_PREFIX})[\d.-]++)*+)'
    r"(-?+(?>0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
)
# Java matches an explicit character list faster than a class such as \d.
_WIDE_NUMBER_PRECHECK = quoted(
    rf'[{digits}](?:[{digits}.]{{38}}|[eE][+-]?\d++(?![\w"-]))'
)
_TOKEN = quoted(rf'[\[\]{{}}]|(?:{variants.JSON_STRING}|[^"\[\]{{}}]++)++|(?s:.+)')


def parse(scope: Scope, text: str) -> str:
    """Parse text containing exactly one JSON value, returning null for any other input.

    Spark's JSON parsers stop after the first value and ignore trailing content. To detect it, the
    text is wrapped in a list with its own hash appended as a sentinel. Trailing content either
    makes the list invalid or displaces the sentinel, and the input cannot forge its own hash.
    """
    sanitized = f"regexp_replace({text}, {_INVALID_CHARACTER}, '$1\ufffd')"
    marked = mark_wide_numbers(limit_nesting_depth(scope, sanitized))
    content = f"IF({_may_need_markers(text)}, {marked}, {text})"
    wrapped = f"concat('[', {content}, ',', CAST(xxhash64({text}) AS STRING), ']')"
    parsed = scope.let(f"from_json({wrapped}, 'array<variant>', {_STANDARD_JSON})")
    sentinel = variants.read(f"get({parsed}, 1)", "bigint")
    return scope.let(
        when(
            f"size({parsed}) = 2 AND {sentinel} = xxhash64({text})", f"get({parsed}, 0)"
        )
    )


def mark_wide_numbers(text: str) -> str:
    """Replace JSON numbers that would lose precision in a variant with marked strings."""
    return f"""regexp_replace({text}, {_WIDE_NUMBER}, '$1"{MARK}$2{MARK}"')"""


def restore_marked_text(text: str) -> str:
    """Restore the marked fragments in a variant's string or JSON representation.

    ``text`` is referenced several times, so pass a bound name to avoid recomputing it.
    """
    unquoted = f"replace(replace({text}, {_OPENING}), {_CLOSING})"
    restored = f"translate({unquoted}, '{_QUOTE}{_BACKSLASH}{MARK}', {quoted('"\\')})"
    return f"IF(contains({text}, '{MARK}'), {restored}, {text})"


def _may_need_markers(text: str) -> str:
    """Build a cheap precheck so that typical JSON skips rewriting, even with escapes or hex IDs."""
    has_invalid_escapes = f"(contains({text}, {quoted(r'\u')}) AND {text} RLIKE {_INVALID_CHARACTER_PRECHECK})"
    has_marker_prefix = f"contains(binary({text}), X'{MARK.encode()[:2].hex()}')"
    return f"{has_invalid_escapes} OR {has_marker_prefix} OR {_may_exceed_max_depth(text)} OR {text} RLIKE {_WIDE_NUMBER_PRECHECK}"


def _may_exceed_max_depth(text: str) -> str:
    size = f"octet_length({text})"
    open_bracket_count = f"{size} - octet_length(replace(replace({text}, '['), '{{'))"
    return f"({size} > {2 * MAX_NESTING_DEPTH} AND {open_bracket_count} > {MAX_NESTING_DEPTH})"


def limit_nesting_depth(scope: Scope, text: str) -> str:
    """Replace deeply nested JSON fragments with marked strings; return null if any is malformed.

    The text is split into layers of ``MAX_NESTING_DEPTH`` levels. Segments from the deeper layers
    are combined into one list shallow enough for the parser to validate, with an empty list as a
    placeholder wherever a segment nests into the next layer.
    """
    text_array = Value(f"array({text})", ArrayType(STRING))
    inner = ElementScope(scope, text_array)
    text = inner.element.sql
    tokens = inner.let(
        when(_may_exceed_max_depth(text), f"regexp_extract_all({text}, {_TOKEN}, 0)")
    )
    boundaries = inner.let(_layer_changes(tokens))
    length = f"coalesce(get({boundaries}, _n + 1).at, size({tokens}) + 1) - _cut.at"
    segment_fields = {
        "layer": "_cut.layer",
        "at": "_cut.at",
        "before": f"get({boundaries}, _n - 1).layer",
        "after": f"get({boundaries}, _n + 1).layer",
        "text": f"array_join(slice({tokens}, _cut.at, {length}), '')",
    }
    segments = inner.let(
        f"transform({boundaries}, (_cut, _n) -> {named_struct(segment_fields)})"
    )

    translate_args = ", ".join(map(quoted, ('"\\\t\r\n', f"{_QUOTE}{_BACKSLASH}   ")))
    opening = f"IF(_run.before = 0, {_OPENING}, '')"
    closing = f"IF(_run.after = 0, {_CLOSING}, '')"
    marked_segment = (
        f"concat({opening}, translate(_run.text, {translate_args}), {closing})"
    )
    marked_json = f"array_join(transform({segments}, _run -> IF(_run.layer = 0, _run.text, {marked_segment})), '')"
    deep_segments = f"sort_array(filter({segments}, _run -> _run.layer > 0))"
    fragment = "concat(_run.text, IF(_run.after > _run.layer, '[]', ','))"
    fragments = f"array_join(transform({deep_segments}, _run -> {fragment}), '')"
    parsed = f"try_parse_json(concat('[', {fragments}, '0]'))"
    result = (
        f"IF({segments} IS NULL, {text}, {when(f'{parsed} IS NOT NULL', marked_json)})"
    )
    return f"transform({text_array.sql}, {inner.function(result)})[0]"


def _layer_changes(tokens: str) -> str:
    """Return the position (``at``) and ``layer`` of the first token and of each layer boundary."""
    depth_delta = "(int(_token IN ('[', '{')) - int(_token IN (']', '}')))"
    layer, next_layer = (
        f"(_walk.depth + {delta} - 1) DIV {MAX_NESTING_DEPTH}"
        for delta in ("0", depth_delta)
    )
    boundary = named_struct(
        {"at": f"_walk.at + int({depth_delta} < 0)", "layer": next_layer}
    )
    boundaries = (
        f"IF({next_layer} = {layer}, _walk.cuts, array_append(_walk.cuts, {boundary}))"
    )
    first_boundary = named_struct({"at": "1", "layer": "0L"})
    initial_state = named_struct(
        {"at": "1", "depth": "0", "cuts": f"array({first_boundary})"}
    )
    next_state = named_struct(
        {
            "at": "_walk.at + 1",
            "depth": f"_walk.depth + {depth_delta}",
            "cuts": boundaries,
        }
    )
    return f"aggregate({tokens}, {initial_state}, (_walk, _token) -> {next_state}, _walk -> _walk.cuts)"
