"""Propose Grok patterns for unparsed log lines by mining recurring templates.

Uses frequent-word clustering (Vaarandi, "A Data Clustering Algorithm for Mining Patterns from
Event Logs", 2003): a word is part of a template if it occurs at the same position in many lines;
any other word is a parameter. Values of known types are masked first and identical masked lines
are aggregated, so later steps process only the distinct masked lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    lit,
    map_from_entries,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from millrace.grok.dialect import to_java
from millrace.grok.vocabulary import Vocabulary
from millrace.operators.skew import join_keys
from millrace.session import checkpoint_dataframe

# Standard Grok patterns used to mask a whole word, in order of precedence.
VALUE_KINDS = "NUMBER IP TIMESTAMP_ISO8601 TIME UUID EMAILADDRESS URI URIPATH".split()
# Booleans and HTTP methods are treated as values even though they occur frequently.
VALUE_WORD_PATTERN = r"\A(?:(?i:true|false)|GET|HEAD|POST|PUT|PATCH|DELETE|OPTIONS)\z"

_PARAMETER = "%{NOTSPACE}"
_PARAMETER_RUN = r"%\{NOTSPACE\}(?: %\{NOTSPACE\})++"
_FREE_TEXT = "(?m:%{DATA})"


def propose_patterns(
    df: DataFrame,
    column: str,
    *,
    within: str,
    line_id: str,
    min_share: float = 0.3,
    min_lines: int = 3,
) -> DataFrame:
    """Return one row per proposed pattern: ``within``, pattern, n_lines, first_line_id and example.

    Each non-blank line is counted in exactly one row, whose pattern matches the entire line. Lines
    with no recurring template are counted under a null pattern.

    Args:
        within: The grouping column, such as the log type. Each group is mined separately.
        line_id: The column that identifies a line.
        min_share: Among lines with the same word count, the minimum fraction that must contain a
            word at a given position for it to be retained in their patterns.
        min_lines: The minimum line count for a word to be retained or a template to be recurring.
    """
    masked_df = checkpoint_dataframe(_count_masked_lines(df, column, within, line_id))
    frequent_df = checkpoint_dataframe(
        _frequent_forms(masked_df, within, min_share, min_lines)
    )
    joined_df = join_keys(masked_df, frequent_df, "left", spread_by=["words"])
    generalized_line = array_join(transform("words", _generalize_word), " ")
    template = regexp_replace(generalized_line, _PARAMETER_RUN, _FREE_TEXT)
    templates_df = _count_templates(joined_df, within, template)
    is_significant = ~col("template").isin(_PARAMETER, _FREE_TEXT) & (
        col("n_lines") >= min_lines
    )
    recurring_df = _count_templates(
        templates_df, within, when(is_significant, col("template"))
    )
    return recurring_df.select(
        within, _template_to_pattern(col("template")), "n_lines", "first_line.*"
    )


def _count_templates(df: DataFrame, within: str, template: Column) -> DataFrame:
    return df.groupBy(within, template.alias("template")).agg(
        F.sum("n_lines").alias("n_lines"), F.min("first_line").alias("first_line")
    )


def _mask_word(word: Column) -> Column:
    """Return the Grok pattern for a word's value type, or its escaped text with digits masked."""
    escaped = regexp_replace(word, r"[\\^$.|?*+()\[\]{}]", r"\\$0")
    literal = regexp_replace(escaped, r"\d+", r"\\d+")
    masked = when(word.rlike(VALUE_WORD_PATTERN), "%{WORD}").when(
        word.rlike(r"\A[A-Za-z]++\z"), literal
    )
    for reference in (f"%{{{kind}}}" for kind in VALUE_KINDS):
        anchored_regex = to_java(
            Vocabulary.standard().expand(rf"\A{reference}\z").regex, ()
        )
        masked = masked.when(word.rlike(anchored_regex.source), reference)
    return masked.otherwise(literal)


def _coarsen_word(masked: Column) -> Column:
    """Coarsen a masked word, keeping only the key of ``key=value`` or else only its punctuation."""
    key = substring_index(masked, "=", 1)
    return (
        when(masked.startswith("%{"), masked)
        .when(masked.rlike(r"\A\w++=\S"), concat(key, lit(f"={_PARAMETER}")))
        .otherwise(regexp_replace(masked, r"(?:\\d\+|\w)++", "%{WORD}"))
    )


def _generalize_word(masked: Column, place: Column) -> Column:
    """Return the most specific form of a word that is frequent at its position."""
    frequent_forms = try_element_at("frequent", place)
    candidates = array_intersect(array(masked, _coarsen_word(masked)), frequent_forms)
    form = coalesce(get(candidates, 0), lit(_PARAMETER))
    # A plain word coarsened to %{WORD} is uninformative and would split free text by word count.
    return when((form == "%{WORD}") & (masked != form), _PARAMETER).otherwise(form)


def _template_to_pattern(template: Column) -> Column:
    """Convert a template to a full-line Grok pattern with captures named by word position."""

    def add_capture_name(word: Column, place: Column) -> Column:
        replacement = concat(lit("$0:field"), (place + 1).cast("string"))
        return regexp_replace(
            word, lit(r"\A(?:\w+=|\(\?m:)?%\{\w+(?=\}\)?\z)"), replacement
        )

    pattern_body = array_join(transform(split(template, " "), add_capture_name), r"\s+")
    return concat(lit(r"^\s*"), pattern_body, lit(r"\s*$")).alias("pattern")


def _count_masked_lines(
    df: DataFrame, column: str, within: str, line_id: str
) -> DataFrame:
    """Group lines by their masked words, returning each group's line count and first line."""
    words = transform(regexp_extract_all(column, lit(r"\S+"), 0), _mask_word)
    line = struct(col(line_id).alias("first_line_id"), col(column).alias("example"))
    # Drop null and blank lines with a generator, which Spark does not push down like a filter.
    non_blank_words = explode(when(col(column).rlike(r"\S"), array(words)))
    return (
        df.select(within, line.alias("line"), non_blank_words.alias("words"))
        .groupBy(within, "words")
        .agg(count("*").alias("n_lines"), F.min("line").alias("first_line"))
        .withColumn("n_words", size("words"))
    )


def _frequent_forms(
    masked_df: DataFrame, within: str, min_share: float, min_lines: int
) -> DataFrame:
    """For each word count, map each position to its frequent forms (at most ``2 / min_share``)."""
    group_keys = [within, "n_words"]
    totals_df = masked_df.groupBy(*group_keys).agg(F.sum("n_lines").alias("n_peers"))
    words_df = join_keys(masked_df, totals_df, "left", spread_by=["words"]).select(
        *group_keys, "n_peers", "n_lines", posexplode("words").alias("place", "word")
    )
    forms = array_distinct(array("word", _coarsen_word(col("word"))))
    return (
        words_df.withColumn("form", explode(forms))
        .groupBy(*group_keys, "n_peers", "place", "form")
        .agg(F.sum("n_lines").alias("n_lines"))
        .where(
            (col("n_lines") >= min_lines)
            & (col("n_lines") >= col("n_peers") * min_share)
        )
        .groupBy(*group_keys, "place")
        .agg(collect_list("form").alias("kept"))
        .groupBy(*group_keys)
        .agg(map_from_entries(collect_list(struct("place", "kept"))).alias("frequent"))
    )
