"""Allow or block URLs by host suffix and path prefix, using only built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    unhex,
)

from millrace.errors import DefinitionError
from millrace.llm.columns import ascii_lower, packed, text_of, unpack_columns
from millrace.operators.skew import join_keys
from millrace.session import checkpoint_dataframe

VERDICTS = ("allow", "block")
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
PREFIX_BYTES = 4


def create_url_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a small rules DataFrame from (verdict, host, path) tuples."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    url_column: str = "url",
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to every row.

    The host follows the first ``://``, with A to Z lowercased; the path ends before ``?`` or
    ``#``. Both are empty for a null URL or one without ``://``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule takes precedence, with
    ties broken by the longer host, then by "block". If no rule matches, ``rule`` is null and the
    verdict is the default.

    Each URL is expanded into the host suffixes and path prefixes that could equal a rule. These are
    joined to the rules on a SHA-256 prefix and verified against the full digest, so the cost does
    not grow with the number of rules. URLs can be any length. Duplicate rows are each evaluated,
    empty input gives empty output, and existing columns with the same names are replaced.

    Args:
        rules: Any number of rows with ``verdict``, ``host`` and ``path``. A null path matches every
            path. A rule without a host or with an unknown verdict raises ``DefinitionError``.
        prefix_bytes: The length of the join key in bytes. Does not affect results.
    """
    if default not in VERDICTS:
        raise DefinitionError(f"the default verdict must be one of {VERDICTS}")
    rules = rules.select(
        "verdict",
        ascii_lower(text_of("host")).alias("host"),
        text_of("path").alias("path"),
    )
    label_counts, path_lengths = _collect_rule_lengths(rules)

    url = text_of(url_column)
    host, path = (regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2))
    # The stem is the longest host suffix and path prefix that any rule can match, so URLs that
    # share a stem only need to be expanded once.
    stem = _lookup_key(
        lit(max(label_counts, default=0)), lit(max(path_lengths, default=0))
    )
    parsed_df = packed(pages, url=url, host=ascii_lower(host), path=path).withColumn(
        "stem", stem
    )

    stems = parsed_df.select("stem").distinct().select("stem", "stem.*")
    lookup_keys = _expand_lookup_keys(stems, label_counts, path_lengths)
    matched_rules = checkpoint_dataframe(_match_rules(lookup_keys, rules, prefix_bytes))
    result_df = join_keys(parsed_df, matched_rules, "left", ["url"]).fillna(
        {"verdict": default}
    )
    return unpack_columns(result_df, "host", "path", "rule", "verdict")


def _host_label_count() -> Column:
    return size(split("host", r"\."))


def _collect_rule_lengths(rules: DataFrame) -> tuple[list[int], list[int]]:
    """Validate the rules and collect their distinct host label counts and path lengths."""
    is_valid = coalesce(col("verdict").isin(*VERDICTS), lit(False)) & (
        col("host") != ""
    )
    label_counts, path_lengths, num_invalid = rules.agg(
        collect_set(_host_label_count()),
        collect_set(length("path")),
        count_if(~is_valid),
    ).first()
    if num_invalid:
        raise DefinitionError(
            f"{num_invalid} URL rules lack a host or a verdict out of {VERDICTS}"
        )
    return label_counts, path_lengths


def _lookup_key(label_count: Column, path_length: Column) -> Column:
    """Build a struct of the host suffix and path prefix with the given lengths."""
    suffix = call_function("substring_index", col("host"), lit("."), -label_count)
    return struct(suffix.alias("host"), left("path", path_length).alias("path"))


def _expand_lookup_keys(
    stems: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    def explode_up_to(max_value: Column, values: list[int]) -> Column:
        return explode(
            F.filter(lit(values).cast("array<int>"), lambda n: n <= max_value)
        )

    stems = stems.withColumn("labels", explode_up_to(_host_label_count(), label_counts))
    stems = stems.withColumn("length", explode_up_to(length("path"), path_lengths))
    lookup_key = _lookup_key(col("labels"), col("length")).alias("expression")
    return stems.select("stem", lookup_key).select("stem", "expression.*")


def _match_rules(
    lookup_keys: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each matched stem."""

    def add_hash_columns(df: DataFrame) -> DataFrame:
        # "#" is a safe delimiter because neither the host nor the path can contain it.
        df = df.withColumn("digest", unhex(sha2(concat_ws("#", "host", "path"), 256)))
        return df.withColumn("prefix", substring("digest", 1, prefix_bytes))

    rule = concat("host", "path")
    precedence_key = struct(
        length(rule).alias("length"),
        length("host").alias("host_length"),
        "verdict",
        rule.alias("rule"),
        "digest",
    )
    buckets = (
        add_hash_columns(rules)
        .groupBy("prefix")
        .agg(collect_set(precedence_key).alias("rules"))
    )
    candidates = join_keys(
        add_hash_columns(lookup_keys), checkpoint_dataframe(buckets), "inner", ["stem"]
    )
    digest_matches = F.filter(
        "rules", lambda candidate: candidate["digest"] == col("digest")
    )
    matches = candidates.select("stem", explode(digest_matches).alias("fit"))
    best_matches = matches.groupBy("stem").agg(F.max("fit").alias("fit"))
    return best_matches.select("stem", "fit.rule", "fit.verdict")
