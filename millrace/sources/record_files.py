"""Read JSON record files of any layout and size, splitting each file across multiple tasks.

The text is split into fragments at every opening brace, which Spark can do from any file offset. A
brace starts a record if it is outside strings and other objects. Each fragment's effect on that
parser state is computed for any starting state, so prefix sums can locate the records: first within
blocks of adjacent fragments, then over the block totals of each file, which also gives the record
positions. Each block is then split into records within its partition. Only the partial records at
its two boundaries are shuffled for reassembly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, collect_list, expr, sort_array, struct

from millrace.functions.sqltext import alias_expressions, quoted, when
from millrace.functions.values import RAW, error_message
from millrace.operators.outcomes import ITEM, Counters, Verdict, validate_choice
from millrace.operators.parsing import parse_records
from millrace.operators.skew import join_keys
from millrace.session import checkpoint_dataframe

# Maximum text size of a block, excluding its first fragment. A block never spans Arrow batches.
BLOCK_BYTES = 2**20

_BLOCK_SCHEMA = (
    "file string, file_size long, split long, place long,"
    " bytes long, quotes long, step0 long, step1 long, begins0 long, begins1 long,"
    " least0 long, least1 long, texts array<string>, begins_in array<long>"
)
_BLOCK_KEY = ("file", "split", "place")
# A file's first fragment has no leading brace but is counted as if it did, so depth starts at -1.
_INITIAL_STATE = -2
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_PRECEDING_BLOCKS_WINDOW = (
    f"OVER (PARTITION BY file ORDER BY split, place {_PRECEDING_ROWS_FRAME})"
)
_NON_DELIMITER_PATTERN = quoted(r'(?s)\\.?|[^"}\\]++')
_COMPRESSED_FILE_PATTERN = quoted(r"\.(?:gz|bz2|zst|zstd|deflate|lz4|snappy)\z")
# Valid record separators: a comma, or an optional array end, empty arrays and an array start.
_RECORD_SEPARATOR_PATTERN = quoted(r"\A(?:,|\]?(?:\[\])*+\[?)\z")
_MALFORMED_ERROR = error_message(
    "unreadable", "the file is malformed or holds more than records"
)


def read_record_files(
    spark: SparkSession,
    path: str,
    *,
    file_column: str = "file_name",
    position: str = "file_pos",
    on_error: str = "FAIL",
    counters: Counters | None = None,
    report: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Read files containing JSON records, arrays of records or both, regardless of line breaks.

    ``file_column`` and ``position`` together define the input order. A file that is malformed or
    contains anything else is rejected entirely. Only individual records must fit in memory. The
    text is checkpointed twice, so ``read_json_lines`` is cheaper when the input allows it.

    Args:
        on_error: How to handle a rejected file: FAIL, SKIP it, or KEEP one row with a null position.
        counters: Counters for the input files and the records they produce.
        report: Callback that receives one row per file that has records or is rejected, with
            ``file_column``, the ``processed`` record count and the ``refused`` flag. Requires no
            extra pass over the records.
    """
    on_error = validate_choice("on_error", on_error, "FAIL", "SKIP", "KEEP")
    blocks = checkpoint_dataframe(_pack_blocks(_read_fragments(spark, path)))
    states = checkpoint_dataframe(_compute_block_states(blocks))
    blocks = join_keys(
        blocks, states.where("balanced").drop("balanced"), "inner", ["place"]
    )
    records = checkpoint_dataframe(
        _extract_records(
            _extract_inner_records(blocks).union(_assemble_boundary_records(blocks))
        )
    )
    files = checkpoint_dataframe(_validate_files(states, records))

    verdict = Verdict(
        when("NOT sound", _MALFORMED_ERROR), on_error, size="IF(sound, records, 0)"
    )
    counted_files = verdict.counted(files, counters)
    if report:
        metrics = {
            file_column: "file",
            "processed": verdict.size,
            "refused": verdict.failed,
        }
        report(
            counted_files.selectExpr(*alias_expressions(metrics)).where(
                "processed > 0 OR refused"
            )
        )
    placeholder_columns = {file_column: "file", position: "bigint(NULL)", RAW: ITEM}
    placeholder_items = when(verdict.failed, "array(CAST(NULL AS VARIANT))")
    error_rows = verdict.explode(counted_files, placeholder_items, placeholder_columns)
    rejected_files = files.where("NOT sound").select("file")
    valid_records = join_keys(
        records.where("pos >= 0"), rejected_files, "left_anti", ["pos"]
    )
    columns = {file_column: "file", position: "pos", RAW: RAW}
    return valid_records.selectExpr(*alias_expressions(columns)).union(error_rows)


def _read_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Read the text between opening braces and compute each fragment's effect on parser state.

    ``quotes`` counts the fragment's string delimiters. ``step0`` is its change in nesting depth if
    it starts outside a string, and ``step1`` if it starts inside one.
    """
    text_df = spark.read.text(path, lineSep="{", recursiveFileLookup=True)
    fragments = text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_size",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value AS text",
        f"regexp_replace(value, {_NON_DELIMITER_PATTERN}, '') AS marks",
    )
    closing_braces = "length(replace(marks, '\"'))"
    unquoted_braces = """length(regexp_replace(marks, '"}*"?', ''))"""
    return fragments.selectExpr(
        "* EXCEPT (marks)",
        "octet_length(text) + 1 AS bytes",
        f"length(marks) - {closing_braces} AS quotes",
        f"1 - {unquoted_braces} AS step0",
        f"{unquoted_braces} - {closing_braces} AS step1",
    )


def _pack_blocks(fragments: DataFrame) -> DataFrame:
    """Pack adjacent fragments into one row per block and sum their metrics, without a shuffle.

    For each fragment in ``texts``, ``begins_in`` holds the state the block must start in for that
    fragment to begin a record. State is encoded as twice the depth, plus one inside a string.

    After the first fragment, only the outermost ones can begin records. If the block starts outside
    a string, there are ``begins0`` of those, and they require the starting state ``least0``. From a
    lower state the block would close more objects than are open. ``begins1`` and ``least1`` are the
    equivalents for a block that starts inside a string.
    """

    def pack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        split, size, quotes, step0, step1 = (
            batch[name].to_numpy().astype(np.int64)
            for name in ("split", "bytes", "quotes", "step0", "step1")
        )
        file_ids = batch["file"].dictionary_encode().indices.to_numpy()
        is_first = np.r_[
            True, np.diff([file_ids, split, size.cumsum() // BLOCK_BYTES]).any(axis=0)
        ]
        block_starts = np.flatnonzero(is_first)
        block_ids = is_first.cumsum() - 1
        row_block_starts = block_starts[block_ids]

        def exclusive_cumsum(values: np.ndarray) -> np.ndarray:
            sums = values.cumsum() - values
            return sums - sums[row_block_starts]

        quote_parity = exclusive_cumsum(quotes) % 2
        step0, step1 = np.where(quote_parity, step1, step0), np.where(
            quote_parity, step0, step1
        )
        begins_in = quote_parity - 2 * np.where(
            quote_parity, exclusive_cumsum(step1), exclusive_cumsum(step0)
        )

        offsets = pa.array(np.r_[block_starts, len(batch)], pa.int32())
        keys = {
            name: batch[name].take(block_starts)
            for name in ("file", "file_size", "split", "place")
        }
        metrics = {"bytes": size, "quotes": quotes, "step0": step0, "step1": step1}
        min_states = {}
        for in_string in (0, 1):
            is_candidate = (quote_parity == in_string) & ~is_first
            state = np.maximum.reduceat(
                np.where(is_candidate, begins_in, _INITIAL_STATE), block_starts
            )
            min_states[f"least{in_string}"] = state
            metrics[f"begins{in_string}"] = is_candidate & (
                begins_in == state[block_ids]
            )
        totals = {
            name: np.add.reduceat(values, block_starts)
            for name, values in metrics.items()
        }
        fragment_columns = {"texts": batch["text"], "begins_in": pa.array(begins_in)}
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in fragment_columns.items()
        }
        return pa.record_batch(keys | totals | min_states | list_columns)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pack_batch(batch) for batch in batches if len(batch))

    return fragments.mapInArrow(pack_partition, _BLOCK_SCHEMA)


def _compute_block_states(blocks: DataFrame) -> DataFrame:
    """Compute each block's starting state and whether its file has balanced braces and quotes.

    ``begins`` counts the records that start in the block, and ``earlier`` those that start before it.
    """
    in_string = f"zeroifnull(sum(quotes) {_PRECEDING_BLOCKS_WINDOW}) % 2 = 1 AS quoted"
    totals = blocks.selectExpr("* EXCEPT (texts, begins_in)", in_string)
    depth_delta = "IF(quoted, step1, step0)"
    file_window = "OVER (PARTITION BY file)"
    state = f"{_INITIAL_STATE} + 2 * zeroifnull(sum({depth_delta}) {_PRECEDING_BLOCKS_WINDOW}) + int(quoted) AS state"
    min_state = "IF(quoted, least1, least0)"
    record_count = (
        f"int(state = 0) + IF(state = {min_state}, IF(quoted, begins1, begins0), 0)"
    )
    is_balanced = (
        f"sum({depth_delta}) {file_window} = 1 AND sum(quotes) {file_window} % 2 = 0"
    )
    # The reader emits no fragment for a trailing opening brace, so detect it from the file size.
    is_truncated = f"sum(bytes) {file_window} = file_size AND NOT file RLIKE {_COMPRESSED_FILE_PATTERN}"
    return totals.selectExpr("*", state).selectExpr(
        *_BLOCK_KEY,
        "state",
        f"{record_count} AS begins",
        f"zeroifnull(sum({record_count}) {_PRECEDING_BLOCKS_WINDOW}) AS earlier",
        f"{is_balanced} AND bool_and(state >= {min_state}) {file_window} AND NOT ({is_truncated}) AS balanced",
    )


def _split_blocks(blocks: DataFrame) -> DataFrame:
    """Split each block at record starts. ``part`` 0 is the ``text`` before the first start."""
    # Fragments contain no opening braces, so the '{+' and '{-' markers cannot collide with content.
    add_marker = "(text, wanted) -> concat(IF(wanted = state, '{+', '{-'), text)"
    parts = (
        f"split(array_join(zip_with(texts, begins_in, {add_marker}), ''), '[{{][+]')"
    )
    exploded = blocks.selectExpr("*", f"posexplode({parts}) AS (part, text)")
    return exploded.withColumn("text", expr("replace(text, '{-', '{')"))


def _extract_inner_records(blocks: DataFrame) -> DataFrame:
    """Extract the text of each record that starts in the same block as the next record."""
    parts = _split_blocks(blocks.where("begins > 1")).where(
        "part > 0 AND part < begins"
    )
    return parts.selectExpr("file", "earlier + part - 1 AS pos", "text")


def _assemble_boundary_records(blocks: DataFrame) -> DataFrame:
    """Reassemble records at block boundaries from each block's leading and trailing fragments."""
    head_length = "int(array_position(begins_in, state)) - 1"
    tail_length = "int(array_position(reverse(begins_in), state))"

    def slice_boundaries(column: str) -> str:
        head_and_tail = f"concat(slice({column}, 1, {head_length}), slice({column}, -{tail_length}, {tail_length}))"
        return f"IF(begins > 1, {head_and_tail}, {column}) AS {column}"

    blocks = blocks.selectExpr(
        "* EXCEPT (texts, begins_in)",
        slice_boundaries("texts"),
        slice_boundaries("begins_in"),
    )
    parts = _split_blocks(blocks).selectExpr(
        "*", "earlier + IF(part = 0, 0, begins) - 1 AS pos"
    )
    sorted_texts = sort_array(collect_list(struct("split", "place", "text")))["text"]
    return parts.groupBy("file", "pos").agg(array_join(sorted_texts, "").alias("text"))


def _extract_records(texts: DataFrame) -> DataFrame:
    """Parse the record at each ``pos`` and store its trailing separator in ``glue``.

    Position -1 holds the separator before the first record.
    """
    # The leading separator starts with the synthetic brace added to the file's first fragment.
    separator = "IF(pos < 0, substr(text, 2), substring_index(text, '}', -1))"
    texts = texts.selectExpr(
        "file",
        "pos",
        f"translate({separator}, ' \\t\\r\\n', '') AS glue",
        f"concat('{{', left(text, length(text) - length({separator}))) AS text",
    )
    return parse_records(texts, "text", on_error="KEEP")


def _validate_files(states: DataFrame, records: DataFrame) -> DataFrame:
    """Return each file's record count (``records``) and whether it is valid (``sound``)."""

    def build_array_checksum(bracket_pattern: str, pos: str) -> str:
        return f"bit_xor(IF(glue = ',' OR glue LIKE '{bracket_pattern}', xxhash64({pos}), 0))"

    # The separators on both sides of each record must agree on whether it is inside an array.
    separators_match = (
        f"{build_array_checksum(']%', 'pos')} = {build_array_checksum('%[', 'pos + 1')}"
    )
    is_parseable = f"bool_and((pos < 0 OR {RAW} IS NOT NULL) AND glue RLIKE {_RECORD_SEPARATOR_PATTERN})"
    aggregations = {
        "sound": f"{is_parseable} AND {separators_match}",
        "records": "max(pos) + 1",
    }
    parsed_files = records.groupBy("file").agg(
        *map(expr, alias_expressions(aggregations))
    )
    unbalanced_files = states.where("NOT balanced").select("file").distinct()
    return parsed_files.union(unbalanced_files.selectExpr("file", "false", "0L"))
