"""Fuzzy text fingerprints using context-triggered piecewise hashing (CTPH).

As in Kornblum (2006), text is split wherever a rolling hash of the last seven bytes falls below a
threshold, on average once per block size. Each piece contributes one signature character, so an
edit changes only the characters of the affected pieces.

A repeated word or line has so few distinct hashes that it would be split at every repetition or not
at all. To avoid this, a context cannot trigger within one block size of its previous occurrence,
and long spans without a trigger are split at local hash minima. Repetitive text is thus represented
proportionally in the signature.

The fingerprint format is ``size:first:second:third``. The size is the smallest power of two that
splits the text into at most 64 pieces, and the signatures use one, two and four times that size.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame

from millrace.llm.batches import map_texts
from millrace.llm.columns import packed, text_of, unpack_columns

BASE64_ALPHABET = (
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
).encode()
MAX_PIECES = 64
NUM_SIGNATURES = 3
CONTEXT_BYTES = 7
# In non-repetitive text, about 1 in 3,000 pieces would exceed this multiple of the block size.
MAX_PIECE_BLOCKS = 8
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# About 1 in 10,000 pairs of unrelated signatures share a substring of this length.
MIN_MATCH_LENGTH = 4


def rolling_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of the context ending at each byte, left-padding the text with zeros."""
    padded = bytes(CONTEXT_BYTES) + text
    contexts = np.ndarray(len(text), "<u8", padded, strides=1) >> np.uint64(8)
    hashes = (contexts + np.uint64(1)) * GOLDEN_RATIO
    return (hashes ^ hashes >> np.uint64(32)) * GOLDEN_RATIO


def _find_trigger_points(
    hashes: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate trigger positions and the largest block size at which each triggers."""
    positions = np.flatnonzero(hashes < 2**64 // block_size)
    values = hashes[positions]
    max_sizes = np.uint64(2**64 - 1) // np.maximum(values, 1)
    order = values.argsort(kind="stable")
    repeats = np.flatnonzero(values[order[1:]] == values[order[:-1]])
    earlier = order[repeats]
    later = order[repeats + 1]
    max_sizes[later] = np.minimum(
        max_sizes[later], (positions[later] - positions[earlier]).astype(np.uint64)
    )
    return positions, max_sizes


def _find_piece_boundaries(
    hashes: np.ndarray, triggers: np.ndarray, block_size: int
) -> list[int]:
    """Return piece boundaries, splitting after each trigger and within oversized spans."""
    boundaries = [0]
    for end in [*(triggers + 1).tolist(), len(hashes)]:
        if end - boundaries[-1] > MAX_PIECE_BLOCKS * block_size:
            while end - boundaries[-1] > 2 * block_size:
                start = boundaries[-1] + block_size - 1
                boundaries.append(
                    start + int(hashes[start : start + block_size].argmin()) + 1
                )
        boundaries.append(end)
    return boundaries


def _compute_signature(text: bytes, boundaries: list[int]) -> bytes:
    """Hash each piece to one signature character.

    Repeated pieces are seeded with their repeat count. Otherwise they would produce runs of one
    character, and unrelated runs would collide in 1 of 64 pairs. The count continues after an edit
    interrupts the run, unless the piece is short enough to recur by chance.
    """
    signature = bytearray()
    repeat_counts = {}
    previous = None
    for start, end in pairwise(boundaries):
        piece, seed = text[start:end], 0
        if piece == previous or (
            repeat_counts and len(piece) > CONTEXT_BYTES and piece in repeat_counts
        ):
            seed = repeat_counts[piece] = repeat_counts.get(piece, 0) + 1
        if piece:
            signature.append(BASE64_ALPHABET[xxhash.xxh32_intdigest(piece, seed) % 64])
        previous = piece
    return bytes(signature)


def piecewise_hash(text: bytes) -> bytes:
    """Compute the fingerprint of a text."""
    hashes, block_size = rolling_hashes(text), 1
    while MAX_PIECES * MAX_PIECE_BLOCKS * block_size < len(text):
        block_size *= 2
    # The last byte always ends a piece, regardless of its hash.
    positions, max_sizes = _find_trigger_points(hashes[:-1], block_size)

    def find_boundaries(block_size: int) -> list[int]:
        return _find_piece_boundaries(
            hashes, positions[max_sizes >= block_size], block_size
        )

    while np.count_nonzero(max_sizes >= block_size) >= MAX_PIECES:
        block_size *= 2
    while len(finest := find_boundaries(block_size)) - 1 > MAX_PIECES:
        block_size *= 2
    coarser = (
        find_boundaries(block_size << level) for level in range(1, NUM_SIGNATURES)
    )
    return b":".join(
        [
            b"%d" % block_size,
            *(
                _compute_signature(text, boundaries)
                for boundaries in (finest, *coarser)
            ),
        ]
    )


def edit_distance(left: bytes, right: bytes) -> int:
    """Compute the Levenshtein distance column by column using bit vectors (Myers, 1999)."""
    char_masks: dict[int, int] = {}
    for index, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << index
    column_mask = (1 << len(left)) - 1
    vert_pos, vert_neg = column_mask, 0
    for char in right:
        equal = char_masks.get(char, 0) | vert_neg
        diag_zero = ((equal & vert_pos) + vert_pos ^ vert_pos) | equal
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & column_mask
        vert_neg = horiz_pos & diag_zero & column_mask
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()


def _signatures_by_block_size(fingerprint: bytes) -> dict[int, bytes]:
    block_size, *signatures = (fingerprint or piecewise_hash(b"")).split(b":")
    return {
        int(block_size) << level: signature
        for level, signature in enumerate(signatures)
    }


def compare(left: bytes, right: bytes) -> float:
    """Return the similarity of two fingerprints; see ``fingerprint_similarity``."""
    left_signatures = _signatures_by_block_size(left)
    right_signatures = _signatures_by_block_size(right)
    if left_signatures == right_signatures:
        return 1.0
    block_size = min(left_signatures.keys() & right_signatures.keys(), default=None)
    if block_size is None:
        return 0.0
    shorter, longer = sorted(
        (left_signatures[block_size], right_signatures[block_size]), key=len
    )
    match_length = min(MIN_MATCH_LENGTH, (len(shorter) + 1) // 2)
    if not any(
        shorter[i : i + match_length] in longer
        for i in range(len(shorter) - match_length + 1)
    ):
        return 0.0
    return 1 - edit_distance(longer, shorter) / len(longer)


def fingerprint(text: Column) -> Column:
    """Fingerprint the full text. Null is treated as empty text, which hashes to ``1:::``."""
    return map_texts(partial(map, piecewise_hash), "string", text)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return fingerprint similarity from 0 to 1, treating null as the empty text's fingerprint.

    Similarity is ``1 - edit distance / longer signature length`` at the smallest common block size.
    It is 0 if there is no common block size or no sufficiently long common substring.
    """
    return map_texts(partial(map, compare), "double", left, right)


def compare_versions(
    docs: DataFrame, version_columns: Iterable[str], text_column: str = "text"
) -> DataFrame:
    """Compare each row's text with the other versions stored in ``version_columns``.

    Adds ``fingerprint`` and, for each version column, ``<name>_fingerprint`` and the similarity
    score ``near_<name>``. Null is treated as empty text, and texts are never truncated. Duplicate
    rows are preserved, empty input gives empty output, and new columns overwrite any with the same
    name. No shuffle is needed.
    """
    version_columns = list(version_columns)
    output_types = {"fingerprint": "string"}
    for name in version_columns:
        output_types |= {f"{name}_fingerprint": "string", f"near_{name}": "double"}

    def hash_and_compare(*columns: Iterator[bytes]) -> Iterator[tuple]:
        for texts in zip(*columns):
            base_hash, *version_hashes = map(piecewise_hash, texts)
            yield base_hash, *(
                value
                for other in version_hashes
                for value in (other, compare(base_hash, other))
            )

    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in output_types.items()
    )
    df = packed(
        docs,
        found=map_texts(
            hash_and_compare, schema, *map(text_of, [text_column, *version_columns])
        ),
    )
    return unpack_columns(df.select("row", "found.*"), *output_types)
