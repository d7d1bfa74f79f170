"""Fuzzy document fingerprints using context-triggered piecewise hashing (CTPH).

A rolling hash over the last seven bytes ends a chunk about once per *block size* bytes, and each chunk hashes to one
signature character. Boundaries depend only on nearby bytes, so an edit changes only the characters around it.
Fingerprints have the form ``block size:signature:signature at twice the size`` and can be compared without the text.

A *trigger* is a seven-byte window that can end a chunk. A trigger in a frequently repeated word or line would dominate
the signature, so those occurring more than ``COMMON_TRIGGER_THRESHOLD`` times are downsampled evenly across the text.
"""

import functools
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.frames import text_bytes, with_batch_columns

ROLLING_WINDOW_BYTES = 7
MIN_BLOCK_SIZE = 3
SIGNATURE_LENGTH = 64
COMMON_TRIGGER_THRESHOLD = 16
MIN_COMMON_SUBSTRING = 5
HASH_BATCH_BYTES = 1 << 20
BASE64_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def _rolling_hashes(text: bytes) -> np.ndarray:
    """Return a 32-bit hash of the ``ROLLING_WINDOW_BYTES``-byte window ending at each byte."""
    windows = np.ndarray(len(text), "<u8", bytes(7) + text, strides=1)
    hashes = np.empty(len(text), np.uint32)
    for start in range(0, len(text), HASH_BATCH_BYTES):
        mixed = (
            windows[start : start + HASH_BATCH_BYTES] >> 8 * (8 - ROLLING_WINDOW_BYTES)
        ) * np.uint64(0x9E3779B97F4A7C15)
        hashes[start : start + HASH_BATCH_BYTES] = (mixed ^ mixed >> 29) * np.uint64(
            0xBF58476D1CE4E5B9
        ) >> 32
    return hashes


def _find_trigger_points(hashes: np.ndarray, block_size: int) -> np.ndarray:
    return np.flatnonzero(hashes[:-1] < 2**32 // block_size)


def _iter_chunks(
    text: bytes, hashes: np.ndarray, spacing: int, block_size: int
) -> Iterator[bytes]:
    """Yield each chunk as the concatenation of its distinct segments. A segment runs from one trigger to the next.

    An ``n``-byte segment with a common trigger ends its chunk at a rate of only ``n / spacing``. The decision
    depends on the segment's content and occurrence count so far, not on its position in the text.
    """
    positions = _find_trigger_points(hashes, block_size)
    triggers = hashes[positions].tolist()
    bounds = [0, *(positions + 1).tolist()]
    trigger_counts = Counter(triggers)
    bytes_seen = {}
    segments = {}
    for trigger, (start, end) in zip(triggers, pairwise(bounds)):
        segments[segment := text[start:end]] = None
        if trigger_counts[trigger] > COMMON_TRIGGER_THRESHOLD:
            digest = xxhash.xxh3_64_intdigest(segment)
            bytes_seen[digest] = bytes_seen.get(digest, 0) + len(segment)
            if (digest + bytes_seen[digest]) % spacing >= len(segment):
                continue
        yield b"".join(segments)
        segments = {}
    yield b"".join([*segments, text[bounds[-1] :]])


def _compute_signature(
    text: bytes, hashes: np.ndarray, suited_size: int, block_size: int
) -> str:
    """Hash each chunk to a character. Common triggers add about one per ``suited_size`` bytes, even for small blocks."""
    chunks = (
        _iter_chunks(text, hashes, max(suited_size, block_size), block_size)
        if text
        else ()
    )
    return "".join(
        [
            BASE64_ALPHABET[xxhash.xxh3_64_intdigest(chunk, block_size) & 63]
            for chunk in chunks
        ]
    )


def fingerprint(text: bytes) -> str:
    """Compute a fingerprint, choosing the block size from the text length and reducing it if triggers are sparse."""
    hashes = _rolling_hashes(text)
    block_size = MIN_BLOCK_SIZE
    while block_size * SIGNATURE_LENGTH < len(text):
        block_size *= 2
    signature = functools.partial(_compute_signature, text, hashes, block_size)
    while (
        block_size > MIN_BLOCK_SIZE
        and len(_find_trigger_points(hashes, block_size)) + 1 < SIGNATURE_LENGTH // 4
    ):
        block_size //= 2
    return f"{block_size}:{signature(block_size)}:{signature(2 * block_size)}"


def edit_distance(left: str, right: str) -> int:
    """Return the insertion/deletion edit distance, using bit-parallel LCS to compute one DP row per step."""
    char_masks = {}
    for position, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for char in right:
        matches = unmatched & char_masks.get(char, 0)
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(right) - len(left) + 2 * unmatched.bit_count()


def _parse_signatures(fingerprint_text: str) -> dict[int, str]:
    block_size, fine, coarse = fingerprint_text.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def likeness(left: str | None, right: str | None) -> float | None:
    """Return the similarity of two fingerprints, from 0 to 1 (identical), or None if either is None.

    Signatures with the same block size are compared by edit distance if they share a substring of at least
    ``MIN_COMMON_SUBSTRING`` characters, which unrelated ones almost never do. Block sizes over 2x apart score 0.
    """
    if left is None or right is None:
        return None
    if left == right:
        return 1.0
    left_sigs = _parse_signatures(left)
    right_sigs = _parse_signatures(right)
    best_score = 0.0
    for a, b in (
        (left_sigs[size], right_sigs[size])
        for size in left_sigs.keys() & right_sigs.keys()
    ):
        if any(
            a[start : start + MIN_COMMON_SUBSTRING] in b
            for start in range(len(a) - MIN_COMMON_SUBSTRING + 1)
        ):
            best_score = max(best_score, 1 - edit_distance(a, b) / (len(a) + len(b)))
    return best_score


def with_fingerprint(
    docs: DataFrame, text: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add a column with the :func:`fingerprint` of each row's full text. Null and empty texts produce ``3::``."""

    def compute_fingerprints(texts: pa.Array) -> list:
        return [list(map(fingerprint, texts.to_pylist()))]

    return with_batch_columns(
        docs, text_bytes(text), f"{output_col} string", compute_fingerprints
    )


def with_similarity(df: DataFrame, base_col: str, **other_cols: str) -> DataFrame:
    """For each ``output=column`` keyword, add ``output`` as the :func:`likeness` of ``base_col`` and ``column``."""

    def compute_similarities(batch: pa.StructArray) -> list:
        base_values, *other_values = (column.to_pylist() for column in batch.flatten())
        return [list(map(likeness, base_values, column)) for column in other_values]

    source = F.struct(
        *(
            F.col(name).alias(f"side_{n}")
            for n, name in enumerate([base_col, *other_cols.values()])
        )
    )
    return with_batch_columns(
        df,
        source,
        ", ".join(f"{name} double" for name in other_cols),
        compute_similarities,
    )
