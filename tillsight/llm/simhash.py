"""Near-duplicate detection with SimHash, using an index of deletion variants of the fingerprints.

Fingerprints are split into ``d // 2 + 1`` segments, so any two within Hamming distance ``d`` have a segment that
differs in at most one bit. Each segment is indexed once per bit, with that bit as a wildcard. Near duplicates
then share a variant, and an equi-join on the variants, followed by a distance check, finds every matching pair.

Fingerprints are deduplicated before indexing. Oversized buckets are split, without losing any pairs, by
recursively indexing the bits outside their segment.
"""

import functools
from collections.abc import Iterator
from itertools import count, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.batches import rebatch_by_key
from tillsight.llm.components import find_roots, smallest_reachable
from tillsight.llm.frames import lookup, materialize, text_bytes, with_batch_columns
from tillsight.operators.relational import computed

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
CROWD = 256
SHINGLES_AT_ONCE = 1 << 15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise strict majority of the XXH64 hashes of a text's shingles, as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle is treated as a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, num_shingles, SHINGLES_AT_ONCE):
        shifted = (
            words[start + shift : start + shift + SHINGLES_AT_ONCE]
            for shift in range(width)
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)),
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a ``fingerprint`` column (long) with the :func:`simhash` of each text."""

    def compute_fingerprints(texts: pa.Array) -> list:
        return [[simhash(text, shingle_words) for text in texts.to_pylist()]]

    return with_batch_columns(
        docs, text_bytes(), "fingerprint long", compute_fingerprints
    )


def _extract_bits(value: Column, low: int, high: int) -> Column:
    return (
        value
        if high - low == BITS
        else F.shiftrightunsigned(value, low).bitwiseAND((1 << (high - low)) - 1)
    )


def _split_segments(entries: DataFrame, width: int, num_segments: int) -> DataFrame:
    """Split the ``width`` bits of ``rest`` into one row per segment. The new ``rest`` holds the remaining bits."""
    rest = F.col("rest")
    segments = [
        F.struct(
            F.xxhash64("bucket", F.lit(low)).alias("bucket"),
            _extract_bits(rest, low, high).alias("segment"),
            F.lit(high - low).alias("width"),
            _extract_bits(rest, 0, low)
            .bitwiseOR(F.shiftleft(_extract_bits(rest, high, width), low))
            .alias("rest"),
        )
        for low, high in pairwise(
            width * i // num_segments for i in range(num_segments + 1)
        )
    ]
    return entries.select("fingerprint", F.inline(F.array(*segments)))


def _wildcard_variants(segments: DataFrame) -> DataFrame:
    """Explode each segment into one row per bit, bucketed by the segment with that bit as a wildcard."""
    exploded = segments.withColumn(
        "wildcard", F.expr("explode(sequence(0, width - 1))")
    )
    return exploded.withColumn(
        "bucket",
        F.expr("xxhash64(bucket, wildcard, segment | shiftleft(1L, wildcard))"),
    )


def _build_index(fingerprints: DataFrame, max_distance: int, crowd: int) -> DataFrame:
    """Build buckets of at most ``2 * crowd`` fingerprints, such that any pair within ``max_distance`` shares one."""
    num_segments = max_distance // 2 + 1
    entries = fingerprints.selectExpr(
        "fingerprint", "0L AS bucket", "fingerprint AS rest"
    )
    width = BITS
    levels = []
    while True:
        segments = _split_segments(entries, width, num_segments)
        variants = _wildcard_variants(segments).select("bucket", "fingerprint", "rest")
        width -= width // num_segments
        hot_segments = (
            segments.groupBy("bucket", "segment", "width")
            .count()
            .filter(F.col("count") > crowd)
        )
        hot_buckets = computed(
            _wildcard_variants(hot_segments)
            .select("bucket", F.lit(True).alias("crowded"))
            .distinct()
        )
        if width < num_segments or hot_buckets.isEmpty():
            return functools.reduce(DataFrame.union, levels, variants).drop("rest")
        flagged = lookup(variants, hot_buckets, "bucket", ["fingerprint"])
        levels.append(flagged.filter("crowded IS NULL").select(*variants.columns))
        entries = materialize(flagged.filter("crowded"))


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Self-join sorted buckets and yield only a spanning forest of the pairs within ``max_distance``."""
    for batch in rebatch_by_key(batches, "bucket", 8192):
        bucket, fingerprint = (column.to_numpy() for column in batch.columns)
        bits = fingerprint.view(np.uint64)
        left = np.arange(len(batch))
        pairs = []
        for offset in count(1):
            left = left[left + offset < len(batch)]
            left = left[bucket[left] == bucket[left + offset]]
            matches = left[
                np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
            ]
            pairs.append(np.stack([matches, matches + offset]))
            if not len(left):
                break
        rows = np.concatenate(pairs, axis=1).ravel()
        nodes, endpoints = np.unique(fingerprint[rows], return_inverse=True)
        roots = nodes[
            find_roots(*endpoints.reshape(2, len(endpoints) // 2), len(nodes))
        ]
        yield pa.record_batch({"a": nodes, "b": roots, "least": roots}).filter(
            nodes != roots
        )


def _group_linked_fingerprints(
    distinct: DataFrame, max_distance: int, crowd: int
) -> DataFrame:
    """Return ``fingerprint, group`` for distinct fingerprints with a match. ``group`` is the component's minimum."""
    buckets = (
        _build_index(distinct, max_distance, crowd)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    edges = buckets.mapInArrow(
        functools.partial(_verify_candidates, max_distance=max_distance),
        "a long, b long, least long",
    )
    return smallest_reachable(edges).toDF("fingerprint", "group")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    crowd: int = CROWD,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` per row, labelling connected components by their minimum id.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. All texts without words form
    one group. Duplicate rows are preserved. Rows with a null id are matched normally, and a group of only such
    rows has a null ``component_id``. ``crowd`` limits bucket size and does not affect the result.
    """
    fingerprints = materialize(
        with_fingerprint(docs, shingle_words).select(
            F.col("doc_id").cast("long"), "fingerprint"
        )
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("own"))
    )
    matched = materialize(
        distinct.join(
            _group_linked_fingerprints(distinct, max_distance, crowd), "fingerprint"
        )
    )
    labelled = lookup(
        matched,
        matched.groupBy("group").agg(F.min("own").alias("reached")),
        "group",
        ["fingerprint"],
    )
    groups = distinct.join(
        labelled.select("fingerprint", "reached"), "fingerprint", "left"
    )
    groups = groups.selectExpr("fingerprint", "nvl(reached, own) AS component_id")
    return lookup(fingerprints, groups, "fingerprint", ["doc_id"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    crowd: int = CROWD,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, preserving all columns.

    Grouping uses only the text, so unrelated texts that share an id are all kept. A row with a null id is kept
    only if all ids in its group are null. Ties are broken by text hash, then by the other columns.
    """
    row_key = {
        "nameless": F.isnull("doc_id"),
        "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
        "tag": F.xxhash64(text_bytes()),
    }
    key_columns = [value.alias(name) for name, value in row_key.items()]
    fingerprints = with_fingerprint(
        docs.select(F.struct(*key_columns).alias("first"), "text"), shingle_words
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("first").alias("first"))
    )
    grouped = distinct.join(
        _group_linked_fingerprints(distinct, max_distance, crowd), "fingerprint", "left"
    )
    canonical_keys = (
        grouped.groupBy(F.coalesce("group", "fingerprint"))
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )
    # Rank before the join so each task can drop its local duplicate rows ahead of the only shuffle of text.
    rows = docs.select(*key_columns, F.struct("*").alias("row"))
    tiebreaker = F.to_json(F.col("row").withField("text", F.isnull("row.text")))
    ranked = rows.withColumn(
        "place", F.row_number().over(Window.partitionBy(*row_key).orderBy(tiebreaker))
    )
    return (
        ranked.filter("place = 1").join(canonical_keys, list(row_key)).select("row.*")
    )
