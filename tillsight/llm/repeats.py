"""Exact substring deduplication of a corpus, using a depth-limited radix sort of its suffixes.

A *window* is the first ``window`` bytes of a suffix. An MSD radix sort orders suffixes only to that depth, so
the groups that are still equal after the last pass are exactly the duplicate windows.

Shuffling one row per suffix would inflate the corpus hundreds of times, so suffixes are partitioned in bulk:

1. Every window has an *anchor*, a content-defined position (minimizer). The bytes starting there determine its
   bucket, so equal windows share a bucket. Adjacent windows usually share an anchor and form one *piece*.
2. Bucket sizes are computed from piece positions alone. Content is fetched only for pieces in non-singleton
   buckets, and is deduplicated within each batch before the shuffle.
3. Each task sorts the suffixes of its buckets. Hashes are used only for partitioning; equality compares bytes.
4. An oversized bucket is salted and sorted in parts. Each part's distinct windows go on to another pass, as
   smaller pieces with longer bucket keys, until no bucket is oversized.

Word-level deduplication runs the same sort on texts in which every word is replaced by a fixed-width code.
"""

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillsight.llm.batches import (
    make_batch,
    flatten_bytes,
    find_masked_runs,
    concat_ranges,
    run_starts,
    iter_slices,
    rebatch_by_key,
)
from tillsight.llm.frames import (
    salt_by_group_size,
    materialize,
    text_bytes,
    with_batch_columns,
    with_group_size,
)

WINDOW_BYTES = 400
PASSAGE_WORDS = 51
WORD_CODE_BYTES = 4
PIECES_PER_PART = 512
RADIX_DIGIT_BYTES = 8
ANCHOR_BYTES = 32
WINDOW_BATCH_SIZE = 1 << 16
REFINEMENT_FACTOR = 8

# A piece is ``windows`` consecutive windows from byte ``start`` of a document, with their anchor at offset
# ``anchor`` from there. A null bucket marks a resolved piece: all of its windows are known duplicates.
PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "tag": pa.int64(),
        "start": pa.int32(),
        "windows": pa.int32(),
        "anchor": pa.int32(),
        "bucket": pa.int64(),
        "content": pa.binary(),
    }
)
SIZED_PIECE_SCHEMA = PIECE_SCHEMA.append(pa.field("size", pa.int64()))
DOCUMENT_KEY = ["doc_id", "tag"]
POSITION_KEY = [*DOCUMENT_KEY, "start"]

_WORD_BYTE_MASK = bytes(not bytes([value]).isspace() for value in range(256))


def _anchor_search_width(window: int) -> int:
    """Return the number of candidate anchor positions, reserving a quarter of the window for the bucket key."""
    return window - max(window // 4, 1) + 1


def _hash_bucket(key_bytes: bytes, band: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(key_bytes, band) >> 1


def _encode_words(text: bytes) -> bytes:
    """Encode each word as a hash of ``WORD_CODE_BYTES`` bytes, dropping whitespace."""
    return b"".join(map(xxhash.xxh32_digest, text.split()))


def _find_anchors(text: bytes, window: int) -> np.ndarray:
    """Return each window's anchor: the candidate position whose following bytes have the minimum hash."""
    search_width = _anchor_search_width(window)
    hashes = np.frombuffer(text, np.uint8).astype(np.uint32)
    width = 1
    while 2 * width <= min(ANCHOR_BYTES, window - search_width + 1):
        hashes = (hashes[:-width] * np.uint32(0x9E3779B1 + 2 * width)) ^ (
            hashes[width:] * np.uint32(0x85EBCA6B)
        )
        width *= 2
    rolling_min = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    covered = 1
    while covered < search_width:
        step = min(covered, search_width - covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered += step
    return rolling_min[: len(text) - window + 1] & (1 << 31) - 1


def _split_into_pieces(text: bytes, window: int) -> Iterator[tuple]:
    """Yield ``(start, windows, anchor, bucket)`` per piece. Duplicates within a block are resolved immediately."""
    for block_start in range(0, len(text) - window + 1, WINDOW_BATCH_SIZE):
        block = text[block_start : block_start + WINDOW_BATCH_SIZE + window - 1]
        anchors = _find_anchors(block, window)
        key_length = window - _anchor_search_width(window) + 1
        starts = run_starts(anchors).tolist()
        seen, is_duplicate = {}, np.zeros(len(anchors), bool)
        for start, end, anchor in zip(
            starts, [*starts[1:], len(anchors)], anchors[starts].tolist()
        ):
            first_start = seen.setdefault(block[start : end + window - 1], start)
            if first_start == start:
                yield block_start + start, end - start, anchor - start, _hash_bucket(
                    block[anchor : anchor + key_length]
                )
            else:
                is_duplicate[start:end] = is_duplicate[
                    first_start : first_start + end - start
                ] = True
        if len(seen) < len(starts):
            yield from (
                (block_start + start, windows, None, None)
                for start, windows in zip(*find_masked_runs(is_duplicate))
            )


def _locate(
    batches: Iterator[pa.RecordBatch], window: int, encode: Callable
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices(batch):
            documents = zip(*chunk.to_pydict().values())
            rows = [
                (*key, *piece)
                for *key, text in documents
                for piece in _split_into_pieces(encode(text), window)
            ]
            if rows:
                yield make_batch(
                    PIECE_SCHEMA, **dict(zip(PIECE_SCHEMA.names, zip(*rows)))
                )


def _to_resolved_batch(pieces: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    return make_batch(
        schema, **{name: pieces[name] for name in [*POSITION_KEY, "windows"]}
    )


def combine_duplicate_pieces(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Keep one piece per distinct content for comparison, and emit all duplicates in the batch as resolved."""
    content_ids = pieces["content"].dictionary_encode().indices.to_numpy()
    _, first_idx, counts = np.unique(content_ids, return_index=True, return_counts=True)
    return pa.concat_batches(
        [
            pieces.take(first_idx),
            _to_resolved_batch(pieces.filter(counts[content_ids] > 1), pieces.schema),
        ]
    )


def _fetch_piece_contents(
    batches: Iterator[pa.RecordBatch], window: int, encode: Callable
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices(batch):
            texts, requested = (
                list(map(encode, chunk["content"].to_pylist())),
                chunk["wanted"].flatten(),
            )
            doc_idx = np.repeat(
                np.arange(len(chunk)), chunk["wanted"].value_lengths().to_numpy()
            )
            locations = zip(
                doc_idx.tolist(),
                requested.field("start").to_pylist(),
                requested.field("windows").to_pylist(),
            )
            pieces = make_batch(
                SIZED_PIECE_SCHEMA,
                content=[
                    texts[row][start : start + windows + window - 1]
                    for row, start, windows in locations
                ],
                **{name: chunk[name].take(doc_idx) for name in DOCUMENT_KEY},
                **{field.name: requested.field(field.name) for field in requested.type},
            )
            yield combine_duplicate_pieces(pieces)


def group_equal_suffixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix-sort the suffixes of ``data`` at the given positions by their first ``depth`` bytes.

    Each pass sorts the groups with a common prefix by their next digit and drops singleton groups.
    Returns the remaining positions in sorted order, and a mask marking the start of each group.
    """
    padded = np.concatenate([data, np.zeros(RADIX_DIGIT_BYTES, np.uint8)])
    digits = np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)
    suffixes, is_group_start = suffixes.copy(), np.arange(len(suffixes)) == 0
    for offset in range(0, depth, RADIX_DIGIT_BYTES):
        digit = digits[offset:][suffixes]
        if depth - offset < RADIX_DIGIT_BYTES:
            digit >>= np.uint64(8 * (RADIX_DIGIT_BYTES - depth + offset))
        splits = np.flatnonzero((digit[1:] != digit[:-1]) & ~is_group_start[1:])
        if offset and not len(splits):
            continue
        bounds = np.append(np.flatnonzero(is_group_start), len(is_group_start))
        split_groups = np.unique(np.searchsorted(bounds, splits, "right") - 1)
        sizes = bounds[split_groups + 1] - bounds[split_groups]
        members = concat_ranges(bounds[split_groups], sizes)
        order = members[np.lexsort((digit[members], np.repeat(split_groups, sizes)))]
        suffixes[members], digit[members] = suffixes[order], digit[order]
        is_group_start[1:] |= digit[1:] != digit[:-1]
        non_singleton = ~(is_group_start & np.append(is_group_start[1:], True))
        suffixes = suffixes[non_singleton]
        is_group_start = is_group_start[non_singleton]
    return suffixes, is_group_start


def _flag_duplicate_windows(
    contents: pa.BinaryArray,
    piece_idx: np.ndarray,
    window_offset: np.ndarray,
    window: int,
) -> tuple:
    """Return batch-local duplicate and first-occurrence masks for the windows at ``(piece_idx, window_offset)``."""
    encoded = contents.dictionary_encode()
    content_ids = encoded.indices.to_numpy()
    _, first_piece, counts = np.unique(
        content_ids, return_index=True, return_counts=True
    )
    data, offsets = flatten_bytes(encoded.dictionary)
    matches, is_group_start = group_equal_suffixes(
        data, concat_ranges(offsets[:-1], np.diff(offsets) - window + 1), window
    )
    is_duplicate = np.repeat(counts > 1, np.diff(offsets))
    seen_before = np.zeros(len(data), bool)
    is_duplicate[matches] = seen_before[matches[~is_group_start]] = True
    position = offsets[content_ids][piece_idx] + window_offset
    return is_duplicate[position], ~seen_before[position] & (
        first_piece[content_ids][piece_idx] == piece_idx
    )


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], window: int, part_size: int, step: int
) -> Iterator[pa.RecordBatch]:
    """Yield resolved runs of windows and, for oversized buckets, next-pass pieces of at most ``step`` windows."""
    for input_batch in rebatch_by_key(batches, "part", PIECES_PER_PART):
        yield _to_resolved_batch(
            input_batch.filter(input_batch["bucket"].is_null()), PIECE_SCHEMA
        )
        if not len(batch := input_batch.filter(input_batch["bucket"].is_valid())):
            continue
        doc_id, tag, start, windows, anchor, size = (
            batch[n].to_numpy() for n in [*POSITION_KEY, "windows", "anchor", "size"]
        )
        piece_idx, offset = np.repeat(np.arange(len(batch)), windows), concat_ranges(
            0, windows
        )
        is_duplicate, is_first = _flag_duplicate_windows(
            batch["content"], piece_idx, offset, window
        )

        run_idx, lengths = find_masked_runs(is_duplicate, piece_idx)
        row = piece_idx[run_idx]
        yield make_batch(
            PIECE_SCHEMA,
            doc_id=doc_id[row],
            tag=tag[row],
            start=start[row] + offset[run_idx],
            windows=lengths,
        )
        if size.max() <= part_size:
            continue

        # Windows whose anchors fall in the same band of ``step`` positions share ``window - step + 1`` bytes.
        band = (anchor[piece_idx] - offset) // step
        run_idx, lengths = find_masked_runs(
            is_first & (size > part_size)[piece_idx], piece_idx, band
        )
        row, offset, band, contents = (
            piece_idx[run_idx],
            offset[run_idx],
            band[run_idx],
            batch["content"].to_pylist(),
        )
        key_start = anchor[row] - band * step
        yield make_batch(
            PIECE_SCHEMA,
            doc_id=doc_id[row],
            tag=tag[row],
            start=start[row] + offset,
            windows=lengths,
            anchor=anchor[row] - offset,
            bucket=[
                _hash_bucket(contents[r][k : k + window - step + 1], b)
                for r, k, b in zip(row, key_start, band.tolist())
            ],
            content=[
                contents[r][s : s + n + window - 1]
                for r, s, n in zip(row, offset, lengths)
            ],
        )


def _find_repeated_runs(
    texts: DataFrame, window: int, part_size: int, encode: Callable = bytes
) -> DataFrame:
    """Return the ``runs`` of duplicate windows in each encoded text that has any. Runs may overlap."""
    schema = from_arrow_schema(PIECE_SCHEMA)
    passes = [
        materialize(
            texts.mapInArrow(
                functools.partial(_locate, window=window, encode=encode), schema
            )
        )
    ]
    sized = with_group_size(
        passes[0].drop("content").where("bucket IS NOT NULL"), "bucket", POSITION_KEY
    )
    requested = F.collect_set(
        F.struct("start", "windows", "anchor", "bucket", "size")
    ).alias("wanted")
    requests = texts.join(
        materialize(sized.where("size > 1").groupBy(*DOCUMENT_KEY).agg(requested)),
        DOCUMENT_KEY,
    )
    fetch = functools.partial(_fetch_piece_contents, window=window, encode=encode)
    pieces = requests.mapInArrow(fetch, from_arrow_schema(SIZED_PIECE_SCHEMA))
    salted_bucket = F.xxhash64("bucket", salt_by_group_size(part_size, POSITION_KEY))
    partition_key = F.when(F.isnull("bucket"), F.xxhash64(*POSITION_KEY)).otherwise(
        salted_bucket
    )
    step = _anchor_search_width(window)
    while True:
        step = -(-step // REFINEMENT_FACTOR)
        keyed = pieces.withColumn("part", partition_key)
        sort = functools.partial(
            _sort_buckets, window=window, part_size=part_size, step=step
        )
        passes.append(
            materialize(
                keyed.repartition("part")
                .sortWithinPartitions("part", *POSITION_KEY)
                .mapInArrow(sort, schema)
            )
        )
        unresolved = passes[-1].where("bucket IS NOT NULL")
        if unresolved.isEmpty():
            break
        pieces = with_group_size(unresolved, "bucket", POSITION_KEY)
    resolved = functools.reduce(DataFrame.union, passes).where("bucket IS NULL")
    return resolved.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(F.struct("start", "windows"))).alias("runs")
    )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them sorted."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _runs_to_byte_spans(runs: list | None, window: int) -> list[tuple[int, int]]:
    return _merge_spans(
        (run["start"], run["start"] + run["windows"] + window - 1) for run in runs or ()
    )


def _word_runs_to_byte_spans(
    text: bytes, runs: list | None, words: int | None
) -> list[tuple[int, int]]:
    """Map runs in the :func:`_encode_words` output to byte spans of the text. Only word-aligned windows count."""
    if not runs:
        return []
    starts = (
        (
            -(-run["start"] // WORD_CODE_BYTES),
            (run["start"] + run["windows"] - 1) // WORD_CODE_BYTES,
        )
        for run in runs
    )
    word_spans = _merge_spans(
        (first, last + words) for first, last in starts if first <= last
    )
    bounds = np.flatnonzero(
        np.diff(
            np.frombuffer(text.translate(_WORD_BYTE_MASK), bool),
            prepend=False,
            append=False,
        )
    )
    return [
        (int(bounds[2 * first]), int(bounds[2 * end - 1])) for first, end in word_spans
    ]


def _slices_outside_spans(text: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def _iter_document_spans(
    documents: pa.StructArray, window: int, words: int | None
) -> Iterator[tuple[bytes, list, list]]:
    """Yield each document's text with the byte spans covered by its ``runs`` and its ``word_runs``."""
    for text, runs, word_runs in zip(
        *(field.to_pylist() for field in documents.flatten())
    ):
        yield text, _runs_to_byte_spans(runs, window), _word_runs_to_byte_spans(
            text, word_runs, words
        )


def _with_runs(
    docs: DataFrame, window: int, part_size: int, words: int | None
) -> DataFrame:
    """Return each document as a ``row`` struct, joined with its ``runs`` and ``word_runs``."""
    if window < 1 or part_size < 2:
        raise ValueError(
            "The window needs at least one byte, and a part at least two pieces."
        )
    if words is not None and words < 1:
        raise ValueError("A passage needs at least one word.")
    # The tag (a text hash) disambiguates duplicate and null ids. Rows with the same text have the same runs.
    key_columns = [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"),
        F.xxhash64(text_bytes()).alias("tag"),
    ]
    texts = docs.select(*key_columns, text_bytes().alias("content"))
    runs = _find_repeated_runs(texts, window, part_size)
    word_runs = (
        _find_repeated_runs(texts, words * WORD_CODE_BYTES, part_size, _encode_words)
        if words
        else runs.limit(0)
    )
    docs_with_runs = docs.select(*key_columns, F.struct("*").alias("row")).join(
        runs, DOCUMENT_KEY, "left"
    )
    return docs_with_runs.join(
        word_runs.withColumnRenamed("runs", "word_runs"), DOCUMENT_KEY, "left"
    ).drop(*DOCUMENT_KEY)


def repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    part_size: int = PIECES_PER_PART,
    words: int | None = None,
) -> DataFrame:
    """Return ``doc_id, spans, kept`` for every row: its maximal repeated byte spans and the bytes outside them.

    A byte is repeated if it lies in a ``window``-byte substring that also occurs elsewhere, in the same row or
    another. All occurrences count, including the first, and substrings never cross document boundaries. Null texts
    and texts shorter than ``window`` have no spans. Duplicate rows match each other, and rows with a null id are
    processed normally. ``part_size`` limits how much is sorted at once and does not affect the result.

    If ``words`` is set, a ``passages`` column is appended: the maximal byte spans covered by repeated sequences of
    that many words, regardless of byte length. Words are split on ASCII whitespace, ignoring its type and amount.
    They are compared by 32-bit hashes, so there are no false negatives, and two sequences that differ in a single
    word collide with a probability of about one in four billion.
    """

    def compute_span_columns(documents: pa.StructArray) -> list:
        doc_spans = _iter_document_spans(documents, window, words)
        return list(
            zip(
                *(
                    (spans, b"".join(_slices_outside_spans(text, spans)), passages)
                    for text, spans, passages in doc_spans
                )
            )
        )

    docs_with_runs = _with_runs(docs.select("doc_id", "text"), window, part_size, words)
    source = F.struct(text_bytes("row.text").alias("content"), "runs", "word_runs")
    schema = "spans {0}, kept binary, passages {0}".format(
        "array<struct<start: long, end: long>>"
    )
    result = with_batch_columns(
        docs_with_runs, source, schema, compute_span_columns
    ).select("row.doc_id", "spans", "kept", "passages")
    return result if words else result.drop("passages")


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    part_size: int = PIECES_PER_PART,
    words: int | None = None,
) -> DataFrame:
    """Remove the spans and passages found by :func:`repeated_spans`, keeping rows even if their text becomes empty.

    A multi-byte character that partly overlaps a span is removed entirely. Texts without repeats are unchanged.
    """

    def remove_spans(text: bytes, spans: list, passages: list) -> str | None:
        merged = _merge_spans(spans + passages)
        return (
            "".join(
                part.decode(errors="ignore")
                for part in _slices_outside_spans(text, merged)
            )
            if merged
            else None
        )

    def deduplicate_batch(documents: pa.StructArray) -> list:
        return [
            [
                remove_spans(*doc_spans)
                for doc_spans in _iter_document_spans(documents, window, words)
            ]
        ]

    affected_text = F.when(
        F.coalesce("runs", "word_runs").isNotNull(), text_bytes("row.text")
    ).otherwise(F.lit(b""))
    source = F.struct(affected_text.alias("content"), "runs", "word_runs")
    result = with_batch_columns(
        _with_runs(docs, window, part_size, words),
        source,
        "remaining string",
        deduplicate_batch,
    )
    return result.select(
        F.col("row").withField("text", F.coalesce("remaining", "row.text")).alias("row")
    ).select("row.*")
