"""Array helpers for the code that runs on Arrow batches inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20


def iter_slices(
    batch: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    """The batch in order, in parts of at most ``SLICE_BYTES`` or one row, which bounds working memory."""
    if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
        yield from iter_slices(batch.slice(0, len(batch) // 2))
        yield from iter_slices(batch.slice(len(batch) // 2))
    elif len(batch):
        yield batch


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """The positions at which a run of rows that are equal in all keys begins."""
    begins = np.zeros(len(keys[0]), bool)
    begins[:1] = True
    for key in keys:
        begins[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(begins)


def find_masked_runs(
    marked: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of marked rows, also cut wherever a key changes."""
    starts = run_starts(marked, *keys)
    lengths = np.diff(starts, append=len(marked))
    return starts[marked[starts]], lengths[marked[starts]]


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for every pair, concatenated."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The Arrow offsets of consecutive values with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def flatten_bytes(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values, without a copy, and the offsets that delimit the values in them."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_utf8(values: pa.BinaryArray) -> pa.StringArray:
    """The bytes as UTF-8, with a replacement character wherever they are not valid."""
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in values.to_pylist()],
            pa.string(),
        )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Batches sorted by ``key``, cut again to about ``rows`` rows without dividing the rows of a key."""
    held = None
    for batch in filter(len, batches):
        held = batch if held is None else pa.concat_batches([held, batch])
        starts = run_starts(held[key].to_numpy())
        cuts = np.union1d(
            starts[np.searchsorted(starts, np.arange(0, starts[-1], rows))], starts[-1:]
        )
        for first, end in pairwise(cuts):
            yield held.slice(first, end - first)
        held = held.slice(starts[-1])
    if held is not None:
        yield held


def make_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """A batch from arrays or lists. The columns of ``schema`` that are not given are null."""
    rows = len(next(iter(columns.values())))
    arrays = [
        (
            pa.array(columns[f.name], f.type)
            if f.name in columns
            else pa.nulls(rows, f.type)
        )
        for f in schema
    ]
    return pa.record_batch(arrays, schema=schema)
