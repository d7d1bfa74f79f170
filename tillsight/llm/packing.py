"""Pack tokenized documents into training sequences using Sum-of-Squares online bin packing.

Each task tokenizes and packs its own partition, without a shuffle. It tracks the number of open sequences
at each fill level and places each document to minimize the sum of the squared counts. This keeps gaps of
nearly every size available, so most sequences are filled exactly without splitting documents.
"""

import functools
from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillsight.llm.batches import make_batch, iter_slices
from tillsight.llm.bpe import BpeTokenizer
from tillsight.llm.frames import text_bytes

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1
MAX_OPEN_SEQUENCES = 4096
MIN_SPLIT_TOKENS = 8
TOKEN_ID_BYTES = 4

PIECE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"],
            pa.int64(),
        ),
        "ids": pa.binary(),
    }
)


class Piece(NamedTuple):
    """A contiguous span of a document's tokens, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        return self._replace(
            start=self.start + start,
            ids=self.ids[start * TOKEN_ID_BYTES : end * TOKEN_ID_BYTES],
        )


def best_fill_level(counts: np.ndarray, size: int) -> int:
    """Return the fill level at which adding ``size`` tokens minimizes the sum of squared counts.

    ``counts`` holds the number of open sequences at each level from 0 to the capacity. Level 0 represents a
    new sequence, and full sequences are not counted. Ties go to the highest level.
    """
    source_counts = counts[: len(counts) - size]
    target_counts = counts[size:]
    increase = 2.0 * target_counts + 1
    decrease = np.where(source_counts > 0, 2.0 * source_counts - 1, -np.inf)
    increase[-1] = decrease[0] = 0
    return len(source_counts) - 1 - int(np.argmin((increase - decrease)[::-1]))


def _count_tokens(sequence: list[Piece]) -> int:
    return sum(piece.length for piece in sequence)


def _pop_tokens(sequence: list[Piece], num_tokens: int) -> list[Piece]:
    """Pop up to ``num_tokens`` tokens from a sequence's trailing pieces, splitting at most one piece."""
    popped = []
    while sequence and num_tokens:
        piece = sequence.pop()
        if piece.length > num_tokens:
            sequence.append(piece.part(num_tokens, piece.length))
            piece = piece.part(0, num_tokens)
        popped.append(piece)
        num_tokens -= piece.length
    return popped


class SequencePacker:
    """Bin packer that tracks one task's open sequences. Its methods yield sequences as they are completed."""

    def __init__(self, capacity: int, max_open: int, shortest_cut: int):
        self.capacity = capacity
        self.max_open = max_open
        self.shortest_cut = max(shortest_cut, 1)
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open = defaultdict(list)

    def _keep(self, sequence: list[Piece], level: int) -> None:
        self.open[level].append(sequence)
        self.counts[level] += 1

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        """Pack a document. If it exceeds the capacity, emit full sequences first and pack the remainder."""
        remainder = document.length % self.capacity
        for start in range(0, document.length - remainder, self.capacity):
            yield [document.part(start, start + self.capacity)]
        if not remainder:
            return
        sequence = []
        if level := best_fill_level(self.counts, remainder):
            sequence = self.open[level].pop()
            self.counts[level] -= 1
        sequence.append(document.part(document.length - remainder, document.length))
        if level + remainder == self.capacity:
            yield sequence
        else:
            self._keep(sequence, level + remainder)
        if not level and self.counts.sum() > self.max_open:
            yield from self.top_up()

    def top_up(self) -> Iterator[list[Piece]]:
        """Fill the fullest sequences with tokens from the emptiest until at most one remains open."""
        pending = deque(
            sequence for level in sorted(self.open) for sequence in self.open.pop(level)
        )
        self.counts[:] = 0
        while pending:
            sequence = pending.pop()
            while (
                pending
                and (gap := self.capacity - _count_tokens(sequence))
                >= self.shortest_cut
            ):
                sequence += _pop_tokens(pending[0], gap)
                if not pending[0]:
                    pending.popleft()
            if self.capacity - _count_tokens(sequence) < self.shortest_cut:
                yield sequence
            else:
                self._keep(sequence, _count_tokens(sequence))

    def finish(self) -> Iterator[list[Piece]]:
        """Flush all open sequences. Leftover tokens are emitted as sequences with power-of-two lengths."""
        yield from self.top_up()
        for (leftover,) in self.open.values():
            while leftover:
                yield _pop_tokens(
                    leftover, 1 << _count_tokens(leftover).bit_length() - 1
                )


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    codec: BpeTokenizer,
    packer: SequencePacker,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    eos_bytes, sequence_id = end_id.to_bytes(TOKEN_ID_BYTES, "little"), None

    def emit_sequences(sequences: list[list[Piece]]) -> Iterator[pa.RecordBatch]:
        nonlocal sequence_id
        rows = []
        for sequence in sequences:
            offset = 0
            for piece in sequence:
                rows.append(
                    (
                        piece.doc_id,
                        piece.start,
                        piece.length,
                        piece.doc_tokens,
                        sequence_id,
                        offset,
                        piece.ids,
                    )
                )
                offset += piece.length
            sequence_id += 1
        if rows:
            yield make_batch(PIECE_SCHEMA, **dict(zip(PIECE_SCHEMA.names, zip(*rows))))

    for batch in batches:
        for chunk in iter_slices(batch):
            if sequence_id is None:
                sequence_id = chunk["partition"][0].as_py() << 32
            encoded, completed = codec.encode(chunk["text"]), []
            ids, offsets = (
                encoded.values.to_numpy().astype("<u4"),
                encoded.offsets.to_pylist(),
            )
            for doc_id, start, end in zip(
                chunk["doc_id"].to_pylist(), offsets, offsets[1:]
            ):
                completed += packer.add(
                    Piece(
                        doc_id, end - start + 1, 0, ids[start:end].tobytes() + eos_bytes
                    )
                )
            yield from emit_sequences(completed)
    yield from emit_sequences(list(packer.finish()))


def pack_documents(
    docs: DataFrame,
    codec: BpeTokenizer,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    max_open: int = MAX_OPEN_SEQUENCES,
    shortest_cut: int = MIN_SPLIT_TOKENS,
) -> DataFrame:
    """Pack documents, returning one row per piece: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    Each document is tokenized and terminated with ``end_id``, so null or empty text yields only that token. All
    rows are packed, including duplicates and rows with a null id. ``ids`` holds little-endian uint32 values.

    Documents are split only if they exceed ``capacity``, or to fill open sequences when a task ends or has
    more than ``max_open`` of them. Gaps smaller than ``shortest_cut`` are left for padding. Each partition is
    sorted by a hash of the document id, which mixes document lengths and keeps task retries deterministic.
    """
    texts_df = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    sorted_df = texts_df.sortWithinPartitions(F.xxhash64("doc_id"), "text")
    pack_fn = functools.partial(
        _pack_partition,
        codec=codec,
        packer=SequencePacker(capacity, max_open, shortest_cut),
        end_id=end_id,
    )
    return sorted_df.withColumn("partition", F.spark_partition_id()).mapInArrow(
        pack_fn, from_arrow_schema(PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into ``sequence_id, tokens, offsets, ids`` rows, with the start offset of each piece.

    ``ids`` is padded to ``capacity`` unless ``tokens`` is a power of two, which fits a batch of shorter sequences.
    """
    grouped_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        capacity * TOKEN_ID_BYTES,
        F.lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little")),
    )
    ids = F.when(F.bit_count("tokens") == 1, concatenated).otherwise(padded)
    return grouped_df.select(
        "sequence_id",
        "tokens",
        F.col("pieces.offset").alias("offsets"),
        ids.alias("ids"),
    )
