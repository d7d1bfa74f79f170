"""NumPy helpers that tasks run on one batch of points."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# These helpers travel with the task, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BLOCK_DISTANCES = 100_000

# A block of points fits the processor's cache. A task gathers many blocks' worth, to tell its groups apart.
POINTS_PER_BLOCK = 16_000
BUFFER_POINTS = 500_000
BLOCK_SCHEMA = "number int, points binary, weights binary, tickets binary"


def _buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        if (rows := rows + len(batch)) >= BUFFER_POINTS:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _pack_block(rows: pa.Table) -> pa.RecordBatch:
    values = {name: rows[name].to_numpy() for name in rows.column_names}
    number, weights, tickets = (
        values.pop(name, np.empty(0)) for name in ("number", "weight", "ticket")
    )
    arrays = np.array(list(values.values()), float), weights.astype(float), tickets
    packed = [pa.array([array.tobytes()], pa.binary()) for array in arrays]
    return pa.record_batch(
        [pa.array(number[:1]), *packed], ["number", "points", "weights", "tickets"]
    )


def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a group ``number``, coordinates and perhaps a ``weight`` and ``ticket``, as blocks of one group each."""
    for table in _buffer_batches(batches):
        table = table.sort_by("number")
        for first, end in pairwise(
            [0, *np.flatnonzero(np.diff(table["number"].to_numpy())) + 1, len(table)]
        ):
            for start in range(first, end, POINTS_PER_BLOCK):
                yield _pack_block(
                    table.slice(start, min(POINTS_PER_BLOCK, end - start))
                )


def unpack_blocks(batch: pa.RecordBatch, dimensions: int) -> Iterator[tuple]:
    """The group number, points, weights and tickets of each block. Points without a weight count once."""
    for number, *packed in zip(*batch.columns):
        points, weights, tickets = (
            np.frombuffer(value.as_buffer()) for value in packed
        )
        points = points.reshape(dimensions, -1).T
        yield number.as_py(), points, (
            weights if len(weights) else np.ones(len(points))
        ), tickets.view(np.int64)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """A matrix with one row per point and one column per other point."""
    return sum(
        (points[:, [axis]] - others[:, axis]) ** 2 for axis in range(points.shape[1])
    )


def nearest_centres(
    points: np.ndarray, centres: Sequence
) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre, the lowest on a tie, and its squared distance.

    The centres take turns in the same few arrays, which stay in the cache where a matrix of distances would not.
    """
    nearest = np.zeros(len(points), np.min_scalar_type(len(centres)))
    costs = np.full(len(points), np.inf)
    distance, term = np.empty((2, len(points)))
    for number, centre in enumerate(centres):
        np.square(np.subtract(points[:, 0], centre[0], out=distance), out=distance)
        for axis in range(1, points.shape[1]):
            distance += np.square(
                np.subtract(points[:, axis], centre[axis], out=term), out=term
            )
        np.maximum(
            nearest, (distance < costs) * nearest.dtype.type(number), out=nearest
        )
        np.minimum(costs, distance, out=costs)
    return nearest, costs


def cluster_totals(
    points: np.ndarray, weights: np.ndarray, centres: Sequence
) -> np.ndarray:
    """A row per centre: its members' weight, cost and summed coordinates, and the cost and place of the farthest."""
    nearest, costs = nearest_centres(points, centres)
    sums = np.empty((len(centres), 2 + points.shape[1]))
    members = np.empty(len(points))
    for number in range(len(centres)):
        np.multiply(nearest == number, weights, out=members)
        sums[number] = (
            members.sum(),
            members @ costs,
            *(members @ axis for axis in points.T),
        )
    farthest = np.zeros((len(centres), 1 + points.shape[1]))
    worst = costs.argmax()
    farthest[nearest[worst]] = costs[worst], *points[worst]
    return np.hstack([sums, farthest])


def _exponential_samples(
    tickets: np.ndarray, seed: Sequence[int], count: int
) -> np.ndarray:
    """``count`` rows of exponential random numbers, each of which depends only on its ticket and the seed."""
    mixed = (
        tickets.view(np.uint64)
        ^ np.random.SeedSequence(seed).generate_state(count, np.uint64)[:, None]
    )
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ mixed >> 30) * np.uint64(factor)
    return -np.log(((mixed >> 12) + 0.5) / 2**52)


def next_centres(
    points: np.ndarray,
    weights: np.ndarray,
    tickets: np.ndarray,
    centres: Sequence,
    seed: Sequence[int],
    count: int,
) -> np.ndarray:
    """``count`` k-means++ draws (Arthur and Vassilvitskii, 2007), as rows of the centres' cost, a score and a point.

    Over all batches, the highest score falls on each point in proportion to its cost.
    """
    costs = weights * (nearest_centres(points, centres)[1] if centres else 1.0)
    scores = costs / _exponential_samples(tickets, [*seed, len(centres)], count)
    return np.column_stack(
        [np.full(count, costs.sum()), scores.max(axis=1), points[scores.argmax(axis=1)]]
    )


def sum_segment_distances(
    points: np.ndarray, cells: np.ndarray, variances: np.ndarray, members: np.ndarray
) -> np.ndarray:
    """Each point's total distance to each segment, of which a cell holds ``members[cell, segment]`` points.

    The mean distance to a cell's points is taken as that to its mean, widened by the two thirds of its
    variance that lie across the line of sight. That is exact for cells of equal points.
    """
    blocks = np.array_split(points, 1 + len(points) * len(cells) // MAX_BLOCK_DISTANCES)
    return np.vstack(
        [
            np.sqrt(squared_distances(block, cells) + variances * 2 / 3) @ members
            for block in blocks
        ]
    )
