"""Batched Euclidean k-means: fit several values of k, several seeds, or one model per group at once.

MLlib fits one model from one initialisation, and choosing k takes forty such fits, each with dozens of
passes over the data. Here all restarts of all models share their passes, first for k-means++ initialisation
and then for Lloyd iterations. Every restart uses the full dataset, and the one with the lowest exact cost
is selected. Only centres and per-cluster aggregates are collected to the driver.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.functions import geometry
from tillsight.operators.features import POINT
from tillsight.operators.relational import join_group_summary, create_local_df
from tillsight.sources.scratch import checkpoint

# Fit settings. A fit converges when the sum of squared centre shifts is at most the tolerance.
SEED = 42
STARTS = 10
MAX_ITERATIONS = 300
TOLERANCE = 1e-4

# Number of candidates sampled for each initial centre in greedy k-means++.
DRAWS = 3
# Over-relaxation factor, applied while centres keep moving in the same direction. Below 2, the cost cannot increase.
LONG_STEP = 1.9

MODELS_PER_PASS = 1_000


@dataclass(frozen=True)
class Clustering:
    """A k-means model: centres by cluster index and, once fitted, each cluster's size and sum of squared distances."""

    centres: Sequence[Sequence[float]]
    group: tuple = ()
    seed: int = SEED
    sizes: Sequence[int] = ()
    costs: Sequence[float] = ()
    iterations: int = 0

    @property
    def k(self) -> int:
        return len(self.centres)


def _squared_distances_sql(centres: str, k: int) -> str:
    """Return SQL for a point's squared distances to an array of at most ``k`` centres."""
    terms = (
        " + ".join(
            f"pow({name} - get({centres}, {segment})[{axis}], 2)"
            for axis, name in enumerate(POINT)
        )
        for segment in range(k)
    )
    return f"array({', '.join(terms)})"


def _argmin_sql(distances: str) -> str:
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def _centres_literal(centres: Sequence[Sequence[float]]) -> str:
    rows = (", ".join(f"{float(value)!r}D" for value in centre) for centre in centres)
    return f"array({', '.join(f'array({row})' for row in rows)})"


def nearest_centre(centres: Sequence[Sequence[float]]) -> Column:
    """Return the index of the centre nearest to each point. Ties resolve to the lowest index."""
    return F.expr(
        _argmin_sql(_squared_distances_sql(_centres_literal(centres), len(centres)))
    )


def assign_clusters(points: DataFrame, centres: Sequence[Sequence[float]]) -> DataFrame:
    """Add the index of the nearest centre as ``segment``, and the ``distance`` to it."""
    distances = _squared_distances_sql(_centres_literal(centres), len(centres))
    return points.selectExpr("*", f"{distances} AS _distances").selectExpr(
        *points.columns,
        f"{_argmin_sql('_distances')} AS segment",
        "sqrt(array_min(_distances)) AS distance",
    )


def assign_clusters_by_group(
    points: DataFrame, models: Sequence[Clustering], within: Sequence[str]
) -> DataFrame:
    """Add ``segment`` using the model for each point's group, or null if the group has no model."""
    rows = [(*model.group, model.centres) for model in models]
    centres = _make_group_lookup(points, within, rows, "centres array<array<double>>")
    distances = _squared_distances_sql(
        "centres", max((model.k for model in models), default=1)
    )
    return (
        join_group_summary(points, centres, within, "left")
        .selectExpr("*", f"{distances} AS _distances")
        .selectExpr(*points.columns, f"{_argmin_sql('_distances')} AS segment")
    )


def fit(
    points: DataFrame,
    k_values: Sequence[int],
    seeds: Sequence[int] = (SEED,),
    within: Sequence[str] = (),
    num_restarts: int = STARTS,
    spare_points: int = 0,
) -> list[Clustering]:
    """Fit one model per group, k and seed, each the best of ``num_restarts`` runs and without empty clusters.

    A k is skipped for groups with fewer than ``k + spare_points`` distinct points. Clusters are numbered
    by their centre coordinates, lowest recency first. Initialisation does not depend on row order.
    """
    sizes = points.select(*within, *POINT).distinct().groupBy(*within).count()
    sizes = sizes.filter(F.col("count") >= min(k_values) + spare_points).collect()
    feasible_ks = {
        tuple(group): [k for k in k_values if k + spare_points <= num_distinct]
        for *group, num_distinct in sizes
    }
    if not feasible_ks:
        return []
    point_blocks = _PointBlocks(points, within, list(feasible_ks), distinct=True)
    restarts = [
        (group, seed, restart)
        for group in feasible_ks
        for seed in seeds
        for restart in range(num_restarts)
    ]
    initial_centres = _init_centres(
        point_blocks, restarts, max(map(max, feasible_ks.values()))
    )
    runs = [
        Clustering(c[:k], group, seed)
        for (group, seed, _), c in zip(restarts, initial_centres)
        for k in feasible_ks[group]
    ]
    runs_by_config = defaultdict(list)
    for run in _run_iterations(point_blocks, runs, MAX_ITERATIONS, fresh=True):
        runs_by_config[run.group, run.k, run.seed].append(run)
    return [
        _renumber_clusters(min(runs, key=lambda run: sum(run.costs)))
        for runs in runs_by_config.values()
    ]


def refine_clusters(
    points: DataFrame,
    models: Sequence[Clustering],
    within: Sequence[str] = (),
    max_iterations: int = MAX_ITERATIONS,
) -> list[Clustering]:
    """Run standard Lloyd iterations from the given centres, preserving indices. Empty clusters keep their centres.

    Each model converges independently, and later passes skip the points of finished groups.
    """
    point_blocks = _PointBlocks(
        points, within, list(dict.fromkeys(model.group for model in models))
    )
    return _run_iterations(point_blocks, models, max_iterations, fresh=False)


def _make_group_lookup(
    points: DataFrame, within: Sequence[str], rows: Sequence[tuple], fields: str
) -> DataFrame:
    schema = StructType(
        [*(points.schema[name] for name in within), *StructType.fromDDL(fields)]
    )
    return create_local_df(points.sparkSession, rows, schema)


class _PointBlocks:
    """Points of the selected groups, checkpointed in blocks for repeated vectorised NumPy passes.

    Initialisation needs ``distinct`` points, each with a weight and a sampling hash (``ticket``). This adds a shuffle.
    """

    def __init__(
        self,
        points: DataFrame,
        within: Sequence[str],
        groups: Sequence[tuple],
        distinct: bool = False,
    ):
        self.numbers = {group: group_id for group_id, group in enumerate(groups)}
        group_lookup = _make_group_lookup(
            points,
            within,
            [(*group, n) for group, n in self.numbers.items()],
            "number int",
        )
        rows = join_group_summary(points, group_lookup, within).select("number", *POINT)
        if distinct:
            rows = rows.groupBy("number", *POINT).agg(
                F.count("*").alias("weight"), F.xxhash64(*POINT).alias("ticket")
            )
        blocks = checkpoint(
            rows.mapInArrow(geometry.pack_blocks, geometry.BLOCK_SCHEMA)
        )
        # Each pass streams through its blocks, so more tasks than cores would only add task startup overhead.
        self.blocks = blocks.coalesce(
            points.sparkSession.sparkContext.defaultParallelism
        )

    def scan(
        self,
        jobs: Sequence[tuple],
        block_fn: Callable,
        columns: Sequence[str],
        *agg_exprs: str,
    ) -> list[list[Row]]:
        """For each ``(group, *args)`` job, apply ``block_fn`` to the group's blocks and aggregate with ``agg_exprs``."""
        dimensions = len(POINT)
        names = ["job", "row", *columns]
        results = [[] for _ in jobs]
        for offset in range(0, len(jobs), MODELS_PER_PASS):
            jobs_by_group = defaultdict(list)
            for job_id, (group, *args) in enumerate(
                jobs[offset : offset + MODELS_PER_PASS], offset
            ):
                jobs_by_group[self.numbers[group]].append((job_id, args))

            def process_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    parts = []
                    for group_id, *block in geometry.unpack_blocks(batch, dimensions):
                        for job_id, args in jobs_by_group[group_id]:
                            rows = block_fn(*block, *args)
                            parts.append(
                                np.column_stack(
                                    [
                                        np.full(len(rows), job_id),
                                        np.arange(len(rows)),
                                        rows,
                                    ]
                                )
                            )
                    if parts:
                        yield pa.record_batch(list(np.vstack(parts).T), names)

            active_blocks = self.blocks.filter(
                f"array_contains(array({', '.join(map(str, jobs_by_group))}), number)"
            )
            partial_results = active_blocks.mapInArrow(
                process_batches, ", ".join(f"{name} double" for name in names)
            )
            for row in sorted(
                partial_results.groupBy("job", "row")
                .agg(*map(F.expr, agg_exprs))
                .collect()
            ):
                results[int(row.job)].append(row)
        return results


def _init_centres(
    point_blocks: _PointBlocks, restarts: Sequence[tuple], k: int
) -> list[list]:
    """Choose ``k`` centres by greedy k-means++ for each group, seed and restart. A prefix initialises a smaller k.

    Each pass evaluates the cost of every restart's candidates and also samples the next centres for all of them.
    """
    candidates = [[[]] for _ in restarts]
    agg_exprs = "sum(cost) AS cost", *(
        f"max_by({axis}, score) AS {axis}" for axis in POINT
    )
    for _ in range(k + 1):
        jobs = [
            (group, centres, seed, DRAWS)
            for (group, *seed), centre_sets in zip(restarts, candidates)
            for centres in centre_sets
        ]
        results = iter(
            point_blocks.scan(
                jobs, geometry.next_centres, ["cost", "score", *POINT], *agg_exprs
            )
        )
        best = [
            min(zip(centre_sets, results), key=lambda candidate: candidate[1][0].cost)
            for centre_sets in candidates
        ]
        candidates = [
            [[*centres, [sample[axis] for axis in POINT]] for sample in samples]
            for centres, samples in best
        ]
    return [centres for centres, _ in best]


def _compute_cluster_stats(
    point_blocks: _PointBlocks, models: Sequence[Clustering]
) -> list[list[Row]]:
    """Compute the size, cost, mean and ``farthest`` point (by ``reach``) of every cluster in each model."""
    farthest_columns = [f"far_{axis}" for axis in POINT]
    cluster_totals = geometry.cluster_totals
    return point_blocks.scan(
        [(model.group, model.centres) for model in models],
        lambda points, weights, _, centres: cluster_totals(points, weights, centres),
        ["size", "cost", *POINT, "reach", *farthest_columns],
        "bigint(sum(size)) AS size",
        "sum(cost) AS cost",
        f"array({', '.join(f'try_divide(sum({axis}), sum(size))' for axis in POINT)}) AS mean",
        "max(reach) AS reach",
        f"array({', '.join(f'max_by({axis}, reach)' for axis in farthest_columns)}) AS farthest",
    )


def _run_iterations(
    point_blocks: _PointBlocks,
    models: Sequence[Clustering],
    max_iterations: int,
    fresh: bool,
) -> list[Clustering]:
    """Run Lloyd iterations for all models together. A converged model takes one more pass for its final statistics.

    A ``fresh`` fit reseeds empty clusters and uses over-relaxation. Its tolerance also shrinks with the cost per
    point, since one extreme outlier can compress all other points into a range below the default tolerance.
    """
    models, converged, last_shift, active = list(models), {}, {}, range(len(models))
    while active:
        running, active = active, []
        for index, stats in zip(
            running, _compute_cluster_stats(point_blocks, [models[i] for i in running])
        ):
            sizes = [row.size for row in stats]
            costs = [row.cost for row in stats]
            model = models[index]
            model = models[index] = replace(
                model, sizes=sizes or [0] * model.k, costs=costs or [0.0] * model.k
            )
            needs_reseed = fresh and 0 in sizes
            if (
                not stats
                or model.iterations >= max_iterations
                or (converged.get(index) and not needs_reseed)
            ):
                continue
            centres = np.array(
                [
                    row.mean if row.size else centre
                    for row, centre in zip(stats, model.centres)
                ]
            )
            shift = centres - model.centres
            converged[index] = np.square(shift).sum() <= TOLERANCE * (
                min(sum(costs) / sum(sizes), 1) if fresh else 1
            )
            if needs_reseed:
                centres[sizes.index(0)], converged[index] = (
                    max(stats, key=lambda row: row.reach).farthest,
                    False,
                )
            elif np.allclose(shift, 0, atol=1e-12):
                converged[index] = True
            elif (
                fresh
                and not converged[index]
                and (shift * last_shift.get(index, 0)).sum() > 0
            ):
                centres += (LONG_STEP - 1) * shift
            models[index] = replace(
                model, centres=centres.tolist(), iterations=model.iterations + 1
            )
            last_shift[index] = shift
            active.append(index)
    return models


def _renumber_clusters(model: Clustering) -> Clustering:
    centres, sizes, costs = map(
        list, zip(*sorted(zip(model.centres, model.sizes, model.costs)))
    )
    return replace(model, centres=centres, sizes=sizes, costs=costs)
