"""Near-duplicate detection for embeddings, using range search on a flat proximity graph.

1. Identical vectors are deduplicated into one node. K-means splits each label's nodes into overlapping clusters.
2. Each cluster, or each part of a large cluster, is a shard whose robust-pruned graph is built in one task.
   Taking the union of each node's neighbours across its shards merges the shards into one graph.
3. Every node is a query. It searches its home cluster from the medoid and expands through all nodes in
   range. If one of those nodes has an edge into another cluster, the query follows it in the next pass.
4. Each pair is counted once: when the larger id finds the smaller id in the latter's home cluster, with the cosine
   similarity verified in double precision. Tasks emit counts and a spanning forest, never the pairs themselves.
5. Recall is estimated by brute-force search on sampled queries until enough have links. If overall or mean
   per-query recall is too low, the graph is rebuilt with more overlap and the search is retried.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillsight.llm import proximity_graph as graphs
from tillsight.llm.batches import make_batch, lengths_to_offsets, concat_ranges
from tillsight.llm.components import find_roots, smallest_reachable
from tillsight.llm.frames import draw, lookup, salt_by_group_size, materialize
from tillsight.operators.relational import computed

SAMPLE_PER_CENTRE = 40
LLOYD_STEPS = 6
ROWS_PER_TASK = 4096
LINKED_QUERIES = 100

# A search result row holds a partial link count and a spanning forest edge, or the next cluster and its entry node.
FINDINGS = pa.schema(
    dict.fromkeys(["id", "links", "linked_to", "cluster", "entry"], pa.int64())
)


@dataclass(frozen=True)
class GraphSettings:
    """Graph parameters. Each split fits up to ``fan_out`` centroids, on about ``SAMPLE_PER_CENTRE`` rows each."""

    shard_size: int = 2048
    overlap: int = 3
    fan_out: int = 256
    degree: int = 16
    beam: int = 16

    def widened(self) -> "GraphSettings":
        return replace(
            self, overlap=2 * self.overlap, fan_out=2 * self.fan_out, beam=2 * self.beam
        )


@dataclass(frozen=True)
class NearDuplicates:
    """Result of a near-duplicate search. ``groups`` has the columns ``vec_id, n_links, component_id, kept``.

    ``recall`` is the fraction of audited links that were found, and ``query_recall`` is the mean recall over audited
    vectors that have links. Both are None if no two distinct vectors are linked, since recall is then undefined.
    """

    groups: DataFrame
    recall: float | None
    query_recall: float | None


def _to_unit_vectors(
    rows: pa.Table | pa.RecordBatch, column: str = "vector"
) -> np.ndarray:
    vectors = (
        pc.list_flatten(rows[column])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_positions(ids: np.ndarray, target_ids: np.ndarray) -> np.ndarray:
    """Return the index of each target id in the sorted ``ids``, or -1 if it is missing."""
    positions = np.minimum(np.searchsorted(ids, target_ids), len(ids) - 1)
    return np.where(ids[positions] == target_ids, positions, -1)


def _cluster_sizes(rows: DataFrame) -> DataFrame:
    return computed(rows.groupBy("cluster").agg(F.count("*").alias("size")))


def _join_cluster_summary(rows: DataFrame, summary: DataFrame) -> DataFrame:
    return lookup(rows, summary, "cluster", ["id"])


def _explode_block_ids() -> Column:
    """Generate one row per block of ``ROWS_PER_TASK`` rows, based on the cluster's ``size``."""
    return F.expr(f"explode(sequence(0, (size - 1) div {ROWS_PER_TASK})) AS block")


def _cogroup(left: DataFrame, right: DataFrame, *keys: str) -> PandasCogroupedOps:
    """Cogroup on ``keys``, re-aliasing columns to avoid ambiguous references when both sides share lineage."""
    left, right = (
        side.select(*(F.col(name).alias(name) for name in side.columns))
        for side in (left, right)
    )
    return left.groupBy(*keys).cogroup(right.groupBy(*keys))


def _split_clusters(large_clusters: DataFrame, settings: GraphSettings) -> DataFrame:
    """Split each cluster with k-means and assign every member to its ``overlap`` nearest centroids."""
    overlap = settings.overlap
    k = F.least(
        overlap + F.ceil(2 * overlap * F.col("size") / settings.shard_size),
        F.lit(settings.fan_out),
    )

    def fit_centroids(sample: pa.Table) -> pa.Table:
        points = _to_unit_vectors(sample.sort_by("draw"))
        centroids = points[: sample["centres"][0].as_py()]
        for _ in range(LLOYD_STEPS):
            sums = centroids * 1e-6
            np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
            centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        return (
            sample.select(["cluster", "size"])
            .slice(0, 1)
            .append_column("centres", [[centroids.tobytes()]])
        )

    def assign_clusters(members: pa.Table, model: pa.Table) -> pa.Table:
        points = _to_unit_vectors(members)
        centroids = np.frombuffer(model["centres"][0].as_py()).reshape(
            -1, points.shape[1]
        )
        nearest = np.argsort(-points @ centroids.T, axis=1, kind="stable")[:, :overlap]
        replicated = members.take(np.repeat(np.arange(len(members)), nearest.shape[1]))
        return replicated.append_column("centre", pa.array(nearest.ravel()))

    sample = large_clusters.select(
        "cluster",
        "size",
        "vector",
        k.alias("centres"),
        draw("cluster", "id").alias("draw"),
    )
    sample = sample.where(f"draw * size < {SAMPLE_PER_CENTRE} * centres")
    models = sample.groupBy("cluster").applyInArrow(
        fit_centroids, "cluster long, size long, centres binary"
    )
    salted = large_clusters.withColumn(
        "block", salt_by_group_size(ROWS_PER_TASK, ["id"])
    )
    schema = salted.withColumn("centre", F.col("id")).schema.toNullable()
    cogrouped = _cogroup(
        salted, models.select("*", _explode_block_ids()), "cluster", "block"
    )
    return cogrouped.applyInArrow(assign_clusters, schema).withColumn(
        "cluster", F.xxhash64("cluster", "centre")
    )


def _assign_shards(nodes: DataFrame, settings: GraphSettings) -> DataFrame:
    """Return one row per node and shard. Every label is split at least once, and very large ones repeatedly.

    Clusters that are still too large after k-means, such as dense ones, are hash-partitioned.
    """
    sizes = _cluster_sizes(nodes)
    members = _join_cluster_summary(nodes, sizes)
    max_size = sizes.agg(F.max("size")).first()[0] or 1
    split_factor = max(settings.fan_out / (2 * settings.overlap), 2)
    for level in range(
        max(math.ceil(math.log(max_size / settings.shard_size, split_factor)), 1)
    ):
        is_large = F.col("size") > (settings.shard_size if level else 0)
        split = _split_clusters(members.where(is_large), settings).select(
            *nodes.columns
        )
        members = materialize(
            split.union(members.where(~is_large).select(*nodes.columns))
        )
        members = _join_cluster_summary(members, _cluster_sizes(members))
    home = F.min_by("cluster", F.xxhash64("id", "cluster")).over(
        Window.partitionBy("id")
    )
    return members.select(
        *nodes.columns,
        home.alias("home"),
        salt_by_group_size(settings.shard_size, ["id"]).alias("part"),
    )


def _graph(nodes: DataFrame, settings: GraphSettings, threshold: float) -> DataFrame:
    """Build the graph, merging ``neighbours`` across shards. ``close`` lists those in range, with home clusters."""
    degree, beam = settings.degree, settings.beam

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        points = _to_unit_vectors(shard)
        graph = graphs.build_graph(points.astype(np.float32), degree, beam)
        in_range = np.stack(
            [
                np.einsum("nd,nd->n", points, points[slot]) >= threshold
                for slot in graph.T
            ],
            axis=1,
        )
        node_refs = pa.StructArray.from_arrays(
            [shard[name].to_numpy() for name in ("id", "home")], ["id", "home"]
        )
        for name, values, mask in (
            ("neighbours", node_refs.field("id"), graph >= 0),
            ("close", node_refs, in_range),
        ):
            mask = mask & (graph >= 0)
            lists = pa.ListArray.from_arrays(
                lengths_to_offsets(mask.sum(axis=1)), values.take(graph[mask])
            )
            shard = shard.append_column(name, lists)
        return shard

    shards = _assign_shards(nodes, settings)
    edge_schema = StructType.fromDDL(
        "neighbours array<long>, close array<struct<id: long, home: long>>"
    )
    subgraphs = shards.groupBy("cluster", "part").applyInArrow(
        build_shard_graph, StructType([*shards.schema, *edge_schema]).toNullable()
    )
    merged = {
        name: F.flatten(F.collect_list(name).over(Window.partitionBy("id")))
        for name in edge_schema.names
    }
    return materialize(
        subgraphs.withColumns(
            {
                name: F.sort_array(F.array_distinct(lists))
                for name, lists in merged.items()
            }
        )
    )


def _search_shard(
    shard: pa.Table, visits: pa.Table, beam: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    ids, home_clusters, copies = (
        shard[name].to_numpy() for name in ("id", "home", "copies")
    )
    query_ids, query_copies, entry_ids = (
        visits[name].to_numpy() for name in ("id", "copies", "entry")
    )
    points = _to_unit_vectors(shard)
    queries = _to_unit_vectors(visits)
    cluster = shard["cluster"][0].as_py()

    neighbours = shard["neighbours"].combine_chunks()
    close_neighbours = shard["close"].combine_chunks()
    edge_src = neighbours.value_parent_indices().to_numpy()
    in_shard = (edge_dst := _find_positions(ids, neighbours.flatten().to_numpy())) >= 0
    degrees = np.bincount(edge_src[in_shard], minlength=len(ids))
    graph = np.full((len(ids), max(degrees.max(), 1)), -1)
    graph[edge_src[in_shard], concat_ranges(0, degrees)] = edge_dst[in_shard]
    # An exit edge leads from a node to another cluster: its own home cluster, or that of a linked node.
    link_src, dst_ids, dst_homes = map(
        np.asarray,
        [
            close_neighbours.value_parent_indices(),
            *close_neighbours.flatten().flatten(),
        ],
    )
    exit_edges = np.hstack(
        [[np.arange(len(ids)), home_clusters, ids], [link_src, dst_homes, dst_ids]]
    )
    exit_edges = exit_edges[:, exit_edges[1] != cluster]

    points_f32 = points.astype(np.float32)
    undirected = graphs.to_undirected(graph)
    starts = np.stack(
        [np.full(len(queries), graphs.medoid(points)), _find_positions(ids, entry_ids)],
        axis=1,
    )
    for rows in graphs.blocks(np.arange(len(queries))):
        candidates = graphs.greedy_search(
            points_f32, graph, queries[rows].astype(np.float32), starts[rows], beam
        )
        in_range = graphs.expand_range(
            points, undirected, queries[rows], candidates, threshold
        )
        block_query_ids = query_ids[rows]
        reachable_exits = exit_edges[:, in_range.any(axis=0)[exit_edges[0]]]
        for next_cluster in np.unique(reachable_exits[1]):
            sources, _, entry = reachable_exits[:, reachable_exits[1] == next_cluster]
            has_exit = in_range[:, sources].any(axis=1)
            entry = entry[in_range[:, sources].argmax(axis=1)[has_exit]]
            yield make_batch(
                FINDINGS,
                id=block_query_ids[has_exit],
                cluster=np.full(len(entry), next_cluster),
                entry=entry,
            )

        query, node = np.nonzero(
            in_range & (home_clusters == cluster) & (ids < block_query_ids[:, None])
        )
        linked_ids, endpoints = np.unique(
            np.append(block_query_ids[query], ids[node]), return_inverse=True
        )
        link_counts = np.bincount(
            endpoints, np.append(copies[node], query_copies[rows][query])
        ).astype(np.int64)
        roots = linked_ids[
            find_roots(
                endpoints[: len(query)], endpoints[len(query) :], len(linked_ids)
            )
        ]
        yield make_batch(FINDINGS, id=linked_ids, links=link_counts, linked_to=roots)


def _search(
    nodes: DataFrame, graph: DataFrame, beam: int, threshold: float
) -> DataFrame:
    """Return ``id, links, linked_to`` search results, several rows per node. No query visits a cluster twice."""

    def search_group(shard: pa.Table, visits: pa.Table) -> pa.Table:
        batches = (
            _search_shard(shard.sort_by("id"), visits.sort_by("id"), beam, threshold)
            if len(visits)
            else []
        )
        return pa.Table.from_batches(batches, FINDINGS).combine_chunks()

    parts = computed(graph.groupBy("cluster").agg(F.collect_set("part").alias("parts")))
    frontier = graph.where("cluster = home").selectExpr("id", "cluster", "id AS entry")
    visited, pass_results = frontier.drop("entry"), []
    while True:
        sizes = _cluster_sizes(frontier)
        queries = _join_cluster_summary(
            _join_cluster_summary(frontier, sizes), parts
        ).join(nodes.drop("cluster"), "id")
        queries = queries.withColumns(
            {
                "part": F.explode("parts"),
                "block": salt_by_group_size(ROWS_PER_TASK, ["id"]),
            }
        )
        shards = _join_cluster_summary(graph, sizes).select("*", _explode_block_ids())
        cogrouped = _cogroup(shards, queries.drop("parts"), "cluster", "part", "block")
        pass_results.append(
            materialize(
                cogrouped.applyInArrow(search_group, from_arrow_schema(FINDINGS))
            )
        )
        next_visits = (
            pass_results[-1]
            .where("cluster IS NOT NULL")
            .groupBy("id", "cluster")
            .agg(F.min("entry").alias("entry"))
        )
        frontier = materialize(
            next_visits.join(visited, ["id", "cluster"], "left_anti")
        )
        if frontier.isEmpty():
            return functools.reduce(DataFrame.union, pass_results).where(
                "links IS NOT NULL"
            )
        visited = visited.union(frontier.select("id", "cluster"))


def _link_counts(
    nodes: DataFrame, found_links: DataFrame, sample: pa.Table, threshold: float
) -> pa.Table:
    """Return the ``exact`` and ``found`` link counts for each sampled node with at least one true link."""

    def count_exact_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ids = sample["id"].to_numpy()
        counts = np.zeros(len(sample), np.int64)
        for batch in batches:
            clusters = batch["cluster"].to_numpy()
            for cluster in np.intersect1d(clusters, sample["cluster"].to_numpy()):
                query_indices = np.flatnonzero(sample["cluster"].to_numpy() == cluster)
                vectors = _to_unit_vectors(sample.take(query_indices))
                for rows in map(
                    batch.take, graphs.blocks(np.flatnonzero(clusters == cluster))
                ):
                    in_range = vectors @ _to_unit_vectors(rows).T >= threshold
                    in_range &= ids[query_indices, None] != rows["id"].to_numpy()
                    counts[query_indices] += in_range @ rows["copies"].to_numpy()
        yield pa.record_batch({"id": ids[counts > 0], "exact": counts[counts > 0]})

    sample_ids = nodes.sparkSession.createDataFrame(sample.select(["id"]))
    exact = nodes.mapInArrow(count_exact_links, "id long, exact long").withColumn(
        "found", F.lit(0)
    )
    combined = exact.union(
        found_links.join(F.broadcast(sample_ids), "id").select("id", F.lit(0), "links")
    )
    totals = combined.groupBy("id").agg(
        F.sum("exact").alias("exact"), F.sum("found").alias("found")
    )
    return totals.where("exact > 0").toArrow()


def _estimate_recall(
    nodes: DataFrame, found_links: DataFrame, threshold: float, sample_size: int
) -> tuple[float | None, float | None]:
    """Estimate overall recall and mean per-query recall from a sample. Both are None if there are no true links.

    Samples blocks of about ``sample_size`` nodes until ``LINKED_QUERIES`` nodes have true links or none remain.
    Found links are already verified, so comparing counts is sufficient.
    """
    num_blocks = math.ceil(nodes.count() / sample_size)
    true_counts = []
    found_counts = []
    for block in range(num_blocks):
        if len(
            sample := nodes.where(F.floor(draw("id") * num_blocks) == block)
            .toArrow()
            .combine_chunks()
        ):
            counts = _link_counts(nodes, found_links, sample, threshold)
            true_counts += counts["exact"].to_pylist()
            found_counts += counts["found"].to_pylist()
        if len(true_counts) >= LINKED_QUERIES:
            break
    if not true_counts:
        return None, None
    return sum(found_counts) / sum(true_counts), float(
        np.divide(found_counts, true_counts).mean()
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float,
    settings: GraphSettings = GraphSettings(),
    min_recall: float = 0.9,
    audit_queries: int = 2000,
    attempts: int = 3,
) -> NearDuplicates:
    """Link ``vec_id, embedding, label`` rows with the same label and a cosine similarity of at least ``threshold``.

    Returns one row per id. Duplicate ids are resolved by keeping the greatest vector. A vector is never linked
    if its id or label is null, or if it is null, all zeros, or contains a null or non-finite value. Vectors of
    different dimensions never link, and identical ones always do. The smallest id of each component is ``kept``.

    Recall is audited on blocks of about ``audit_queries`` vectors until enough of them have true links. Each block
    is compared with the whole table, so a table with very few links is audited in full, in quadratic time.
    Raises RuntimeError unless overall and mean per-vector recall both reach ``min_recall`` within ``attempts``.
    Counting takes time linear in the number of links, though exact duplicates add no cost.
    """
    is_valid = F.expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    cluster = F.xxhash64("label", F.size("embedding")).alias("cluster")
    content = F.when(is_valid, F.struct(F.col("embedding").alias("vector"), cluster))
    rows = vectors.groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.max(content).alias("content")
    )
    digest = F.when(
        F.col("content").isNotNull(),
        F.array(F.xxhash64("content"), F.xxhash64(F.lit(1), "content")),
    )
    rows = materialize(
        rows.select(F.col("id").alias("vec_id"), digest.alias("digest"), "content.*")
    )
    distinct = rows.where("digest IS NOT NULL").groupBy("digest", "cluster", "vector")
    distinct = materialize(
        distinct.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    nodes = distinct.drop("digest")

    for _ in range(attempts):
        found_links = _search(
            nodes, _graph(nodes, settings, threshold), settings.beam, threshold
        )
        recall, query_recall = _estimate_recall(
            nodes, found_links, threshold, audit_queries
        )
        if recall is None or min(recall, query_recall) >= min_recall:
            break
        settings = settings.widened()
    else:
        raise RuntimeError(
            f"The graph found {recall:.0%} of the audited links, and on average {query_recall:.0%} of a vector's."
            " Use larger shards or degrees."
        )

    forest = found_links.where("id != linked_to").selectExpr(
        "id AS a", "linked_to AS b", "linked_to AS least"
    )
    groups = (
        distinct.join(
            found_links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(smallest_reachable(forest).withColumnRenamed("node", "id"), "id", "left")
        .selectExpr(
            "digest",
            "nvl(links, 0) + copies - 1 AS n_links",
            "nvl(least, id) AS component_id",
        )
    )
    groups = lookup(rows.select("vec_id", "digest"), groups, "digest", ["vec_id"])
    groups = groups.selectExpr(
        "vec_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(component_id, vec_id) AS component_id",
    )
    return NearDuplicates(
        groups.withColumn("kept", F.expr("vec_id <=> component_id")),
        recall,
        query_recall,
    )
