"""Build a robust-pruned proximity graph over one shard of unit vectors and run batched searches on it.

Based on the Vamana graph from Subramanya et al., "DiskANN" (2019). The graph is stored as an adjacency array
with one row of neighbours per node, padded with -1.
"""

import numpy as np

from tillsight.llm.batches import concat_ranges, run_starts

ALPHA = 1.2
QUERY_BATCH_SIZE = 256


def blocks(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + QUERY_BATCH_SIZE]
        for start in range(0, len(rows), QUERY_BATCH_SIZE)
    ]


def medoid(points: np.ndarray) -> int:
    """Return the index of the point with the smallest sum of squared distances to all others."""
    return int(np.argmax(points @ points.sum(axis=0)))


def _cosine_similarities(
    points: np.ndarray, queries: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    return np.where(
        candidates >= 0, np.einsum("qcd,qd->qc", points[candidates], queries), -np.inf
    )


def _dedup_candidates(candidates: np.ndarray) -> np.ndarray:
    sorted_ids = np.sort(candidates, axis=1)
    sorted_ids[:, 1:][sorted_ids[:, 1:] == sorted_ids[:, :-1]] = -1
    return sorted_ids


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_nodes: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return each query's ``beam`` nearest visited nodes, expanding the nearest unexpanded one until none remain."""
    results = np.empty((len(queries), beam), np.int64)
    visited = np.zeros((len(queries), len(points) + 1), bool)
    active = np.arange(len(queries))
    candidates = _dedup_candidates(entry_nodes)
    nodes = np.full_like(results, -1)
    cosines = np.full(results.shape, -np.inf)
    unexpanded = np.zeros(results.shape, bool)
    while len(active):
        candidates = np.where(visited[active[:, None], candidates], -1, candidates)
        visited[active[:, None], candidates] = True
        cosines = np.hstack(
            [cosines, _cosine_similarities(points, queries[active], candidates)]
        )
        top_k = np.arange(len(active))[:, None], np.argsort(-cosines, axis=1)[:, :beam]
        nodes = np.hstack([nodes, candidates])[top_k]
        unexpanded = np.hstack([unexpanded, candidates >= 0])[top_k]
        results[active], is_active = nodes, unexpanded.any(axis=1)
        active = active[is_active]
        nodes = nodes[is_active]
        cosines = cosines[top_k][is_active]
        unexpanded = unexpanded[is_active]
        closest = np.arange(len(active)), unexpanded.argmax(axis=1)
        unexpanded[closest], candidates = False, graph[nodes[closest]]
    return results


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """For each node, repeatedly select the closest candidate and prune those ``ALPHA`` times closer to that candidate."""
    candidates = _dedup_candidates(
        np.where(candidates == nodes[:, None], -1, candidates)
    )
    vectors = points[candidates]
    rows = np.arange(len(nodes))
    dists = 1 - _cosine_similarities(points, points[nodes], candidates)
    pairwise_dists = 1 - vectors @ vectors.transpose(0, 2, 1)
    neighbours = np.full((len(nodes), degree), -1)
    for slot in range(degree):
        closest = dists.argmin(axis=1)
        neighbours[:, slot] = np.where(
            np.isfinite(dists[rows, closest]), candidates[rows, closest], -1
        )
        dists[ALPHA**2 * pairwise_dists[rows, closest] < dists] = np.inf
        dists[rows, closest] = np.inf
    return neighbours


def _add_reverse_edges(
    points: np.ndarray, graph: np.ndarray, nodes: np.ndarray
) -> None:
    """Add reverse edges for ``nodes`` and re-prune their neighbours, at most ``degree`` new edges each per round."""
    degree = graph.shape[1]
    sources, slots = np.nonzero(graph[nodes] >= 0)
    targets = graph[nodes[sources], slots]
    order = np.argsort(targets, kind="stable")
    sources = nodes[sources[order]]
    targets = targets[order]
    rounds, slots = np.divmod(
        concat_ranges(0, np.diff(run_starts(targets), append=len(targets))), degree
    )
    for round_idx in np.unique(rounds):
        unique_targets, rows = np.unique(
            targets[rounds == round_idx], return_inverse=True
        )
        candidates = np.full((len(unique_targets), degree), -1)
        candidates[rows, slots[rounds == round_idx]] = sources[rounds == round_idx]
        for target_block, candidate_block in zip(
            blocks(unique_targets), blocks(candidates)
        ):
            graph[target_block] = robust_prune(
                points,
                target_block,
                np.hstack([graph[target_block], candidate_block]),
                degree,
            )


def build_graph(points: np.ndarray, degree: int, beam: int) -> np.ndarray:
    """Insert points in batches of doubling size, then run a second pass to link points from the same batch."""
    graph = np.full((len(points), degree), -1)
    entry_node = medoid(points)
    order = np.random.default_rng(len(points)).permutation(len(points))
    for batch in [
        *np.split(order, 2 ** np.arange((len(points) - 1).bit_length())),
        order,
    ]:
        for nodes in blocks(batch):
            candidates = greedy_search(
                points,
                graph,
                points[nodes],
                np.stack([np.full_like(nodes, entry_node), nodes], 1),
                beam,
            )
            graph[nodes] = robust_prune(
                points, nodes, np.hstack([candidates, graph[nodes]]), degree
            )
        _add_reverse_edges(points, graph, batch)
    return graph


def to_undirected(graph: np.ndarray) -> np.ndarray:
    """Return a symmetric adjacency matrix, so that nodes with no incoming edges are reachable."""
    adjacency = np.zeros((len(graph) + 1, len(graph) + 1), np.float32)
    adjacency[np.arange(len(graph))[:, None], graph] = adjacency[
        graph, np.arange(len(graph))[:, None]
    ] = 1
    return adjacency[:-1, :-1]


def expand_range(
    points: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    seeds: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a per-query mask of nodes reached by BFS from ``seeds``, visiting only those with cosine >= ``threshold``."""
    in_range = np.zeros((len(queries), len(points)), bool)
    rows, slots = np.nonzero(_cosine_similarities(points, queries, seeds) >= threshold)
    in_range[rows, seeds[rows, slots]] = True
    active = np.arange(len(queries))
    frontier = in_range
    while (is_active := frontier.any(axis=1)).any():
        active = active[is_active]
        sources = frontier.any(axis=0)
        frontier = (
            frontier[is_active][:, sources].astype(np.float32) @ adjacency[sources] > 0
        ) & ~in_range[active]
        reached = frontier.any(axis=0)
        frontier[:, reached] &= queries[active] @ points[reached].T >= threshold
        in_range[active] |= frontier
    return in_range
