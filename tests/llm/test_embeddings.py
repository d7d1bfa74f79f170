import numpy as np
import pytest

from tests.llm import corpus
from tests.support import frame, rows
from tillsight.llm import embeddings, proximity_graph
from tillsight.llm.queries import embedding_groups
from tillsight.operators.relational import create_local_df

SCHEMA = corpus.SCHEMAS["embeddings"]


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_greedy_search_from_medoid_finds_nearest_neighbours():
    rng = np.random.default_rng(0)
    points = l2_normalize(rng.normal(size=(1000, 32))).astype(np.float32)
    graph = proximity_graph.build_graph(points, degree=16, beam=16)
    queries = l2_normalize(points[:200] + 0.05 * rng.normal(size=(200, 32)))
    neighbours = proximity_graph.greedy_search(
        points, graph, queries, np.full((200, 1), proximity_graph.medoid(points)), 16
    )
    assert (neighbours[:, 0] == np.arange(200)).mean() > 0.95


def test_robust_prune_drops_occluded_candidate():
    angles = np.array([0.0, 0.1, 0.2, -0.3])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    assert proximity_graph.robust_prune(
        points, np.array([0]), np.array([[0, 1, 2, 3, 3]]), 3
    ).tolist() == [[1, 3, -1]]


def test_sharded_search_has_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(500, 24)))
    near_duplicates = originals[:200] + rng.uniform(0.01, 0.1, (200, 1)) * rng.normal(
        size=(200, 24)
    )
    dense_cluster = originals[499] + 0.03 * rng.normal(size=(350, 24))
    vectors = np.vstack(
        [
            originals,
            near_duplicates,
            dense_cluster,
            originals[:20],
            3 * originals[20:30],
        ]
    ).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    df = create_local_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    result = embeddings.find_near_duplicate_vectors(
        df, 0.93, embeddings.GraphSettings(shard_size=128)
    )

    normalized = l2_normalize(vectors.astype(float))
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    groups = np.array(
        [
            *corpus.connected_components(
                range(len(vectors)), np.argwhere(adjacency).tolist()
            ).values()
        ]
    )
    actual = frame(result.groups).sort_values("vec_id")
    assert (actual.n_links <= adjacency.sum(axis=1)).all() and (
        groups[actual.component_id] == groups
    ).all()
    assert (
        actual.n_links.sum() / adjacency.sum()
        == pytest.approx(result.recall, abs=0.005)
        and result.recall > 0.98
    )
    assert (actual.n_links == adjacency.sum(axis=1))[:700].mean() > 0.97 and (
        actual.component_id == groups
    ).mean() > 0.98
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_invalid_vectors_are_isolated_and_duplicates_are_grouped(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    records = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    records += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    records += [(30, [1.0, 2.0], 1)] * 2 + [
        (31, [1.0, 2.0], 1),
        (32, [1e38, 2e38], 1),
        (None, [1.0, 2.0], 1),
    ]
    df = create_local_df(spark, records, SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS cluster", "3 AS x"
    )
    actual = {
        vec_id: rest
        for vec_id, *rest in rows(
            embeddings.find_near_duplicate_vectors(df, 0.93).groups
        )
    }
    singletons = {
        vec_id: [0, vec_id, True] for vec_id in [*range(12), 20, 21, 22, 23, None]
    }
    assert actual == singletons | {
        30: [2, 30, True],
        31: [2, 30, False],
        32: [2, 30, False],
    }


def test_audit_raises_on_low_recall(spark):
    vectors = 1 + 0.05 * np.random.default_rng(2).normal(size=(80, 16))
    df = create_local_df(
        spark, [(n, row, 0) for n, row in enumerate(vectors.tolist())], SCHEMA
    )
    with pytest.raises(RuntimeError, match="audited links"):
        embeddings.find_near_duplicate_vectors(
            df, 0.93, embeddings.GraphSettings(degree=1, beam=1), attempts=1
        )


@pytest.mark.parametrize(
    ("group", "pairs", "audit_queries"), [(60, 20, 2000), (0, 1, 40)]
)
def test_audit_detects_missed_pairs_when_rare_or_masked_by_large_cluster(
    spark, monkeypatch, group, pairs, audit_queries
):
    rng = np.random.default_rng(3)
    originals = rng.normal(size=(150, 32))
    vectors = np.vstack(
        [1 + 0.01 * rng.normal(size=(group, 32)), originals, originals[:pairs] + 0.01]
    )
    df = create_local_df(
        spark, [(n, row, 0) for n, row in enumerate(vectors.tolist())], SCHEMA
    )
    cluster_matches_df = spark.range(group).selectExpr(
        "id", f"{group - 1}L AS links", "0L AS linked_to"
    )
    monkeypatch.setattr(embeddings, "_graph", lambda *_: None)
    monkeypatch.setattr(embeddings, "_search", lambda *_: cluster_matches_df)
    with pytest.raises(
        RuntimeError, match=f"on average {group / (group + 2 * pairs):.0%}"
    ):
        embeddings.find_near_duplicate_vectors(
            df, 0.93, audit_queries=audit_queries, attempts=1
        )


def test_recall_is_null_without_true_matches(spark, tmp_path):
    records = [(n, row, 0) for n, row in enumerate(np.eye(4).tolist())]
    recall_df = embedding_groups(
        spark, corpus.write_tables(tmp_path, embeddings=records)
    ).select("audited_recall")
    assert (
        recall_df.dtypes == [("audited_recall", "double")]
        and rows(recall_df) == [(None,)] * 4
    )
