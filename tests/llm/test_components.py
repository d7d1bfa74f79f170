import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.support import rows
from tillsight.llm import batches, frames
from tillsight.llm.components import smallest_reachable
from tillsight.operators.relational import create_local_df

RNG = random.Random(1)
GRAPHS = {
    "chain_and_star": [
        *((n, n + 1) for n in range(-60, 60)),
        *((500, n) for n in range(400, 480)),
        (900, 900),
    ],
    "random": [(RNG.randrange(300), RNG.randrange(300)) for _ in range(220)] * 2,
    "empty": [],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_connected_components_merge_across_partitions(spark, name):
    edges = GRAPHS[name]
    edges_df = create_local_df(
        spark, [(a, b, min(a, b)) for a, b in edges], "a long, b long, least long"
    )
    expected = corpus.connected_components(
        [node for edge in edges for node in edge], edges
    )
    assert sorted(rows(smallest_reachable(edges_df, links_per_task=70))) == sorted(
        expected.items()
    )


def test_group_size_and_lookup_spread_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(9000).selectExpr("id", "if(id < 6000, 0, id) AS key")
    lookup_df = spark.range(9000).selectExpr("id AS key", "if(id = 0, 6000, 1) AS size")
    for df in (
        frames.with_group_size(skewed_df, "key", ["id"]),
        frames.lookup(skewed_df, lookup_df, "key", ["id"]),
    ):
        result = rows(df.select("key", "size", F.spark_partition_id()))
        assert len(result) == 9000 and all(
            size == (1 if key else 6000) for key, size, _ in result
        )
        assert np.bincount([partition_id for *_, partition_id in result]).max() < 2500


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        rows(frames.bounded_sample(spark.range(0, 5000, 1, n), 100, "id"))
        for n in (1, 7)
    )
    assert first == second and len(first) == 100


def test_rebatch_by_key_does_not_split_groups():
    keys = np.sort(np.random.default_rng(0).integers(0, 40, 500))
    input_batches = [
        pa.record_batch({"key": chunk}) for chunk in np.array_split(keys, 23)
    ]
    rebatched = [
        batch["key"].to_pylist()
        for batch in batches.rebatch_by_key(input_batches, "key", 8)
    ]
    assert sum(rebatched, []) == keys.tolist() and sum(
        len(set(chunk)) for chunk in rebatched
    ) == len(set(keys))
