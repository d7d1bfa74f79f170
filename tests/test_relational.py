"""Tests that the join helpers return the same rows on their small-input and large-input code paths."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, frame, rows
from tillsight.operators import relational
from tillsight.operators.relational import create_local_df


def test_single_row_summary_join_preserves_exact_values(spark):
    values = (
        datetime(2024, 3, 10, 2, 30, 0, 1),
        Decimal("12345678901234567890123.45"),
        2**63 - 1,
        0.1 + 0.2,
        None,
    )
    summary = create_local_df(
        spark, [values], "a timestamp_ntz, b decimal(31,2), c long, d double, e int"
    )
    assert rows(relational.join_group_summary(spark.range(1), summary)) == [
        (0, *values)
    ]
    assert rows(relational.join_group_summary(spark.range(1), summary.limit(0))) == [
        (0, *[None] * 5)
    ]


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_summary_is_broadcast_only_within_row_limit(
    spark, configure, monkeypatch, capsys, limit, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(relational, "BROADCAST_ROWS", limit)
    summary = spark.range(10).selectExpr("nullif(id, 0) AS key", "id AS detail")
    joined = relational.join_group_summary(
        spark.range(20).selectExpr("nullif(id % 10, 0) AS key"), summary, ["key"]
    )
    joined.explain()
    assert join in capsys.readouterr().out
    assert_same_rows(rows(joined), [(i or None, i) for i in range(10)] * 2)


@pytest.mark.parametrize("limit", [5, 50])
def test_summary_is_computed_once_regardless_of_size(spark, monkeypatch, limit):
    monkeypatch.setattr(relational, "BROADCAST_ROWS", limit)
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    summary = relational.computed(spark.range(20).mapInArrow(count_rows, "id long"))
    assert len(rows(summary)) == summary.count() == row_counter.value == 20


@pytest.mark.parametrize("filter_words", [1, relational.BROADCAST_KEYS])
def test_find_new_rows_uses_null_safe_equality(spark, monkeypatch, filter_words):
    monkeypatch.setattr(relational, "BROADCAST_KEYS", filter_words)
    schema = "a string, b string"
    incoming = create_local_df(
        spark, [("x", None), (None, "x"), (None, None), ("", None)], schema
    )
    existing = create_local_df(spark, [("x", None), (None, None)], schema)
    assert_same_rows(
        rows(relational.find_new_rows(incoming, existing)), [(None, "x"), ("", None)]
    )


def test_bloom_prefilter_prunes_rows_when_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(relational, "BROADCAST_KEYS", 1000)
    candidate_ids = {
        row[0]
        for row in rows(
            relational.bloom_prefilter(spark.range(100_000), spark.range(5000))
        )
    }
    assert candidate_ids >= set(range(5000)) and len(candidate_ids) < 7000


def test_only_customers_with_many_rows_are_flagged_as_skewed(spark):
    assert relational.find_skewed_customer_ids(
        spark.range(9000).selectExpr("greatest(id, 3000) AS customer_id")
    ) == [3000]


def test_salted_join_spreads_skewed_customer_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS customer_id"
    customers = spark.range(6000).selectExpr("id AS customer_id", "id + 1 AS detail")
    joined = relational.salted_join_customers(
        spark.range(9000).selectExpr("id", key_expr), customers, ["id"], "left"
    )
    result = frame(joined.selectExpr("*", "spark_partition_id() AS task"))
    assert sorted(result.id) == list(range(9000))
    assert (
        (result.detail == result.customer_id + 1).sum() == result.detail.count() == 5000
    )
    assert result.task.value_counts().max() < 9000 / 5
