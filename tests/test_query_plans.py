"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from tests.support import frame, rows
from tillsight import session
from tillsight.operators import cleaning, rfm
from tillsight.queries.catalog import QUERIES
from tillsight.queries.shop import Shop
from tillsight.reports import quality


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.select("*").explain(mode)
        return capsys.readouterr().out

    return explain


def test_cleaning_pushes_down_filters_and_prunes_description(
    spark, awkward_shop, plan_of
):
    plan = plan_of(Shop(spark, awkward_shop).clean, "formatted")
    pushed_filters, read_schema = (
        re.search(f"{name}: (.*)", plan)[1] for name in ("PushedFilters", "ReadSchema")
    )
    assert (
        "GreaterThan(quantity,0)" in pushed_filters
        and "Not(StringStartsWith(invoice_no,C))" in pushed_filters
    )
    assert "description" not in read_schema and plan.count("RLIKE") == 1


def test_customer_aggregation_shuffles_invoice_lines_once(spark, awkward_shop, plan_of):
    plan = plan_of(rfm.aggregate_customer_orders(Shop(spark, awkward_shop).clean))
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\w+, \d+\)", plan) == [
        "customer_id",
        "invoice_no",
    ]
    assert plan.count("Exchange") == 2


def test_large_and_heavily_duplicated_invoices_bypass_invoice_shuffle(spark, configure):
    configure({"spark.sql.adaptive.enabled": False})
    raw = spark.range(90_000).selectExpr(
        "elt(int(id % 3) + 1, 'huge', 'copies', string(id DIV 12)) AS invoice_no",
        "if(id % 3 = 1, 'A', string(id)) AS stock_code",
        "1 AS quantity",
        "CAST(NULL AS TIMESTAMP_NTZ) AS invoice_date",
        "CAST(1 AS DECIMAL(10,2)) AS unit_price",
        "'7' AS customer_id",
        "'Home' AS country",
    )
    assert sorted(cleaning.find_hot_invoices(raw)) == ["copies", "huge"]
    partition_ids = frame(
        cleaning.clean_transactions(raw).selectExpr("spark_partition_id() AS task")
    ).task
    assert (
        len(partition_ids) == 60_001 and partition_ids.value_counts().max() < 60_000 / 6
    )


def test_audit_scales_partitions_with_input_and_aggregates_after_shuffle(
    spark, monkeypatch, plan_of
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 5_000)
    num_rows = 20_000 * spark.sparkContext.defaultParallelism
    raw = spark.range(num_rows).selectExpr(
        "string(id DIV 10) AS invoice_no",
        "string(id % 5) AS stock_code",
        "1 AS quantity",
        "CAST(NULL AS TIMESTAMP_NTZ) AS invoice_date",
        "CAST(1 AS DECIMAL(10,2)) AS unit_price",
        "'7' AS customer_id",
        "'Home' AS country",
    )
    audit = quality.cleaning_audit(raw)
    _, num_partitions, scan = re.split(
        r"Exchange hashpartitioning\(.*, (\d+)\)", plan_of(audit)
    )
    assert "Aggregate" not in scan and num_rows / int(num_partitions) <= 5_000
    assert {name: count for name, count, *_ in rows(audit) if count} == {
        "kept": num_rows / 2,
        "duplicate": num_rows / 2,
    }


@pytest.mark.parametrize(
    "name", ["rfm_quantile_scores", "rfm_ntile_scores", "cluster_labelled_customers"]
)
def test_scoring_and_labelling_are_projections(run, awkward_shop, plan_of, name):
    assert not re.search("Exchange|Sort|Join|Python", plan_of(run(name, awkward_shop)))


def test_global_ranking_avoids_single_partition(run, awkward_shop, plan_of):
    assert "SinglePartition" not in plan_of(run("customer_spend_ranking", awkward_shop))


@pytest.mark.parametrize("name", QUERIES)
def test_queries_avoid_cross_joins_and_row_at_a_time_udfs(
    run, awkward_shop, plan_of, name
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        plan_of(run(name, awkward_shop)),
    )
