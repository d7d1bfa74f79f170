"""Tests for the stored outputs and resume behaviour of multi-stage pipelines."""

from pathlib import Path

import pytest

from tests import brute_force as brute
from tests import shops
from tests.shops import line
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    frame,
    raw_frame,
    rows,
    sql_for,
    sql_rows,
)
from tillsight.operators import relational, rfm
from tillsight.plans import mart, publishing, stages
from tillsight.queries import clusters_sql, customers_sql, shop_sql
from tillsight.queries.catalog import QUERIES
from tillsight.queries.shop import Shop
from tillsight.sources import invoice_csv
from tillsight.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def csv_stages(awkward_shop, tmp_path_factory):
    """Return a shop dataset built without Spark from the CSV archive's clean lines, and the raw row count."""
    archive = brute.classify_archive(sql_rows("FROM csv_records", awkward_shop))
    raw = [values for _, _, outcome, _, values in archive if outcome == "loadable"]
    loaded = shops.write_retail_tables(
        tmp_path_factory.mktemp("loaded"), {"inferred_transactions": raw}
    )
    clean = sql_rows(customers_sql.CLEAN_INFERRED_TRANSACTIONS, loaded)
    history = [(*row[1:3], None, *row[3:6], str(row[0]), row[6]) for row in clean]
    return shops.write_retail_tables(
        tmp_path_factory.mktemp("clean"), {"retail_transactions": history}
    ), len(raw)


def assert_valid_segmentation(result):
    scored = frame(result).sort_values("customer_id", ignore_index=True)
    points = brute.standardize(brute.log_rfm_values(scored))
    segments = scored.segment.to_numpy()
    assert brute.cost(points, segments) <= 1.05 * brute.best_kmeans_cost(
        points, len(set(segments))
    )
    assert list(scored.segment_label) == list(brute.segment_labels(scored))


def test_rerun_republishes_all_outputs_in_place(spark, awkward_shop, folder):
    exported = QUERIES["rerun_and_republish"](spark, awkward_shop, folder.path)
    scores_sql = shop_sql.QUINTILE_SCORES.replace(
        shop_sql.CLEAN, shop_sql.CLEAN_WITH_FEED
    )
    assert_matches_sql(
        exported.drop("segment", "segment_label"), scores_sql, awkward_shop
    )
    assert_valid_segmentation(exported)
    assert_same_rows(
        rows(exported),
        sql_rows(f"FROM '{folder.path}/scored/**/*.parquet'", awkward_shop),
    )
    export_sql = f"SELECT segment_label, count(*) FROM '{folder.path}/exports/**/*.csv' GROUP BY ALL"
    report_sql = f"SELECT segment_label, customers FROM '{folder.path}/reports/segment_breakdown/**/*.parquet'"
    assert_same_rows(
        sql_rows(export_sql, awkward_shop), sql_rows(report_sql, awkward_shop)
    )


def test_reconciliation_traces_customers_across_stages(run, awkward_shop, csv_stages):
    reconciliation = run("sql_stage_reconciliation", awkward_shop)
    expected_sql = f"""
        SELECT customer_id, count(*) AS clean_lines, {shop_sql.REVENUE} AS clean_revenue, clean_revenue AS rfm_monetary,
               if(count(invoice_date) > 0, clean_revenue, NULL) AS scored_monetary,
               if(count(invoice_date) > 0, 'scored', 'rfm') AS last_stage
        FROM ({shop_sql.CLEAN}) GROUP BY customer_id"""
    assert_matches_sql(
        reconciliation.filter("last_stage != 'raw'").drop("raw_lines"),
        expected_sql,
        csv_stages[0],
    )
    customers = frame(reconciliation)
    assert (
        customers.raw_lines.sum() == csv_stages[1]
        and (customers.clean_lines <= customers.raw_lines).all()
    )
    assert set(
        rows(
            reconciliation.filter("last_stage = 'raw'").drop("customer_id", "raw_lines")
        )
    ) == {(0, 0, None, None, "raw")}


@pytest.mark.parametrize(
    ("listed", "fault"),
    [([1, 2, 2], "customer_id 2 2 times"), ([1], "customer_id 2 0 times")],
)
def test_mart_rejects_duplicate_or_missing_dimension_keys(spark, listed, fault):
    customers = relational.create_local_df(spark, zip(listed), "customer_id bigint")
    with pytest.raises(ValueError, match=fault):
        mart.validate_dimension_keys(
            "customers", customers, spark.range(1, 3).toDF("customer_id")
        )


def test_pipeline_builds_all_stages_and_skips_them_on_rerun(
    spark, awkward_shop, csv_stages, folder
):
    warehouse = Warehouse(spark, folder.path)
    first_run = stages.csv_to_segments(
        Shop(spark, awkward_shop).csv_files, warehouse, quarantine=True
    )
    assert {result.action for result in first_run} == {"built"}
    scored = warehouse.scored.read()
    assert_matches_sql(
        scored.drop("segment", "segment_label"), shop_sql.QUINTILE_SCORES, csv_stages[0]
    )
    assert_valid_segmentation(scored)
    assert_same_rows(rows(warehouse.export.read()), rows(scored))
    assert warehouse.report("cluster_candidates").count() == 4

    files = set(Path(folder.path).rglob("*"))
    second_run = stages.csv_to_segments(
        folder / "input is gone", Warehouse(spark, folder.path)
    )
    assert {result.action for result in second_run} == {"skipped"} and set(
        Path(folder.path).rglob("*")
    ) == files


def test_interrupted_pipeline_resumes_at_incomplete_stage(
    run, awkward_shop, csv_stages
):
    counts = dict(
        sql_rows(sql_for("stage_row_counts"), csv_stages[0]), raw=csv_stages[1]
    )
    actions = {
        1: "built built built stopped",
        2: "skipped skipped skipped built",
        3: "skipped " * 4,
    }
    assert rows(run("resume_stopped_run", awkward_shop)) == [
        (attempt, stage, action, 0 if action == "stopped" else counts[stage])
        for attempt, stage_actions in actions.items()
        for stage, action in zip(stages.STAGES, stage_actions.split())
    ]


def test_empty_stages_are_rebuilt(spark, folder, tmp_path, caplog):
    (tmp_path / "in.csv").write_text("a,b,c,d,e,f,g,h\n")
    warehouse = Warehouse(spark, (folder / "out").path)
    assert [
        result[1:] for result in stages.csv_to_segments(folder / "in.csv", warehouse)
    ] == [("built", 0)] * 4
    (tmp_path / "in.csv").write_text(
        "a,b,c,d,e,f,g,h\n1,A,x,1,,1,7,Home\nC1,A,x,1,,1,7,Home\n"
    )
    assert [
        result.stored_rows
        for result in stages.csv_to_segments(folder / "in.csv", warehouse)
    ] == [2, 1, 1, 0]
    assert warehouse.undated.count() == 1 and "Cleaning dropped over 30%" in caplog.text


def test_new_raw_lines_invalidate_downstream_stages(spark, folder, tmp_path):
    def write_csv(name, customer_ids):
        records = (
            f"1,A,x,{customer_id},1/{customer_id}/2024 9:00,1,{customer_id},Home"
            for customer_id in customer_ids
        )
        (tmp_path / name).write_text("\n".join(["a,b,c,d,e,f,g,h", *records]))
        return folder / name

    warehouse = Warehouse(spark, (folder / "out").path)
    stages.csv_to_segments(write_csv("first.csv", range(1, 6)), warehouse)
    warehouse.landing.append(
        invoice_csv.read_records(write_csv("second.csv", range(5, 9))), "second"
    )
    results = stages.csv_to_segments(folder / "first.csv", warehouse)
    assert [result[1:] for result in results] == [
        ("skipped", 9),
        ("built", 8),
        ("built", 8),
        ("built", 8),
    ]


def test_pipeline_fails_on_missing_input(spark, folder):
    warehouse = Warehouse(spark, folder.path)
    with pytest.raises(FileNotFoundError):
        stages.csv_to_segments(folder / "nowhere", warehouse)
    assert folder.children() == []


def test_unparseable_purchases_are_quarantined(spark, folder):
    warehouse = Warehouse(spark, folder.path)
    lines = [
        line("1"),
        line("GUEST"),
        line(""),
        line(None),
        line("GUEST", invoice="C9"),
    ]
    assert stages.build_clean(raw_frame(spark, lines), warehouse) == 1
    assert_same_rows(rows(warehouse.unreadable.read()), lines[1:3])
    assert warehouse.sql("SELECT customer_id FROM clean_transactions").first() == (1,)
    with pytest.raises(FileNotFoundError, match="rfm_scored is not built"):
        warehouse.sql(
            "SELECT * FROM clean_transactions JOIN RFM_SCORED USING (customer_id)"
        )


@pytest.mark.parametrize(
    ("query", "reports", "width"),
    [
        ("business_questions_report", publishing.BUSINESS_QUESTIONS, 1),
        ("segment_insights_report", publishing.SEGMENT_INSIGHTS, 2),
    ],
)
def test_combined_reports_match_individual_reports_on_cluster_labels(
    run, shop, query, reports, width
):
    expected = []
    for name in reports.keys() - {"rule_segments"}:
        sql, key_columns = sql_for(name), list(reports[name].key)
        for subquery in (
            shop_sql.RULE_LABELLED_CUSTOMERS,
            shop_sql.QUINTILE_SCORES,
            shop_sql.RFM,
        ):
            sql = sql.replace(subquery, "FROM scored")
        sql = f"WITH scored AS ({clusters_sql.CLUSTER_LABELLED_CUSTOMERS}) FROM ({sql})"
        columns = [row[0] for row in sql_rows(f"DESCRIBE {sql}", shop)]
        for row in (dict(zip(columns, values)) for values in sql_rows(sql, shop)):
            keys = [
                None if row[column] is None else str(row[column])
                for column in key_columns
            ] + [None] * (width - len(key_columns))
            expected += [
                (name, *keys, column, row[column])
                for column in row.keys() - {*key_columns, "segment_label"}
            ]
    assert_same_rows(rows(run(query, shop)), expected)


def test_rule_segments_insight_report_lists_all_customers(spark, awkward_shop, folder):
    QUERIES["segment_insights_report"](spark, awkward_shop, folder.path)
    stored = Warehouse(spark, folder.path).report("rule_segments").read()
    assert_matches_sql(stored, sql_for("rule_segments"), awkward_shop)


def test_publishing_audiences_overwrites_all_partitions(spark, awkward_shop, folder):
    shop = Shop(spark, awkward_shop)
    warehouse = Warehouse(spark, folder.path)
    publishing.publish_audiences(shop.by_rule, shop.clean, warehouse)
    assert len(warehouse.audiences.folder.children()) == 3
    rerun_warehouse = Warehouse(spark, folder.path)
    members = publishing.publish_audiences(
        shop.by_rule, shop.clean, rerun_warehouse, ["Lost / Churned", "Nobody"]
    )
    assert set(rows(members.select("segment_label"))) == {("Lost / Churned",)}
    assert [child.name for child in warehouse.audiences.folder.children()] == [
        "audience=Lost %2F Churned"
    ]


@pytest.mark.parametrize("name", [name for name in QUERIES if not sql_for(name)])
def test_queries_without_sql_preserve_schema_on_empty_input(
    run, empty_shop, awkward_shop, name
):
    expected_counts = {
        "sampled_silhouette": 1,
        "business_questions_report": 5,
        "resume_stopped_run": 12,
    }
    assert run(name, empty_shop).dtypes == run(name, awkward_shop).dtypes
    assert len(rows(run(name, empty_shop))) == expected_counts.get(name, 0)
