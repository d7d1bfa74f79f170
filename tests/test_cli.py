"""End-to-end CLI tests, from CSV ingestion to customer lookup."""

import pytest

from tests.support import assert_matches_sql, rows, sql_for
from tillsight import cli
from tillsight.plans import publishing
from tillsight.queries.shop import Shop
from tillsight.sources.warehouse import Warehouse


def test_pipeline_from_csv_ingestion_to_reports_and_lookup(
    spark, awkward_shop, folder, capsys
):
    csv_dir = Shop(spark, awkward_shop).csv_files.path
    cli.main(["stream", "csv", csv_dir, folder.path])
    cli.main(["segment", csv_dir, folder.path])
    cli.main(["report", folder.path])
    warehouse = Warehouse(spark, folder.path)
    for name in [
        *publishing.BUSINESS_QUESTIONS,
        *publishing.SEGMENT_INSIGHTS,
        "dashboard_panels",
    ]:
        assert warehouse.report(name).exists()
    assert (
        warehouse.report("headline_kpis").read().first().total_customers
        == warehouse.scored.count()
    )
    capsys.readouterr()
    cli.main(["lookup", folder.path, "1.9"])
    assert "|found" in capsys.readouterr().out
    cli.main(["sql", folder.path, "SELECT count(*) FROM raw_transactions"])
    assert f"|{warehouse.landing.count()} " in capsys.readouterr().out


def test_query_persists_tables_to_warehouse(spark, awkward_shop, folder):
    cli.main(["query", "rfm_table", awkward_shop, "--warehouse", folder.path])
    assert_matches_sql(
        Warehouse(spark, folder.path).rfm.read(), sql_for("rfm_table"), awkward_shop
    )


def test_query_saves_result_as_parquet(spark, awkward_shop, folder):
    cli.main(["query", "top_countries", awkward_shop, "--save", (folder / "top").path])
    assert len(rows(spark.read.parquet((folder / "top").path))) == 10


def test_report_exits_with_error_when_tables_are_missing(folder, capsys):
    with pytest.raises(SystemExit):
        cli.main(["report", folder.path])
    assert "Nothing complete is stored" in capsys.readouterr().err
