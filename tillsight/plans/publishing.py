"""Publish reports, audiences and models from the persisted pipeline stages."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

from tillsight.concurrency import run_in_parallel
from tillsight.functions.labels import AT_RISK, CHAMPIONS, LOYAL
from tillsight.models.outlook import Prediction
from tillsight.operators import rfm, scoring
from tillsight.operators.relational import create_local_df
from tillsight.reports import concentration, dashboard, retention, sales, segments
from tillsight.schemas import MONEY
from tillsight.sources.files import Folder
from tillsight.sources.published import PublishedTable
from tillsight.sources.scratch import checkpoint
from tillsight.sources.warehouse import Warehouse, read_scored_csv

log = logging.getLogger(__name__)


class Report(NamedTuple):
    """A report definition: builder function, input stages and key columns."""

    build: Callable[..., DataFrame]
    inputs: Sequence[str]
    key: Sequence[str]


BUSINESS_QUESTIONS = {
    "revenue_concentration": Report(
        concentration.revenue_concentration, ["scored"], ["decile"]
    ),
    "segment_breakdown": Report(
        segments.segment_breakdown, ["scored"], ["segment_label"]
    ),
    "winback_value": Report(retention.winback_value, ["scored"], []),
    "recency_percentiles": Report(
        segments.recency_percentiles, ["scored"], ["segment_label"]
    ),
    "frequency_bucket_shares": Report(
        concentration.frequency_bucket_shares, ["scored"], ["frequency_bucket"]
    ),
    "top_countries": Report(sales.top_countries, ["clean"], ["country"]),
    "winback_list": Report(retention.winback_list, ["scored"], ["customer_id"]),
}

SEGMENT_INSIGHTS = {
    "segment_summary": Report(segments.segment_summary, ["scored"], ["segment_label"]),
    "segment_contribution": Report(
        segments.segment_contribution, ["scored"], ["segment_label"]
    ),
    "top_customers_per_segment": Report(
        segments.top_customers_per_segment, ["scored"], ["customer_id"]
    ),
    "rf_score_matrix": Report(
        segments.rf_score_matrix, ["scored"], ["r_score", "f_score"]
    ),
    "country_segment_breakdown": Report(
        segments.country_segment_breakdown,
        ["scored", "clean"],
        ["country", "segment_label"],
    ),
    "high_value_at_risk": Report(
        retention.high_value_at_risk, ["scored"], ["customer_id"]
    ),
    "compare_segments": Report(
        segments.compare_segments, ["scored"], ["segment_label"]
    ),
    "monthly_revenue": Report(sales.monthly_revenue, ["clean"], ["month"]),
    "rule_segments": Report(scoring.rule_segments, ["rfm"], ["customer_id"]),
}


def publish_reports(
    reports: Mapping[str, Report], warehouse: Warehouse, orders: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build each report from the persisted stages, overwrite its table and return the published DataFrames.

    If given, ``orders`` must be the order totals of the ``clean`` stage and is used in its place.
    """
    required_stages = {stage for report in reports.values() for stage in report.inputs}
    stage_dfs = {stage: getattr(warehouse, stage).read() for stage in required_stages}
    if orders is not None:
        stage_dfs["clean"] = orders

    def publish_report(name: str, report: Report) -> DataFrame:
        return (
            warehouse.report(name)
            .replace(report.build(*(stage_dfs[stage] for stage in report.inputs)))
            .read()
        )

    jobs = (partial(publish_report, name, report) for name, report in reports.items())
    return dict(zip(reports, run_in_parallel(warehouse.spark, *jobs)))


def unpivot_reports(
    results: Mapping[str, DataFrame],
    reports: Mapping[str, Report],
    key_names: Sequence[str],
) -> DataFrame:
    """Unpivot and union reports into one long-format table: report, keys cast to string, measure and value."""

    def unpivot_report(name: str, df: DataFrame) -> DataFrame:
        key_cols = reports[name].key
        key_exprs = (
            f"string({column}) AS {alias}"
            for column, alias in zip([*key_cols, "NULL", "NULL"], key_names)
        )
        measures = (
            column
            for column, dtype in df.dtypes
            if column not in key_cols and dtype != "string"
        )
        wide = df.selectExpr(
            f"'{name}' AS report",
            *key_exprs,
            *(f"CAST({m} AS {MONEY}) AS {m}" for m in measures),
        )
        return wide.unpivot(["report", *key_names], None, "measure", "value")

    return reduce(
        DataFrame.union, (unpivot_report(*entry) for entry in results.items())
    )


def publish_dashboard(export: Folder, warehouse: Warehouse) -> DataFrame:
    """Publish the headline KPIs and dashboard panels from a CSV export, and return the panels."""
    scored = checkpoint(read_scored_csv(export))
    panels = warehouse.report("dashboard_panels")
    run_in_parallel(
        warehouse.spark,
        lambda: publish_and_log(
            concentration.headline_kpis(scored), warehouse.report("headline_kpis")
        ),
        lambda: panels.replace(dashboard.segment_panels(scored)),
    )
    return panels.read()


def publish_audiences(
    scored: DataFrame,
    clean_lines: DataFrame,
    warehouse: Warehouse,
    labels: Sequence[str] = (CHAMPIONS, LOYAL, AT_RISK),
) -> DataFrame:
    """Overwrite all audiences with one CSV folder per label, adding each customer's latest country, and read them back."""
    members = scoring.filter_segments(scored, labels).join(
        rfm.get_latest_country(clean_lines), "customer_id", "left"
    )
    return warehouse.audiences.replace(members).read()


def publish_prediction(
    name: str, prediction: Prediction, warehouse: Warehouse
) -> DataFrame:
    """Save a fitted model and its quality report, and return the scored customers."""
    warehouse.model(name).replace(prediction.model.to_frame(warehouse.spark))
    publish_and_log(prediction.quality, warehouse.report(f"{name}_quality"))
    return prediction.customers


def publish_and_log(summary: DataFrame, table: PublishedTable) -> None:
    """Collect a small summary, write it to ``table`` and log its rows."""
    rows = summary.collect()
    table.replace(create_local_df(summary.sparkSession, rows, summary.schema))
    text = (
        pd.DataFrame(rows, columns=summary.columns)
        .round(3)
        .to_string(index=False, max_colwidth=30)
    )
    log.info("%s:\n%s", table.folder.name, text)
