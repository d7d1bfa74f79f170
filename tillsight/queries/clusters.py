"""Clustering queries using predefined or fitted centroids, and end-to-end pipeline runs from CSV files."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import cluster_studies, features, segmentation, silhouette
from tillsight.plans import stages
from tillsight.plans.recovery_drill import run_recovery_drill
from tillsight.queries.shop import Shop
from tillsight.reports.quality import STAGE_RECONCILIATION
from tillsight.sources.warehouse import Warehouse


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM values and log-transformed features."""
    return features.with_log_features(Shop(spark, data_dir).rfm)


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log-transformed and standardised features for each customer with a purchase date."""
    return Shop(spark, data_dir).points.select(
        "customer_id", *features.LOG_COLUMNS, *features.POINT
    )


def _assign_standard_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return shop.standard_model.assign(shop.rfm)


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest standard model centroid and its distance for each customer with a purchase date."""
    return _assign_standard_clusters(spark, data_dir).select(
        "customer_id", "segment", "distance"
    )


def smallest_cluster_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of customers in the standard model's smallest cluster."""
    return segmentation.smallest_cluster_share(
        _assign_standard_clusters(spark, data_dir)
    )


def sampled_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard model's silhouette score on a sample of 3,000 customers."""
    return silhouette.sampled_silhouette(_assign_standard_clusters(spark, data_dir))


def approx_customer_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's silhouette coefficient under the standard model."""
    return silhouette.customer_silhouettes(
        _assign_standard_clusters(spark, data_dir)
    ).select("customer_id", "segment", "silhouette")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, RFM means and label of each cluster in the standard model."""
    shop = Shop(spark, data_dir)
    return segmentation.cluster_profile(shop.standard_model.assign(shop.scores))


def label_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the standard model for undersized clusters, duplicate labels and a missing At Risk segment."""
    return segmentation.label_checks(cluster_profile(spark, data_dir))


def cluster_labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full scored table, labelled by the standard model."""
    return Shop(spark, data_dir).by_cluster


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means with k=4 and return the clusters from the best of ten initialisations."""
    return cluster_studies.kmeans_fit(Shop(spark, data_dir).points)


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means to the current customers, warm-starting from the standard model's centroids."""
    shop = Shop(spark, data_dir)
    return cluster_studies.warm_start(shop.rfm, shop.standard_model).withColumnRenamed(
        "iterations", "rounds"
    )


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate fits for k=3 to k=6 and flag the best one."""
    return segmentation.choose_k(segmentation.evaluate_k(Shop(spark, data_dir).points))


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM values and the best model's cluster assignment for each customer with a purchase date."""
    return segmentation.cluster_customers(Shop(spark, data_dir).rfm)


def feature_transform_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cluster sizes with and without the log transform."""
    return cluster_studies.compare_transforms(Shop(spark, data_dir).rfm)


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's label across five random seeds."""
    return cluster_studies.label_stability(Shop(spark, data_dir).rfm)


def country_cluster_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers using a separate model for each country with enough customers."""
    shop = Shop(spark, data_dir)
    return cluster_studies.cluster_by_country(shop.rfm, shop.countries)


def segment_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and label segments on the transaction history, then write and return the scored table."""
    warehouse = Warehouse(spark, output)
    stages.build_scored(Shop(spark, data_dir).rfm, warehouse)
    return warehouse.scored.read()


def csv_to_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the pipeline twice on the archived CSV files and return the scored table. The second run is a no-op."""
    csv_files = Shop(spark, data_dir).csv_files
    warehouse = Warehouse(spark, output)
    stages.csv_to_segments(csv_files, warehouse, quarantine=True)
    stages.csv_to_segments(csv_files, warehouse, quarantine=True)
    return warehouse.scored.read()


def resume_stopped_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each stage's action across three pipeline runs, with the first interrupted before its export."""
    return run_recovery_drill(
        Shop(spark, data_dir).csv_files, Warehouse(spark, output).folder
    )


def rerun_and_republish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild from the history, rebuild again with the feed added, and return all exported CSV records."""
    shop = Shop(spark, data_dir)
    warehouse_path = Warehouse(spark, output).folder.path
    for raw in (shop.raw, shop.raw_with_feed):
        stages.rebuild(raw, Warehouse(spark, warehouse_path))
    return Warehouse(spark, warehouse_path).export.read()


def sql_stage_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the pipeline on the archived CSV files and reconcile each customer across the four stage tables in SQL."""
    warehouse = Warehouse(spark, output)
    stages.csv_to_segments(Shop(spark, data_dir).csv_files, warehouse, quarantine=True)
    return Warehouse(spark, warehouse.folder.path).sql(STAGE_RECONCILIATION)
