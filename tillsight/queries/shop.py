"""A shop's source tables and the pipeline stages derived from them."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillsight import schemas
from tillsight.operators import cleaning, features, rfm, scoring, segmentation
from tillsight.sources import replay
from tillsight.sources.files import Folder
from tillsight.sources.scratch import create_scratch_folder, checkpoint_to_parquet


class Shop:
    """Access to the Parquet tables in a data directory. Derived stages are built lazily and memoised."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = Folder(spark, data_dir)

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            (self.folder / f"{name}.parquet").pattern
        )

    @property
    def raw(self) -> DataFrame:
        """Raw historical transactions, read with the declared schema."""
        return self._table("retail_transactions", schemas.RAW_TRANSACTIONS)

    @property
    def inferred(self) -> DataFrame:
        """Historical transactions with the column types produced by CSV schema inference."""
        return self._table("inferred_transactions", schemas.CSV_RAW)

    @property
    def feed(self) -> DataFrame:
        """Incremental invoice lines received after the end of the historical data."""
        return self._table("transaction_feed", schemas.FEED)

    @property
    def raw_with_feed(self) -> DataFrame:
        """The union of the raw historical transactions and the incremental feed."""
        return self.raw.union(
            self.feed.select(*schemas.columns(schemas.RAW_TRANSACTIONS))
        )

    @property
    def csv_archive(self) -> DataFrame:
        """Archived source CSV files, one row per line."""
        return self._table("csv_records", schemas.CSV_ARCHIVE)

    @property
    def lookup_requests(self) -> DataFrame:
        return self._table("lookup_requests", schemas.LOOKUP_REQUESTS)

    @property
    def contacts(self) -> DataFrame:
        """Customers assigned to win-back trials."""
        return self._table("winback_contacts", schemas.CONTACTS)

    @cached_property
    def csv_files(self) -> Folder:
        """A scratch folder containing the CSV files restored from the archive."""
        return replay.restore_csv_files(
            self.csv_archive, create_scratch_folder(self.spark) / "csv"
        )

    @cached_property
    def clean(self) -> DataFrame:
        return cleaning.clean_transactions(self.raw)

    @cached_property
    def orders(self) -> DataFrame:
        """Order totals, checkpointed to Parquet so that queries do not recompute the cleaning stage."""
        return checkpoint_to_parquet(rfm.order_totals(self.clean))

    @cached_property
    def countries(self) -> DataFrame:
        """Each customer's latest country. Duplicates do not affect it, so deduplication is skipped to avoid a shuffle."""
        return rfm.get_latest_country(cleaning.purchase_lines(self.raw))

    @cached_property
    def rfm(self) -> DataFrame:
        return rfm.rfm_table(self.clean)

    @cached_property
    def points(self) -> DataFrame:
        return features.rfm_points(self.rfm)

    @cached_property
    def scores(self) -> DataFrame:
        return scoring.rfm_quantile_scores(self.rfm)

    @cached_property
    def standard_model(self) -> segmentation.SegmentModel:
        """The segmentation model that uses the four standard customer profiles as centroids."""
        return segmentation.SegmentModel.from_profiles(self.rfm)

    @cached_property
    def by_rule(self) -> DataFrame:
        """All customers, with rule-based segment labels."""
        return scoring.label_by_rules(self.rfm)

    @cached_property
    def by_cluster(self) -> DataFrame:
        """Customers with non-null recency, labelled by the standard model."""
        return segmentation.label_by_profiles(self.rfm)
