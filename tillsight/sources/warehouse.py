"""Tables that the jobs maintain under a single output folder."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillsight import schemas
from tillsight.sources import invoice_csv
from tillsight.sources.files import Folder
from tillsight.sources.published import CsvExport, PublishedTable
from tillsight.sources.scratch import create_scratch_folder
from tillsight.sources.tables import MonthlyTable, Table, UpsertTable


class LandingTable:
    """Raw CSV lines and quarantined records, written together in one atomic commit."""

    def __init__(self, folder: Folder):
        schema = f"file_name string, {schemas.CSV_RAW}, reason string, record string"
        self.table = Table(
            folder, schema, ("kept_as", "if(reason IS NULL, 'lines', 'quarantine')")
        )

    def append(self, records_df: DataFrame, commit_name: str) -> bool:
        """Append classified records unless a commit with this name already exists.

        Rejected files are quarantined in full. In accepted files, headers, empty records and guest records are dropped.
        """
        landing_df = records_df.filter(
            "NOT accepted OR outcome IN ('loadable', 'malformed')"
        ).selectExpr(
            "file_name",
            *invoice_csv.COLUMNS,
            "if(accepted, nullif(outcome, 'loadable'), 'refused') AS reason",
            "if(outcome = 'loadable', NULL, record) AS record",
        )
        return self.table.append(landing_df, commit_name)

    def lines(self) -> DataFrame:
        """Return the raw lines with their source file names."""
        return self.table.read_or_empty(["lines"]).drop("reason", "record")

    def quarantine(self) -> DataFrame:
        """Return the original text of malformed records and of all records from rejected files."""
        return self.table.read_or_empty(["quarantine"]).select(
            "file_name", "reason", "record"
        )

    def count(self) -> int:
        return self.lines().count() if self.table.exists() else 0


class Warehouse:
    """Storage layout for pipeline stages, reports and models. Uses a new scratch folder if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = root = (
            Folder(spark, path) if path else create_scratch_folder(spark)
        )
        self.landing = LandingTable(root / "landing")
        self.raw = Table(root / "raw", schemas.RAW_TRANSACTIONS)
        self.clean = PublishedTable(root / "clean", schemas.CLEAN)
        self.unreadable = PublishedTable(root / "unreadable")
        self.rfm = PublishedTable(root / "rfm", schemas.RFM)
        self.undated = PublishedTable(root / "undated", schemas.RFM)
        self.scored = PublishedTable(root / "scored", schemas.SCORED)
        self.snapshots = MonthlyTable(root / "snapshots", schemas.SNAPSHOTS)
        self.label_history = UpsertTable(
            root / "label_history", schemas.LABEL_HISTORY, ["customer_id", "valid_from"]
        )
        self.export = CsvExport(root / "exports" / "scored", schemas.SCORED)
        self.audiences = CsvExport(
            root / "exports" / "audiences",
            schemas.AUDIENCE,
            ("audience", "segment_label"),
        )

    def report(self, name: str) -> PublishedTable:
        return PublishedTable(self.folder / "reports" / name)

    def model(self, name: str) -> PublishedTable:
        return PublishedTable(self.folder / "models" / name)

    def mart(self, name: str) -> PublishedTable:
        return PublishedTable(self.folder / "mart" / name)

    def register_views(self) -> list[str]:
        """Register each stage's current data as a temp view, and return the names of stages not yet built.

        The raw stage uses the CSV landing table if it exists, and the typed raw table otherwise.
        """
        landing = self.landing
        stages = {
            "raw_transactions": landing.table if landing.table.exists() else self.raw,
            "clean_transactions": self.clean,
            "rfm_table": self.rfm,
            "rfm_scored": self.scored,
        }
        missing_stages = [name for name, table in stages.items() if not table.exists()]
        for name, table in stages.items():
            if name in missing_stages:
                self.spark.catalog.dropTempView(name)
            else:
                (
                    landing.lines() if table is landing.table else table.read()
                ).createOrReplaceTempView(name)
        return missing_stages

    def sql(self, query: str) -> DataFrame:
        """Answer SQL over ``raw_transactions``, ``clean_transactions``, ``rfm_table`` and ``rfm_scored``."""
        missing_stages = self.register_views()
        try:
            return self.spark.sql(query)
        except AnalysisException as error:
            view_name = (
                (error.getMessageParameters() or {})
                .get("relationName", "")
                .strip("`")
                .lower()
            )
            if view_name in missing_stages:
                raise FileNotFoundError(
                    f"The stage {view_name} is not built in {self.folder.path}."
                ) from error
            raise


def read_scored_csv(folder: Folder) -> DataFrame:
    """Read a CSV export of scored customers with typed columns. ``segment_label`` is optional."""
    column_types = schemas.column_types(schemas.SCORED)
    header = CsvExport(folder).read().columns
    if unknown_columns := [name for name in header if name not in column_types]:
        raise ValueError(
            f"{folder.path} is no export of scored customers: it has {', '.join(unknown_columns)}."
        )
    return CsvExport(
        folder, ", ".join(f"{name} {column_types[name]}" for name in header)
    ).read()
