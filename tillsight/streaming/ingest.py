"""Exactly-once streaming ingestion into the raw and clean tables."""

from pyspark.sql import DataFrame

from tillsight import schemas
from tillsight.operators import cleaning
from tillsight.plans.ledger import LineLedger
from tillsight.sources import invoice_csv
from tillsight.sources.files import Folder
from tillsight.sources.tables import Table
from tillsight.sources.warehouse import LandingTable
from tillsight.streaming.job import StreamJob


class CsvIngest(StreamJob):
    """Appends each new invoice CSV file to the raw table and quarantines invalid records.

    The target is the ``landing`` table of a :class:`Warehouse` on the same output folder.
    """

    def __init__(self, inbox: Folder, output: Folder):
        super().__init__(inbox, output)
        self.landing = LandingTable(output / "landing")

    def stream(self) -> DataFrame:
        """Stream only the paths of new files, so a batch can validate headers without reading entire files."""
        if not self.inbox.exists():
            raise FileNotFoundError(f"There are no invoice files at {self.inbox.path}.")
        binary_file_schema = (
            "path string, modificationTime timestamp, length long, content binary"
        )
        return (
            self.reader()
            .load(self.inbox.pattern, "binaryFile", binary_file_schema)
            .select("path")
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        if files := [Folder(self.spark, path) for (path,) in batch_df.collect()]:
            self.landing.table.compact()
            self.landing.append(
                invoice_csv.classify_files(self.spark, files), batch_name
            )

    def result(self) -> DataFrame:
        return self.landing.lines()


class CleanLines(StreamJob):
    """Appends cleaned feed lines that are not already in the clean table.

    Lines are deduplicated against the table itself, so history need not be loaded into streaming state.
    """

    def __init__(self, inbox: Folder, output: Folder):
        super().__init__(inbox, output)
        self.ledger = LineLedger(output / "lines")
        self.unreadable = Table(output / "unreadable_messages", schemas.FEED)

    def prepare(self, history_df: DataFrame) -> "CleanLines":
        """Seed the table with historical clean lines, unless they are already loaded."""
        self.ledger.start(history_df)
        return self

    def stream(self) -> DataFrame:
        return self.feed()

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        self.unreadable.compact()
        self.unreadable.append(cleaning.unparseable_lines(batch_df), batch_name)
        self.ledger.merge(cleaning.purchase_lines(batch_df), batch_name)

    def result(self) -> DataFrame:
        """Return the lines appended by the stream."""
        return self.ledger.added()
