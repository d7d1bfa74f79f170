"""Output tables that are fully rebuilt on every run and stored at fixed paths for downstream tools."""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from tillsight import schemas
from tillsight.sources.files import Folder


class PublishedTable:
    """A plain Parquet table that is overwritten in place, retaining no previous versions.

    A completed write adds an empty hidden marker file whose name records the version and origin. Without
    the marker the table is treated as missing, so it is rebuilt if a job fails mid-write.
    ``partition`` is a partition column name and the SQL expression that computes its value.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str | None = None,
        partition: tuple[str, str] | None = None,
    ):
        self.folder = folder
        self.schema = schema
        self.partition = partition

    def exists(self) -> bool:
        return bool(self.folder.names("_version-*"))

    def count(self) -> int:
        """Return the row count, or 0 if the table does not exist."""
        return self.read().count() if self.exists() else 0

    def version(self) -> str:
        """Return a version string that changes whenever the table is overwritten."""
        return self._stamp()[0]

    def origin(self) -> str:
        """Return the origin recorded by the last :meth:`replace`."""
        return self._stamp()[1]

    def read(self) -> DataFrame:
        """Read the table, raising an error if it is missing or partially written."""
        self._stamp()
        return self._reader().load(
            self.folder.pattern, schema=self.schema, recursiveFileLookup=True
        )

    def replace(self, df: DataFrame, origin: str = "rows") -> "PublishedTable":
        """Overwrite the table with ``df``. Fail without writing if the folder contains anything but Spark output."""
        output_prefixes = (
            ("part-", f"{self.partition[0]}=") if self.partition else "part-"
        )
        if unexpected_names := [
            child.name
            for child in self.folder.children()
            if not child.name.startswith(output_prefixes)
        ]:
            raise FileExistsError(
                f"{self.folder.path} is not replaced, because it also holds {unexpected_names[0]}."
            )
        output_df = schemas.enforce_schema(df, self.schema, self.folder.path)
        if self.partition:
            partition_col, partition_expr = self.partition
            writer = self._writer(
                output_df.withColumn(partition_col, F.expr(partition_expr))
            ).partitionBy(partition_col)
        else:
            writer = self._writer(output_df)
        writer.option("partitionOverwriteMode", "static").mode("overwrite").save(
            self.folder.path
        )
        self.folder.mark(f"_version-{uuid.uuid4().hex[:12]}-{origin}")
        return self

    def _stamp(self) -> list[str]:
        for marker_name in self.folder.names("_version-*"):
            return marker_name.split("-", 2)[1:]
        raise FileNotFoundError(
            f"Nothing complete is stored at {self.folder.path}. Run the job that builds it."
        )

    def _reader(self) -> DataFrameReader:
        return self.folder.spark.read.format("parquet")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")


class CsvExport(PublishedTable):
    """A table exported for other tools as UTF-8 CSV files with headers. It round-trips losslessly.

    Nulls are written as empty fields and empty strings as ``""``. Surrounding spaces and line breaks are preserved.
    """

    _FORMAT = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}

    def _reader(self) -> DataFrameReader:
        # With the default nullValue, Spark would also read "" as null. Use a sentinel that appears in no file.
        strict_options = {
            "nullValue": uuid.uuid4().hex,
            "multiLine": True,
            "mode": "FAILFAST",
            "enforceSchema": False,
        }
        return self.folder.spark.read.format("csv").options(
            **self._FORMAT, **strict_options
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        return df.write.format("csv").options(**self._FORMAT, **whitespace_options)
