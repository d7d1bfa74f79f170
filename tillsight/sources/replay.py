"""Recreate source files from archived input, for backfills and test runs."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.relational import join_group_summary
from tillsight.sources.files import Folder
from tillsight.sources.invoice_csv import chunk_folder
from tillsight.sources.scratch import create_scratch_folder

LINES_PER_CHUNK = 200_000
NUM_BATCHES = 3


def _write_csv_chunks(
    archive_df: DataFrame, target: Folder, lines_per_chunk: int, waves: int
) -> None:
    """Write each file's lines in order, chunking large files so that no single task writes all of one."""
    lines_df = archive_df.selectExpr(
        "file_name", "line_no", "content", f"line_no DIV {lines_per_chunk} AS number"
    )
    headerless_chunks_df = (
        lines_df.groupBy("file_name", "number")
        .agg(F.expr("min(line_no) AS first_line"))
        .selectExpr("*", "min(first_line) OVER (PARTITION BY file_name) AS line_no")
        .filter("first_line > line_no")
        .drop("first_line")
    )
    repeated_headers_df = join_group_summary(
        lines_df.drop("number"), headerless_chunks_df, ["file_name", "line_no"]
    )
    (
        lines_df.unionByName(repeated_headers_df)
        .select(
            F.expr(f"pmod(hash(file_name), {waves}) AS wave"),
            chunk_folder("file_name", "number"),
            "line_no",
            F.expr("string(content) AS value"),
        )
        .repartition("wave", "piece")
        .sortWithinPartitions("wave", "piece", "line_no")
        .drop("line_no")
        .write.partitionBy("wave", "piece")
        .option("maxRecordsPerFile", 0)
        .text(target.path, lineSep="\r\n")
    )


def restore_csv_files(
    archive_df: DataFrame, target: Folder, lines_per_chunk: int = LINES_PER_CHUNK
) -> Folder:
    """Write archived lines (``file_name``, ``line_no``, ``content``) as CSV files in a new folder."""
    _write_csv_chunks(archive_df, target, lines_per_chunk, waves=1)
    return target


def _deliver_batches(staging: Folder, inbox: Folder) -> Iterator[None]:
    """Move one staged batch at a time into the inbox, so partial files are never visible. Yields at least once."""
    inbox.create()
    waves = sorted(
        staging.children(), key=lambda folder: int(folder.name.partition("=")[2])
    )
    for batch_folder in waves:
        batch_folder.move_into(inbox)
        yield
    if not waves:
        yield


def deliver_csv_files(
    archive_df: DataFrame, inbox: Folder, waves: int = NUM_BATCHES
) -> Iterator[None]:
    """Replay archived CSV files into ``inbox`` in batches, yielding after each."""
    staging = create_scratch_folder(inbox.spark) / "waves"
    _write_csv_chunks(archive_df, staging, LINES_PER_CHUNK, waves)
    return _deliver_batches(staging, inbox)


def deliver_feed(
    feed_df: DataFrame, inbox: Folder, waves: int = NUM_BATCHES
) -> Iterator[None]:
    """Replay an archived feed into ``inbox`` in ``received_at`` order, yielding after each equal time interval."""
    staging = create_scratch_folder(inbox.spark) / "waves"
    bounds_df = feed_df.selectExpr(
        "min(received_at) AS opened", "max(received_at) AS closed"
    )
    batch_expr = f"bigint(received_at - opened) * {waves} DIV (bigint(closed - opened) + 2) AS wave"
    join_group_summary(feed_df, bounds_df).selectExpr(
        *feed_df.columns, batch_expr
    ).write.partitionBy("wave").parquet(staging.path)
    return _deliver_batches(staging, inbox)
