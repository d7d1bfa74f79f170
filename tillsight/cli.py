"""The command line: ``python -m tillsight``, or ``spark-submit tillsight/__main__.py``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillsight.plans import database_exchange, publishing, stages
from tillsight.queries.catalog import QUERIES
from tillsight.reports import dashboard
from tillsight.session import build_session
from tillsight.sources.database import Database, configured_settings
from tillsight.sources.files import Folder
from tillsight.sources.warehouse import Warehouse
from tillsight.streaming import alerts, clusters, ingest, totals

STREAMS = {
    "csv": ingest.CsvIngest,
    "clean": ingest.CleanLines,
    "customers": totals.CustomerTotals,
    "monthly": totals.MonthlyRevenue,
    "daily": totals.DailyCountryRevenue,
    "winback": totals.WinbackReturns,
    "alerts": alerts.InactivityAlerts,
    "scoring": clusters.ClusterScoring,
    "centres": clusters.CentreTracking,
}


def segment(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load, clean, score, cluster and export, resuming where an earlier run stopped."""
    stages.csv_to_segments(
        Folder(spark, arguments.input),
        Warehouse(spark, arguments.warehouse),
        arguments.quarantine,
    )


def rebuild(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Build all stages anew from a Parquet table of raw lines, and republish the export and the business reports."""
    stages.rebuild(
        spark.read.parquet(Folder(spark, arguments.input).pattern),
        Warehouse(spark, arguments.warehouse),
    )


def sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Answer SQL over raw_transactions, clean_transactions, rfm_table and rfm_scored."""
    Warehouse(spark, arguments.warehouse).sql(arguments.text).show(
        arguments.rows, truncate=False
    )


def database(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Segment the raw table of the configured database, and replace its customer and scored tables."""
    target = Database.from_settings(spark, configured_settings(spark))
    database_exchange.segment_database(
        target, Warehouse(spark, arguments.warehouse), arguments.split_on
    )


def report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Store the business reports, the segment insights and the dashboard's figures."""
    warehouse = Warehouse(spark, arguments.warehouse)
    publishing.publish_reports(
        publishing.BUSINESS_QUESTIONS | publishing.SEGMENT_INSIGHTS, warehouse
    )
    publishing.publish_dashboard(warehouse.export.folder, warehouse).show(
        truncate=False
    )


def lookup(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show one customer's values and segment."""
    scored = Warehouse(spark, arguments.warehouse).scored.read()
    dashboard.customer_lookup(scored, arguments.customer).show(truncate=False)


def stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a streaming job on an inbox. The csv job appends to the raw table; the others write to streams/JOB."""
    warehouse = Warehouse(spark, arguments.warehouse)
    output = (
        warehouse.folder
        if arguments.job == "csv"
        else warehouse.folder / "streams" / arguments.job
    )
    job = STREAMS[arguments.job](Folder(spark, arguments.inbox), output)
    if hasattr(job, "prepare"):
        job.prepare(warehouse.clean.read())
    if arguments.every:
        job.start(arguments.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()
        job.result().show(truncate=False)


def query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    run = QUERIES[arguments.name]
    if arguments.warehouse and "output" not in inspect.signature(run).parameters:
        raise ValueError(
            f"{arguments.name} takes no warehouse. Use --save for its result."
        )
    result = (
        run(spark, arguments.data, arguments.warehouse)
        if arguments.warehouse
        else run(spark, arguments.data)
    )
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillsight", description="Customer segmentation on Spark."
    )
    commands = parser.add_subparsers(required=True)

    def command(action, *positionals: str, **options) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__, **options
        )
        subparser.set_defaults(action=action)
        for name in positionals:
            subparser.add_argument(name)
        return subparser

    command(segment, "input", "warehouse").add_argument(
        "--quarantine",
        action="store_true",
        help="set aside files with another column count instead of stopping",
    )
    command(rebuild, "input", "warehouse")
    command(sql, "warehouse", "text").add_argument(
        "--rows", type=int, default=100, help="how many rows to show"
    )
    command(database, "warehouse").add_argument(
        "--split-on",
        default="invoice_date",
        metavar="COLUMN",
        help="the number or time column to read in ranges",
    )
    command(report, "warehouse")
    command(lookup, "warehouse", "customer")

    streams = command(stream)
    streams.add_argument("job", choices=STREAMS)
    streams.add_argument("inbox")
    streams.add_argument("warehouse")
    streams.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '1 minute' or so",
    )

    listing = "\n".join(
        f"  {name:30} {inspect.getdoc(run).splitlines()[0]}"
        for name, run in QUERIES.items()
    )
    queries = command(
        query,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    queries.add_argument("name", choices=QUERIES, metavar="name")
    queries.add_argument("data")
    queries.add_argument(
        "--warehouse",
        metavar="FOLDER",
        help="keep the tables that the query stores in this folder",
    )
    queries.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to a new folder instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillsight").setLevel(logging.INFO)
    try:
        arguments.action(SparkSession.getActiveSession() or build_session(), arguments)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"tillsight: {error}\n")
