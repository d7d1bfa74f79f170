"""SparkSession setup tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Number of narrow rows that fit in a task's hash table or sort buffer without spilling.
ROWS_PER_TASK = 500_000

# Java 17 can throw a spurious OutOfMemoryError if native decompression blocks garbage collection twice.
JAVA_OPTIONS = "-XX:+UnlockDiagnosticVMOptions -XX:GCLockerRetryAllocationCount=100"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One wholesale customer or the domestic market can make up a third of a table, so always optimise skewed joins.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Invoice lines compress tenfold, so even small files benefit from being split across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("tillsight").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def default_partition_count(spark: SparkSession) -> int:
    """Return the partition count to use where adaptive query execution cannot choose one.

    This is the session's shuffle partition count, or the core count if that is unset in local mode.
    """
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def partition_count_for_rows(spark: SparkSession, rows: int) -> int:
    """Return the partition count for ``rows`` at ``ROWS_PER_TASK`` each, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(-(-rows // (cores * ROWS_PER_TASK)), 1)
