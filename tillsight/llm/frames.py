"""DataFrame helpers shared by the corpus operators: batch UDF columns, checkpointing, salting and sampling."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.llm.batches import iter_slices
from tillsight.operators.relational import MIN_SALTS
from tillsight.session import default_partition_count
from tillsight.sources.scratch import checkpoint_to_parquet

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Expand an expensive struct expression into the columns ``names``, replacing existing columns with those names.

    Uses a generator expression, which Catalyst never duplicates into downstream filters or lambda functions.
    """
    replaced = {name.lower() for name in names}
    other_cols = [
        "`{}`".format(name.replace("`", "``"))
        for name in df.columns
        if name.lower() not in replaced
    ]
    return df.select(*other_cols, F.inline(F.array(struct)).alias(*names))


def with_batch_columns(
    df: DataFrame,
    source: Column,
    schema: str,
    batch_fn: Callable[[pa.Array], Sequence[Sequence]],
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to ``source`` in batches of a few megabytes.

    Only ``source`` leaves the JVM. Each task gets its own copy of ``batch_fn``.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    @F.arrow_udf(output_schema)
    def batch_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(batch_fn(chunk), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    return with_struct_fields(df, batch_columns(source), output_schema.names)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared scratch directory and have Spark remove its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return checkpoint_to_parquet(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def _add_salt(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    num_salts = max(MIN_SALTS, default_partition_count(df.sparkSession))
    return df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(num_salts)))


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table that has one row per key, handling key skew in ``df``.

    ``df`` is salted by ``salt_cols``, and each lookup row is replicated only for the salts that occur with its key.
    A lookup table that ``relational.computed`` found small enough to fit in memory is broadcast instead.
    """
    if lookup_df.isLocal():
        return df.join(F.broadcast(lookup_df), key, "left")
    salted = _add_salt(df, salt_cols)
    replicated = salted.select(key, "_salt").distinct().join(lookup_df, key)
    return salted.join(replicated, [key, "_salt"], "left").drop("_salt")


def with_group_size(df: DataFrame, key: str, salt_cols: Sequence[str]) -> DataFrame:
    """Add ``size``, the row count per non-null key, without shuffling all of a key's rows to one partition."""
    salted = _add_salt(df, salt_cols)
    counts = salted.groupBy(key, "_salt").count()
    sizes = counts.select(
        key, "_salt", F.sum("count").over(Window.partitionBy(key)).alias("size")
    )
    return salted.join(sizes, [key, "_salt"]).drop("_salt")


def salt_by_group_size(rows_per_bucket: int, salt_cols: Sequence[str]) -> Column:
    """Return a salt that spreads a group of ``size`` rows evenly over ``ceil(size / rows_per_bucket)`` buckets."""
    return F.pmod(
        F.xxhash64(F.lit("part"), *salt_cols), F.ceil(F.col("size") / rows_per_bucket)
    )


def draw(*columns: str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is deterministic across retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("draw"), *columns), 11) / float(
        1 << 53
    )


def bounded_sample(df: DataFrame, limit: int, key: str) -> DataFrame:
    """Sample at most ``limit`` rows by key hash. Counting first allows a pre-filter, so few extra rows are sorted."""
    fraction = (1.2 * limit + 50) / max(df.count(), 1)
    return df.where(draw(key) < fraction).orderBy(draw(key), *df.columns).limit(limit)
