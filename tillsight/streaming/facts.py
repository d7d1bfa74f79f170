"""Exact distinct counts on a stream, where Spark does not support ``count(DISTINCT ...)``.

Each purchase line is exploded into fact rows: one for the line itself, and one per counted column
recording that its value occurs in the group. A single ``dropDuplicates`` deduplicates the facts, and a
regular streaming aggregation then counts them.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions import exact

LINE_FACT = "line"


def explode_line_facts(
    lines_df: DataFrame, group_keys: Sequence[str], distinct_cols: Sequence[str]
) -> DataFrame:
    """Explode each line into fact rows, with the fact type in ``fact``. Columns a fact does not use are null.

    ``dropDuplicates`` has no map-side combine, so each Arrow batch is deduplicated first. This prevents
    a high-volume trade account or a burst of duplicates from skewing a single state partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_rows = (
                pa.Table.from_batches([batch])
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct_rows.combine_chunks().to_batches()

    fact_types = ", ".join(
        f"'{fact_type}'" for fact_type in (LINE_FACT, *distinct_cols)
    )
    value_exprs = (
        f"if(fact IN ('{LINE_FACT}', '{name}'), {name}, NULL) AS {name}"
        for name in lines_df.drop(*group_keys).columns
    )
    facts_df = lines_df.selectExpr(
        "*", f"explode(array({fact_types})) AS fact"
    ).selectExpr("fact", *group_keys, *value_exprs)
    return facts_df.mapInArrow(deduplicate_batches, facts_df.schema)


def count_facts(fact_type: str) -> Column:
    """Count the lines, or the distinct values of a counted column, over deduplicated facts."""
    return F.expr(f"count_if(fact = '{fact_type}')")


def revenue() -> Column:
    """Sum line revenue over deduplicated facts."""
    return exact.exact_sum("quantity * unit_price")
