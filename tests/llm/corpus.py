"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.operators.relational import create_local_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
SYLLABLES = "an ber cho dal é fen gri hu ist jo kel lum mo nir ö pa que ros sti tur ul ven wo xi yar zem".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "Ünïcödé ΣΊΣΥΦΟΣ İstanbul K é 日本語 🙂🙂 a b  c \x00 \x1c\x85",
    "a" * 3000,
    "ha " * 900,
]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.choice((1, 1, 2, 2, 3))))
        for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def mutate_text(text: str, seed: int, n_edits: int = 1) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, texts: Sequence[str | None]) -> DataFrame:
    return create_local_df(spark, enumerate(texts), "doc_id long, text string")


def make_edge_case_documents(spark, conflicting_columns: Sequence[str]) -> DataFrame:
    """Build six rows: two exact duplicates, two texts sharing an ID, one null ID and one null text."""
    records = [(1, generate_text(1, 150))] * 2 + [
        (2, generate_text(2, 150)),
        (2, generate_text(3, 150)),
        (None, generate_text(4, 150)),
        (5, None),
    ]
    extra_columns = (
        f"'extra' AS `{name}`"
        for name in [*conflicting_columns, "row", "size", "_salt", "a.b"]
    )
    return create_local_df(spark, records, "doc_id long, text string").selectExpr(
        "*", *extra_columns
    )


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are empty and omitted values are null."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connected_components(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its component, using brute-force label propagation."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels
