"""Corpus preprocessing pipeline: toxicity and quality filtering, two deduplication stages, then sequence packing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``documents`` and ``labels``
tables. All stages except the last preserve the input columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import packing, quality, repeats, simhash, toxicity
from tillsight.llm.frames import materialize
from tillsight.llm.queries import read_table, load_default_tokenizer, training_labels
from tillsight.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by the weakly supervised classifier. Null and empty texts are kept."""
    return toxicity.fit_toxicity(docs, training_labels(spark, sf_dir, "toxic")).keep(
        docs
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are rejected by the rule ensemble or contain no words."""
    return quality.fit_quality(docs, training_labels(spark, sf_dir, "quality")).keep(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash group. Texts without words form a single group."""
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of over 50 words or at least 400 bytes, keeping all rows and updating ``n_chars``."""
    deduped_df = repeats.remove_repeats(docs, words=repeats.PASSAGE_WORDS)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk with its token IDs and their checksum."""
    return packing.pack_documents(docs, load_default_tokenizer()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
