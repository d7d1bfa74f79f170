"""Predefined queries that each apply one operator to a full table in a data directory and summarize its output.

The tables are ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url)
and ``embeddings`` (vec_id, embedding, label), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import (
    bpe,
    embeddings,
    licenses,
    packing,
    quality,
    repeats,
    simhash,
    toxicity,
    urls,
)
from tillsight.llm.license_templates import BASE_NAMES
from tillsight.sources.files import Folder

VOCABULARY_FILE = "word_bpe_49k.json"
COSINE_THRESHOLD = 0.93
URL_RULES = (
    urls.UrlRule("allow", "com", "/"),
    urls.UrlRule("block", "example.com", "/en/"),
    urls.UrlRule("allow", "www.example.com", "/en/"),
    urls.UrlRule("block", "net", "/es/"),
    urls.UrlRule("block", "net", "/fr/"),
)
# Maps each label to (number of folds, holdout fold index).
HOLDOUT_FOLDS = {"toxic": (5, 0), "quality": (3, 1)}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet((Folder(spark, data_dir) / f"{name}.parquet").pattern)


def load_default_tokenizer() -> bpe.BpeTokenizer:
    return bpe.BpeTokenizer(bpe.tokenizer_file(VOCABULARY_FILE))


def _is_held_out(label: str) -> Column:
    num_folds, holdout_fold = HOLDOUT_FOLDS[label]
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == holdout_fold


def training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Return ``doc_id, label`` rows, excluding the holdout fold."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out(label))
        .select("doc_id", F.col(label).alias("label"))
    )


def _select_predictions(scored_df: DataFrame, label: str) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out(label).alias("held_out"), "score", predicted
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match positions for the four base licence names, all matched labels, and top score."""
    scanned_df = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned_df.withColumn(
        "base", F.filter("matches", lambda m: m["template"] < len(BASE_NAMES))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "nvl(array_max(matches.score), 0D) AS score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict, the matching rule, and the blocklisted terms in its URL."""
    classified_df = urls.classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified_df.selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "array_join(strict_terms, ',') AS strict_terms",
        "array_join(soft_terms, ',') AS soft_terms",
        "weight",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, from a model trained with one fifth of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    return _select_predictions(
        toxicity.fit_toxicity(docs, training_labels(spark, data_dir, "toxic")).score(
            docs
        ),
        "toxic",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in a 2,048-token training sequence and a checksum of its token ids."""
    pieces = packing.pack_documents(
        read_table(spark, data_dir, "documents"), load_default_tokenizer()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), load_default_tokenizer()
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicated 400-byte substrings, and hash the remaining text.

    ``n_passage_bytes`` separately counts bytes in repeated passages of over 50 words, which can be under 400 bytes.
    """
    spans_df = repeats.repeated_spans(
        read_table(spark, data_dir, "documents"), words=repeats.PASSAGE_WORDS
    )
    return spans_df.withColumn(
        "n_removed", F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
    ).selectExpr(
        "doc_id",
        "length(kept) + n_removed AS n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(passages, 0L, (n, s) -> n + s.end - s.start) AS n_passage_bytes",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label neighbour count (cosine >= 0.93) and whether it is its group's representative."""
    result = embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), COSINE_THRESHOLD
    )
    return result.groups.withColumn(
        "audited_recall", F.lit(result.recall).cast("double")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, from a model trained with one third of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    return _select_predictions(
        quality.fit_quality(docs, training_labels(spark, data_dir, "quality")).score(
            docs
        ),
        "quality",
    )
