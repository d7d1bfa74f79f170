"""A RuleFit quality classifier: a small set of weighted rules over text statistics.

Every root-to-node path in a random forest is a candidate rule. Lasso logistic regression selects a sparse
subset (Friedman and Popescu, "Predictive learning via rule ensembles", 2008). The rules are compiled into
a single column expression, and can be read and reviewed like any hand-written filter.
"""

import functools
import operator
import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import decode_utf8
from tillsight.llm.frames import text_bytes, with_batch_columns
from tillsight.llm.training import fit_logistic, labelled_sample

MAX_LABELLED = 20_000
NUM_TREES = 24
TREE_DEPTH = 4
L1_PENALTY = 0.5

# ASCII character classes, each measured as a fraction of a text's bytes.
CHARACTER_CLASSES = {
    "upper_share": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit_share": b"0123456789",
    "stop_share": b".,;:",
    "emphasis_share": b"!?",
    "symbol_share": b"#$%&*+<=>@[\\]^_`{|}~",
}
STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "plain_word_share",
    "distinct_word_share",
    "top_word_share",
    "echo_share",
    "repeated_line_share",
    "compressed_share",
    *CHARACTER_CLASSES,
)


def _word_statistics(texts: pa.BinaryArray) -> dict[str, np.ndarray]:
    """Compute word statistics. ``plain_word_share`` covers alphabetic words; ``echo_share`` covers consecutive repeats."""
    tokens = pc.utf8_split_whitespace(decode_utf8(texts))
    non_empty = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(non_empty).dictionary_encode()
    row_ids = tokens.value_parent_indices().filter(non_empty).to_numpy()
    word_ids = encoded.indices.to_numpy()
    word_counts = np.bincount(row_ids, minlength=len(texts))
    row_word_keys = row_ids << 32 | word_ids
    unique_keys, frequencies = np.unique(row_word_keys, return_counts=True)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, unique_keys >> 32, frequencies - 1)
    totals = {
        "word_length": np.bincount(
            row_ids, pc.utf8_length(encoded.dictionary).to_numpy()[word_ids], len(texts)
        ),
        "plain_word_share": np.bincount(
            row_ids,
            np.asarray(pc.utf8_is_alpha(encoded.dictionary))[word_ids],
            len(texts),
        ),
        "distinct_word_share": np.bincount(unique_keys >> 32, minlength=len(texts)),
        "top_word_share": max_repeats,
        "echo_share": np.bincount(
            row_ids[1:], row_word_keys[1:] == row_word_keys[:-1], len(texts)
        ),
    }
    return {
        "words": word_counts,
        **{name: total / np.maximum(word_counts, 1) for name, total in totals.items()},
    }


def text_statistics(texts: pa.BinaryArray) -> pa.StructArray:
    """Compute the language-agnostic ``STATISTICS`` for each text."""
    stats, layout_stats = _word_statistics(texts), []
    for text, word_count in zip(texts.to_pylist(), stats["words"].tolist()):
        lines, size = [line for line in text.splitlines() if line.strip()] or [
            b""
        ], max(len(text), 1)
        shares = (
            (len(text) - len(text.translate(None, chars))) / size
            for chars in CHARACTER_CLASSES.values()
        )
        compression_ratio = len(pa.compress(text, "lz4_raw")) / size
        layout_stats.append(
            [
                word_count / len(lines),
                1 - len(set(lines)) / len(lines),
                compression_ratio,
                *shares,
            ]
        )
    stats |= zip(
        [
            "words_per_line",
            "repeated_line_share",
            "compressed_share",
            *CHARACTER_CLASSES,
        ],
        np.array(layout_stats).T,
    )
    return pa.StructArray.from_arrays(
        [stats[name].astype(np.float64) for name in STATISTICS], STATISTICS
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` struct column with :func:`text_statistics` computed over each document's full text."""
    schema = f"statistics struct<{', '.join(f'{name}: double' for name in STATISTICS)}>"
    return with_batch_columns(
        docs, text_bytes(), schema, lambda texts: [text_statistics(texts)]
    )


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def evaluate_rule(rule: Rule, statistics: Column | pd.DataFrame) -> Column | pd.Series:
    """Check that all conditions hold, as an expression over a struct column or per row of a pandas DataFrame."""
    predicates = (
        statistics[name] > threshold if above else statistics[name] <= threshold
        for name, above, threshold in rule
    )
    return functools.reduce(operator.and_, predicates)


def parse_tree_paths(debug_string: str) -> list[Rule]:
    """Parse the distinct root-to-node paths from an MLlib forest's ``toDebugString``, shortest first."""
    path, rules = [], set()
    for indent, feature, op, threshold in re.findall(
        r"( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", debug_string
    ):
        path = [(depth, condition) for depth, condition in path if depth < len(indent)]
        path.append(
            (
                len(indent),
                Condition(STATISTICS[int(feature)], op == ">", float(threshold)),
            )
        )
        # Keep only the deepest bound per statistic and direction, since it is the tightest.
        rules.add(
            tuple(sorted({condition[:2]: condition for _, condition in path}.values()))
        )
    return sorted(rules, key=lambda rule: (len(rule), rule))


@dataclass(frozen=True)
class QualityModel:
    intercept: float
    weights: dict[Rule, float]

    def expression(self, statistics: Column) -> Column:
        """Build a column expression for the probability of good quality from a statistics struct."""
        terms = [
            F.when(evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        terms.append(F.lit(self.intercept))
        # Sum pairwise to keep the expression tree shallow.
        while len(terms) > 1:
            terms = [*terms[2:], terms[0] + terms[1]]
        return 1 / (1 + F.exp(-terms[0]))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a per-row ``score`` between 0 and 1. Null text and text with no words score 0."""
        stats_df = with_statistics(docs.select("text", F.struct("*").alias("row")))
        score = F.when(
            F.col("statistics.words") > 0, self.expression(F.col("statistics"))
        ).otherwise(0.0)
        return stats_df.select(
            F.col("row").withField("score", score).alias("row")
        ).select("row.*")

    def keep(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to documents that score at least ``threshold``, leaving their columns unchanged."""
        scored_df = self.score(docs.select("text", F.struct("*").alias("document")))
        return scored_df.where(F.col("score") >= threshold).select("document.*")

    def describe(self) -> list[str]:
        """Format the rules as text, sorted by descending absolute weight."""
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    trees: int = NUM_TREES,
    lasso: float = L1_PENALTY,
) -> QualityModel:
    """Fit on at most ``max_labelled`` documents, sampled by id from ``labels`` (``doc_id, label``; 1 is good).

    Examples are deduplicated by id. If either class is missing, the model has no rules and predicts the smoothed
    positive rate. With no labels at all this is 0.5, so every text with words passes the default threshold.
    """
    stats_df = with_statistics(labelled_sample(docs, labels, max_labelled)).where(
        "statistics.words > 0"
    )
    deduped_df = stats_df.groupBy("doc_id", "label").agg(
        F.min("statistics").alias("statistics")
    )
    table = (
        deduped_df.select("doc_id", "label", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
        .combine_chunks()
    )
    sample = table.to_pandas()
    y = sample["label"].to_numpy(float)
    if len(set(y)) < 2:
        return QualityModel(float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))), {})

    assembler = VectorAssembler(inputCols=list(STATISTICS), outputCol="features")
    # The sample is bounded, so use one sorted partition to make the forest's sampling independent of input partitioning.
    train_df = assembler.transform(docs.sparkSession.createDataFrame(table).coalesce(1))
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=TREE_DEPTH, maxBins=256, seed=42
    ).fit(train_df)
    rules_by_mask = {}
    for rule in parse_tree_paths(forest.toDebugString):
        rules_by_mask.setdefault(evaluate_rule(rule, sample).to_numpy().tobytes(), rule)
    matched_rows = [np.flatnonzero(np.frombuffer(mask, bool)) for mask in rules_by_mask]
    ones = np.ones(len(y))
    intercept, weights = fit_logistic(
        [(row_ids, ones[: len(row_ids)]) for row_ids in matched_rows],
        y,
        lasso,
        lasso / 10,
    )
    return QualityModel(
        intercept,
        {
            rule: float(weight)
            for rule, weight in zip(rules_by_mask.values(), weights)
            if weight
        },
    )
