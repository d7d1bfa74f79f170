"""Evaluate the toxicity and quality classifiers on held-out documents. Toxic and corrupted texts are synthetic."""

import random

import numpy as np
import pytest

from tests.llm import corpus
from tests.support import frame, rows
from tillsight.llm import quality, queries, toxicity
from tillsight.llm.label_model import fit_label_model
from tillsight.llm.training import fit_logistic, sigmoid
from tillsight.operators.relational import create_local_df

LABEL_SCHEMA = "doc_id long, label int"
SYNTHETIC_INSULTS = "grobnak vlurp skrazz morbix".split()


def insert_words(text: str, words: list[str], seed: int) -> str:
    rng, tokens = random.Random(seed), text.split(" ")
    for word in rng.choices(words, k=2 + len(tokens) // 50):
        tokens.insert(rng.randrange(len(tokens)), word)
    return " ".join(tokens)


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.2
    vote_rates = np.where(
        y_true[:, None],
        [0.8, 0.7, 0.6, 0.7, 0.8, 0.5],
        [0.01, 0.02, 0.01, 0.03, 0.02, 0.06],
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, -1]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.accuracies == pytest.approx(
        [y_true[vote_mask].mean() for vote_mask in votes.T], abs=0.03
    )
    assert (
        model.negative.correlations[5, 6]
        > 0.95
        > 0.1
        > abs(model.positive.correlations[0, 1])
    )
    p_correlated, p_independent = model.posterior(
        np.array([[0, 0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0, 0]])
    )
    assert p_correlated < 0.1 and p_independent > 0.7


def test_lasso_selects_only_informative_features():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 12)) < 0.4
    targets = rng.random(4000) < sigmoid(3 * features[:, 0] - 2 * features[:, 1] - 1)
    sparse_columns = [
        (np.flatnonzero(column), np.ones(column.sum())) for column in features.T
    ]
    intercept, weights = fit_logistic(
        sparse_columns, targets.astype(float), lasso=40, ridge=1
    )
    assert np.sign(weights).tolist() == [1, -1, *[0] * 10]
    gradient = (
        features.T @ (sigmoid(intercept + features @ weights) - targets) + weights
    )
    assert (
        gradient[:2] == pytest.approx([-40, 40], abs=0.1)
        and (np.abs(gradient[2:]) < 40).all()
    )


def test_toxicity_model_learns_lexicon_and_out_of_lexicon_terms(spark):
    toxic_terms = {
        0: toxicity.LEXICONS["insults"] + toxicity.LEXICONS["contempt"],
        1: SYNTHETIC_INSULTS,
    }
    texts = [corpus.generate_text(n, 10 + n % 300) for n in range(1200)]
    texts = [
        insert_words(text, toxic_terms[n % 11], n) if n % 11 in toxic_terms else text
        for n, text in enumerate(texts)
    ]
    labels = create_local_df(
        spark, [(n, int(n % 11 in toxic_terms)) for n in range(400)], LABEL_SCHEMA
    )
    model = toxicity.fit_toxicity(corpus.documents(spark, texts[:800]), labels)
    benign_texts = [
        *corpus.EDGE_CASE_TEXTS,
        f"{corpus.generate_text(1, 20_000)} Take out the trash.",
    ]
    scores = (
        frame(model.score(corpus.documents(spark, texts + benign_texts)))
        .set_index("doc_id")
        .score
    )
    assert (
        np.mean(
            [(scores[n] >= 0.5) == (n % 11 in toxic_terms) for n in range(800, 1200)]
        )
        > 0.99
    )
    assert scores[1200:].between(0, 0.2).all()
    assert model.accuracies()["insults"] > 0.9


def test_duplicated_toxic_text_does_not_induce_toxic_terms(spark):
    records = [(n, corpus.generate_text(n, 80), 0) for n in range(100)] + [
        (-n, corpus.generate_text(999, 80), 1) for n in range(1, 30)
    ]
    assert (
        toxicity.induce_terms(
            create_local_df(spark, records, "doc_id long, text string, label int")
        )
        == {}
    )


def test_quality_model_detects_low_quality_text_with_few_rules(spark):
    corruptions = {
        0: str.upper,
        1: lambda text: text.replace(" ", " | "),
        2: lambda text: f"{text[:9]} " * 60,
    }
    texts = [
        corruptions.get(n % 10, str)(corpus.generate_text(n, 20 + n % 200))
        for n in range(900)
    ]
    docs = corpus.documents(spark, texts + corpus.EDGE_CASE_TEXTS)
    label_rows = [(n, int(n % 10 not in corruptions)) for n in range(600)]
    labels = create_local_df(spark, [*label_rows, (700, None), (None, 1)], LABEL_SCHEMA)
    model = quality.fit_quality(docs, labels, max_labelled=500)
    scores = frame(model.score(docs)).set_index("doc_id").score
    assert (
        np.mean(
            [(scores[n] >= 0.5) == (n % 10 not in corruptions) for n in range(600, 900)]
        )
        > 0.98
    )
    assert scores.between(0, 1).all() and scores[900:903].eq(0).all()
    assert 0 < len(model.describe()) < 40


def test_tree_paths_keep_the_tighter_of_two_bounds():
    tree = "  If (feature 0 <= 9.0)\n   If (feature 0 <= 4.0)\n   Else (feature 0 > 4.0)\n  Else (feature 0 > 9.0)\n"
    paths = [" and ".join(map(str, rule)) for rule in quality.parse_tree_paths(tree)]
    assert paths == [
        "words <= 4",
        "words <= 9",
        "words > 9",
        "words <= 9 and words > 4",
    ]


@pytest.mark.parametrize(
    ("fit", "kept_rows"), [(toxicity.fit_toxicity, 6), (quality.fit_quality, 5)]
)
def test_filters_preserve_clean_edge_case_rows_without_labels(spark, fit, kept_rows):
    docs = corpus.make_edge_case_documents(
        spark, ["score", "label", "statistics", "votes", "document"]
    )
    model = fit(docs, create_local_df(spark, [], LABEL_SCHEMA))
    assert rows(model.keep(docs)) == rows(docs)[:kept_rows]
    assert dict(model.score(docs).dtypes) == dict(docs.dtypes) | {"score": "double"}


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy_on_sample_tables(spark, sample_shop, query, label):
    held_out_df = query(spark, sample_shop).filter("held_out")
    predictions = frame(
        held_out_df.join(queries.read_table(spark, sample_shop, "labels"), "doc_id")
    )
    assert (predictions.predicted == predictions[label]).mean() > 0.95
    assert held_out_df.join(
        queries.training_labels(spark, sample_shop, label), "doc_id"
    ).isEmpty()
