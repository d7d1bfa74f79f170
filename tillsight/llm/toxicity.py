"""A toxicity classifier trained by weak supervision.

1. Lexicon and regex labelling functions vote on every document. Some lexicons are built in. Others are induced
   from the labelled documents, to cover languages and jargon with no existing word list.
2. A label model estimates the functions' accuracies and correlations from their votes on the whole corpus, and
   assigns every document a posterior label.
3. A linear classifier is trained on those labels. It learns per-term weights, including for some terms that no
   labelling function uses.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import decode_utf8, lengths_to_offsets
from tillsight.llm.frames import (
    bounded_sample,
    materialize,
    text_bytes,
    with_batch_columns,
)
from tillsight.llm.label_model import LabelModel, fit_label_model
from tillsight.llm.training import fit_logistic, clean_labels, labelled_sample, sigmoid

MAX_LABELLED = 20_000
MAX_EXAMPLES = 50_000
MAX_TERMS = 2_000
MAX_LABELLING_FUNCTIONS = 20

# Common abusive English words, by category.
LEXICONS = {
    "insults": "idiot idiots moron morons imbecile cretin dumbass fool loser losers clown jerk scum scumbag".split(),
    "contempt": "stupid dumb pathetic worthless useless disgusting filthy ugly vile trash garbage vermin".split(),
    "profanity": "fuck fucking fucker shit bullshit asshole bitch bastard cunt prick whore slut".split(),
}
# RE2 patterns for abusive phrases, matched against lowercased text.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are)? (?:such )?(?:an? )?(?:idiot|moron|fool|loser|stupid|dumb|pathetic|worthless)",
    "threat": r"\b(?:kill|hurt|shoot|stab|strangle) (?:you|yourself)\b|\bhope you die\b|\bdrop dead\b",
    "dismissal": r"\b(?:shut up|go to hell|screw you|nobody likes you|i hate you)\b",
    "masked_profanity": r"\b(?:f[*#@]{1,2}c?k|sh[*1!]t|b[*1!]tch|a[$*]{2}hole|[i1]d[1!]ot)",
}

STEM_LENGTHS = (5, 7)
INDUCED_LEXICONS = 6
# Minimum log-likelihood ratios for a term to become a classifier feature and a lexicon entry, respectively.
# Fewer than one term in a million reaches the second threshold by chance.
WEAK_EVIDENCE, STRONG_EVIDENCE = 4.0, 14.0
# Rates are hits per 100 words, smoothed by padding the word count so that a single hit is never dense.
PADDING_WORDS = 100
NOTICEABLE, DENSE = 0.2, (0.5, 1.0)


def _tokenize(texts: pa.StringArray) -> pa.ListArray:
    cleaned = pc.replace_substring_regex(texts, r"[^\pL\pM\pN\s]+", " ")
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(cleaned))


def _extract_terms_and_minhash(texts: pa.BinaryArray) -> list:
    """Return each text's distinct words with their stems (``idiot*``), and a MinHash that near duplicates usually share."""
    terms, minhashes = [], []
    for tokens in _tokenize(pc.utf8_lower(decode_utf8(texts))):
        words = tokens.values.to_numpy(zero_copy_only=False).tolist()
        distinct = set(words) - {""}
        terms.append(
            [
                *distinct,
                *(
                    f"{word[:n]}*"
                    for n in STEM_LENGTHS
                    for word in distinct
                    if len(word) > n
                ),
            ]
        )
        shingles = map(" ".join, zip(words, [*words[1:], ""], [*words[2:], "", ""]))
        minhashes.append(min(map(xxhash.xxh32_intdigest, map(str.encode, shingles))))
    return [terms, minhashes]


def induce_terms(sample: DataFrame, max_terms: int = MAX_TERMS) -> dict[str, float]:
    """Return the terms most associated with label 1 and their log-likelihood ratios, in descending order.

    Near duplicates count once; otherwise every rare word in a heavily duplicated toxic text would look toxic.
    """
    tokenized = with_batch_columns(
        sample,
        text_bytes(),
        "terms array<string>, family long",
        _extract_terms_and_minhash,
    )
    deduplicated = materialize(
        tokenized.groupBy("family", "label").agg(
            F.min_by("terms", "doc_id").alias("terms")
        )
    )
    totals = dict(deduplicated.groupBy("label").agg(F.sum(F.size("terms"))).collect())
    if not (totals.get(0) and totals.get(1)):
        return {}
    base_rate = totals[1] / (totals[0] + totals[1])
    occurrences = deduplicated.select("label", F.explode("terms").alias("term"))
    counts = occurrences.groupBy("term").agg(
        F.count("*").alias("uses"), F.avg("label").alias("share")
    )
    share = F.col("share")
    divergence = share * F.log(share / base_rate) + F.nvl(
        (1 - share) * F.log((1 - share) / (1 - base_rate)), F.lit(0)
    )
    candidates = counts.filter((F.col("uses") > 1) & (share > (1 + base_rate) / 2))
    candidates = candidates.select("term", (F.col("uses") * divergence).alias("ratio"))
    top_terms = (
        candidates.filter(F.col("ratio") >= WEAK_EVIDENCE)
        .orderBy(F.desc("ratio"), "term")
        .limit(max_terms)
    )
    return dict(top_terms.collect())


class LabellingFunctions:
    """Computes labelling function votes and classifier features from texts.

    A lexicon votes if its hit rate reaches ``NOTICEABLE``, and a pattern if it matches. Three more functions pool
    all lexicons and require multiple hits at a ``DENSE`` rate or multiple distinct terms. The features are the
    clipped per-term, per-lexicon and pooled hit rates, the clipped term diversity, and the pattern matches.
    """

    def __init__(
        self,
        lexicons: Mapping[str, Sequence[str]],
        patterns: Mapping[str, str],
        others: Sequence[str] = (),
    ):
        self.names = [
            *lexicons,
            *(f"pooled_{rate}" for rate in DENSE),
            "varied",
            *patterns,
        ]
        if len(self.names) > MAX_LABELLING_FUNCTIONS:
            raise ValueError(
                f"There can be at most {MAX_LABELLING_FUNCTIONS} voters, which bounds the patterns of votes."
            )
        terms = sorted(
            {*others, *(term for lexicon in lexicons.values() for term in lexicon)}
        )
        self.terms = pa.array(terms, pa.string())
        self.patterns = list(patterns.values())
        self.stems = pa.array(
            [term[:-1] if term.endswith("*") else None for term in terms], pa.string()
        )
        lexicon_masks = [np.isin(terms, list(lexicon)) for lexicon in lexicons.values()]
        self.members = [
            *lexicon_masks,
            np.any([np.zeros(len(terms), bool), *lexicon_masks], axis=0),
        ]
        self.features = len(terms) + len(self.names)

    def _hits(self, words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and term indices (-1 for no match) of each word matching a term exactly or by stem."""
        encoded = words.flatten().dictionary_encode()
        term_ids = [
            pc.index_in(encoded.dictionary, self.terms).fill_null(-1).to_numpy()
        ]
        lengths = pc.utf8_length(encoded.dictionary).to_numpy()
        for n in STEM_LENGTHS:
            stem_ids = pc.index_in(
                pc.utf8_slice_codeunits(encoded.dictionary, 0, n), self.stems
            )
            term_ids.append(
                np.where(lengths > n, stem_ids.fill_null(-1).to_numpy(), -1)
            )
        term_ids = np.stack(term_ids, axis=1)
        word_ids = encoded.indices.to_numpy()
        hits = np.flatnonzero((term_ids >= 0).any(axis=1)[word_ids])
        return (
            np.searchsorted(words.offsets.to_numpy(), hits, "right") - 1,
            term_ids[word_ids[hits]],
        )

    def __call__(self, texts: pa.BinaryArray) -> tuple[np.ndarray, ...]:
        """Return the vote matrix and the non-zero features as COO arrays (row, feature index, value), sorted by row."""
        lowered = pc.utf8_lower(decode_utf8(texts))
        words = _tokenize(lowered)
        rate_per_hit = 100 / (words.value_lengths().to_numpy() + PADDING_WORDS)
        hit_rows, term_ids = self._hits(words)
        hit_masks = [
            (mask[term_ids] & (term_ids >= 0)).any(axis=1) for mask in self.members
        ]
        counts = [np.bincount(hit_rows, hits, len(texts)) for hits in hit_masks]
        *rates, pooled_rate = (count * rate_per_hit for count in counts)
        num_distinct = np.bincount(
            np.unique(np.column_stack([hit_rows, term_ids])[hit_masks[-1]], axis=0)[
                :, 0
            ],
            minlength=len(texts),
        )
        matches = [
            np.asarray(pc.match_substring_regex(lowered, pattern))
            for pattern in self.patterns
        ]
        votes = [
            *(rate >= NOTICEABLE for rate in rates),
            *((pooled_rate >= threshold) & (counts[-1] > 1) for threshold in DENSE),
            (num_distinct * rate_per_hit >= NOTICEABLE) & (num_distinct > 1),
            *matches,
        ]
        pooled_features = [
            np.minimum(pooled_rate, 2),
            num_distinct > 1,
            np.minimum(2 * num_distinct * np.sqrt(rate_per_hit), 2),
        ]
        summary = np.stack(
            [
                *(np.minimum(rate, DENSE[0]) for rate in rates),
                *pooled_features,
                *matches,
            ],
            axis=1,
        )

        flat_idx, term_counts = np.unique(
            (hit_rows[:, None] * self.features + term_ids)[term_ids >= 0],
            return_counts=True,
        )
        rows, columns = np.nonzero(summary)
        values = np.append(
            np.minimum(term_counts * rate_per_hit[flat_idx // self.features], DENSE[0]),
            summary[rows, columns],
        )
        flat_idx = np.append(flat_idx, rows * self.features + len(self.terms) + columns)
        order = np.argsort(flat_idx)
        return (
            np.stack(votes, axis=1),
            *np.divmod(flat_idx[order], self.features),
            values[order],
        )


@dataclass(frozen=True)
class ToxicityModel:
    voters: LabellingFunctions
    label_model: LabelModel
    intercept: float
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` in [0, 1] based only on each row's full text. Null and empty texts score as having no hits."""
        labelling_functions = self.voters
        intercept = self.intercept
        weights = self.weights

        def score_batch(texts: pa.Array) -> list:
            _, rows, features, values = labelling_functions(texts)
            return [
                sigmoid(
                    intercept
                    + np.bincount(rows, weights[features] * values, len(texts))
                )
            ]

        return with_batch_columns(docs, text_bytes(), "score double", score_batch)

    def keep(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that score below ``threshold``, unchanged."""
        scored = self.score(docs.select("text", F.struct("*").alias("document")))
        return scored.filter(F.col("score") < threshold).select("document.*")

    def accuracies(self) -> dict[str, float]:
        """Return each labelling function's precision, as estimated by the label model."""
        return dict(zip(self.voters.names, self.label_model.accuracies.tolist()))


def _apply_labelling_functions(
    docs: DataFrame, labels: DataFrame, labelling_functions: LabellingFunctions
) -> DataFrame:
    """Return each row's ``votes`` bitmask, sparse features and ``label`` (null if unlabelled)."""

    def featurize(texts: pa.Array) -> list:
        votes, rows, features, values = labelling_functions(texts)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        list_arrays = (
            pa.ListArray.from_arrays(offsets, column) for column in (features, values)
        )
        return [votes @ (1 << np.arange(votes.shape[1])), *list_arrays]

    schema = "votes long, features array<long>, values array<double>"
    featurized = with_batch_columns(
        docs.select("doc_id", "text"), text_bytes(), schema, featurize
    ).drop("text")
    return materialize(featurized.join(clean_labels(labels), "doc_id", "left"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_labelled: int = MAX_LABELLED,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a toxicity model to a corpus and ``labels`` (``doc_id, label``; 1 is toxic), which may be small or empty.

    Lexicons are induced from at most ``max_labelled`` labelled documents. The label model uses the votes of all
    rows. The classifier is fitted on the posterior labels of at most ``max_examples`` rows, sampled by id.
    Duplicate rows are counted separately, and rows with a null id are unlabelled. An empty corpus produces a
    model that rejects nothing.
    """
    induced_terms = induce_terms(labelled_sample(docs, labels, max_labelled))
    strong_terms = [
        term for term, ratio in induced_terms.items() if ratio >= STRONG_EVIDENCE
    ]
    induced_lexicons = {
        f"induced_{n}": strong_terms[n::INDUCED_LEXICONS]
        for n in range(min(INDUCED_LEXICONS, len(strong_terms)))
    }
    labelling_functions = LabellingFunctions(
        {**lexicons, **induced_lexicons}, patterns, list(induced_terms)
    )

    def unpack_votes_and_labels(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        votes = (
            table["votes"].to_numpy()[:, None]
            >> np.arange(len(labelling_functions.names))
            & 1
        )
        return votes, table["label"].cast(pa.float64()).to_numpy()

    featurized = _apply_labelling_functions(docs, labels, labelling_functions)
    vote_counts = (
        featurized.groupBy("votes", "label")
        .count()
        .toArrow()
        .sort_by([("votes", "ascending"), ("label", "ascending")])
    )
    votes, gold_labels = unpack_votes_and_labels(vote_counts)
    label_model = fit_label_model(votes, vote_counts["count"].to_numpy(), gold_labels)

    examples = bounded_sample(featurized, max_examples, "doc_id").toArrow()
    votes, gold_labels = unpack_votes_and_labels(examples)
    # Append a featureless negative example so the intercept is determined even with no training data.
    targets = np.append(
        np.where(np.isnan(gold_labels), label_model.posterior(votes), gold_labels), 0.0
    )
    rows = pc.list_parent_indices(examples["features"]).to_numpy()
    features, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("features", "values")
    )
    order = np.argsort(features, kind="stable")
    bounds = pairwise(
        np.searchsorted(features[order], np.arange(labelling_functions.features + 1))
    )
    columns = [
        (rows[order[start:end]], values[order[start:end]]) for start, end in bounds
    ]
    return ToxicityModel(
        labelling_functions, label_model, *fit_logistic(columns, targets, ridge=0.1)
    )
