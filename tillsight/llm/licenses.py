"""Detect licence names and notices with a positional index of their rarest words, using only Spark expressions.

The first scan computes the document frequency of each licence word. Each template is then indexed by the two
highest-IDF words of its lead (highest-weight) key phrase. A second scan looks up those words in each text. Each
posting gives a candidate start position for its template. The two candidate lists are intersected and the remaining
positions are verified. A match must contain its key phrases, so the index has no false negatives. No text is shuffled.
"""

import json
import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.frames import with_struct_fields
from tillsight.llm.license_templates import TEMPLATES, LicenseTemplate

# Lower-case ASCII letters, digits and all non-ASCII characters. Java tries the ranges in this order.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"
MIN_SCORE = 0.6
PHRASE_SLOP = 3

PHRASE_SCHEMA = "array<struct<word: string, position: int, weight: double>>"
CATALOG_SCHEMA = f"array<struct<label: string, lead: {PHRASE_SCHEMA}, others: array<{PHRASE_SCHEMA}>, words: {PHRASE_SCHEMA}>>"


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _tokenize_expr() -> Column:
    lowered = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


def compute_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> dict[str, float]:
    """Compute the smoothed inverse document frequency of each template word across all documents."""
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    # Append an empty-string sentinel to every document, so its count is the total number of documents.
    doc_terms = F.array_append(
        F.array_intersect(
            _tokenize_expr(), _typed_literal(vocabulary, "array<string>")
        ),
        "",
    )
    counts = dict(
        docs.select(F.explode(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def _typed_literal(value: list | dict, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _build_catalog_entry(template: LicenseTemplate, idf: Mapping[str, float]) -> dict:
    """Return a template's word positions, normalised IDF weights and key phrases, the top-weighted as ``lead``."""
    tokens = _tokenize(template.text)
    total_idf = sum(idf[word] for word in tokens)
    words = [
        {"word": word, "position": pos, "weight": idf[word] / total_idf}
        for pos, word in enumerate(tokens)
    ]
    phrases = []
    for phrase in map(_tokenize, template.key_phrases or [template.text]):
        positions = [
            pos
            for pos in range(len(tokens))
            if tokens[pos : pos + len(phrase)] == phrase
        ]
        if not (phrase and positions):
            raise ValueError(
                f"A key phrase of {template.label} is empty or not part of its text."
            )
        phrases.append(words[positions[0] : positions[0] + len(phrase)])
    lead, *others = sorted(
        phrases, key=lambda phrase: -sum(word["weight"] for word in phrase)
    )
    return {"label": template.label, "lead": lead, "others": others, "words": words}


def _find_candidates(
    words: Column, rare_positions: Column, postings: Sequence[dict], num_templates: int
) -> Column:
    """Return ``start * num_templates + template_id`` wherever a template's two rare words are correctly spaced."""

    def probe_index(index: dict) -> Column:
        postings_map = _typed_literal(index, "map<string, array<long>>")
        return F.flatten(
            F.transform(
                rare_positions,
                lambda pos: F.transform(
                    postings_map[words[pos]],
                    lambda posting: pos.cast("long") * num_templates + posting,
                ),
            )
        )

    return F.array_intersect(*map(probe_index, postings))


def _build_postings(catalog: Sequence[dict]) -> list[dict[str, list[int]]]:
    """Build two inverted indexes, for the rarest and second-rarest word of each lead phrase.

    Each posting is encoded as ``template_id - position * len(catalog)``.
    """
    rarest = defaultdict(list)
    second_rarest = defaultdict(list)
    for template_id, entry in enumerate(catalog):
        rare_words = sorted(entry["lead"], key=lambda word: -word["weight"])[:2]
        for index, word in ((rarest, rare_words[0]), (second_rarest, rare_words[-1])):
            index[word["word"]].append(template_id - word["position"] * len(catalog))
    indexed_words = sorted({*rarest, *second_rarest})
    return [
        {word: index[word] for word in indexed_words}
        for index in (rarest, second_rarest)
    ]


def _verify_candidate(
    candidate: Column, words: Column, catalog: Sequence[dict], slop: int
) -> Column:
    """Return the match struct for an encoded candidate, or null if a key phrase is missing."""
    template_id = F.pmod(candidate, F.lit(len(catalog))).cast("int")
    start = ((candidate - template_id) / len(catalog)).cast("int")
    entry = _typed_literal(catalog, CATALOG_SCHEMA)[template_id]
    offsets = F.sequence(F.lit(-slop), F.lit(slop))

    def word_matches(word: Column, offset: Column | int = 0) -> Column:
        return F.get(words, start + word["position"] + offset).eqNullSafe(word["word"])

    def phrase_matches(phrase: Column) -> Column:
        return F.exists(
            offsets,
            lambda offset: F.forall(phrase, lambda word: word_matches(word, offset)),
        )

    def add_matched_weight(acc: Column, word: Column) -> Column:
        return acc + F.when(
            F.exists(offsets, lambda offset: word_matches(word, offset)), word["weight"]
        ).otherwise(0.0)

    match = F.struct(
        (start + entry["lead"][0]["position"]).cast("long").alias("word"),
        template_id.alias("template"),
        entry["label"].alias("label"),
        F.round(F.aggregate(entry["words"], F.lit(0.0), add_matched_weight), 6).alias(
            "score"
        ),
    )
    return F.when(
        F.forall(entry["lead"], lambda word: word_matches(word))
        & F.forall(entry["others"], phrase_matches),
        match,
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = MIN_SCORE,
    slop: int = PHRASE_SLOP,
) -> DataFrame:
    """Return ``doc_id, n_words, matches`` for every input row, including rows with duplicate or null ids.

    Each match has ``word`` (the zero-based start of its lead phrase), ``template`` (the template index), ``label``
    and ``score`` (the IDF-weighted fraction of template words found). Words outside the lead phrase may be offset
    by up to ``slop`` positions, e.g. when a copyright holder's name is filled in. Null and empty texts match nothing.
    """
    idf = compute_idf(docs, templates)
    catalog = [_build_catalog_entry(template, idf) for template in templates]
    postings = _build_postings(catalog)
    words = F.col("words")
    tokenized = with_struct_fields(
        docs.select("doc_id", "text"), F.struct(_tokenize_expr()), ["words"]
    ).drop("text")
    rare_positions = F.array_compact(
        F.transform(words, lambda word, pos: F.when(word.isin(*postings[0]), pos))
    )
    candidates = _find_candidates(words, F.col("rare"), postings, len(catalog))
    matches = F.transform(
        candidates, lambda candidate: _verify_candidate(candidate, words, catalog, slop)
    )
    return with_struct_fields(tokenized, F.struct(rare_positions), ["rare"]).select(
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        F.sort_array(
            F.filter(matches, lambda match: match["score"] >= min_score)
        ).alias("matches"),
    )
