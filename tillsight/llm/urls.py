"""URL filtering: apply explicit host and path rules first, then fall back to a weighted keyword blocklist.

An Aho-Corasick automaton finds all terms in one pass over a URL, regardless of vocabulary size. No shuffle is needed.
"""

import functools
import string
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.frames import text_bytes, with_batch_columns

# Keywords for adult, gambling, pharma spam, piracy and advertising sites. A URL is blocked at a total weight
# of 1 or more, which requires one strict term, two strong soft terms, or three soft terms of any strength.
STRICT_TERMS = "porn porno xxx hentai camgirl camgirls casino casinos sportsbook viagra cialis warez keygen"
STRONG_TERMS = (
    "sex nude nudes escort escorts bet bets betting poker slots roulette jackpot gambling pills rx payday "
    "replica torrent crack ads adserver track tracker popunder cheap free"
)
WEAK_TERMS = "adult dating webcam hot win bonus prize lottery odds pharmacy loan loans cash buy click download"
TERM_WEIGHTS = {
    term: weight
    for terms, weight in ((STRICT_TERMS, 1.0), (STRONG_TERMS, 0.5), (WEAK_TERMS, 0.375))
    for term in terms.split()
}


class UrlRule(NamedTuple):
    """An allow or block ``verdict`` for ``host`` and its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


class TermMatcher:
    """Finds whole-word matches of vocabulary terms in a URL."""

    def __init__(self, vocabulary: Mapping[str, float]):
        self.weights = {term.lower(): weight for term, weight in vocabulary.items()}

    @functools.cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in self.weights:
            automaton.add_word(term, term)
        automaton.make_automaton()
        return automaton

    def terms(self, url: str) -> list[str]:
        """Return the sorted, distinct terms bounded by non-letters on both sides, directly or via adjacent matches.

        For example, "cheappills7" matches two terms and "essex" none. Case and percent-encoding are normalized.
        """
        text = f"/{unquote(url).lower()}/"
        matches = self._automaton.iter(text) if self.weights else ()
        spans = sorted((last + 1 - len(term), last + 1) for last, term in matches)
        left_bounded = []
        ends = set()
        starts = set()
        terms = set()
        for start, end in spans:
            if start in ends or not text[start - 1].isalpha():
                left_bounded.append((start, end))
                ends.add(end)
        for start, end in reversed(left_bounded):
            if end in starts or not text[end].isalpha():
                terms.add(text[start:end])
                starts.add(start)
        return sorted(terms)

    def __call__(self, urls: pa.Array) -> list:
        terms_per_url = [
            self.terms(url.decode(errors="replace")) for url in urls.to_pylist()
        ]
        return [
            [
                [term for term in terms if self.weights[term] >= 1]
                for terms in terms_per_url
            ],
            [
                [term for term in terms if self.weights[term] < 1]
                for terms in terms_per_url
            ],
            [sum(self.weights[term] for term in terms) for terms in terms_per_url],
        ]


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest matching rule. Ties prefer the longer host, then block over allow."""
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + (rule.path or "/")).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda r: (len(r.host + r.path), len(r.host), r.verdict),
            reverse=True,
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: Mapping[str, float] = TERM_WEIGHTS,
) -> DataFrame:
    """Add ``strict_terms, soft_terms, weight, host, path, rule, verdict``, derived from each row's ``url``.

    Terms with a weight of at least 1 are strict. If no rule matches, a URL is blocked when the weights of its
    distinct terms sum to 1 or more. A URL that is null or lacks ``://`` has an empty host and path, and null URLs
    are allowed. The host retains any userinfo or port, and is unchanged except that A-Z are lowercased.
    """
    schema = "strict_terms array<string>, soft_terms array<string>, weight double"
    scored = with_batch_columns(
        pages, text_bytes("url"), schema, TermMatcher(vocabulary)
    )
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    url_parts = {
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }
    rule = _match_longest_rule(rules)
    term_verdict = F.when(F.col("weight") >= 1, "block").otherwise("allow")
    verdict_columns = {
        "rule": rule["rule"],
        "verdict": F.coalesce(rule["verdict"], term_verdict),
    }
    return scored.withColumns(url_parts).withColumns(verdict_columns)
