import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import corpus
from tests.support import rows
from tillsight.llm import fingerprints


def text_similarity(left: str, right: str) -> float:
    return fingerprints.likeness(
        fingerprints.fingerprint(left.encode()),
        fingerprints.fingerprint(right.encode()),
    )


@given(st.text("abc", max_size=80), st.text("abc", max_size=80))
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    row = list(range(len(right) + 1))
    for a in left:
        prev_row, row = row, [row[0] + 1]
        for column, b in enumerate(right):
            row.append(
                prev_row[column] if a == b else 1 + min(prev_row[column + 1], row[-1])
            )
    assert fingerprints.edit_distance(left, right) == row[-1]


@pytest.mark.parametrize("words", [60, 500, 5000, 250_000])
def test_similarity_reflects_text_overlap(words):
    text = corpus.generate_text(1, words)
    other = corpus.generate_text(2, words)
    mid = len(text) // 2
    assert text_similarity(text, text) == 1 and text_similarity(text, other) == 0
    assert (
        0.85 < text_similarity(text, f"A new start. {text}") < 1
        and 0.85 < text_similarity(text, f"{text} A new end.") < 1
    )
    assert (
        0.3
        < text_similarity(text, text[:mid] + other[mid:])
        == text_similarity(text[:mid] + other[mid:], text)
        < 0.8
    )


def test_only_compatible_block_sizes_are_compared():
    assert fingerprints.likeness("6:uvwxyz:abcdefgh", "12:abcdefgh:qrs") == 1
    assert fingerprints.likeness("6:abcdefgh:abcd", "24:abcdefgh:abcd") == 0
    assert fingerprints.likeness(None, "3::") is None


def test_periodic_texts_have_short_fingerprints():
    assert all(
        len(fingerprints.fingerprint(corpus.generate_text(n, 5).encode() * 2000)) < 270
        for n in range(30)
    )


@pytest.mark.parametrize("line", ["{words}\n", "{number} {words}\n"])
def test_text_after_repetitive_prefix_affects_similarity(line):
    for seed in range(60):
        prefix = "".join(
            line.format(number=number, words=corpus.generate_text(seed, 8))
            for number in range(300)
        )
        body, other_body, other_prefix = (
            corpus.generate_text(seed + offset, 5000)[: len(prefix)]
            for offset in (100, 200, 300)
        )
        assert text_similarity(prefix + body, prefix + other_body) < 0.8
        assert text_similarity(prefix + body, other_prefix + body) > 0.25
        assert text_similarity(prefix + body, f"A new start. {prefix}{body}") > 0.85


def test_adds_fingerprint_and_similarity_to_every_row(spark):
    docs = corpus.documents(spark, corpus.EDGE_CASE_TEXTS * 2).selectExpr(
        "*", "1 AS fingerprint", "'3::' AS empty"
    )
    result = fingerprints.with_similarity(
        fingerprints.with_fingerprint(docs), "fingerprint", near="empty"
    )
    expected = [
        (fingerprints.fingerprint((text or "").encode()), float(not text))
        for text in corpus.EDGE_CASE_TEXTS * 2
    ]
    assert rows(result.select("fingerprint", "near")) == expected
