import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import corpus
from tests.support import rows
from tillsight.llm import queries, repeats
from tillsight.llm.batches import make_batch


def brute_force_remove_repeats(
    texts: list[str | None], window: int
) -> list[tuple[list, bytes]]:
    """Return the repeated spans and remaining bytes of each text by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[pos : pos + window]
        for text in encoded
        for pos in range(len(text) - window + 1)
    )
    results = []
    for text in encoded:
        is_repeated = np.zeros(len(text), bool)
        for pos in range(len(text) - window + 1):
            if counts[text[pos : pos + window]] > 1:
                is_repeated[pos : pos + window] = True
        spans = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).reshape(-1, 2)
        results.append(
            (spans.tolist(), np.frombuffer(text, np.uint8)[~is_repeated].tobytes())
        )
    return results


def brute_force_passage_masks(
    texts: list[str | None], n_words: int
) -> list[np.ndarray]:
    """Return a byte mask per text marking every sequence of ``n_words`` words that occurs more than once."""
    encoded = [(text or "").encode() for text in texts]
    word_matches = [list(re.finditer(rb"\S+", text)) for text in encoded]
    windows = [
        [
            (first.start(), last.end())
            for first, last in zip(matches, matches[n_words - 1 :])
        ]
        for matches in word_matches
    ]
    counts = Counter(
        b" ".join(text[start:end].split())
        for text, spans in zip(encoded, windows)
        for start, end in spans
    )
    masks = [np.zeros(len(text), bool) for text in encoded]
    for text, spans, mask in zip(encoded, windows, masks):
        for start, end in spans:
            mask[start:end] |= counts[b" ".join(text[start:end].split())] > 1
    return masks


@given(st.lists(st.sampled_from([0, 1, 255]), max_size=120), st.integers(1, 20))
def test_radix_sort_orders_and_groups_only_repeated_windows(values, depth):
    text = bytes(values * 2)
    positions = np.arange(max(len(text) - depth + 1, 0))
    suffixes, is_group_start = repeats.group_equal_suffixes(
        np.frombuffer(text, np.uint8), positions, depth
    )
    counts = Counter(text[pos : pos + depth] for pos in positions)
    actual = [text[pos : pos + depth] for pos in suffixes]
    assert actual == sorted(
        window for window in counts.elements() if counts[window] > 1
    )
    assert is_group_start.tolist() == [a != b for a, b in zip([None, *actual], actual)]


def test_removed_bytes_match_brute_force(spark, tmp_path):
    passage = corpus.generate_text(0, 200)
    long_text = corpus.generate_text(1, 30_000)
    ascii_text = "".join(random.Random(0).choices("abcdefgh", k=800))
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        long_text,
        long_text[62_000:68_000],
        f"{corpus.generate_text(2, 90)} | {corpus.generate_text(2, 90)}",
    ]
    texts += [
        f"<{ascii_text[:399]}>",
        f"({ascii_text[:399]})",
        f"<{ascii_text[400:]}>",
        ascii_text[400:],
    ]
    texts += ["é" + ascii_text[::-1], "©" + ascii_text[::-1]]
    texts += [
        f"{corpus.generate_text(n, n)} {passage} {corpus.generate_text(-n - 99, 70)}"
        for n in range(10, 40)
    ]
    texts += [corpus.mutate_text(corpus.generate_text(3, 600), n, 3) for n in range(10)]
    tokens = [f"w{n}" for n in range(101)]
    texts += [
        sep.join([marker, *words, marker])
        for words in (tokens[:50], tokens[50:])
        for marker, sep in ("x ", "y\n")
    ]
    result = queries.repeated_bytes(
        spark, corpus.write_tables(tmp_path, documents=list(enumerate(texts)))
    )
    expected = [
        (
            n,
            size := len((text or "").encode()),
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for n, (text, (spans, remaining)) in enumerate(
            zip(texts, brute_force_remove_repeats(texts, 400))
        )
    ]
    passage_bytes = [int(mask.sum()) for mask in brute_force_passage_masks(texts, 51)]
    assert passage_bytes[-4:] == [0, 0, 204, 204]
    assert sorted(rows(result)) == [
        (*row, n_bytes) for row, n_bytes in zip(expected, passage_bytes, strict=True)
    ]


@pytest.mark.parametrize(("window", "part_size"), [(100, 4), (11, 16)])
def test_chunked_sort_of_large_buckets_finds_all_repeats(spark, window, part_size):
    rng = random.Random(window)
    shared_text = "".join(rng.choices("xyz", k=window - 5))
    texts = [
        "".join([*rng.choices("abc", k=30), shared_text, *rng.choices("abc", k=30)])
        for _ in range(150)
    ]
    actual = sorted(
        rows(repeats.repeated_spans(corpus.documents(spark, texts), window, part_size))
    )
    expected = brute_force_remove_repeats(texts, window)
    assert len({len(remaining) for _, remaining in expected}) > 3
    assert [
        ([[span["start"], span["end"]] for span in spans], remaining)
        for _, spans, remaining in actual
    ] == expected


def test_remove_repeats_empties_text_of_duplicate_rows_only(spark):
    docs = corpus.make_edge_case_documents(
        spark, ["runs", "tag", "remaining", "content"]
    )
    deduped_df = repeats.remove_repeats(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(rows(deduped_df)) == Counter(
        (n, "" if n == 1 else text, *extra) for n, text, *extra in rows(docs)
    )


def test_partially_repeated_multibyte_character_is_fully_removed(spark):
    deduped_df = repeats.remove_repeats(
        corpus.documents(spark, ["1é-shared-ö2", "3©-shared-ä4"]), window=8
    )
    assert sorted(rows(deduped_df)) == [(0, "12"), (1, "34")]


def test_combiner_emits_duplicate_content_once_and_marks_all_copies_as_repeated():
    contents = [b"alone", *[b"flood"] * 99]
    pieces = make_batch(
        repeats.PIECE_SCHEMA,
        doc_id=range(100),
        windows=[1] * 100,
        bucket=[7] * 100,
        content=contents,
    )
    combined = repeats.combine_duplicate_pieces(pieces).to_pylist()
    assert [piece["content"] for piece in combined if piece["content"]] == [
        b"alone",
        b"flood",
    ]
    assert [piece["doc_id"] for piece in combined if piece["bucket"] is None] == list(
        range(1, 100)
    )
