"""Tests for BPE against the tokenizers library and for sequence packing invariants."""

import functools
import hashlib
import json
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import corpus
from tests.support import rows
from tillsight.llm import bpe, packing, queries
from tillsight.operators.relational import create_local_df

WORD_ENDS, BYTE_LEVEL = FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    " ",
    "\x85",
    "aaa",
    "12",
]
TEXTS = [
    *corpus.EDGE_CASE_TEXTS,
    "".join(EDGE_CASE_FRAGMENTS),
    corpus.generate_text(0, 20_000),
    *(corpus.generate_text(n, 3 * n) for n in range(1, 300)),
]


@functools.cache
def load(name: str) -> tuple[bpe.BpeTokenizer, Tokenizer]:
    return bpe.BpeTokenizer(bpe.tokenizer_file(name)), Tokenizer.from_file(
        bpe.tokenizer_file(name)
    )


def reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    return [
        load(name)[1].encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_encoding_matches_reference(name: str, texts: list[str]) -> None:
    assert load(name)[0].encode(
        pa.array(texts, pa.binary())
    ).to_pylist() == reference_token_ids(name, texts)


@pytest.mark.parametrize("name", FILES)
@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text(max_size=5) | st.sampled_from(EDGE_CASE_FRAGMENTS)).map(
            "".join
        ),
        max_size=6,
    )
)
def test_encode_matches_reference_for_arbitrary_text(name, texts):
    assert_encoding_matches_reference(name, texts)


@pytest.mark.parametrize("name", FILES)
def test_encode_matches_reference_for_latin_characters(name):
    assert_encoding_matches_reference(
        name, [f"a{c}{c}b {c} 1{c}.{c}'s  {c}" for c in map(chr, range(0x400))]
    )


def test_token_id_and_decoded_text_digests_match_reference(spark, tmp_path):
    result = queries.token_round_trip(
        spark, corpus.write_tables(tmp_path, documents=list(enumerate(TEXTS)))
    )
    expected = []
    for doc_id, ids in enumerate(reference_token_ids(WORD_ENDS, TEXTS)):
        texts = " ".join(map(str, ids)), load(WORD_ENDS)[1].decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert sorted(rows(result)) == expected


def test_byte_level_tokens_round_trip_exactly(spark):
    tokenizer = load(BYTE_LEVEL)[0]
    docs_df = corpus.documents(spark, TEXTS[:20]).selectExpr(
        "*", "1 AS IDS", "2 AS decoded"
    )
    result = bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer)
    assert result.columns == ["doc_id", "text", "ids", "decoded"]
    assert all(decoded == (text or "") for _, text, _, decoded in rows(result))


def test_decode_skips_unknown_ids_and_restores_spaces(spark):
    (ids,) = reference_token_ids(WORD_ENDS, ["Überraschung  NOW"])
    ids_df = create_local_df(
        spark, [(None,), ([],), ([-1, None, *ids, 10**6],)], "ids array<int>"
    )
    decoded_df = bpe.decode(ids_df, load(WORD_ENDS)[0], readable=True)
    assert [row[1] for row in rows(decoded_df)] == ["", "", "überraschung now "]


def test_unsupported_tokenizer_raises(tmp_path):
    spec = json.loads(load(WORD_ENDS)[1].to_str()) | {"normalizer": {"type": "NFKD"}}
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BpeTokenizer(str(tmp_path / "other.json"))


@given(st.lists(st.integers(0, 4), min_size=11, max_size=11), st.integers(1, 11))
def test_best_fill_level_minimizes_sum_of_squares(open_counts, size):
    counts = np.array([0, *open_counts, 0])

    def sum_of_squares(level: int) -> int:
        updated_counts = (
            counts + (np.arange(13) == level + size) - (np.arange(13) == level)
        )
        return (updated_counts[1:-1] ** 2).sum()

    candidate_levels = [
        level for level in range(13 - size) if not level or counts[level]
    ]
    assert packing.best_fill_level(counts, size) == min(
        reversed(candidate_levels), key=sum_of_squares
    )


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(spark, tmp_path):
    result = rows(
        queries.packed_pieces(
            spark, corpus.write_tables(tmp_path, documents=list(enumerate(TEXTS)))
        )
    )
    ids = [
        np.array([*tokens, 1], "<u4")
        for tokens in reference_token_ids(WORD_ENDS, TEXTS)
    ]
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, _, _ in sorted(result):
        assert (start, doc_tokens) == (
            doc_lengths[doc_id],
            len(ids[doc_id]),
        ) and length > 0
        assert checksum == zlib.crc32(ids[doc_id][start : start + length].tobytes())
        doc_lengths[doc_id] += length
    for sequence_id, offset, length in sorted((*row[-2:], row[2]) for row in result):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        doc_lengths == dict(enumerate(map(len, ids)))
        and max(sequence_lengths.values()) == 2048
    )
    assert sum(
        2048 - n for n in sequence_lengths.values() if n.bit_count() > 1
    ) < 0.002 * sum(sequence_lengths.values())
    assert len(result) <= sum(-(-len(tokens) // 2048) for tokens in ids) + len(
        sequence_lengths
    )


def test_packer_splits_few_documents_on_large_input():
    packer = packing.SequencePacker(
        2048, packing.MAX_OPEN_SEQUENCES, packing.MIN_SPLIT_TOKENS
    )
    finished = []
    for doc_id, size in enumerate(
        np.random.default_rng(0).integers(1, 1500, 20_000).tolist()
    ):
        finished += packer.add(packing.Piece(doc_id, size, 0, bytes(4 * size)))
    assert sum(map(len, [*finished, *packer.finish()])) < 1.03 * 20_000


def test_open_sequences_stay_bounded_when_no_two_documents_fit_together():
    packer = packing.SequencePacker(100, max_open=10, shortest_cut=1)
    finished = []
    for doc_id in range(500):
        finished += packer.add(packing.Piece(doc_id, 70, 0, bytes(4 * 70)))
        assert packer.counts.sum() <= 10
    assert len([*finished, *packer.finish()]) == 350


def test_edge_case_documents_are_packed_into_padded_sequences(spark):
    docs_df = corpus.make_edge_case_documents(
        spark, ["ids", "partition", "offset"]
    ).repartition(2)
    packed = rows(
        packing.assemble_sequences(
            packing.pack_documents(docs_df, load(WORD_ENDS)[0], capacity=100),
            capacity=100,
            pad_id=7,
        )
    )
    sequences = [
        (num_tokens, np.frombuffer(ids, "<u4").tolist())
        for _, num_tokens, _, ids in packed
    ]
    for num_tokens, ids in sequences:
        assert ids[num_tokens:] == (
            [] if num_tokens.bit_count() == 1 else [7] * (100 - num_tokens)
        )
    expected = [
        token
        for ids in reference_token_ids(WORD_ENDS, [row[1] for row in rows(docs_df)])
        for token in [*ids, 1]
    ]
    assert sorted(
        token for num_tokens, ids in sequences for token in ids[:num_tokens]
    ) == sorted(expected)
