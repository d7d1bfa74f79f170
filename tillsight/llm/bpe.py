"""Byte-pair encoding and decoding from a ``tokenizer.json`` file, matching the token ids of the tokenizers library.

Each task splits its texts into chunks before whitespace and encodes only the uncached chunks. The symbols of
all words are stored in one flat array, and each vectorized round merges the lowest-ranked pair in every word.
"""

import json
import os
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillsight.llm.batches import (
    decode_utf8,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from tillsight.llm.frames import text_bytes, with_batch_columns

CHUNK_CACHE_SIZE = 400_000

# Byte-level vocabularies map printable bytes to themselves and all others to code points starting at U+0100.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
UNICODE_TO_BYTE = {byte: byte for byte in PRINTABLE} | dict(
    enumerate(sorted({*range(256)} - {*PRINTABLE}), 0x100)
)

# The two byte-level pre-tokenization patterns: one keeps a word's leading space, the other drops all whitespace.
SPACE_PREFIXED_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BARE_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": BARE_WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}

# Below U+0300 (UTF-8 lead byte 0xCC), text needs no NFC normalization and all Unicode versions agree.
LATIN_CHARS = sorted(
    {char for code in range(0x300) for char in chr(code) + chr(code).lower()}
)
NON_LATIN_PATTERN = r"[\xCC-\xFF]"
CHUNK_END = "\uffff"
# No word begins with this byte, so it can be used as a prefix to distinguish special tokens from words.
SPECIAL_TOKEN_MARKER = b"\xff"

# Normalizers that are safe to apply per chunk, as they need no context across the start of a whitespace run.
LOWERCASE = {"type": "Lowercase"}
COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
NORMALIZERS = [{"type": "NFC"}, COLLAPSE_WHITESPACE, LOWERCASE]

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, defaulting to the TOKENIZER_DIR environment variable."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError("Set TOKENIZER_DIR to the folder of the tokenizer files.")
    return os.path.join(directory, filename)


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _token_to_bytes(token: str) -> bytes:
    return token.translate(UNICODE_TO_BYTE).encode("latin-1")


def _compile_latin_pattern(pattern: str) -> re.Pattern:
    """Compile a word pattern for concatenated Latin chunks. Each ``CHUNK_END`` delimiter matches as a separate word."""
    for category in "LN":
        pattern = pattern.replace(
            rf"\p{{{category}}}",
            "".join(c for c in LATIN_CHARS if unicodedata.category(c)[0] == category),
        )
    return re.compile(
        f"{CHUNK_END}|"
        + pattern.replace(r"\s", r"\t-\r \x85\xa0").replace("[^", f"[^{CHUNK_END}")
    )


class MergeTable:
    """BPE merge rules stored as sorted pair keys, with the rank and merged token id of each pair."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        ids = np.array(
            [[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in pairs],
            np.int64,
        ).reshape(-1, 3)
        rank_by_token = np.full(max(vocabulary.values()) + 1, -1)
        rank_by_token[ids[:, 2]] = np.arange(len(ids))
        if (rank_by_token[ids[:, :2]].max(axis=1) >= np.arange(len(ids))).any():
            raise ValueError(
                "Every merge must come after the merges that make its parts."
            )
        keys = ids[:, 0] << 32 | ids[:, 1]
        order = np.argsort(keys)
        self.never = len(ids)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order, self.never).astype(np.int32)
        self.results = ids[:, 2].astype(np.int32)
        alphabet = [
            chr(code) for code in sorted(UNICODE_TO_BYTE, key=UNICODE_TO_BYTE.get)
        ]
        self.inner = np.array([vocabulary[char] for char in alphabet], np.int32)
        self.final = np.array(
            [vocabulary[char + suffix] for char in alphabet], np.int32
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, self.ranks[indices], self.never)

    def encode(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode non-empty words as token ids. A word is dropped from the working array once no pair can merge."""
        data, offsets = flatten_bytes(words)
        ids = np.empty(len(data), np.int32)
        counts = np.zeros(len(words), np.int64)
        word_idx = np.arange(len(words))
        lengths = np.diff(offsets)
        ends = offsets[1:] - 1
        symbols = self.inner[data]
        symbols[ends] = self.final[data[ends]]
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(word_idx):
            starts = np.cumsum(lengths) - lengths
            ranks[starts + lengths - 1] = self.never
            min_ranks = np.minimum.reduceat(ranks, starts)
            done = min_ranks == self.never
            done_idx = concat_ranges(starts[done], lengths[done])
            ids[concat_ranges(offsets[word_idx[done]], lengths[done])] = symbols[
                done_idx
            ]
            counts[word_idx[done]] = lengths[done]

            pair_idx = np.flatnonzero(
                ranks == np.repeat(np.where(done, -1, min_ranks), lengths)
            )
            # Overlapping pairs, as in "aaa", merge left to right, so keep every other pair in each run.
            runs = run_starts(pair_idx - np.arange(len(pair_idx)))
            pair_idx = pair_idx[
                concat_ranges(0, np.diff(runs, append=len(pair_idx))) % 2 == 0
            ]
            symbols[pair_idx] = self.results[ranks[pair_idx]]
            ranks[pair_idx] = -1
            keep_mask = np.ones(len(symbols), bool)
            keep_mask[done_idx] = keep_mask[pair_idx + 1] = False
            word_idx = word_idx[~done]
            lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)[~done]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]

            merged_idx = np.flatnonzero(ranks < 0)
            ranks[merged_idx] = self._rank(
                symbols[merged_idx], symbols.take(merged_idx + 1, mode="clip")
            )
            ranks[merged_idx - 1] = self._rank(
                symbols[merged_idx - 1], symbols[merged_idx]
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), ids[concat_ranges(offsets[:-1], counts)]
        )


def _gather(
    lists: pa.ListArray, indices: pa.Array, offsets: pa.Array | np.ndarray
) -> pa.ListArray:
    """Select the lists at ``indices`` and concatenate them within each group delimited by ``offsets``."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(selected.offsets.take(offsets), selected.values)


class BpeTokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix.

    The tokenizer file is read only by the process that constructs the instance.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        normalizers = _get_stage_steps(spec["normalizer"], "normalizers")
        pre_tokenizers = _get_stage_steps(spec["pre_tokenizer"], "pretokenizers")
        self.specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        *split_steps, byte_level = pre_tokenizers or [{}]
        use_regex = byte_level.get("use_regex")
        if (
            model["type"] != "BPE"
            or byte_level.get("type") != "ByteLevel"
            or byte_level["add_prefix_space"]
            or split_steps != ([] if use_regex else [BARE_WORD_PRE_TOKENIZER])
            or (use_regex and COLLAPSE_WHITESPACE in normalizers)
            or any(step not in NORMALIZERS for step in normalizers)
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                t[flag]
                for t in spec["added_tokens"]
                for flag in ("single_word", "lstrip", "rstrip", "normalized")
            )
            or any(re.search(r"\s", special) for special in self.specials)
            or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

        self.merges = MergeTable(model)
        self.lowercase = LOWERCASE in normalizers
        self.word_pattern = _compile_latin_pattern(
            SPACE_PREFIXED_WORD_PATTERN if use_regex else BARE_WORD_PATTERN
        )
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        hf_tokenizer = Tokenizer.from_file(path)
        self.normalizer = hf_tokenizer.normalizer
        self.pre_tokenizer = hf_tokenizer.pre_tokenizer

        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self.specials).items()
        }
        self.tokens = [
            id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)
        ]
        self.word_end = model.get("end_of_word_suffix")
        self.has_decoder = spec["decoder"] is not None
        self.chunks = pa.array([], pa.binary())
        self.chunk_ids = pa.array([], pa.list_(pa.int32()))

    def _latin_words(self, chunks: pa.BinaryArray) -> pa.ListArray:
        joined = (
            CHUNK_END.encode().join([*np.asarray(chunks), b""]).decode(errors="replace")
        )
        words = pa.array(
            self.word_pattern.findall(joined.lower() if self.lowercase else joined),
            pa.binary(),
        )
        is_word = np.asarray(pc.not_equal(words, CHUNK_END.encode()))
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(is_word)[~is_word]), words.filter(is_word)
        )

    def _unusual_words(self, chunk: bytes) -> list[bytes]:
        """Split a chunk into words and special tokens.

        This falls back to the tokenizers library so that non-Latin text is split using its Unicode tables.
        """
        words = []
        for part in self.special_pattern.split(chunk.decode(errors="replace")):
            if part in self.specials:
                words.append(SPECIAL_TOKEN_MARKER + part.encode())
            else:
                part = self.normalizer.normalize_str(part) if self.normalizer else part
                words += [
                    _token_to_bytes(word)
                    for word, _ in self.pre_tokenizer.pre_tokenize_str(part)
                ]
        return words

    def _encode_chunks(self, chunks: pa.BinaryArray) -> pa.ListArray:
        fallback = np.asarray(pc.match_substring_regex(chunks, NON_LATIN_PATTERN))
        for special in self.specials:
            fallback = fallback | np.asarray(pc.match_substring(chunks, special))
        fallback_words = [
            self._unusual_words(chunk) for chunk in chunks.filter(fallback).to_pylist()
        ]
        words = pa.concat_arrays(
            [
                self._latin_words(chunks.filter(~fallback)),
                pa.array(fallback_words, pa.list_(pa.binary())),
            ]
        )
        words = words.take(np.argsort(np.argsort(fallback, kind="stable")))

        specials = pa.array(
            [SPECIAL_TOKEN_MARKER + special.encode() for special in self.specials],
            pa.binary(),
        )
        special_ids = pa.array(
            [[token_id] for token_id in self.specials.values()], self.chunk_ids.type
        )
        dict_encoded = pa.concat_arrays([specials, words.values]).dictionary_encode()
        ids = pa.concat_arrays(
            [special_ids, self.merges.encode(dict_encoded.dictionary[len(specials) :])]
        )
        return _gather(ids, dict_encoded.indices[len(specials) :], words.offsets)

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token ids."""
        data, offsets = flatten_bytes(texts)
        is_space = (data == 0x20) | (data - np.uint8(0x09) < 5)
        starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
        after_multibyte_space = (data[starts - 1] >= 0x80) & np.isin(
            data[starts - 2], MULTIBYTE_SPACE_BYTES
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[starts[~after_multibyte_space]] = True
        bounds = np.flatnonzero(is_boundary).astype(np.int32)
        chunks = pa.Array.from_buffers(
            pa.binary(),
            len(bounds) - 1,
            [None, pa.py_buffer(bounds), pa.py_buffer(data)],
        )

        num_cached = len(self.chunks)
        dict_encoded = pa.concat_arrays([self.chunks, chunks]).dictionary_encode()
        ids = pa.concat_arrays(
            [self.chunk_ids, self._encode_chunks(dict_encoded.dictionary[num_cached:])]
        )
        self.chunks, self.chunk_ids = (
            dict_encoded.dictionary[:CHUNK_CACHE_SIZE],
            ids[:CHUNK_CACHE_SIZE],
        )
        return _gather(
            ids, dict_encoded.indices[num_cached:], np.searchsorted(bounds, offsets)
        )

    def spellings(self, readable: bool) -> tuple[pa.BinaryArray, bytes]:
        """Return the decoded bytes for each token id and the separator used to join tokens."""
        if not (readable or self.has_decoder):
            return pa.array(self.tokens).cast(pa.binary()), b" "
        decoded = [
            t and (t.encode() if t in self.specials else _token_to_bytes(t))
            for t in self.tokens
        ]
        decoded = pa.array(decoded, pa.binary())
        return (
            pc.replace_substring(decoded, self.word_end, " ")
            if readable and self.word_end
            else decoded
        ), b""


def encode(docs_df: DataFrame, codec: BpeTokenizer) -> DataFrame:
    """Add an ``ids`` column with each text's token ids, without a shuffle. Null text produces an empty array.

    Special tokens are not added, but any that appear literally in the text are mapped to their ids.
    """
    return with_batch_columns(
        docs_df, text_bytes(), "ids array<int>", lambda texts: [codec.encode(texts)]
    )


def _decode_token_lists(
    id_lists: pa.ListArray, token_bytes: pa.BinaryArray, separator: bytes
) -> pa.StringArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = token_bytes.take(pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes))))
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    offsets = lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets]
    return decode_utf8(
        pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.drop_null()), separator)
    )


def decode(df: DataFrame, codec: BpeTokenizer, readable: bool = False) -> DataFrame:
    """Decode the ``ids`` column into a ``decoded`` text column.

    Null and unknown ids are skipped, and a null array is treated as empty. If the tokenizer has no decoder,
    the raw vocabulary tokens are joined with spaces. With ``readable``, tokens are converted back to bytes
    and each end-of-word suffix is replaced with a space.
    """
    decode_args = codec.spellings(readable)
    return with_batch_columns(
        df,
        F.col("ids"),
        "decoded string",
        lambda ids: [_decode_token_lists(ids, *decode_args)],
    )


def round_trip(
    docs_df: DataFrame, codec: BpeTokenizer, readable: bool = False
) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in one Python worker per task, showing the text as a model sees it."""
    decode_args = codec.spellings(readable)

    def encode_and_decode(texts: pa.BinaryArray) -> list:
        ids = codec.encode(texts)
        return [ids, _decode_token_lists(ids, *decode_args)]

    return with_batch_columns(
        docs_df, text_bytes(), "ids array<int>, decoded string", encode_and_decode
    )
