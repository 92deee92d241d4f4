"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence equals the standard BPE output if and only if every adjacent pair is compatible, meaning that encoding
their concatenated text yields the same two tokens (van Antwerpen and Neubeck, 2024). The encoder therefore never
applies merges. It takes the longest Aho-Corasick match at the current position, falls back to shorter matches until one
is compatible with the previous token, and backtracks from dead ends without revisiting them. This runs in linear time.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from array import array
from collections.abc import Mapping, Sequence
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from glovework.llm.texts import (
    BYTE_LEVEL_WORD_PATTERN,
    make_batch_udf,
    sanitized_text,
    with_batch_fields,
)
from glovework.sources.decoding import SerializableCache

# Code point offset added to a word's last character, so tokens with an end-of-word suffix match only there.
_WORD_END_SHIFT = 0x1000
_NO_TOKEN = -1
# Cache limits, totalling about 40 MB per worker.
_KNOWN_PAIRS = 40_000
_KNOWN_WORDS = 220_000
_LONGEST_KNOWN_WORD = 64

# Byte-level alphabet: visible Latin-1 bytes map to themselves, and the rest map to code points starting at 256.
_VISIBLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)))
}
# Normalizer config used by vocabularies with an end-of-word suffix.
_LOWERCASE_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}


class _BoundedCache(SerializableCache):
    """Cache that evicts only the newest quarter of its entries when full, since frequent keys tend to appear early."""

    def __missing__(self, key: Sequence) -> object:
        if len(self) == self.entries:
            for _ in range(self.entries // 4):
                self.popitem()
        return super().__missing__(key)


class WordEncoder:
    """Encodes a single word. Tokens are identified internally by rank, the order in which merges create them."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_end: str = "",
    ) -> None:
        self.word_end = word_end
        tokens = [token for token in vocabulary if len(self._spelling(token)) == 1]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self.parts: list[tuple[int, int] | None] = [None] * len(tokens)
        self.merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            # Skip merges that an earlier merge always preempts; their tokens are unreachable and must not be matched.
            if (
                left in ranks
                and right in ranks
                and self._are_compatible(pair := (ranks[left], ranks[right]))
            ):
                ranks[left + right] = self.merged[pair] = len(tokens)
                tokens.append(left + right)
                self.parts.append(pair)
        pattern_ranks = {
            self._spelling(token): rank for rank, token in enumerate(tokens)
        }
        self.ids = [vocabulary[token] for token in tokens]
        self.lengths = [len(pattern) for pattern in pattern_ranks]
        self.shorter = [
            _longest_proper_prefix(pattern, pattern_ranks) for pattern in pattern_ranks
        ]
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern, rank in pattern_ranks.items():
            self.automaton.add_word(pattern, rank)
        self.automaton.make_automaton()
        self.compatible = _BoundedCache(self._are_compatible, _KNOWN_PAIRS)

    def encode(self, word: str) -> list[int]:
        """Return the token ids for a non-empty word written in the vocabulary's alphabet."""
        lengths = self.lengths
        shorter = self.shorter
        compatible = self.compatible
        size = len(word)
        longest_match = [_NO_TOKEN] * (size + 1)
        for last_index, token in self.automaton.iter(
            self._spelling(word + self.word_end)
        ):
            longest_match[last_index + 1 - lengths[token]] = token
        tokens, dead_ends, position, token = [], set(), 0, longest_match[0]
        while position < size:
            if token == _NO_TOKEN:
                dead_ends.add(position)
                previous = tokens.pop()
                position, token = position - lengths[previous], shorter[previous]
            elif (end := position + lengths[token]) not in dead_ends and (
                not tokens or compatible[tokens[-1], token]
            ):
                tokens.append(token)
                position, token = end, longest_match[end]
            else:
                token = shorter[token]
        return [self.ids[token] for token in tokens]

    def _spelling(self, token: str) -> str:
        stem = token.removesuffix(self.word_end)
        return (
            token if stem == token else stem[:-1] + chr(ord(stem[-1]) + _WORD_END_SHIFT)
        )

    def _are_compatible(self, pair: tuple[int, int]) -> bool:
        """Undo both tokens' merges in reverse order and check that no merge across their boundary takes priority."""
        (left, right), rank_limit = pair, len(self.parts)
        while self.merged.get((left, right), rank_limit) >= rank_limit:
            if self.parts[max(left, right)] is None:
                return True
            if left > right:
                rank_limit, left = left, self.parts[left][1]
            else:
                # Equal-rank merges apply left to right, so the cross-boundary merge precedes the right token's merge.
                rank_limit = right + 1
                right = self.parts[right][0]
        return False


class PreTokenizer:
    """Normalizes text and splits it into words according to a tokenizer file.

    The Python fast path is many times faster than the `tokenizers` library. It falls back to the library wherever the
    results could differ: for text containing a capital sigma, composable combining marks, or characters missing from
    Python's Unicode database.
    """

    def __init__(self, tokenizer_path: str) -> None:
        config = _read_config(tokenizer_path)
        tokenizer = Tokenizer.from_file(str(tokenizer_path))
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        self.lower_cases = config["normalizer"] == _LOWERCASE_NORMALIZER
        match config["pre_tokenizer"]:
            case {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            } if not config["normalizer"]:
                self.pattern = regex.compile(BYTE_LEVEL_WORD_PATTERN)
            case {
                "pretokenizers": [
                    {
                        "type": "Split",
                        "pattern": {"Regex": word_pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            } if self.lower_cases and not regex.search(word_pattern, " "):
                self.pattern = regex.compile(word_pattern)
            case _:
                raise ValueError(
                    f"{tokenizer_path} cuts texts into words in a way that is not supported."
                )

    def __call__(self, text: str) -> list[str]:
        words = self.pattern.findall(text.lower() if self.lower_cases else text)
        if (
            "Σ" not in text
            and unicodedata.is_normalized("NFC", text)
            and "".join(words).isprintable()
        ):
            return words
        normalized = self.normalizer.normalize_str(text) if self.normalizer else text
        return [
            normalized[start:end]
            for _, (start, end) in self.pre_tokenizer.pre_tokenize_str(normalized)
        ]


class Encoder:
    """Encodes text to match the `tokenizers` library, without inserting special tokens, truncating or padding."""

    def __init__(self, tokenizer_path: str) -> None:
        config = _read_config(tokenizer_path)
        model = config["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.split = PreTokenizer(tokenizer_path)
        self.letters = "".join(sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get))
        self.word_encoder = WordEncoder(
            model["vocab"], merges, model["end_of_word_suffix"] or ""
        )
        self.words = _BoundedCache(self._encode_word, _KNOWN_WORDS, _LONGEST_KNOWN_WORD)
        self.added = {
            token["content"]: _pack_ids([token["id"]])
            for token in config["added_tokens"]
        }
        longest_first = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def __call__(self, texts: pa.Array) -> pa.Array:
        encoded = [self.encode(text) for text in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.concatenate([np.empty(0, np.int32), *encoded])
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids for `text`."""
        packed: list[bytes] = []
        for part in self.added_pattern.split(text):
            packed += (
                [self.added[part]]
                if part in self.added
                else map(self.words.__getitem__, self.split(part))
            )
        return np.frombuffer(b"".join(packed), dtype=np.int32)

    def _encode_word(self, word: str) -> bytes:
        byte_level_word, _ = codecs.charmap_decode(
            word.encode(), "strict", self.letters
        )
        return _pack_ids(self.word_encoder.encode(byte_level_word))


class Decoder:
    """Decodes token ids to match the `tokenizers` library, keeping special tokens.

    Token bytes are stored in one contiguous buffer with an offset table, so decoding a batch is a single gather.
    """

    def __init__(self, tokenizer_path: str) -> None:
        config = _read_config(tokenizer_path)
        # If no decoder is configured, the output is the raw token strings joined by spaces.
        self.separator = b"" if config["decoder"] else b" "
        id_to_bytes = {
            token_id: (
                bytes(_CHAR_TO_BYTE[char] for char in token_text)
                if config["decoder"]
                else token_text.encode()
            )
            for token_text, token_id in config["model"]["vocab"].items()
        } | {token["id"]: token["content"].encode() for token in config["added_tokens"]}
        entries = [
            id_to_bytes[i] + self.separator if i in id_to_bytes else b""
            for i in range(max(id_to_bytes) + 2)
        ]
        self.table = pa.array(entries, pa.large_binary())

    def __call__(self, sequences: pa.Array) -> pa.Array:
        ids = sequences.flatten().fill_null(-1).to_numpy()
        empty_token_id = len(self.table) - 1
        gathered = self.table.take(
            np.where((ids < 0) | (ids > empty_token_id), empty_token_id, ids)
        )
        _, offsets, data = gathered.buffers()
        sequence_offsets = np.cumsum(
            [0, *sequences.value_lengths().fill_null(0).to_pylist()]
        )
        byte_offsets = np.frombuffer(offsets, dtype=np.int64)[sequence_offsets].tolist()
        joined = (
            data[start:end].to_pybytes()
            for start, end in zip(byte_offsets, byte_offsets[1:])
        )
        return pa.array(
            [
                text.removesuffix(self.separator).decode(errors="replace")
                for text in joined
            ],
            pa.string(),
        )


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `token_ids` by encoding each full text with a `tokenizers` byte-level BPE file. Requires no shuffle.

    Null or empty text produces no tokens, words of any length are encoded exactly, and equal-rank merges apply left to
    right. Rows are encoded independently, so duplicate rows and nulls in other columns pass through. An existing
    `token_ids` column is replaced, and empty input produces empty output. Executors do not need access to the file.
    """
    encode_udf = make_batch_udf(
        docs.sparkSession, Encoder(tokenizer_path), "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(sanitized_text()))


def decode_tokens(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace `decoded` by decoding `token_ids`. Null arrays, null ids and unknown ids decode to empty text."""
    decode_udf = make_batch_udf(
        encoded_df.sparkSession, Decoder(tokenizer_path), "string"
    )
    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run the equivalent of `encode_texts` followed by `decode_tokens` in a single Python worker per task.

    Also adds `packed_ids`: the ids as little-endian unsigned 32-bit integers, the format that training jobs read.
    """
    encoder = Encoder(tokenizer_path)
    decoder = Decoder(tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        packed = pa.array(
            [sequence.values.to_numpy().astype("<u4").tobytes() for sequence in ids],
            pa.binary(),
        )
        return pa.StructArray.from_arrays(
            [ids, packed, decoder(ids)], ["token_ids", "packed_ids", "decoded"]
        )

    output_schema = "token_ids array<int>, packed_ids binary, decoded string"
    return with_batch_fields(docs, sanitized_text(), encode_and_decode, output_schema)


def _read_config(tokenizer_path: str) -> dict:
    config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    model = config["model"]
    decoder = config["decoder"]
    is_plain_bpe = model["type"] == "BPE" and not any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    )
    if (
        not is_plain_bpe
        or _CHAR_TO_BYTE.keys() - model["vocab"].keys()
        or (decoder and decoder["type"] != "ByteLevel")
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer.")
    return config


def _longest_proper_prefix(pattern: str, pattern_ranks: Mapping[str, int]) -> int:
    prefixes = (pattern[:end] for end in range(len(pattern) - 1, 0, -1))
    return next(
        (pattern_ranks[prefix] for prefix in prefixes if prefix in pattern_ranks),
        _NO_TOKEN,
    )


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()
