import hashlib
import random
import struct
import unicodedata

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from glovework.llm import queries
from glovework.llm.bpe import (
    Decoder,
    Encoder,
    WordEncoder,
    decode_tokens,
    encode_texts,
    round_trip,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import assert_same_rows, make_df, read_input, rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "'s",
    "'ll",
    "the",
    "ING",
    "aaaa",
    "!!!",
    "12",
    "é",
    "Σ",
    "</w>",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return queries.get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def codecs(path):
    return Encoder(path), Decoder(path), Tokenizer.from_file(path)


def reference_apply_merges(word, merges):
    tokens = list(word)
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_encoder_matches_reference_on_random_vocabularies(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 40:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            merges.append((left, right))
            tokens.append(left + right)
    encoder = WordEncoder(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    for _ in range(200):
        word = "".join(rng.choices(tokens, k=rng.randint(1, 8)))
        assert [
            tokens[token_id] for token_id in encoder.encode(word)
        ] == reference_apply_merges(word, merges)


@settings(max_examples=600, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6), max_size=12).map("".join)
)
def test_encode_and_decode_match_hf_tokenizer(codecs, text):
    encoder, decoder, hf_tokenizer = codecs
    ids = hf_tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(text).tolist() == ids
    decoded = decoder(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [hf_tokenizer.decode(ids, skip_special_tokens=False)]


def test_unicode_pre_tokenization_matches_hf_tokenizer(codecs):
    encoder, _, hf_tokenizer = codecs
    assigned_chars = (
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cs", "Co", "Cn")
    )
    for text in (f"a{char}b!{char}{char}?" for char in assigned_chars):
        normalized = (
            hf_tokenizer.normalizer.normalize_str(text)
            if hf_tokenizer.normalizer
            else text
        )
        spans = [
            span for _, span in hf_tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]
        assert encoder.split(text) == [normalized[start:end] for start, end in spans]


def test_very_long_word_matches_hf_tokenizer(codecs):
    encoder, _, hf_tokenizer = codecs
    word = "".join(random.Random(1).choices("aabehnt", k=200_000))
    assert (
        encoder.encode(word).tolist()
        == hf_tokenizer.encode(word, add_special_tokens=False).ids
    )


def test_round_trip_handles_edge_case_rows(spark, path):
    hf_tokenizer = Tokenizer.from_file(path)
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "token_ids", "decoded"
    )
    encoded = [
        (row, hf_tokenizer.encode(row[1] or "", add_special_tokens=False).ids)
        for row in EDGE_CASE_ROWS
    ]
    expected = [
        (*row, ids, hf_tokenizer.decode(ids, skip_special_tokens=False), "mine")
        for row, ids in encoded
    ]
    assert_same_rows(decode_tokens(encode_texts(docs, path), path), expected)
    assert_same_rows(round_trip(docs, path).drop("packed_ids"), expected)


def test_decode_skips_null_and_unknown_ids(spark):
    token_ids_df = make_df(
        spark,
        "token_ids array<int>",
        [(None,), ([None, -1, 10**6],), ([518, 10**6, 518],)],
    )
    decoded_df = decode_tokens(
        token_ids_df, queries.get_tokenizer_path("word_bpe_49k.json")
    )
    assert rows(decoded_df, "decoded") == [("",), ("",), ("the</w> the</w>",)]


def test_query_matches_hf_tokenizer(spark, data_dir):
    hf_tokenizer = Tokenizer.from_file(queries.get_tokenizer_path("word_bpe_49k.json"))

    def build_expected_row(row):
        ids = hf_tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        hash_inputs = (
            struct.pack(f"<{len(ids)}I", *ids),
            hf_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
        )

    assert_same_rows(
        queries.token_digests(spark, data_dir),
        map(build_expected_row, read_input(data_dir, "documents")),
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(queries.round_trip(documents(spark, []))) == []
