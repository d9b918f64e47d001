"""Tests that tree-reduction BPE matches tiktoken's token IDs and that decoding is lossless."""

import base64
import hashlib
import itertools
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from myolake.llm import bpe, reports
from myolake.llm.bpe import BytePairCodec, BytePairEncoding
from myolake.llm.corpus import tokenizer_path
from myolake.llm.splitting import SPLIT_PATTERN, byte_level_splitter
from tests.llm.corpora import (
    create_documents_df,
    make_documents,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TEXTS = st.lists(st.sampled_from([*"aes' \n\t0=é语😀", "ing", "  "]) | st.text()).map(
    "".join
)


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def both_encoders():
    lines = Path(tokenizer_path("byte_bpe_50k.tiktoken")).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return BytePairCodec(ranks, byte_level_splitter()), make_tiktoken_encoding(ranks)


def test_round_trip_digests_match_tiktoken(spark, corpus_dir, both_encoders):
    expected = Counter()
    for doc_id, text in read_document_texts(corpus_dir):
        token_ids = np.array(both_encoders[1].encode_ordinary(text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (token_ids.tobytes(), text.encode())
        )
        expected[doc_id, len(token_ids), *digests] += 1
    assert (
        Counter(collect_sorted_rows(reports.byte_pair_round_trip(spark, corpus_dir)))
        == expected
    )


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_any_text_round_trips_with_minimum_leaf_size(both_encoders, text):
    codec, reference = both_encoders
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bpe, "_LEAF_CHARS", 1)
        patch.setattr(bpe, "_LEAF_IDS", 1)
        token_ids = np.frombuffer(codec.encode(text), "<u4")
        assert token_ids.tolist() == reference.encode_ordinary(text)
        assert codec.decode(token_ids) == text.encode()


@pytest.mark.parametrize("plane", [0, 1, 2, 3, 14])
def test_unicode_character_classes_match_tiktoken(both_encoders, plane):
    codec, reference = both_encoders
    code_points = (
        code
        for code in range(plane << 16, (plane + 1) << 16)
        if not 0xD800 <= code < 0xE000
    )
    # The apostrophe starts a new regex match after a letter or number, but extends a symbol's match.
    text = "".join(f"{chr(code)}'s " for code in code_points)
    assert np.array_equal(
        np.frombuffer(codec.encode(text), "<u4"), reference.encode_ordinary(text)
    )


@settings(deadline=None, max_examples=200)
@given(st.randoms(), st.text("ab", min_size=7, max_size=80), st.integers(0, 80))
def test_join_matches_tiktoken_for_any_split_point_and_ranks(rng, text, split_point):
    merges = [
        bytes(t) for size in range(2, 7) for t in itertools.product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(merges, 70)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    codec = BytePairCodec(ranks, byte_level_splitter())
    data = text.encode()
    joined = codec.join(
        codec.encode_bytes(data[:split_point]), codec.encode_bytes(data[split_point:])
    )
    assert list(joined) == make_tiktoken_encoding(ranks).encode_ordinary(text)


def test_stored_token_ids_decode_to_original_text(spark):
    texts = ["Grüße, 世界!", "", None]
    encoding = BytePairEncoding(spark, tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    encoded_df = encoding.encode(
        with_conflicting_columns(create_documents_df(spark, make_documents(texts)))
    )
    decoded_df = encoding.decode(encoded_df.union(spark.sql("SELECT 3L, binary(NULL)")))
    assert collect_sorted_rows(decoded_df) == [
        (0, texts[0].encode()),
        (1, b""),
        (2, b""),
        (3, b""),
    ]


def test_decode_raises_on_unknown_token_id(both_encoders):
    with pytest.raises(IndexError):
        both_encoders[0].decode(np.array([60_000], "<u4"))
