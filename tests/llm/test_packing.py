"""Test that pieces match the tokenizer's output and pack into contiguous, nearly full sequences."""

import math
import random
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from myolake.llm import reports
from myolake.llm.corpus import tokenizer_path
from myolake.llm.packing import OpenBins, assemble_sequences, pack_pieces
from myolake.llm.pieces import WordwiseTokenizer, tokenize_into_pieces
from tests.llm.corpora import (
    create_documents_df,
    make_documents,
    generate_prose,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def sequence_lengths(packed_df) -> list[int]:
    """Return the length of each sequence, asserting that it has no gaps or overlaps."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


def test_packs_every_piece_with_correct_token_ids(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = Counter()
    for doc_id, text in read_document_texts(corpus_dir):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected[
                doc_id, piece, start, len(chunk), zlib.crc32(pack_token_ids(chunk))
            ] += 1

    packed_df = reports.best_fit_packing(spark, corpus_dir)
    assert (
        Counter(
            collect_sorted_rows(
                packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
            )
        )
        == expected
    )
    lengths = sequence_lengths(packed_df)
    assert max(lengths, default=0) <= 4096
    assert len(lengths) <= math.ceil(sum(lengths) / 4096) + 1


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both_tokenizers(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return WordwiseTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*"aSt.,!' \n1É\u0301\u00a0", "ll", "<|endoftext|>"])
        | st.text()
    )
)
def test_word_cache_preserves_token_ids(both_tokenizers, parts):
    wordwise, reference = both_tokenizers
    text = "".join(parts)
    expected = reference.encode(text, add_special_tokens=False).ids
    assert wordwise.encode(pa.array([text])) == [pack_token_ids(expected)]


def test_fast_path_characters_match_reference_tokenizer(both_tokenizers):
    wordwise, reference = both_tokenizers
    text = " ".join(f"{char} a{char}, {char}B!" for char in map(chr, range(0x500)))
    expected = reference.encode(text, add_special_tokens=False).ids
    assert wordwise.encode(pa.array([text])) == [pack_token_ids(expected)]


def test_selects_best_fit_bin_and_evicts_fullest():
    bins = OpenBins(capacity=10, limit=2)
    assert [bins.place(length) for length in (6, 8, 1)] == [(0, 0), (1, 0), (1, 8)]
    assert bins.place(7) == (2, 0)
    assert [bins.place(length) for length in (1, 4)] == [(2, 7), (0, 6)]
    with pytest.raises(ValueError, match="fits no sequence"):
        bins.place(11)


def test_open_bin_count_is_bounded():
    bins = OpenBins(capacity=100, limit=5)
    rng = random.Random(0)
    for _ in range(2000):
        bins.place(rng.randint(0, 100))
        assert len(bins) <= 5


def test_multiple_streams_produce_disjoint_nearly_full_sequences(spark):
    pieces = spark.range(6000).selectExpr(
        "id", "nullif(pmod(hash(id), 60), 0) length", "0 offset"
    )
    packed_df = pack_pieces(pieces, capacity=100, stream_pieces=500).fillna(0)
    lengths = sequence_lengths(packed_df)
    assert packed_df.count() == 6000 and max(lengths) == 100
    assert len(lengths) <= 1.01 * sum(lengths) / 100


def test_assembles_sequences_from_piece_token_ids(spark):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, make_documents(generate_prose(n, 5 * n) for n in range(12))
        )
    )
    pieces = tokenize_into_pieces(docs, tokenizer_path("word_bpe_49k.json"), longest=64)
    packed_df = pack_pieces(pieces, capacity=64)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert (
            piece.offset in sequence.offsets
            and len(sequence.ids) == 4 * sequence.length
        )
