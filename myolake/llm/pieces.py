"""Tokenize documents and split them into pieces that fit in a training sequence."""

import re
import struct
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer

from myolake.llm.corpus import text_or_empty
from myolake.llm.tasks import (
    BoundedCache,
    split_batches_by_size,
    map_texts,
    once_per_worker,
)
from myolake.schemas import INT, LONG, schema

ID_BYTES = 4
SEQUENCE_TOKENS = 4096
WORD_VOCABULARY = "word_bpe_49k.json"

_PIECE_SCHEMA = schema(
    doc_id=LONG, piece=INT, start=LONG, length=LONG, ids=BinaryType()
)

_BATCH_TEXT_BYTES = 8 * 2**20

_WORD_WITH_PUNCTUATION_PATTERN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+)([.,;:!?#$%&*]*)")

# Byte-level vocabularies map non-printable bytes to code points starting at 256.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = [
    256 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b for b in range(256)
]

# Detects tokenizers that are whitespace- or case-sensitive, or merge letters with punctuation.
_PROBE_TEXT = (
    "  The Quick,\tquick brown\n\nfox's den... ÉTÉ été, été 3.14 (x),  语言 done.\r\n"
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    longest: int = SEQUENCE_TOKENS,
    eos_token_id: int = 1,
) -> DataFrame:
    """Tokenize `docs` into one row per piece: `doc_id`, 0-based `piece`, `start`, `length`, `ids`.

    Each document is encoded using the given `tokenizers` file, with `eos_token_id` appended.
    Only documents with more than `longest` tokens are split, into pieces of that length plus a
    remainder. `ids` holds little-endian uint32 values. Null or empty text yields only the EOS
    token. Rows are processed independently, so duplicate rows and null ids are preserved. Other
    columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_tokenizer = once_per_worker(
        docs.sparkSession, WordwiseTokenizer, tokenizer_json
    )
    eos_bytes = _pack_ids([eos_token_id])
    arrow_schema = to_arrow_schema(_PIECE_SCHEMA)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BATCH_TEXT_BYTES):
            rows = []
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), get_tokenizer().encode(batch["text"])
            ):
                ids += eos_bytes
                for piece_index, start in enumerate(
                    range(0, len(ids) // ID_BYTES, longest)
                ):
                    piece_bytes = ids[start * ID_BYTES : (start + longest) * ID_BYTES]
                    rows.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            len(piece_bytes) // ID_BYTES,
                            piece_bytes,
                        )
                    )
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    texts = docs.select(
        col("doc_id").cast(LONG), make_valid_utf8(text_or_empty()).alias("text")
    )
    return map_texts(texts, tokenize_batches, _PIECE_SCHEMA)


class WordwiseTokenizer:
    """A tokenizer wrapper that encodes each distinct word once, for a roughly 10x speedup.

    This is only valid for tokenizers that fold case and discard whitespace. Others fall back to
    encoding the full text.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._split_word = self._tokenizer.model.tokenize
        self._letters = BoundedCache(self._encode_letters, 690_000)
        self._others = BoundedCache(self._encode_whole, 40_000)
        self._wordwise = self._encode_words(pa.array([_PROBE_TEXT])) == [
            self._encode_whole(_PROBE_TEXT)
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids for each text."""
        if self._wordwise:
            return self._encode_words(texts)
        return list(map(self._encode_whole, texts.to_pylist()))

    def _encode_whole(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_words(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        get_cached = self._letters.get
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(
            [get_cached(word) or self._encode_word(word) for word in distinct_words],
            pa.binary(),
        )
        ids_by_text = pa.ListArray.from_arrays(
            word_lists.offsets, ids.take(words.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _encode_word(self, word: str) -> bytes:
        if match := _WORD_WITH_PUNCTUATION_PATTERN.fullmatch(word):
            return self._letters[match[1].lower()] + self._others[match[2]]
        return self._others[word]

    def _encode_letters(self, letters: str) -> bytes:
        """Encode a letters-only word directly with the model, the cheapest tokenizer stage."""
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
        return _pack_ids([token.id for token in self._split_word(letters)])


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
