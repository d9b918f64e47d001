"""Byte-level byte-pair encoding (BPE) and decoding, implemented as tree reductions.

Encodings form a monoid: joining two gives the encoding of their concatenated bytes, and only a
window around the boundary needs re-encoding. A token sequence is the canonical encoding of its
bytes if and only if every adjacent pair is canonical; see Berglund and van der Merwe,
"Formalizing BPE Tokenization" (2023). Pairs outside the window are already canonical and the
window is re-encoded, so the join is correct once the two pairs at its edges are canonical.
"""

import base64
import heapq
import struct
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from myolake.llm.corpus import text_bytes
from myolake.llm.splitting import Splitter, byte_level_splitter
from myolake.llm.tasks import (
    BoundedCache,
    split_batches_by_size,
    map_texts,
    once_per_worker,
)
from myolake.schemas import schema

ID_BYTES = 4

_LEAF_CHARS = 2**14
_LEAF_BYTES = 4
_LEAF_IDS = 2**14

Tokens = tuple[int, ...]


class BytePairCodec:
    """Encodes and decodes individual texts using a vocabulary of ranked tokens."""

    def __init__(self, ranks: dict[bytes, int], splitter: Splitter):
        self._ranks, self._splitter = ranks, splitter
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._table = pa.array(
            [self._bytes.get(rank) for rank in range(max(self._bytes) + 1)]
        )
        self._matches = BoundedCache(self._encode_match, 690_000)
        self._halves = BoundedCache(self.encode_bytes, 340_000)
        self._holds = BoundedCache(self._pair_holds, 170_000)

    def encode(self, text: str) -> bytes:
        """Encode `text` as packed ids. Merges never cross pre-tokens, so halves are concatenated."""
        if len(text) > _LEAF_CHARS and (
            split_at := self._splitter.next_cut(text, len(text) // 2)
        ):
            return self.encode(text[:split_at]) + self.encode(text[split_at:])
        return b"".join(map(self._matches.__getitem__, self._splitter.matches(text)))

    def encode_bytes(self, data: bytes) -> Tokens:
        """Encode `data` by recursively encoding and joining its halves."""
        if len(data) <= _LEAF_BYTES:
            return self._merged(data)
        middle = len(data) // 2
        return self.join(self._halves[data[:middle]], self._halves[data[middle:]])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes."""
        if self._seam_holds(left, right):
            return left + right
        left_width = right_width = 1
        while True:
            head = left[:-left_width]
            tail = right[right_width:]
            window = self._merged(
                self._spelled(left[-left_width:] + right[:right_width])
            )
            if not self._seam_holds(head, window):
                left_width *= 2
            elif not self._seam_holds(window, tail):
                right_width *= 2
            else:
                return head + window + tail

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode `ids` to bytes, raising an error for out-of-vocabulary ids."""
        if len(ids) > _LEAF_IDS:
            return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])
        tokens = self._table.take(ids)
        if tokens.null_count:
            raise IndexError("An id falls into a gap of the vocabulary.")
        return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()

    def _encode_match(self, match: str) -> bytes:
        data = match.encode()
        tokens = (
            (self._ranks[data],) if data in self._ranks else self.encode_bytes(data)
        )
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def _seam_holds(self, left: Tokens, right: Tokens) -> bool:
        return not (left and right) or self._holds[left[-1], right[0]]

    def _pair_holds(self, pair: Tokens) -> bool:
        return self._merged(self._spelled(pair)) == pair

    def _spelled(self, tokens: Sequence[int]) -> bytes:
        return b"".join(map(self._bytes.__getitem__, tokens))

    def _merged(self, data: bytes) -> Tokens:
        """Apply BPE merges until none remain, lowest rank first and leftmost on ties."""
        size = len(data)
        get_rank = self._ranks.get
        heap = []
        end_by_start = list(range(1, size + 1))
        start_by_end = list(range(-1, size))

        def push_candidate(start: int, middle: int) -> None:
            if start >= 0 and middle < size:
                if (rank := get_rank(data[start : end_by_start[middle]])) is not None:
                    heapq.heappush(heap, (rank, start, middle, end_by_start[middle]))

        for start in range(size):
            push_candidate(start, start + 1)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if end_by_start[start] == middle and end_by_start[middle] == end:
                end_by_start[start], end_by_start[middle], start_by_end[end] = (
                    end,
                    None,
                    start,
                )
                push_candidate(start_by_end[start], start)
                push_candidate(start, end)
        return tuple(
            self._ranks[data[start:end]]
            for start, end in enumerate(end_by_start)
            if end
        )


class BytePairEncoding:
    """Encodes and decodes DataFrames using a rank file with one base64 token and rank per line.

    Token ids are stored in `ids`, a binary column of little-endian uint32 values. Null input is
    treated as empty. Rows are processed independently, so duplicate rows and null document ids
    are preserved. Other columns are ignored.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        lines = filter(
            None, map(bytes.split, Path(rank_file).read_bytes().splitlines())
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._codec = once_per_worker(
            spark, BytePairCodec, ranks, byte_level_splitter()
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize `text` without special tokens, returning `doc_id` and `ids`."""
        return self._apply(docs, text_bytes(), ids=_encode_text)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode `ids` to bytes, returning `doc_id` and `decoded`."""
        return self._apply(encoded, coalesce("ids", lit(b"")), decoded=_decode_ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `ids` and `decoded` in one pass, for verifying lossless encoding."""
        return self._apply(docs, text_bytes(), ids=_encode_text, decoded=_decode_ids)

    def _apply(self, df: DataFrame, source: Column, **steps) -> DataFrame:
        """Chain `steps` over `source`, returning `doc_id` and one output column per step."""
        codec = self._codec

        def apply_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_size(batches):
                columns, values = {"doc_id": batch["doc_id"]}, batch["text"].to_pylist()
                for name, step in steps.items():
                    columns[name] = values = [step(codec(), value) for value in values]
                yield pa.record_batch(columns)

        input_df = df.select("doc_id", source.alias("text"))
        output_types = dict.fromkeys(steps, input_df.schema["text"].dataType)
        return map_texts(
            input_df,
            apply_steps,
            schema(input_df.select("doc_id").schema, **output_types),
        )


def _encode_text(codec: BytePairCodec, text: bytes) -> bytes:
    return codec.encode(text.decode(errors="replace"))


def _decode_ids(codec: BytePairCodec, ids: bytes) -> bytes:
    return codec.decode(np.frombuffer(ids, "<u4"))
