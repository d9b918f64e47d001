"""Pack pieces into training sequences using bounded-space online best-fit bin packing.

Implements the algorithm from Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better
than First" (2001): each piece is assigned to the fullest open bin it fits in. When a new bin is
needed and the open-bin limit has been reached, the fullest bin is closed.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
)

from myolake.llm.pieces import SEQUENCE_TOKENS
from myolake.schemas import LONG, schema
from myolake.session import materialize, get_shuffle_partitions

_PLACEMENT_COLUMNS = ("sequence_id", "offset")


class OpenBins:
    """Track up to `limit` open bins. Bit n of the bitset is set if a bin has n free slots."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._bitset = self._open = self._opened = 0
        self._by_free: dict[int, list[int]] = defaultdict(list)

    def __len__(self) -> int:
        return self._open

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fit bin and return the bin id and the piece's offset."""
        if not 0 <= length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens fits no sequence of {self._capacity}."
            )
        if candidate_bits := self._bitset >> length:
            free_slots = length + _lowest_set_bit(candidate_bits)
            bin_id = self._take(free_slots)
        else:
            free_slots, bin_id = self._capacity, self._opened
            self._opened += 1
        if free_slots > length:
            if self._open == self._limit:
                self._take(_lowest_set_bit(self._bitset))
            self._by_free[free_slots - length].append(bin_id)
            self._bitset |= 1 << (free_slots - length)
            self._open += 1
        return bin_id, self._capacity - free_slots

    def _take(self, free_slots: int) -> int:
        bins = self._by_free[free_slots]
        if len(bins) == 1:
            self._bitset ^= 1 << free_slots
        self._open -= 1
        return bins.pop()


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    max_open_bins: int = 4096,
    stream_pieces: int = 16_384,
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, filling sequences contiguously from 0.

    Pieces are hash-partitioned into streams of about `stream_pieces` rows, and each stream is
    packed online with at most `max_open_bins` open bins. Pieces are processed longest first so
    that short ones fill the gaps. The stream count scales with input size rather than cluster
    size, because each stream leaves one sequence partially filled.

    Only `length` is read, with null treated as 0. Duplicate rows are packed separately, ties are
    broken by input order, and existing `sequence_id` and `offset` columns are replaced.
    """
    pieces = pieces.drop(*_PLACEMENT_COLUMNS)
    indexed_pieces = materialize(
        pieces.selectExpr(
            "struct(*) AS row",
            "coalesce(length, 0) AS length",
            "monotonically_increasing_id() AS arrival",
        )
    )
    num_streams = max(1, math.ceil(indexed_pieces.count() / stream_pieces))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream = bins = None
        for batch in batches:
            sequence_ids, offsets = [], []
            for stream, length in zip(
                batch["stream"].to_pylist(), batch["length"].to_pylist()
            ):
                if stream != current_stream:
                    current_stream = stream
                    bins = OpenBins(capacity, max_open_bins)
                bin_id, offset = bins.place(length)
                sequence_ids.append(bin_id * num_streams + stream)
                offsets.append(offset)
            yield pa.record_batch(
                [batch["row"], sequence_ids, offsets], ["row", *_PLACEMENT_COLUMNS]
            )

    return (
        indexed_pieces.withColumn("stream", pmod(F.hash("arrival"), lit(num_streams)))
        .repartitionById(
            min(num_streams, get_shuffle_partitions(pieces.sparkSession)), "stream"
        )
        .sortWithinPartitions("stream", desc("length"), "arrival")
        .mapInArrow(
            pack_partition, schema(row=pieces.schema, sequence_id=LONG, offset=LONG)
        )
        .select("row.*", *_PLACEMENT_COLUMNS)
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, token `ids` and piece start `offsets`."""
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return sequences.select(
        "sequence_id",
        "length",
        token_ids.alias("ids"),
        col("parts.offset").alias("offsets"),
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
