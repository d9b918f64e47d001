"""Exact Hamming distance self-join of 64-bit fingerprints using pivot distance tables.

By the triangle inequality, if two fingerprints are within d bits, their distances to any reference
fingerprint (pivot) differ by at most d. The join uses two kinds of pivots.

Routing pivots determine which fingerprints are compared. Each sets a disjoint pair of bits, so
flipping one bit changes only one pivot distance relative to the distance to zero. The pivots are
grouped into bands. Close fingerprints differ in at most d bands, so they share a cell (hash bucket)
for some choice of d bands to exclude.

Filter pivots are random. Within a cell, a pair is pruned if its distances to any filter pivot
differ by more than d. The remaining candidates are verified by exact Hamming distance.
"""

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, xxhash64

from myolake.llm.tasks import rebatch_by_group
from myolake.operators.components import to_star_edges
from myolake.operators.skew import lookup_join

_ROUTING_PIVOTS = [f"shiftleft(3L, {bit})" for bit in range(0, 64, 2)]

# Number of bands in a cell key. At distance 2, three bands give ten tables of about 2^27 cells.
_SHARED_BANDS = 3

_MAX_SUPPORTED_DISTANCE = 4


def link_close_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    num_pivots: int = 32,
    cell_rows: int = 512,
) -> DataFrame:
    """Return (`high`, `low`) edges between distinct `fingerprint` values that give the same
    connected components as linking all pairs within `max_distance` bits.

    Near-duplicates of one text can produce a skewed cell with more than `cell_rows` fingerprints.
    These are rebucketed by every value within half of `max_distance`, rounded up, so close pairs
    share a midpoint. No links are lost, and few fingerprints can be that close to any one value.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {_MAX_SUPPORTED_DISTANCE} bits."
        )
    filter_pivots = np.random.default_rng(0).integers(
        2**64, size=num_pivots, dtype=np.uint64
    )

    routed = _assign_cells(fingerprints, max_distance)
    skewed_cells = (
        routed.groupBy("cell")
        .agg(F.count("*").alias("rows"))
        .filter(f"rows > {cell_rows}")
    )
    routed = lookup_join(routed, skewed_cells, ["cell"], "left")
    midpoint_cells = (
        routed.filter("rows IS NOT NULL")
        .select("fingerprint")
        .distinct()
        .select(
            "fingerprint",
            explode(_bit_flip_masks((max_distance + 1) // 2)).alias("flip"),
        )
        .selectExpr("fingerprint ^ flip AS cell", "fingerprint")
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "cell"):
            cells = batch["cell"].to_numpy()
            values = batch["fingerprint"].to_numpy()
            yield to_star_edges(
                *find_close_pairs(cells, values, filter_pivots, max_distance)
            )

    cells = (
        routed.filter("rows IS NULL")
        .select("cell", "fingerprint")
        .union(midpoint_cells)
    )
    partitioned = cells.repartition("cell").sortWithinPartitions("cell")
    return partitioned.mapInArrow(build_edges, "high BIGINT, low BIGINT")


def find_close_pairs(
    cells: np.ndarray, values: np.ndarray, pivots: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a (2, n) array of `values` pairs that share a cell and are within `max_distance` bits.

    Each cell is sorted by distance to the first pivot, so a row is compared only with later rows
    whose distance to that pivot is at most `max_distance` greater.
    """
    distances = np.bitwise_count(values.view(np.uint64)[:, None] ^ pivots).astype(
        np.int8
    )
    order = np.lexsort((distances[:, 0], cells))
    cells = cells[order]
    values = values[order]
    distances = distances[order]
    pairs = [np.empty((2, 0), np.int64)]
    rows = np.arange(len(cells))
    for lag in count(1):
        rows = rows[rows + lag < len(cells)]
        in_range = distances[rows + lag, 0] - distances[rows, 0] <= max_distance
        rows = rows[in_range & (cells[rows + lag] == cells[rows])]
        if not len(rows):
            return np.concatenate(pairs, axis=1)
        candidate_rows = rows[
            np.abs(distances[rows + lag] - distances[rows]).max(axis=1) <= max_distance
        ]
        candidates = np.stack([values[candidate_rows], values[candidate_rows + lag]])
        pairs.append(
            candidates[
                :,
                np.bitwise_count((candidates[0] ^ candidates[1]).view(np.uint64))
                <= max_distance,
            ]
        )


def _assign_cells(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one (`cell`, `fingerprint`) row for each cell a fingerprint is assigned to."""
    num_bands = max_distance + _SHARED_BANDS
    distance_exprs = [
        f"bit_count(fingerprint ^ {p}) - bit_count(fingerprint)"
        for p in _ROUTING_PIVOTS
    ]
    band_exprs = (
        f"xxhash64({n}, {', '.join(distance_exprs[n::num_bands])}) AS band{n}"
        for n in range(num_bands)
    )
    band_combinations = combinations(
        [f"band{n}" for n in range(num_bands)], _SHARED_BANDS
    )
    cell = explode(array(*(xxhash64(*bands) for bands in band_combinations)))
    return fingerprints.selectExpr("fingerprint", *band_exprs).select(
        cell.alias("cell"), "fingerprint"
    )


def _bit_flip_masks(max_bits: int) -> Column:
    """Return an array of all 64-bit masks with at most `max_bits` bits set."""
    bit_combinations = (
        bits for n in range(max_bits + 1) for bits in combinations(range(64), n)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )
    return expr(f"array({', '.join(f'{mask}L' for mask in masks.view(np.int64))})")
