"""Task-level suffix operations: sample suffixes, sort them, and compare the surrounding windows.

A window is a substring of the minimum repeat length. Its anchor (a minimizer) is the position
whose next `depth` bytes have the lowest hash. The anchor depends only on the window's contents, so
equal windows have their anchors at the same offset, and sorting only the suffixes at anchors finds
every repeat. Consecutive windows usually share an anchor, and those that do form a run.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

# Number of windows hashed per block, small enough to fit in the CPU cache.
_BLOCK_SIZE = 2**16
_RUNS_PER_CHUNK = 2**17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class WindowConfig:
    """The minimum repeat `length` and the prefix `depth` used to order suffixes, both in bytes."""

    length: int = 200
    depth: int = 32

    def __post_init__(self):
        if not 0 < self.depth < self.length:
            raise ValueError("The depth must be positive and below the length.")

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor within its window."""
        return self.length - self.depth


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `values` and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def anchored_runs(
    data: np.ndarray, offsets: np.ndarray, windows: WindowConfig
) -> Iterator[np.ndarray]:
    """Yield chunks of runs as three-row arrays: first window, window count and anchor position.

    Every window that lies within a single text belongs to exactly one run.
    """
    chunk, num_runs = [], 0
    for base in range(0, len(data) - windows.length + 1, _BLOCK_SIZE):
        anchors = _find_anchors(
            data[base : base + _BLOCK_SIZE + windows.length - 1], windows
        )
        boundaries = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        starts = np.r_[0, boundaries]
        stops = np.r_[boundaries, len(anchors)]
        anchors = base + anchors[starts].astype(np.int64)
        text_idx = np.searchsorted(offsets, anchors, side="right")
        starts = np.maximum(base + starts, offsets[text_idx - 1])
        counts = (
            np.minimum(base + stops, offsets[text_idx] - windows.length + 1) - starts
        )
        chunk.append(np.stack([starts, counts, anchors])[:, counts > 0])
        num_runs += chunk[-1].shape[1]
        if num_runs >= _RUNS_PER_CHUNK:
            yield np.concatenate(chunk, axis=1)
            chunk, num_runs = [], 0
    if num_runs:
        yield np.concatenate(chunk, axis=1)


def argsort_with_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row sort order of a byte matrix and its longest common prefix (LCP) array."""
    width = strings.shape[1]
    order = np.argsort(
        np.ascontiguousarray(strings).view(f"S{width}").ravel(), kind="stable"
    )
    sorted_rows = strings[order]
    mismatches = np.ones((len(strings), width + 1), bool)
    np.not_equal(sorted_rows[1:], sorted_rows[:-1], out=mismatches[1:, :width])
    return order, mismatches.argmax(axis=1)


def repeated_windows(
    groups: np.ndarray,
    contexts: pa.Array,
    anchor_offsets: np.ndarray,
    windows: WindowConfig,
) -> np.ndarray:
    """Return spans of repeated windows as three rows: context index, first window and count.

    A context is the text covered by a run, with its anchor at `anchor_offsets`. Contexts in the
    same group have the same bytes at their anchors. They are sorted by the bytes after the anchor
    and, separately, by the reversed bytes before it. Two windows with the same anchor offset are
    equal if the common prefixes in both orders are long enough, which avoids pairwise comparison.
    """
    data, offsets = to_bytes_and_offsets(contexts)
    counts = np.diff(offsets) - windows.length + 1
    padded = np.pad(data, (windows.reach, windows.length))
    aligned = sliding_window_view(padded, windows.reach + windows.length)[
        offsets[:-1] + anchor_offsets
    ]
    group_keys = np.ascontiguousarray(groups).view(np.uint8).reshape(len(groups), -1)
    forward = _PrefixClasses(np.hstack([group_keys, aligned[:, windows.reach :]]))
    backward = _PrefixClasses(
        np.hstack([group_keys, aligned[:, : windows.reach][:, ::-1]])
    )

    is_repeated = np.zeros((len(groups), windows.reach + 3), np.int8)
    for left_len in range(windows.reach + 1):
        rows = np.flatnonzero(
            (anchor_offsets >= left_len) & (anchor_offsets - left_len < counts)
        )
        left_ids = backward.of(rows, group_keys.shape[1] + left_len)
        right_ids = forward.of(rows, group_keys.shape[1] + windows.length - left_len)
        window_keys = left_ids * (len(groups) + 1) + right_ids
        _, inverse, occurrences = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        rows = rows[occurrences[inverse] > 1]
        is_repeated[rows, anchor_offsets[rows] - left_len + 1] = 1
    rows, edges = np.nonzero(np.diff(is_repeated, axis=1))
    return np.stack([rows[::2], edges[::2], edges[1::2] - edges[::2]])


def slice_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Return a binary array whose element i is the `sizes[i]` bytes of `data` at `starts[i]`."""
    view = memoryview(data)
    ends = (starts + sizes).tolist()
    return pa.array(
        [view[a:b].tobytes() for a, b in zip(starts.tolist(), ends)], pa.binary()
    )


class _PrefixClasses:
    """Assigns the same class ID to strings that share a prefix of a given length."""

    def __init__(self, strings: np.ndarray):
        order, self._lcp = argsort_with_lcp(strings)
        self._rank = np.argsort(order)

    def of(self, rows: np.ndarray, prefix_length: int) -> np.ndarray:
        return np.cumsum(self._lcp < prefix_length)[self._rank[rows]]


def _find_anchors(block: np.ndarray, windows: WindowConfig) -> np.ndarray:
    """Return the anchor of each window in `block`, breaking ties by leftmost position."""
    hashes = block.astype(np.uint32) + np.uint32(1)
    for shift in _doubling_shifts(windows.depth):
        mixed = hashes[:-shift] * _HASH_MULTIPLIER
        hashes = (mixed ^ (mixed >> np.uint32(15))) + hashes[shift:]
    minima = (hashes * _HASH_MULTIPLIER).astype(np.uint64) << np.uint64(32)
    minima |= np.arange(len(minima), dtype=np.uint64)
    for shift in _doubling_shifts(windows.reach + 1):
        minima = np.minimum(minima[:-shift], minima[shift:])
    return minima.astype(np.uint32)


def _doubling_shifts(width: int) -> list[int]:
    """Return the shifts that grow a sliding aggregate from one position to `width` by doubling."""
    return [min(2**n, width - 2**n) for n in range((width - 1).bit_length())]
