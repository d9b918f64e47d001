"""Helpers that bound the memory usage of Python tasks, regardless of batch or text size."""

import gc
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# With Spark's default, a batch of long texts can use several times this in the JVM and in Python.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 * 2**20

_WHITESPACE_PATTERN = re.compile(rb"[\x20\x09-\x0d]")


class BoundedCache(dict):
    """Memoizes `compute`. The cache is cleared when full, and long keys are never cached."""

    def __init__(self, compute: Callable, max_entries: int, max_key_length: int = 64):
        self._compute = compute
        self._entries = max_entries
        self._longest_key = max_key_length

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= self._longest_key:
            if len(self) >= self._entries:
                self.clear()
            self[key] = value
        return value


def map_texts(df: DataFrame, func: Callable, output_schema: StructType) -> DataFrame:
    """Apply `mapInArrow` to large rows. Lowers the session's Arrow batch size unless it is set."""
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def run_with_cleanup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers are reused and may still hold objects from an earlier operator.
        gc.collect()
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run_with_cleanup, output_schema)


def once_per_worker(spark: SparkSession, factory: Callable, *args) -> Callable:
    """Return a getter for use in tasks that lazily calls `factory(*args)` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create():
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches so that their `text` column exceeds `max_bytes` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        chunk_ids = (np.cumsum(sizes) - sizes) // max_bytes
        starts, counts = np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
        yield from map(batch.slice, starts.tolist(), counts.tolist())


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches.

    Rows must be sorted by the numeric `key` column, and groups must be small.
    """
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        pending = [batch.slice(last_group_start)]
        if last_group_start:
            yield batch.slice(0, last_group_start)
    yield from filter(len, pending)


def cut_between_words(text: bytes, size: int = 2**20) -> Iterator[bytes]:
    """Split `text` into chunks of about `size` bytes. All but the first start with whitespace."""
    start = 0
    while match := _WHITESPACE_PATTERN.search(text, start + size):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for each i."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )
