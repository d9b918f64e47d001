"""An incremental, LSM-style index of sparse suffix arrays over a corpus that grows in batches.

Each batch gets its own suffix array, which is merge-joined with each existing level to find
suffixes that match to the full depth, and then becomes the newest level. Levels of similar size
are merged, so there are O(log n) levels and each suffix is rewritten O(log n) times
(Bentley and Saxe, "Decomposable Searching Problems", 1980).

Each level is stored as Parquet, bucketed and sorted by the suffixes' first bytes. Scans and merges
are therefore shuffle-free sort-merge joins: a suffix is shuffled once, when its batch is added.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lag,
    lead,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from myolake.llm.corpus import DOCUMENT_KEY_COLUMNS, document_key, text_bytes
from myolake.llm.suffixes import (
    WindowConfig,
    anchored_runs,
    to_bytes_and_offsets,
    slice_bytes,
    argsort_with_lcp,
)
from myolake.llm.tasks import split_batches_by_size, map_texts
from myolake.schemas import BOOLEAN, INT, LONG, schema
from myolake.session import changed_setting, get_checkpoint_dir, get_shuffle_partitions
from myolake.sources.filesystem import Folder

# A run of `windows` consecutive windows starting at byte `first` of a text, anchored at
# `first + lead`. It is `settled` if all its windows are known to be repeated, and `redundant` if
# another run with the same text represents it in comparisons.
RUN_SCHEMA = schema(
    doc_key=LONG,
    text_check=INT,
    first=INT,
    windows=INT,
    lead=INT,
    settled=BOOLEAN,
    redundant=BOOLEAN,
)

# One suffix per distinct prefix is the `head`, and only heads take part in scans and merges.
# The others may have a `salt`, which spreads a hot prefix across buckets to avoid skew.
_SUFFIX_SCHEMA = schema(RUN_SCHEMA, prefix=BinaryType(), salt=INT, matched=BOOLEAN)
_LEVEL_SCHEMA = schema(_SUFFIX_SCHEMA, head=BOOLEAN)
_SORT_COLUMNS = ["prefix", "salt"]
_MATCH_SCHEMA = schema(RUN_SCHEMA, group=LONG)

_SORT_BATCH_BYTES = 8 * 2**20
_MAX_BUCKETS = 100_000


class Level(NamedTuple):
    """The folder name and suffix count of a suffix array."""

    name: str
    size: int


@dataclass(frozen=True)
class _IndexState:
    length: int
    depth: int
    buckets: int
    levels: list[Level] = field(default_factory=list)
    matches_by_batch: dict[str, str] = field(default_factory=dict)


class SuffixIndex:
    """The levels in `path`, or in a new folder under `spark.checkpoint.dir`.

    An index that exists keeps the `windows` and `buckets` that it was made with. Choose `buckets`
    for the size that the corpus will reach; it defaults to the session's shuffle width. A batch
    is added whole or not at all, and the index takes one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        windows: WindowConfig = WindowConfig(),
        buckets: int | None = None,
    ):
        self._spark = spark
        self._path = (
            path or f"{get_checkpoint_dir(spark)}/suffix-index-{uuid.uuid4().hex}"
        )
        self._folder = Folder(spark, self._path)
        if state_file := self._folder.last_name("state-*.json"):
            self._state = _IndexState(**json.loads(self._folder.read_text(state_file)))
        else:
            buckets = buckets or min(get_shuffle_partitions(spark), _MAX_BUCKETS)
            self._state = _IndexState(windows.length, windows.depth, buckets)
        self.windows = WindowConfig(self._state.length, self._state.depth)

    @property
    def levels(self) -> list[Level]:
        """The levels, oldest and largest first."""
        return [Level(*level) for level in self._state.levels]

    def add(self, batch: DataFrame, name: str) -> None:
        """Index the documents in `batch`. Does nothing if a batch with this `name` was added."""
        if name in self._state.matches_by_batch:
            return
        with _sorted_bucket_scans(self._spark):
            levels = [
                *self.levels,
                self._write(_build_suffix_array(batch, self.windows, self._state)),
            ]
            matches_dir = self._folder.new_name("matches")
            *older_levels, new_level = map(self._read, levels)
            _find_long_matches(new_level, older_levels).write.parquet(
                f"{self._path}/{matches_dir}"
            )
            superseded = []
            while len(levels) > 1 and 2 * levels[-2].size <= 3 * levels[-1].size:
                superseded += levels[-2:]
                levels[-2:] = [self._write(_merged(*map(self._read, levels[-2:])))]
        matches_by_batch = self._state.matches_by_batch | {name: matches_dir}
        state = replace(self._state, levels=levels, matches_by_batch=matches_by_batch)
        self._folder.create_text(
            f"state-{len(matches_by_batch):010d}.json", json.dumps(asdict(state))
        )
        self._state = state
        for level in superseded:
            self._folder.discard(level.name)

    def matches(self) -> DataFrame:
        """Return each run whose anchor prefix occurs at another anchor, with the prefix's `group`.

        A run found by multiple scans appears multiple times.
        """
        paths = (
            f"{self._path}/{name}" for name in self._state.matches_by_batch.values()
        )
        return self._spark.read.schema(_MATCH_SCHEMA).parquet(*paths)

    def _write(self, suffixes: DataFrame) -> Level:
        name = self._folder.new_name("level")
        writer = suffixes.write.bucketBy(self._state.buckets, *_SORT_COLUMNS).sortBy(
            *_SORT_COLUMNS
        )
        with self._table_name() as table:
            writer.saveAsTable(
                table, "parquet", path=self._uri(name), compression="zstd"
            )
        return Level(
            name,
            self._spark.read.schema(_LEVEL_SCHEMA).parquet(self._uri(name)).count(),
        )

    def _read(self, level: Level) -> DataFrame:
        sort_key = ", ".join(_SORT_COLUMNS)
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_LEVEL_SCHEMA.toDDL()}) USING parquet CLUSTERED BY ({sort_key})"
                f" SORTED BY ({sort_key}) INTO {self._state.buckets} BUCKETS LOCATION {{folder}}",
                folder=self._uri(level.name),
            )
            return self._spark.table(table)

    def _uri(self, name: str) -> str:
        return f"{self._folder.absolute()}/{name}"

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit, keeping its data files.

        A table is needed because Spark only tracks bucketing metadata in its catalog.
        """
        table = f"suffix_level_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each write's shuffle files as soon as the write finishes."""
    with changed_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        yield


@contextmanager
def _sorted_bucket_scans(spark: SparkSession) -> Iterator[None]:
    """Let joins use the buckets' stored sort order instead of sorting them again."""
    ordering_setting = ("spark.sql.legacy.bucketedTableScan.outputOrdering", "true")
    with changed_setting(spark, *ordering_setting), prompt_shuffle_cleanup(spark):
        yield


def _build_suffix_array(
    batch: DataFrame, windows: WindowConfig, state: _IndexState
) -> DataFrame:
    texts = batch.select(*document_key(), text_bytes())
    suffixes = map_texts(
        texts, partial(_anchored_suffixes, windows=windows), _SUFFIX_SCHEMA
    )
    window_spec = Window.partitionBy(*_SORT_COLUMNS).orderBy("salt")
    is_first = lag("salt").over(window_spec).isNull()
    is_last = lead("salt").over(window_spec).isNull()
    return suffixes.repartition(state.buckets, *_SORT_COLUMNS).withColumns(
        {
            "matched": col("matched") | ~is_first | ~is_last,
            "head": is_first & (col("salt") == 0),
        }
    )


def _find_long_matches(new: DataFrame, older_levels: list[DataFrame]) -> DataFrame:
    """Return the new runs that have a match, along with the older runs they match."""
    intra_batch_matches = new.where("matched").select(
        *RUN_SCHEMA.names, xxhash64("prefix").alias("group")
    )
    if not older_levels:
        return intra_batch_matches
    both_sides = inline(array("old", "new"))
    joined_levels = (
        _side_by_side(level, new, "inner").select("prefix", both_sides)
        for level in older_levels
    )
    cross_level_matches = (
        df.where("NOT matched").select(*RUN_SCHEMA.names, xxhash64("prefix"))
        for df in joined_levels
    )
    return reduce(DataFrame.union, cross_level_matches, intra_batch_matches)


def _merged(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two levels, keeping only heads. Other suffixes are already recorded as matches."""
    in_both = col("old").isNotNull() & col("new").isNotNull()
    heads = _side_by_side(old, new, "full").select(
        *_SORT_COLUMNS, coalesce("old", "new").alias("kept"), in_both.alias("in_both")
    )
    run_columns = (f"kept.{name}" for name in RUN_SCHEMA.names)
    return heads.selectExpr(
        *run_columns,
        *_SORT_COLUMNS,
        "kept.matched OR in_both AS matched",
        "true AS head",
    )


def _side_by_side(old: DataFrame, new: DataFrame, how: str) -> DataFrame:
    def select_heads(level: DataFrame, alias: str) -> DataFrame:
        return level.where("head").select(
            *_SORT_COLUMNS, struct(*RUN_SCHEMA.names, "matched").alias(alias)
        )

    return (
        select_heads(old, "old")
        .hint("merge")
        .join(select_heads(new, "new"), _SORT_COLUMNS, how)
    )


def _anchored_suffixes(
    batches: Iterator[pa.RecordBatch], windows: WindowConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the suffixes at anchors, flagging duplicates found by sorting a few MB at a time."""
    for batch in split_batches_by_size(batches, _SORT_BATCH_BYTES):
        data, doc_offsets = to_bytes_and_offsets(batch["text"])
        for starts, counts, anchors in anchored_runs(data, doc_offsets, windows):
            prefixes = sliding_window_view(data, windows.depth)[anchors]
            has_earlier_match, matched = _flag_duplicate_prefixes(prefixes)
            redundant, fully_repeated = np.zeros((2, len(starts)), bool)
            contexts = slice_bytes(
                data, starts[matched], counts[matched] + windows.length - 1
            )
            redundant[matched], fully_repeated[matched] = _flag_duplicates(contexts)

            extends_previous = (
                redundant[1:] & redundant[:-1] & (np.diff(starts) == counts[:-1])
            )
            run_indices = np.flatnonzero(np.r_[True, ~extends_previous])
            doc_indices = (
                np.searchsorted(doc_offsets, starts[run_indices], side="right") - 1
            )
            salts = (
                batch[DOCUMENT_KEY_COLUMNS[1]].to_numpy()[doc_indices]
                ^ starts[run_indices].astype(np.int32)
            ) | 1
            columns = [
                *batch.select(DOCUMENT_KEY_COLUMNS).take(doc_indices).columns,
                starts[run_indices] - doc_offsets[doc_indices],
                np.add.reduceat(counts, run_indices),
                (anchors - starts)[run_indices],
                fully_repeated[run_indices],
                redundant[run_indices],
                _as_binary(prefixes[run_indices]),
                salts * has_earlier_match[run_indices],
                matched[run_indices],
            ]
            yield pa.record_batch(columns, _SUFFIX_SCHEMA.names).cast(
                to_arrow_schema(_SUFFIX_SCHEMA)
            )


def _flag_duplicate_prefixes(prefixes: np.ndarray) -> np.ndarray:
    """Return two stacked masks: prefixes equal to an earlier one, and those equal to any other."""
    order, lcp = argsort_with_lcp(prefixes)
    equals_previous = lcp == prefixes.shape[1]
    flags = np.empty((2, len(order)), bool)
    flags[:, order] = (
        equals_previous,
        equals_previous | np.r_[equals_previous[1:], False],
    )
    return flags


def _flag_duplicates(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: values equal to an earlier one, and those equal to any other."""
    codes = values.dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    return first_indices[codes] != np.arange(len(codes)), counts[codes] > 1


def _as_binary(rows: np.ndarray) -> pa.Array:
    fixed_size_type = pa.binary(rows.shape[1])
    return pa.Array.from_buffers(
        fixed_size_type, len(rows), [None, pa.py_buffer(rows)]
    ).cast(pa.binary())
