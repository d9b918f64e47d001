"""Incremental reads of append-only input tables, for streaming and batch jobs.

For every table layout, a job consumes each file once, and no timestamp watermark decides what is
new. An inbox keeps a journal of the files it has delivered.

- A table populated by a feed delivers its appended directories. Compaction delivers nothing.
- An external directory delivers its new files in place. Modifying or deleting a delivered file
  is an error, since its rows might reappear in another file.
- A single-file table can only grow by being rewritten. The inbox keeps a copy of the delivered
  columns and delivers the multiset difference between the file and that copy.
"""

import json
import math
import time
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta
from itertools import batched, zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, when
from pyspark.sql.types import StructType

from myolake.schemas import INPUT_TABLES
from myolake.session import changed_setting, get_shuffle_partitions
from myolake.sources.filesystem import (
    Folder,
    glob_any_of,
    create_file_stream_reader,
    escape_glob,
    write_parquet,
)
from myolake.sources.inputs import InputTable, read_table
from myolake.sources.table import Progress

# The column used to split a single-file table into micro-batches. It affects nothing else.
_ARRIVAL_TIME_COLUMNS = {
    "emg_signals": "loaded_at",
    "customer_versions": "updated_at",
    "daily_reports": "created_at",
    "customer_messages": "message_id",
    "change_envelopes": "envelope_id",
    "signal_csv_lines": "hash(file_name)",
    "report_requests": "requested_at",
    "identity_claims": "seen_at",
}

# Target micro-batch count per file batch. More are used if a task would exceed the byte limit.
_BATCHES = 3
_BATCH_BYTES_PER_TASK = 128 * 2**20

# A larger backlog is split into multiple file batches.
_PATHS_PER_DELIVERY = 2000

# Copies use small row groups so that many tasks can read a micro-batch in parallel.
_COPY_ROW_GROUP_BYTES = 2 * 2**20


@dataclass(frozen=True)
class _JournalEntry:
    """Journal record of a file batch: its `paths` and the source table's state at the time."""

    paths: Sequence[str] = ()
    is_copy: bool = False
    files: dict[str, str] = field(default_factory=dict)
    commit: int = 0
    cut: str | None = None


@dataclass(frozen=True)
class FileBatch:
    """Files that a job has not processed yet. The same batch is redelivered after a failure.

    Attributes:
        reader: The name of the inbox.
        cut: The inbox's cutoff timestamp when this batch was created.
    """

    spark: SparkSession
    columns: StructType
    root: str
    paths: Sequence[str] = ()
    options: dict[str, str] = field(default_factory=dict)
    reader: str = ""
    number: int = 0
    cut: datetime | None = None

    @property
    def progress(self) -> Progress:
        """The progress marker that a table commits with these rows to make writes idempotent."""
        return Progress(self.reader, self.number)

    def rows(self) -> DataFrame:
        """Read the whole batch as a static DataFrame."""
        reader = self.spark.read.schema(self.columns).options(**self.options)
        paths = (f"{self.root}/{escape_glob(path)}" for path in self.paths)
        return reader.parquet(*paths).select(self.columns.names)

    def around_cut(self, column: str) -> list[tuple[DataFrame, Progress]]:
        """Split on `column` into pre-cutoff rows and the rest, each with a progress marker."""
        df = self.rows()
        is_before_cutoff = self.before_cut(column)
        pre_cutoff_progress = Progress(f"{self.reader} before the cut", self.number)
        return [
            (df.filter(is_before_cutoff), pre_cutoff_progress),
            (df.filter(~is_before_cutoff), self.progress),
        ]

    def before_cut(self, column: str) -> Column:
        """Return a predicate that is true when `column` is non-null and before the cutoff."""
        return isnotnull(column) & (col(column) < self.cut)

    def stream(self) -> DataFrame:
        """Stream the rows in several micro-batches, oldest file first."""
        file_count, total_bytes = Folder(self.spark, self.root).extent(*self.paths)
        max_files = (
            file_count
            * _BATCH_BYTES_PER_TASK
            * get_shuffle_partitions(self.spark)
            // (total_bytes or 1)
        )
        files_per_batch = max(1, min(math.ceil(file_count / _BATCHES), max_files))
        reader = (
            create_file_stream_reader(self.spark, files_per_batch)
            .schema(self.columns)
            .options(**self.options)
        )
        return reader.parquet(f"{self.root}/{glob_any_of(self.paths)}").select(
            self.columns.names
        )


class Inbox:
    """One job's incremental reader for the table `name` in `data_dir`, journaled in `path`.

    Args:
        columns: The columns to read. Defaults to all columns.
        cut: A cutoff timestamp stored with each new batch, for jobs that handle older rows
            separately.
        repeats_harmless: Whether the job tolerates redelivered rows. If so, modified files are
            redelivered in full and nothing is copied.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        data_dir: str,
        name: str,
        columns: Sequence[str] | StructType = (),
        *,
        cut: datetime | None = None,
        repeats_harmless: bool = False,
    ):
        if not isinstance(columns, StructType):
            table_schema = INPUT_TABLES[name]
            columns = StructType(
                [table_schema[column] for column in columns or table_schema.names]
            )
        self._spark = spark
        self._path = path
        self._data_dir = data_dir
        self._name = name
        self._columns = columns
        self._cut = cut
        self._repeats_harmless = repeats_harmless
        self._folder = Folder(spark, path)
        raw_entries = map(self._folder.read_text, self._folder.names("*.json"))
        self._entries = [_JournalEntry(**json.loads(text)) for text in raw_entries]
        self._finished = int(
            (self._folder.last_name("*.done") or "0").partition(".")[0]
        )

    def deliveries(self, every: timedelta | None = None) -> Iterator[FileBatch]:
        """Yield unprocessed batches, then keep polling at the interval `every` if it is set.

        A batch is marked as processed when the caller requests the next one. A new inbox yields
        one batch even if the table is empty.
        """
        for _ in poll_ticks(every):
            self._receive()
            while self._finished < len(self._entries):
                yield self._delivery(self._finished + 1)
                self._finished += 1
                self._folder.create_text(f"{self._finished:010d}.done", "")

    def nothing(self) -> FileBatch:
        """Return an empty batch."""
        return FileBatch(self._spark, self._columns, self._path)

    def _delivery(self, number: int) -> FileBatch:
        entry = self._entries[number - 1]
        table_path = f"{self._data_dir}/{self._name}"
        root = (
            self._path
            if entry.is_copy
            else table_path if entry.commit else self._data_dir
        )
        # An external table's subdirectories may encode partition columns.
        is_partitioned = root == self._data_dir and any(
            "=" in path for path in entry.paths
        )
        options = {"basePath": f"{table_path}.parquet"} if is_partitioned else {}
        reader = self._path.rpartition("/")[2]
        cutoff = entry.cut and datetime.fromisoformat(entry.cut)
        return FileBatch(
            self._spark,
            self._columns,
            root,
            entry.paths,
            options,
            reader,
            number,
            cutoff,
        )

    def _receive(self) -> None:
        source = InputTable(self._spark, self._data_dir, self._name)
        from_feed_flags = {entry.commit > 0 for entry in self._entries if entry.paths}
        if from_feed_flags - {source.fed is not None} and not self._repeats_harmless:
            raise self._cannot_resume("it has been moved into or out of a feed's care")
        entries = self._appended(source) if source.fed else self._supplied(source)
        for entry in entries or ([] if self._entries else [_JournalEntry()]):
            entry = replace(entry, cut=self._cut and self._cut.isoformat())
            name = f"{len(self._entries) + 1:010d}.json"
            self._folder.create_text(name, json.dumps(asdict(entry)))
            self._entries.append(entry)

    def _appended(self, source: InputTable) -> list[_JournalEntry]:
        last_seen_commit = self._entries[-1].commit if self._entries else 0
        folders, commit = source.fed.appended_after(last_seen_commit)
        if folders is None:
            if not self._repeats_harmless:
                raise self._cannot_resume("its rows or commits have changed or gone")
            folders, commit = source.fed.appended_after(0)
        return (
            [_JournalEntry(folders, commit=commit)] if commit > last_seen_commit else []
        )

    def _supplied(self, source: InputTable) -> list[_JournalEntry]:
        current_files = source.supplied_files()
        seen_files = {
            path: state
            for entry in self._entries
            for path, state in entry.files.items()
        }
        new_paths = [
            path
            for path, state in current_files.items()
            if seen_files.get(path) != state
        ]
        if not self._repeats_harmless:
            is_single_file = (
                list(current_files) == [f"{self._name}.parquet"] and not seen_files
            )
            if is_single_file or any(entry.is_copy for entry in self._entries):
                return (
                    [_JournalEntry(self._copy_new_rows(), True, current_files)]
                    if new_paths
                    else []
                )
            if changed_or_deleted := sorted(seen_files.items() - current_files.items()):
                raise self._cannot_resume(
                    f"{changed_or_deleted[0][0]} has changed or gone"
                )
        chunks = batched(new_paths, _PATHS_PER_DELIVERY)
        return [
            _JournalEntry(paths, files={path: current_files[path] for path in paths})
            for paths in chunks
        ]

    def _copy_new_rows(self) -> list[str]:
        """Copy rows missing from earlier copies, keeping duplicates and partitioning by arrival."""
        df = read_table(self._spark, self._data_dir, self._name)
        column_names = self._columns.names
        if copied_paths := [path for entry in self._entries for path in entry.paths]:
            df = df.select(column_names)
            copied_df = replace(self.nothing(), paths=copied_paths).rows()
            if not copied_df.exceptAll(df).isEmpty():
                raise self._cannot_resume("rows have changed or gone")
            df = df.exceptAll(copied_df).withColumn("turn", lit(0))
        else:
            df = df.select(
                *column_names, _arrival_bucket(df, _ARRIVAL_TIME_COLUMNS[self._name])
            )
        copy_dir = self._folder.new_name("copy")
        # Keeping one writer open per partition lets Spark skip sorting the rows first.
        writers_setting = (
            "spark.sql.maxConcurrentOutputFileWriters",
            str(_BATCHES + 1),
        )
        with changed_setting(self._spark, *writers_setting):
            write_parquet(df, f"{self._path}/{copy_dir}", "turn", _COPY_ROW_GROUP_BYTES)
        self._folder.date_in_order(f"{copy_dir}/turn=*/*.parquet")
        return [
            f"{copy_dir}/{partition}"
            for partition in self._folder.names(f"{copy_dir}/turn=*")
        ]

    def _cannot_resume(self, reason: str) -> RuntimeError:
        return RuntimeError(
            f"Cannot tell what is new in {self._name}, because {reason} since it was read."
            " Restore the table, or start again in a new output folder."
        )


def poll_inboxes(
    *inboxes: Inbox, every: timedelta | None = None
) -> Iterator[list[FileBatch]]:
    """Yield one batch per inbox while any has one pending, padding with empty batches."""
    for _ in poll_ticks(every):
        for batches in zip_longest(*(inbox.deliveries() for inbox in inboxes)):
            yield [batch or inbox.nothing() for batch, inbox in zip(batches, inboxes)]


def poll_ticks(every: timedelta | None) -> Iterator[None]:
    """Yield indefinitely at the interval `every` (start to start), or once if it is None."""
    while True:
        started = time.monotonic()
        yield
        if every is None:
            return
        _pause(every.total_seconds() - (time.monotonic() - started))


def _pause(seconds: float) -> None:
    time.sleep(max(0.0, seconds))


def _arrival_bucket(df: DataFrame, arrival_expr: str) -> Column:
    """Assign each row to an equal-width arrival time bucket, numbered from 0."""
    arrival_time = expr(arrival_expr).cast("double")
    first, last = df.agg(F.min(arrival_time), F.max(arrival_time)).first()
    bounds = (
        first + (last - first) * n / _BATCHES
        for n in range(1, _BATCHES)
        if first != last
    )
    indicators = (when(arrival_time >= bound, 1).otherwise(0) for bound in bounds)
    return sum(indicators, lit(0)).alias("turn")
