"""Small-file I/O and directory listings on any file system that Spark is configured for."""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from myolake.session import changed_setting


class FileStats(NamedTuple):
    """File count and total size in bytes."""

    files: int
    size: int


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that `name` is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", name)


def glob_any_of(names: Sequence[str]) -> str:
    """Build a glob pattern that matches any of `names`.

    Hadoop mishandles escapes inside braces, so special characters are replaced with wildcards.
    """
    alternatives = (re.sub(r"[\\{}\[\]*,]", "?", name) for name in names)
    return f"{{{','.join(alternatives) or '_nothing'}}}"


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader for new files of any age. By default Spark skips week-old files."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    row_group_bytes: int = 128 * 2**20,
) -> None:
    """Write `df` to a new Parquet directory, optionally partitioned by `partition_by`."""
    writer = df.write.option("parquet.block.size", row_group_bytes)
    # Spark's default INT96 timestamps are slower to write and do not support predicate pushdown.
    timestamp_setting = ("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    with changed_setting(df.sparkSession, *timestamp_setting):
        writer.parquet(path, partitionBy=partition_by)


class Folder:
    """A directory accessed through the Hadoop FileSystem API. For metadata, not table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_names: set[str] = set()

    def uri(self) -> str:
        """Return the directory's absolute URI, including the scheme."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def absolute(self) -> str:
        """Return the absolute path with its scheme, as Spark's readers and writers expect it."""
        return self._fs.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry called `name`."""
        return self._fs.exists(self._entry(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matching(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of `names(pattern)` without fetching the others from the JVM."""
        statuses = self._matching(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def is_file(self, name: str) -> bool:
        """Return whether an entry is a file rather than a directory."""
        return self._fs.getFileStatus(self._entry(name)).isFile()

    def modified(self, name: str) -> int:
        """Return an entry's modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._entry(name)).getModificationTime()

    def size(self, name: str) -> int:
        """Return an entry's recursive size in bytes."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def extent(self, *names: str) -> FileStats:
        """Return the entries' recursive file count and size, not counting `_SUCCESS` markers."""
        summaries = [self._fs.getContentSummary(self._entry(name)) for name in names]
        marker_count = sum(self.has(f"{name}/_SUCCESS") for name in names)
        file_count = sum(summary.getFileCount() for summary in summaries)
        return FileStats(
            file_count - marker_count, sum(summary.getLength() for summary in summaries)
        )

    def date_in_order(self, pattern: str) -> None:
        """Set modification times so that a stream reads the matching files in name order.

        This has no effect on object stores, where files stay in write order.
        """
        statuses = list(self._matching(pattern))
        earliest = min((status.getModificationTime() for status in statuses), default=0)
        for mtime_ms, status in enumerate(statuses, earliest):
            self._fs.setTimes(status.getPath(), mtime_ms, -1)

    def read_text(self, name: str) -> str:
        """Return the contents of a UTF-8 file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Fails if it already exists."""
        temp_path = self._entry(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"Another writer has made {name} in {self.uri()}.")

    def new_name(self, prefix: str) -> str:
        """Generate a unique entry name that this instance may later `discard`."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._own_names.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete an entry only if its name was generated by this instance."""
        if name in self._own_names:
            self._fs.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._hadoop_path(self._root, name)

    def _matching(self, pattern: str):
        return self._fs.globStatus(self._entry(pattern)) or []
