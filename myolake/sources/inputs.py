"""Readers for the tables in the input directory.

A table is either an externally supplied Parquet file or directory `<name>.parquet`, or a stored
table `<name>` populated by one of the feeds.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from myolake.schemas import INPUT_TABLES
from myolake.sources.filesystem import FileStats, Folder
from myolake.sources.table import discover_table

_RAW_TEXT_TABLES = (
    "signal_csv_lines",
    "customer_csv_records",
    "customer_messages",
    "change_envelopes",
    "stored_reports",
    "identity_claims",
)

# Spark cannot split a row group, and even a small one of compressed text can take seconds to parse.
_ROW_GROUP_BYTES = 16 * 2**20
_MIN_TEXT_BYTES_PER_TASK = 128 * 2**10


class InputTable:
    """The files that currently make up an input table."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        self.fed = discover_table(spark, f"{data_dir}/{name}")
        self._spark = spark
        self._data_dir = data_dir
        self._supplied = f"{name}.parquet"

    def read(self, schema: StructType) -> DataFrame:
        """Read the table with the given schema."""
        if self.fed:
            return self.fed.read().select(schema.names)
        df = self._spark.read.schema(schema).parquet(
            f"{self._data_dir}/{self._supplied}"
        )
        return df.select(schema.names)

    def read_spread(self, schema: StructType) -> DataFrame:
        """Read the table with extra parallelism, for rows that are expensive to process.

        Repartitions only if the files would leave most cores idle. Large tables are never shuffled.
        """
        df, (file_count, total_bytes) = self.read(schema), self.extent()
        num_partitions = min(
            self._spark.sparkContext.defaultParallelism,
            total_bytes // _MIN_TEXT_BYTES_PER_TASK,
        )
        return (
            df.repartition(num_partitions)
            if 2 * max(file_count, total_bytes // _ROW_GROUP_BYTES) < num_partitions
            else df
        )

    def extent(self) -> FileStats:
        """Return the table's file count and total size."""
        if self.fed:
            return Folder(self._spark, self.fed.path).extent(*self.fed.folders())
        return Folder(self._spark, self._data_dir).extent(self._supplied)

    def supplied_files(self) -> dict[str, str]:
        """Map each file's path relative to `data_dir` to its mtime and size, oldest first."""
        folder = Folder(self._spark, self._data_dir)
        name = self._supplied
        if folder.is_file(name):
            return {name: f"{folder.modified(name)} {folder.size(name)}"}
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        listing = reader.load(f"{self._data_dir}/{self._supplied}")
        files = listing.selectExpr(
            "unix_millis(modificationTime)", "path", "length"
        ).collect()
        root = folder.absolute().rstrip("/") + "/"
        return {
            path.removeprefix(root): f"{mtime} {size}"
            for mtime, path, size in sorted(files)
        }


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    table = InputTable(spark, data_dir, name)
    read = table.read_spread if name in _RAW_TEXT_TABLES else table.read
    return read(INPUT_TABLES[name])
