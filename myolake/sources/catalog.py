"""Table discovery and statistics for a directory, based only on its files."""

import logging
from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from myolake.schemas import BOOLEAN, INT, LONG, TEXT, schema
from myolake.sources.filesystem import Folder, escape_glob
from myolake.sources.inputs import InputTable
from myolake.sources.table import discover_table

log = logging.getLogger(__name__)

_ROW_COUNT_SCHEMA = schema(table_name=TEXT, ok=BOOLEAN, row_count=LONG, error_text=TEXT)
_COLUMN_STATS_SCHEMA = schema(
    table_name=TEXT,
    column_name=TEXT,
    column_no=INT,
    column_type=TEXT,
    row_count=LONG,
    null_count=LONG,
)


def list_tables(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the stored and external tables in `folder`, skipping incomplete ones."""
    root = Folder(spark, folder)

    def is_table(entry: str) -> bool:
        if not entry.endswith(".parquet"):
            return discover_table(spark, f"{folder}/{entry}") is not None
        return root.is_file(entry) or bool(
            root.last_name(f"{escape_glob(entry)}/[!_.]*")
        )

    entries = filter(is_table, root.names("[!_.]*"))
    return sorted({entry.removesuffix(".parquet") for entry in entries})


def describe_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per table column with its position, type and exact row and null counts."""

    def describe_table(name: str) -> DataFrame:
        table = discover_table(spark, f"{folder}/{name}")
        df = table.read() if table else spark.read.parquet(f"{folder}/{name}.parquet")
        column_stats = (
            struct(
                *map(
                    lit,
                    (name, field.name, position, field.dataType.simpleString().upper()),
                ),
                count("*"),
                count_if(isnull(f"c{position}")),
            )
            for position, field in enumerate(df.schema, 1)
        )
        renamed = df.toDF(*(f"c{i + 1}" for i in range(len(df.columns))))
        stats = renamed.agg(
            array(*(c.cast(_COLUMN_STATS_SCHEMA) for c in column_stats)).alias(
                "columns"
            )
        )
        return stats.select(inline("columns"))

    table_stats = map(describe_table, list_tables(spark, folder))
    return reduce(
        DataFrame.union, table_stats, _create_dataframe(spark, [], _COLUMN_STATS_SCHEMA)
    )


def count_tables(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> DataFrame:
    """Return one row per table with its row count, or the error that prevented counting it."""
    available = list_tables(spark, data_dir)
    log.info("Tables in %s: %s", data_dir, ", ".join(available))

    def count_table(name: str) -> dict:
        if name not in available:
            return {
                "ok": False,
                "error_text": f"No such table. Found: {', '.join(available)}.",
            }
        try:
            df = InputTable(spark, data_dir, name).read(schema())
            return {"ok": True, "row_count": df.count()}
        except (PySparkException, Py4JJavaError) as error:
            log.warning("Cannot count %s", name, exc_info=True)
            cause = str(getattr(error, "java_exception", error)).partition("\n")[0]
            return {"ok": False, "error_text": f"Cannot be read: {cause}"}

    counts = [
        {"table_name": name, **count_table(name)} for name in dict.fromkeys(table_names)
    ]
    return _create_dataframe(spark, counts, _ROW_COUNT_SCHEMA)


def _create_dataframe(
    spark: SparkSession, rows: list[dict], row_schema: StructType
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(row_schema))
    )
