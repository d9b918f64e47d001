"""Corpus table readers, column helpers and the key for joining results back to documents."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from myolake.schemas import LONG, TEXT, schema
from myolake.sources.inputs import InputTable

DOCUMENT_SCHEMA = schema(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)

DOCUMENT_KEY_COLUMNS = ["doc_key", "text_check"]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return InputTable(spark, data_dir, "documents").read_spread(DOCUMENT_SCHEMA)


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `embeddings` table from `data_dir`, preserving its stored precision."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def text_or_empty() -> Column:
    """Return the `text` column, treating null as empty."""
    return coalesce("text", lit("")).alias("text")


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def document_key() -> list[Column]:
    """Build the non-null `DOCUMENT_KEY_COLUMNS`. A text hash distinguishes rows sharing an id."""
    return [
        coalesce(col("doc_id").cast(LONG), xxhash64(text_or_empty())).alias(
            DOCUMENT_KEY_COLUMNS[0]
        ),
        F.hash(text_or_empty()).alias(DOCUMENT_KEY_COLUMNS[1]),
    ]


def pack_row_struct(docs: DataFrame) -> Column:
    """Pack all columns except `text` into a `row` struct to avoid temporary column collisions."""
    return struct(
        *(_quoted_col(name) for name in docs.columns if name != "text")
    ).alias("row")


def unpack_row_struct(docs: DataFrame, text: Column) -> list[Column]:
    """Restore the columns of `docs` from the `row` struct and `text`."""
    return [
        (text if name == "text" else col("row")[name]).alias(name)
        for name in docs.columns
    ]


def unused_column_name(docs: DataFrame) -> str:
    """Return a temporary column name that does not exist in `docs`."""
    return "_" * (max(map(len, docs.columns)) + 1)


def replace_text(docs: DataFrame, new_text_col: str) -> DataFrame:
    """Move non-null values of `new_text_col` into `text`, updating `n_chars` if present."""
    columns = {"text": coalesce(new_text_col, "text")}
    if "n_chars" in docs.columns:
        length = F.length(new_text_col).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = coalesce(length, "n_chars")
    return docs.withColumns(columns).drop(new_text_col)


def _quoted_col(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")
