"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input directory. All stages
except the last return documents and pass extra columns through unchanged, regardless of their
names. Every stage accepts a null id, language or source, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from myolake.llm import language, pii, repeats, simhash
from myolake.llm.corpus import read_documents, tokenizer_path
from myolake.llm.packing import pack_pieces
from myolake.llm.pieces import WORD_VOCABULARY, tokenize_into_pieces
from myolake.sources.warehouse import Warehouse


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose dominant language is not one of the corpus's labeled languages.

    Null and empty texts are dropped. Duplicate rows are classified identically.
    """
    model = language.train_identifier(docs.filter(~language.is_held_out()))
    return language.filter_by_language_score(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates.

    Null and empty texts form a single cluster. Duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage of at least 200 bytes that occurs more than once.

    Documents with no text left, such as long duplicate rows, are dropped. Texts that were already
    null or empty are kept.
    """
    return repeats.remove_repeats(docs, repeats.index_in_batches(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with entity type tags. No rows are dropped, and null texts stay null."""
    return pii.redact_personal_data(docs, pii.train_span_model(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token `ids` in sequence order.

    A null or empty text yields only the end token id. Duplicate rows are packed separately.
    """
    packed = pack_pieces(tokenize_into_pieces(docs, tokenizer_path(WORD_VOCABULARY)))
    with_checksum = packed.withColumn("ids_crc32", crc32("ids"))
    return with_checksum.sortWithinPartitions("sequence_id", "offset")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("pii_redaction", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output.

    Each stage's output is checkpointed as Parquet under the stage's name, in `output_dir` or in a
    new directory under `spark.checkpoint.dir`, and then read back.
    """
    warehouse = Warehouse(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(warehouse.path(name))
        docs = spark.read.parquet(warehouse.path(name))
    return docs
