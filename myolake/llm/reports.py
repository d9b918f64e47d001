"""Compact reports that run each operator over a full table, with digests in place of texts.

Every report takes a Spark session and the directory that contains `documents` or `embeddings`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from myolake.llm import language, neighbours, pii, repeats
from myolake.llm.bpe import ID_BYTES, BytePairEncoding
from myolake.llm.corpus import read_documents, read_embeddings, tokenizer_path
from myolake.llm.expressions import listed, array_sum
from myolake.llm.licence_templates import FAMILY_NAMES
from myolake.llm.licences import find_licences
from myolake.llm.packing import pack_pieces
from myolake.llm.pieces import WORD_VOCABULARY, tokenize_into_pieces
from myolake.llm.pii_kinds import PII_KINDS
from myolake.llm.quality import score_quality
from myolake.llm.secret_ledger import SecretLedger
from myolake.llm.secret_rules import GENERIC_RULES
from myolake.llm.simhash import cluster_near_duplicates


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document piece in packed training sequences of 4096 tokens."""
    vocabulary_path = tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    pieces = tokenize_into_pieces(read_documents(spark, data_dir), vocabulary_path)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint and the lowest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and quality filter result for its language and source."""
    scored_df = score_quality(read_documents(spark, data_dir))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_df.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate passages of 200 bytes or more."""
    docs = read_documents(spark, data_dir)
    return repeats.cut_repeats(docs, repeats.index_in_batches(docs)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the `held_out` quarter."""
    docs = read_documents(spark, data_dir)
    model = language.train_identifier(docs.filter(~language.is_held_out()))
    return language.identify_languages(docs, model).select(
        "doc_id",
        language.is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        size("segments").cast("long").alias("n_segments"),
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 20
) -> DataFrame:
    """Find the top 20 inner products for each vector whose id is a multiple of `query_every`."""
    vectors = read_embeddings(spark, data_dir)
    queries = vectors.filter(col("vec_id") % query_every == 0)
    return neighbours.nearest_neighbours(neighbours.build_index(vectors), queries)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licences. The base columns cover name-only matches of four families."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    matches = col("matches")
    base_matches = F.filter(
        matches, lambda match: match["template"] < len(FAMILY_NAMES)
    )
    return find_licences(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        array_sum(base_matches["places"]).alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["last_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII. The base columns cover the spans flagged as `certain`."""
    docs = read_documents(spark, data_dir)
    findings = pii.find_personal_data(docs, pii.train_span_model(docs))
    base_spans = F.filter("spans", lambda span: span["certain"])
    return _build_span_report(
        findings, base_spans, [kind.name for kind in PII_KINDS if kind.certain]
    )


def secret_scan(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """List each document's secrets. The base columns cover the three generic rules."""
    findings = SecretLedger(spark, ledger_dir).scan(read_documents(spark, data_dir))
    kinds = [rule.kind for rule in GENERIC_RULES]
    return _build_span_report(
        findings, F.filter("spans", lambda span: span["kind"].isin(kinds)), kinds
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report digests of its token ids and decoded bytes."""
    encoding = BytePairEncoding(
        spark, tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return encoding.round_trip(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        f"octet_length(ids) DIV {ID_BYTES} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _build_span_report(
    findings: DataFrame, base_spans: Column, kinds: list[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        spans = F.filter(base_spans, lambda span: span["kind"] == kind)
        return size(spans).cast("long").alias(f"n_{kind}")

    digest = sha2(listed(base_spans), 256).alias("base_sha256")
    return findings.select(
        "doc_id", *map(count_spans, kinds), digest, listed(col("spans")).alias("spans")
    )
