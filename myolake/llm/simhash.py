"""Near-duplicate detection by Hamming distance between SimHash fingerprints."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct, xxhash64

from myolake.llm.corpus import DOCUMENT_KEY_COLUMNS, document_key, text_bytes
from myolake.llm.pivots import link_close_fingerprints
from myolake.llm.tasks import cut_between_words, split_batches_by_size, map_texts
from myolake.operators.components import connected_components
from myolake.operators.skew import lookup_join
from myolake.schemas import LONG, schema
from myolake.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id`.

    Fingerprints within a Hamming distance of `max_distance` are linked, and `component_id` is the
    lowest id in the connected component. Null texts and texts without words have fingerprint zero
    and are linked like any other. Duplicate rows each get a result. Null ids sort last, so
    `component_id` is null only if all ids in the cluster are. Other columns are ignored.
    """
    clusters = _with_representatives(docs, shingle_words, max_distance)
    return clusters.select(
        "doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest id, unchanged, from each `cluster_near_duplicates` cluster.

    Only one copy of a duplicate row is kept. All columns pass through, regardless of their names.
    """
    clusters = _with_representatives(docs, shingle_words, max_distance)
    representative_keys = (
        clusters.filter(col("keeper") == col("member"))
        .select(*DOCUMENT_KEY_COLUMNS)
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("content")
    )
    keyed_df = docs.select(*document_key(), struct("*").alias("row"))
    keyed_df = keyed_df.withColumn("content", xxhash64(col("row").cast("string")))
    deduped_df = keyed_df.withColumn("copy", row_number).filter("copy = 1")
    return deduped_df.join(representative_keys, DOCUMENT_KEY_COLUMNS, "semi").select(
        "row.*"
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's signed 64-bit SimHash: the bits set in over half of its shingle hashes."""
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for hashes in _shingle_hashes(text, shingle_words):
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        n_shingles += len(hashes)
    majority_bits = np.packbits(2 * bit_counts > n_shingles, bitorder="little")
    return int.from_bytes(majority_bits.tobytes(), "little", signed=True)


def _shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield hashes of word shingles, splitting on ASCII whitespace and lowercasing A-Z.

    A text with at least one word but fewer than `shingle_words` produces a single shingle.
    """
    words, n_words = [], 0
    for chunk in cut_between_words(text):
        new_words = chunk.lower().split()
        words, n_words = words[
            max(0, len(words) - shingle_words + 1) :
        ] + new_words, n_words + len(new_words)
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        yield np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    if 0 < n_words < shingle_words:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), _SEED)], "<u8")


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row as a `member`, with its cluster's lowest member as representative (`keeper`).

    Only distinct fingerprints are searched, so any number of duplicates costs one graph node.
    """
    member = struct(isnull("doc_id").alias("unnamed"), "doc_id", *DOCUMENT_KEY_COLUMNS)
    fingerprints = materialize(_compute_fingerprints(docs, shingle_words)).withColumn(
        "member", member
    )
    aggregations = F.min("member").alias("first"), count("*").alias("copies")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(*aggregations)
    )
    components = connected_components(
        link_close_fingerprints(distinct_fingerprints, max_distance)
    )
    roots = components.selectExpr(
        "explode(array(high, low)) AS fingerprint", "low AS root"
    ).distinct()
    duplicates = distinct_fingerprints.join(roots, "fingerprint", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    duplicates = materialize(
        duplicates.withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives = duplicates.groupBy("root").agg(F.min("first").alias("keeper"))
    representative_lookup = lookup_join(
        duplicates, representatives, ["root"], "inner"
    ).select("fingerprint", "keeper")
    joined_df = lookup_join(
        fingerprints, representative_lookup, ["fingerprint"], "left"
    )
    return joined_df.withColumn("keeper", coalesce("keeper", "member"))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            fingerprints = [
                fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            column = pa.array(fingerprints, pa.int64())
            yield batch.drop_columns("text").append_column("fingerprint", column)

    texts = docs.select("doc_id", *document_key(), text_bytes())
    return map_texts(
        texts, fingerprint_batches, schema(texts.drop("text").schema, fingerprint=LONG)
    )
