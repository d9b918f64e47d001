"""Exact substring deduplication: remove long passages that occur more than once in a corpus."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType

from myolake.functions.evaluation import evaluate_once
from myolake.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    pack_row_struct,
    document_key,
    replace_text,
    unused_column_name,
    text_bytes,
    unpack_row_struct,
)
from myolake.llm.suffix_index import SuffixIndex, prompt_shuffle_cleanup
from myolake.llm.suffixes import WindowConfig, repeated_windows
from myolake.llm.tasks import split_batches_by_size, map_texts, rebatch_by_group
from myolake.operators.skew import lookup_join, bloom_filter_rows
from myolake.schemas import INT, LONG, schema
from myolake.sources.warehouse import Warehouse

# Each record marks `windows` consecutive windows, starting at byte `first`, as repeated. A count
# of 0 instead marks the single window at `first` as unique, overriding any other record.
_REPEAT_SCHEMA = schema(doc_key=LONG, text_check=INT, first=LONG, windows=LONG)

_SPANS_TYPE = ArrayType(schema(start=LONG, end=LONG))


def index_in_batches(
    docs: DataFrame, batches: int = 4, windows: WindowConfig = WindowConfig()
) -> SuffixIndex:
    """Build a new index by hash-partitioning `docs` into `batches` and adding them sequentially."""
    index = SuffixIndex(docs.sparkSession, windows=windows)
    batch_id = pmod(xxhash64("doc_id"), lit(batches))
    for i in range(batches):
        index.add(docs.where(batch_id == i), f"batch {i}")
    return index


def cut_repeats(
    docs: DataFrame, index: SuffixIndex, group_rows: int = 2048
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, removed `spans` and remaining bytes (`kept`).

    `docs` must be the documents in `index`. A UTF-8 byte is removed if it is covered by a
    substring of the index's window length that also occurs at another position, in the same text
    or a different one. All occurrences are removed, including the first. `spans` are the maximal
    removed byte ranges, end exclusive.

    A null text is treated as empty. Duplicate rows count as repeats of each other, and each gets a
    result. Null ids pass through and other columns are ignored. `group_rows` limits how many
    occurrences of one prefix a task compares; it has no effect on the result.
    """
    deduped_df = _cut(docs, struct("doc_id").alias("row"), index, group_rows, b"".join)
    return deduped_df.select("row.doc_id", "n_bytes", "spans", "kept")


def remove_repeats(
    docs: DataFrame, index: SuffixIndex, group_rows: int = 2048
) -> DataFrame:
    """Remove the passages that `cut_repeats` finds from `docs` and update `n_chars`.

    Partially removed characters are dropped, as are documents left with only whitespace. Documents
    without repeats, including null and empty texts, are unchanged. All columns pass through,
    regardless of their names.
    """

    def join_valid_utf8(parts: Iterable[bytes]) -> bytes:
        return "".join(part.decode(errors="ignore") for part in parts).encode()

    row_struct = struct(pack_row_struct(docs), isnull("text").alias("no_text")).alias(
        "row"
    )
    deduped_df = _cut(docs, row_struct, index, group_rows, join_valid_utf8)
    new_text = when(F.size("spans") > 0, col("kept"))
    temp_name = unused_column_name(docs)
    deduped_df = deduped_df.select("row.*", "spans", col("kept").cast("string"))
    retained_df = deduped_df.where(isnull(new_text) | new_text.rlike(r"\S"))
    columns = unpack_row_struct(docs, when(~col("no_text"), col("kept")))
    return replace_text(
        retained_df.select(*columns, new_text.alias(temp_name)), temp_name
    )


def _cut(
    docs: DataFrame,
    row_struct: Column,
    index: SuffixIndex,
    group_rows: int,
    join_parts: Callable[[Iterable[bytes]], bytes],
) -> DataFrame:
    window_length = index.windows.length

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            sizes, spans, deduped_texts = [], [], []
            for text, repeats in zip(batch["text"].to_pylist(), batch["verdicts"]):
                removed = (
                    _merge_repeat_spans(repeats.values, len(text), window_length)
                    if repeats.is_valid
                    else []
                )
                bounds = [
                    0,
                    *(offset for span in removed for offset in span),
                    len(text),
                ]
                parts = (
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
                sizes.append(len(text))
                spans.append(removed)
                deduped_texts.append(join_parts(parts) if removed else text)
            spans = pa.array(spans, to_arrow_type(_SPANS_TYPE))
            yield pa.record_batch(
                [batch["row"], sizes, spans, deduped_texts], output_names
            )

    texts = docs.select(*document_key(), row_struct, text_bytes())
    output_schema = schema(
        texts.select("row").schema, n_bytes=LONG, spans=_SPANS_TYPE, kept=BinaryType()
    )
    output_names = output_schema.names
    joined_df = texts.join(
        _find_repeats(docs, index, group_rows), DOCUMENT_KEY_COLUMNS, "left"
    )
    return map_texts(
        joined_df.select("row", "text", "verdicts"), remove_spans, output_schema
    )


def _merge_repeat_spans(
    repeats: pa.StructArray, size: int, window_length: int
) -> list[tuple[int, int]]:
    """Merge repeated windows into maximal byte ranges."""
    starts, counts = (column.to_numpy() + 1 for column in repeats.flatten())
    is_repeated = np.zeros(size + 2, bool)
    for run_start, stop in zip(starts.tolist(), (starts + counts - 1).tolist()):
        is_repeated[run_start:stop] = True
    is_repeated[starts[counts == 1]] = False
    bounds = np.flatnonzero(is_repeated[1:] != is_repeated[:-1]).tolist()
    spans = []
    for start, stop in zip(bounds[::2], bounds[1::2]):
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, stop + window_length - 1))
    return spans


def _find_repeats(docs: DataFrame, index: SuffixIndex, group_rows: int) -> DataFrame:
    """Collect the repeat records (`verdicts`) of each document that has matches in the index.

    The index only shows that suffixes match up to its depth. The surrounding text determines the
    full extent of each match.
    """
    spark = docs.sparkSession
    matches = index.matches()
    contexts = _with_context(
        docs, matches.where("NOT redundant"), index.windows, group_rows
    )
    repeats = (
        _find_repeats_by_comparison(contexts.where("NOT crowded"), index.windows)
        .union(_find_repeats_by_count(contexts.where("crowded"), index.windows))
        .union(matches.where("settled").select(_REPEAT_SCHEMA.names))
    )
    repeats_by_doc = repeats.groupBy(DOCUMENT_KEY_COLUMNS).agg(
        collect_set(struct("first", "windows")).alias("verdicts")
    )
    path = Warehouse(spark).path("repeated_windows")
    with prompt_shuffle_cleanup(spark):
        repeats_by_doc.write.parquet(path)
    return spark.read.schema(repeats_by_doc.schema).parquet(path)


def _with_context(
    docs: DataFrame, runs: DataFrame, windows: WindowConfig, group_rows: int
) -> DataFrame:
    """Add the text each run covers as `context`, and flag groups over `group_rows` as `crowded`."""
    skew_flags = runs.groupBy("group").agg((count("*") > group_rows).alias("crowded"))
    flagged_runs = lookup_join(
        runs, skew_flags.where("crowded"), ["group"], "left"
    ).fillna(False)
    run_struct = struct("first", "windows", "lead", "settled", "group", "crowded")
    runs_by_doc = flagged_runs.groupBy(DOCUMENT_KEY_COLUMNS).agg(
        collect_set(run_struct).alias("runs")
    )

    def with_contexts(text: Column) -> Column:
        def with_context(run: Column) -> Column:
            size = run["windows"] + windows.length - 1
            return run.withField("context", substring(text, run["first"] + 1, size))

        return transform("runs", with_context)

    texts = bloom_filter_rows(
        docs.select(*document_key(), text_bytes()), runs, DOCUMENT_KEY_COLUMNS
    )
    # Two copies of a duplicate row are enough to detect all of its repeats.
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy(*DOCUMENT_KEY_COLUMNS)
    )
    texts = texts.withColumn("copy", row_number).where("copy <= 2")
    return texts.join(runs_by_doc, DOCUMENT_KEY_COLUMNS).select(
        *DOCUMENT_KEY_COLUMNS, inline(evaluate_once(col("text"), with_contexts))
    )


def _find_repeats_by_comparison(
    contexts: DataFrame, windows: WindowConfig
) -> DataFrame:
    def compare_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "group"):
            groups = batch["group"].to_numpy()
            anchor_offsets = batch["lead"].to_numpy()
            row_indices, offsets, counts = repeated_windows(
                groups, batch["context"], anchor_offsets, windows
            )
            doc_keys = batch.select(DOCUMENT_KEY_COLUMNS).take(row_indices)
            starts = batch["first"].to_numpy()[row_indices]
            yield pa.record_batch(
                [*doc_keys.columns, starts + offsets, counts], _REPEAT_SCHEMA.names
            )

    input_df = contexts.select(
        *DOCUMENT_KEY_COLUMNS, "first", "lead", "group", "context"
    )
    return (
        input_df.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(compare_contexts, _REPEAT_SCHEMA)
    )


def _find_repeats_by_count(contexts: DataFrame, windows: WindowConfig) -> DataFrame:
    """Find repeats in groups of any size by marking all windows, then exempting the unique ones.

    Windows are counted by a 128-bit digest, with map-side aggregation to avoid hot keys. Windows
    of a `settled` run count twice, since that run also represents its duplicates.
    """
    window_expr = f"substring(context, offset + 1, {windows.length})"
    digest_exprs = (
        f"xxhash64({window_expr}) AS high",
        f"xxhash64(1, {window_expr}) AS low",
    )
    hashed_windows = contexts.selectExpr(
        "*", "explode(sequence(0, windows - 1)) AS offset"
    ).selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        *digest_exprs,
        "first + offset AS first",
        "if(settled, 2, 1) AS copies",
    )
    location_aggs = (
        F.min(name).alias(name) for name in (*DOCUMENT_KEY_COLUMNS, "first")
    )
    occurrence_count = F.sum("copies")
    unique_windows = (
        hashed_windows.groupBy("high", "low")
        .agg(occurrence_count.alias("copies"), *location_aggs)
        .where("copies = 1")
    )
    return contexts.select(_REPEAT_SCHEMA.names).union(
        unique_windows.select(*DOCUMENT_KEY_COLUMNS, "first", lit(0))
    )
