"""Join and sort helpers that minimize shuffling and keep partitions balanced under key skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from myolake.session import get_broadcast_threshold, materialize, get_shuffle_partitions

SALT = "_salt"

# A hot key is salted so that each salt value gets at most a quarter of an average task's rows.
_SALTS_PER_TASK = 4

# High-cardinality keys are hashed into buckets for counting. A bucket holds far fewer rows than
# the per-salt limit unless it contains a hot key.
_BUCKETS_PER_TASK = 16 * _SALTS_PER_TASK

# Size of a row of two longs in a broadcast table.
_WORD_BYTES = 32


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality. The key columns come from `left`."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join large, skewed `facts` to a `lookup` of any size that has few rows per key.

    `how` is `inner`, `left`, `semi` or `anti`. The lookup is materialized and measured first. If it
    is within the session's broadcast threshold, the facts are not shuffled; otherwise their hot
    keys are salted. Adaptive query execution does neither here: it learns the size only after
    shuffling the facts, and it cannot split a skewed join whose other side is an aggregation.

    Pass the facts' `count_by_key` result as `key_counts` to avoid an extra scan when salting.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A salted {how} join would repeat lookup rows.")
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    facts, lookup = salt_hot_keys(facts, lookup, keys, key_counts)
    return facts.join(lookup, [*keys, SALT], how).drop(SALT)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the measured size of `rows` is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = get_broadcast_threshold(df.sparkSession)
    size_expr = f"coalesce(sum({' + '.join(map(_estimate_field_bytes, df.schema))}), 0)"
    return threshold >= 0 and df.selectExpr(size_expr).first()[0] <= threshold


def bloom_filter_rows(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter `df` with a Bloom filter of the keys in `keys_df`, without shuffling `df`.

    Each key sets one bit in a bitmap capped at the session's broadcast threshold, regardless of
    the number of keys. Matching rows are always kept, but more keys mean more false positives,
    so an exact join or aggregation must follow.
    """
    num_words = get_broadcast_threshold(df.sparkSession) // _WORD_BYTES
    if num_words < 1:
        return df
    cast_keys = (
        f"CAST({key} AS {df.schema[key].dataType.simpleString()})" for key in keys
    )
    key_hash = f"xxhash64({', '.join(cast_keys)})"
    word = f"pmod({key_hash} >> 6, {num_words}) AS _word"
    mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = keys_df.groupBy(expr(word)).agg(expr(f"bit_or({mask}) AS _bits"))
    probed = df.selectExpr("*", word).join(broadcast(bitmap), "_word")
    return probed.filter(f"(_bits & {mask}) != 0").drop("_word", "_bits")


def count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count for each key as `key_rows`."""
    return df.groupBy(*keys).agg(count("*").alias("key_rows"))


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    max_hot_keys: int,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Return keys holding at least `1 / max_hot_keys` of all rows, with `key_rows` and `all_rows`.

    At most `max_hot_keys` keys can qualify, regardless of input size. Here and in the functions
    below, pass a precomputed `count_by_key` result as `key_counts` to avoid an extra scan.
    """
    key_counts = count_by_key(df, keys) if key_counts is None else key_counts
    total = key_counts.agg(F.sum("key_rows")).scalar()
    return key_counts.withColumn("all_rows", total).filter(
        f"key_rows * {max_hot_keys} >= all_rows"
    )


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], key_counts: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into non-hot rows and deduplicated hot-key rows, each with a `copies` count.

    This reduces skew before a window over `keys`. Deduplicating all rows first would also work,
    but would shuffle the whole table a second time for only a few keys.
    """
    max_hot_keys = _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    hot_keys = broadcast(
        find_hot_keys(df, keys, max_hot_keys, key_counts).select(*keys)
    )
    non_hot_rows = null_safe_join(df, hot_keys, keys, "anti").selectExpr(
        "*", "1L AS copies"
    )
    hot_groups = null_safe_join(df, hot_keys, keys, "semi").groupBy(*df.columns)
    return non_hot_rows, hot_groups.agg(count("*").alias("copies"))


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], rows_per_task: int
) -> tuple[DataFrame, int]:
    """Repartition `df` by `keys` into partitions of about `rows_per_task` rows.

    Return the repartitioned DataFrame, with a `copies` column, and the number of partitions.

    Use this before aggregations with nearly as many groups as rows. Otherwise Spark would hold
    the groups of a whole file split in memory before shuffling them. Only hot keys are
    pre-aggregated here, so that their duplicate rows are not all shuffled to one task.
    """
    spark = df.sparkSession
    bucket = pmod(
        xxhash64(*keys), lit(_BUCKETS_PER_TASK * get_shuffle_partitions(spark))
    )
    bucketed = df.withColumn("_lot", bucket)
    bucket_counts = materialize(count_by_key(bucketed, ["_lot"]))
    total = bucket_counts.agg(F.sum("key_rows")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(total / rows_per_task)
    )
    non_hot_rows, hot_rows = split_hot_keys(bucketed, ["_lot"], bucket_counts)
    return (
        non_hot_rows.unionByName(hot_rows)
        .drop("_lot")
        .repartition(num_partitions, *keys),
        num_partitions,
    )


def salt_hot_keys(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a `SALT` column to both sides of a join to spread hot keys across partitions.

    Each hot key gets a number of salts proportional to its share of the facts, and its lookup
    rows are replicated for each salt. Other keys get a single salt. Only the list of hot keys is
    broadcast, and `find_hot_keys` bounds its size in proportion to the shuffle partition count.
    """
    total_salts = _SALTS_PER_TASK * get_shuffle_partitions(facts.sparkSession)
    required_salts = ceil(col("key_rows") * total_salts / col("all_rows"))
    hot_keys = find_hot_keys(facts, keys, total_salts, key_counts)
    salt_counts = broadcast(hot_keys.select(*keys, required_salts.alias("_slices")))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(df, salt_counts, keys, "left")
            .withColumn(SALT, salt)
            .drop("_slices")
        )

    num_salts = coalesce("_slices", lit(1))
    fact_salt = when(
        num_salts > 1, pmod(_deterministic_row_hash(facts), num_salts)
    ).otherwise(0)
    lookup_salt = explode(sequence(lit(0), num_salts - 1))
    return add_salt(facts, fact_salt), add_salt(lookup, lookup_salt)


def cluster_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition evenly and sort by `keys`. Key ranges can overlap only at boundaries."""
    partitioned = df.withColumn(SALT, _deterministic_row_hash(df)).repartitionByRange(
        *keys, SALT
    )
    return partitioned.drop(SALT).sortWithinPartitions(*keys)


def _deterministic_row_hash(df: DataFrame) -> Column:
    """Hash each row with its partition ID to spread duplicates and stay stable on task retries."""
    return xxhash64(spark_partition_id(), *df.columns)


def _estimate_field_bytes(field: StructField) -> str:
    """Return SQL that conservatively estimates a value's size in bytes in a broadcast table."""
    quoted_name = f"`{field.name}`"
    if not isinstance(field.dataType, AtomicType):
        return f"16L + 4L * coalesce(octet_length(to_json({quoted_name})), 0)"
    if isinstance(field.dataType, StringType | BinaryType):
        return f"24L + coalesce(octet_length({quoted_name}), 0)"
    return "16L"
