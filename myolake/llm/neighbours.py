"""Approximate nearest neighbour search by inner product, using random projection forests."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
)

from myolake.llm.forest import Forest
from myolake.session import materialize, get_shuffle_partitions


@dataclass(frozen=True)
class VectorIndex:
    """An index split into `shards` shards, with one row in `forests` per non-empty shard."""

    forests: DataFrame
    shards: int


def build_index(
    vectors: DataFrame,
    neighbours: int = 20,
    recall: float = 0.96,
    trees: int = 32,
    leaf_size: int = 128,
    shard_components: int = 2**21,
) -> VectorIndex:
    """Build a sharded index over the `embedding` of each `vec_id`.

    Vectors are hash-partitioned by id into shards of about `shard_components` components, so task
    memory is bounded and duplicate embeddings cause no skew. Each shard calibrates its search
    effort against brute force to reach the target `recall` for the top `neighbours` results.

    Rows with a null id are skipped, as are vectors that are null, all zero, or contain a null or
    non-finite component. Shorter vectors are zero-padded.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    num_shards = _estimate_num_partitions(valid_vectors, shard_components)

    def build_forest(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        forest = Forest.grow(
            shard["vec_id"].to_numpy(), _to_padded_matrix(shard), trees, leaf_size
        )
        forest.calibrate(neighbours, recall)
        return pa.table({"shard": [key[0]], "forest": [forest.to_bytes()]})

    sharded = valid_vectors.withColumn("shard", pmod(F.hash("vec_id"), lit(num_shards)))
    num_partitions = min(num_shards, get_shuffle_partitions(vectors.sparkSession))
    grouped = sharded.repartitionById(num_partitions, "shard").groupBy("shard")
    return VectorIndex(
        materialize(grouped.applyInArrow(build_forest, "shard INT, forest BINARY")),
        num_shards,
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    neighbours: int = 20,
    block_components: int = 2**18,
) -> DataFrame:
    """Return each query's approximate neighbours: `query_id`, 1-based `rank`, `vec_id`, `score`.

    Each query has a `vec_id` and an `embedding`; matches on its own id are excluded. The score is
    the exact inner product in double precision, with ties broken by ascending id. Queries are sent
    to every shard in blocks of up to `block_components` components. Queries that would be invalid
    for indexing produce no rows. Duplicate ids on either side are deduplicated, keeping the
    highest score.
    """
    valid_queries = _filter_valid_vectors(queries)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        _estimate_num_partitions(valid_queries, block_components),
        parallelism // index.shards,
    )
    num_partitions = 4 * min(
        index.shards * num_blocks, get_shuffle_partitions(queries.sparkSession)
    )

    def search_block(forests: pa.Table, block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for forest in map(Forest.from_bytes, forests["forest"].to_pylist()):
            dim = forest.vectors.shape[1]
            for query_id, query in zip(
                block["vec_id"].to_numpy(), _to_padded_matrix(block, dim)[:, :dim]
            ):
                ids, scores = forest.search(query, neighbours + 1)
                results.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    def group_by_tile(df: DataFrame, shard_expr: str, block_expr: str, *columns: str):
        assigned = df.selectExpr(
            f"{shard_expr} AS shard", f"{block_expr} AS block", *columns
        )
        tiles = assigned.selectExpr(f"shard * {num_blocks}L + block AS tile", *columns)
        return tiles.repartition(num_partitions, "tile").groupBy("tile")

    all_blocks_expr, all_shards_expr = (
        f"explode(sequence(0, {n - 1}))" for n in (num_blocks, index.shards)
    )
    forest_groups = group_by_tile(index.forests, "shard", all_blocks_expr, "forest")
    query_groups = group_by_tile(
        valid_queries,
        all_shards_expr,
        f"pmod(hash(vec_id), {num_blocks})",
        "vec_id",
        "embedding",
    )
    candidates = forest_groups.cogroup(query_groups).applyInArrow(
        search_block, "query_id LONG, vec_id LONG, score DOUBLE"
    )
    non_self_matches = candidates.filter("query_id != vec_id").repartition("query_id")
    deduplicated = non_self_matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = deduplicated.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= neighbours)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    return vectors.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def _estimate_num_partitions(vectors: DataFrame, components_per_partition: int) -> int:
    total_components = vectors.agg(F.sum(size("embedding"))).first()[0]
    return math.ceil((total_components or 1) / components_per_partition)


def _to_padded_matrix(table: pa.Table, min_width: int = 0) -> np.ndarray:
    """Convert the embeddings to a float64 matrix, zero-padding rows to the same width."""
    embeddings = table["embedding"].combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix
