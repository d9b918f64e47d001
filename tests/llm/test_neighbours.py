"""Test that nearest-neighbour search reaches 90% recall against brute force, with exact scores."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from myolake.llm import reports
from myolake.llm.forest import Forest
from myolake.llm.neighbours import build_index, nearest_neighbours
from tests.support import collect_sorted_rows, sample_dir


def vectors(spark, ids, embeddings):
    embedding_array = pa.array(embeddings, pa.list_(pa.float32()))
    table = pa.table(
        {"vec_id": pa.array(ids, pa.int64()), "embedding": embedding_array}
    )
    return spark.createDataFrame(table).selectExpr(
        "*", "0 shard", "0 tile", "0 score", "0 rank"
    )


def compute_recall(
    result_df, ids: np.ndarray, matrix: np.ndarray, query_ids: np.ndarray
) -> float:
    """Return recall@20 against brute force, asserting that ranks and scores are correct."""
    neighbours_by_query, hits = defaultdict(list), 0
    for query_id, rank, vec_id, score in collect_sorted_rows(result_df):
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id])
    assert sorted(neighbours_by_query) == sorted(query_ids)
    for query_id, top_k in neighbours_by_query.items():
        scores = np.cumsum(matrix * matrix[ids == query_id], axis=1)[:, -1]
        ranking = sorted(pair for pair in zip(-scores, ids) if pair[1] != query_id)
        assert (
            len(top_k) == 20 and top_k == sorted(top_k) and set(top_k) <= set(ranking)
        )
        hits += len(set(top_k) & set(ranking[:20]))
    return hits / (20 * len(neighbours_by_query))


def test_recall_on_sample_embeddings(spark):
    table = pq.read_table(f"{sample_dir('sf0.1')}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    matrix = np.array(table["embedding"].to_pylist())
    result_df = reports.nearest_neighbours(spark, sample_dir("sf0.1"))
    assert compute_recall(result_df, ids, matrix, ids[ids % 20 == 0]) >= 0.9


def test_recall_across_shards_and_blocks_with_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(0)
    ids = np.arange(6000)
    matrix = (rng.normal(size=(6000, 16)) * rng.lognormal(0, 0.5, (6000, 1))).astype(
        "f"
    )
    matrix[::3] = matrix[0]
    df = vectors(spark, ids, list(matrix))
    index = build_index(df, shard_components=30_000)
    result_df = nearest_neighbours(
        index, df.filter("vec_id % 50 = 0"), block_components=800
    )
    assert index.shards == 4
    assert compute_recall(result_df, ids, matrix.astype(float), ids[::50]) >= 0.9


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(100, 32)).repeat(80, axis=0) + rng.normal(
        0, 0.2, (8000, 32)
    )
    forest = Forest.grow(np.arange(8000), matrix, trees=8, leaf_size=64)
    forest.calibrate(neighbours=20, recall=0.95)
    assert forest.probes * forest.leaves.shape[2] < 8000 / 10
    assert all(len(np.unique(tree)) == 8000 for tree in forest.leaves)


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    valid = {1: [1, 0], 5: [2, 7], 4: [2, 7], 3: [-1], 2: [0, 1, 5]}
    ids = [*valid, 4, None, *range(10, 16)]
    df = vectors(spark, ids, [*valid.values(), [2, 7], [9, 9], *invalid])
    result_df = nearest_neighbours(
        build_index(df), df.filter("vec_id = 1 OR vec_id >= 10")
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 4, 2),
        (1, 2, 5, 2),
        (1, 3, 2, 0),
        (1, 4, 3, -1),
    ]


def test_empty_or_single_vector_input_returns_no_rows(spark):
    for df in (vectors(spark, [], []), vectors(spark, [1], [[1, 2]])):
        assert nearest_neighbours(build_index(df), df).isEmpty()
