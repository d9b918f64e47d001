"""Connected components of records that are linked, directly or transitively, by shared keys."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    when,
)

from myolake.operators.skew import lookup_join
from myolake.session import materialize, get_shuffle_partitions

# Target number of edges that a task contracts at a time.
_EDGES_PER_TASK = 1_000_000


def connect_by_keys(record_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `group_id` (lowest connected id) of each `id` that shares a key with another.

    `record_keys` has one row per id and key. Records are never joined pairwise. Each is linked
    to the lowest id with the same key, its `leader`, and only ids with several leaders add edges.
    A key shared by millions of records thus collapses to a single node.
    """
    record_keys = materialize(record_keys)
    shared_keys = (
        record_keys.groupBy(*keys)
        .agg(F.min("id").alias("leader"), F.max("id").alias("last"))
        .filter(col("leader") < col("last"))
    )
    linked = lookup_join(record_keys, shared_keys, keys, "inner")
    id_leaders = materialize(
        linked.groupBy("id").agg(collect_set("leader").alias("leaders"))
    )
    min_leader = array_min("leaders")
    edges = id_leaders.select(explode("leaders").alias("high"), min_leader.alias("low"))
    roots = connected_components(edges)
    joined = lookup_join(
        id_leaders.select("id", min_leader.alias("high")), roots, ["high"], "left"
    )
    return joined.select("id", coalesce("low", "high").alias("group_id"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite `high` -> `low` edges until every node points to the lowest node in its component.

    Uses the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The edge count never grows, and each iteration roughly halves
    the length of a path.
    """
    edges = _contract_edges(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = _contract_edges(_small_star(materialize(_large_star(edges))))
    return edges


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Link each non-root node (`high`) of an in-memory graph to its component's minimum (`low`)."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    edge_roots = node_indices.reshape(2, len(src))
    while (edge_roots[0] != edge_roots[1]).any():
        np.minimum.at(parent, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edge_roots = parent[edge_roots]
    is_non_root = nodes != nodes[parent]
    return pa.record_batch(
        {"high": nodes[is_non_root], "low": nodes[parent][is_non_root]}
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract bounded buckets of edges into stars, so only cross-bucket paths need iterations."""

    def contract_bucket(bucket: pa.Table) -> pa.Table:
        return pa.table(
            to_star_edges(bucket["high"].to_numpy(), bucket["low"].to_numpy())
        )

    edges = materialize(edges)
    num_buckets = edges.count() // _EDGES_PER_TASK + 1
    bucketed = edges.withColumn("share", pmod(F.hash("high", "low"), lit(num_buckets)))
    num_partitions = min(num_buckets, get_shuffle_partitions(edges.sparkSession))
    grouped = bucketed.repartitionById(num_partitions, "share").groupBy("share")
    return materialize(grouped.applyInArrow(contract_bucket, "high BIGINT, low BIGINT"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the lowest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    joined = lookup_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its lowest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, min_neighbours, ["high"], "inner")
    return joined.select(node.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a lower one has no other edge."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("edges")
    )
    return degrees.filter((col("end") == 0) & (col("edges") > 1)).isEmpty()
