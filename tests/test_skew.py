"""Tests for correct results and balanced partitions when a hot key holds a third of the rows."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from myolake.operators import components, sensors
from myolake.operators.components import connect_by_keys
from myolake.operators.muscles import number_activations
from myolake.operators.sessions import build_partial_sessions, sessionize
from myolake.operators.skew import (
    SALT,
    cluster_by,
    repartition_by_size,
    fits_broadcast,
    count_by_key,
    lookup_join,
    salt_hot_keys,
    bloom_filter_rows,
    split_hot_keys,
)
from myolake.plans import signals_sql
from myolake.session import changed_setting, materialize
from myolake.sources.inputs import read_table
from tests.support import (
    assert_matches_sql,
    physical_plan,
    plan_tree,
    collect_sorted_rows,
    signal,
    write_tables,
)


@pytest.fixture
def facts(spark):
    """Return 6,000 rows: a third with key 7, a third with a null key, the rest with unique keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(0, 6000, numPartitions=24).selectExpr(key_expr, "id")


@pytest.fixture
def lookup(spark):
    return spark.range(0, 3000).selectExpr("nullif(id, 0) AS key", "id * 2 AS value")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(facts, lookup, how, without_broadcasts):
    joined = lookup_join(facts, lookup, ["key"], how)
    assert SALT in physical_plan(joined)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        facts.join(lookup, "key", how)
    )


def test_salted_join_with_precomputed_counts_scans_facts_once(
    facts, lookup, without_broadcasts
):
    joined = lookup_join(
        facts, lookup, ["key"], "left", materialize(count_by_key(facts, ["key"]))
    )
    assert plan_tree(joined).count("Range") == 1
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        facts.join(lookup, "key", "left")
    )


def test_small_lookup_join_avoids_shuffle(facts, lookup):
    joined = lookup_join(facts, lookup, ["key"], "left")
    assert "hashpartitioning" not in physical_plan(joined)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        facts.join(lookup, "key", "left")
    )


@pytest.mark.parametrize("value", ["repeat('x', 200000)", "array(repeat('x', 200000))"])
def test_fits_broadcast_accounts_for_row_width(spark, value):
    assert fits_broadcast(spark.range(2).selectExpr(f"{value} AS wide"))
    assert not fits_broadcast(spark.range(60).selectExpr(f"{value} AS wide"))


def test_lookup_join_rejects_full_outer_join(facts, lookup):
    with pytest.raises(ValueError):
        lookup_join(facts, lookup, ["key"], "full")


def test_salting_splits_hot_keys_and_replicates_only_their_lookup_rows(facts, lookup):
    salted, replicated = salt_hot_keys(facts, lookup, ["key"])
    assert max(collect_sorted_rows(salted.groupBy("key", SALT).count(), "count")) < (
        6000 / 16,
    )
    assert collect_sorted_rows(
        replicated.groupBy("key").count().filter("count > 1"), "key"
    ) == [(None,), (7,)]


def test_salt_is_deterministic_regardless_of_row_order(facts, lookup):
    reordered = facts.sortWithinPartitions(desc("id"))
    original, recomputed = (
        collect_sorted_rows(salt_hot_keys(df, lookup, ["key"])[0])
        for df in (facts, reordered)
    )
    assert original == recomputed


@pytest.mark.parametrize(
    ("limit", "most_strays"), [("10MB", 5), ("8KB", 300), ("32", 1000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_broadcast_threshold(
    spark, facts, lookup, limit, most_strays
):
    with changed_setting(spark, "spark.sql.autoBroadcastJoinThreshold", limit):
        actual = set(
            collect_sorted_rows(
                bloom_filter_rows(facts, lookup.selectExpr("int(key) AS key"), ["key"])
            )
        )
    expected = set(collect_sorted_rows(facts.filter("key IS NULL OR key < 3000")))
    assert expected <= actual and len(actual - expected) <= most_strays


def test_split_hot_keys_aggregates_only_hot_keys_without_losing_rows(facts):
    regular_df, hot_df = split_hot_keys(facts.select("key"), ["key"])
    assert collect_sorted_rows(hot_df) == [(None, 2000), (7, 2000)]
    assert collect_sorted_rows(regular_df) == [(key, 1) for key in range(2, 6000, 3)]


def test_repartition_by_size_aggregates_hot_keys_and_colocates_other_duplicates(facts):
    df = facts.selectExpr("key DIV 6 AS key")
    repartitioned, num_partitions = repartition_by_size(df, ["key"], 300)
    with_partition_id = repartitioned.withColumn("task", spark_partition_id())
    assert repartitioned.rdd.getNumPartitions() == num_partitions >= 20
    assert max(
        collect_sorted_rows(with_partition_id.groupBy("task").count(), "count")
    ) < (300,)
    key_counts = with_partition_id.groupBy("task", "key").sum("copies").drop("task")
    assert collect_sorted_rows(key_counts) == collect_sorted_rows(
        df.groupBy("key").count()
    )


def test_repartition_by_size_handles_empty_input(facts):
    repartitioned, num_partitions = repartition_by_size(
        facts.filter("id < 0"), ["key"], 300
    )
    assert repartitioned.isEmpty() and num_partitions > 0


def test_cluster_by_spreads_exact_duplicates_across_partitions(spark, facts):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        clustered = cluster_by(facts.select("key"), ["key"])
        partition_counts = clustered.groupBy(spark_partition_id()).count()
        sizes = [size for (size,) in collect_sorted_rows(partition_counts, "count")]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == 6000
    assert max(sizes) < 1.5 * 6000 / 8


def test_high_volume_day_is_reduced_to_48_partial_sessions_before_sorting(spark):
    signals = spark.range(200_000).selectExpr(
        "7L AS user_id",
        "timestamp_millis(id * 432) AS signal_time",
        "1L AS signal_duration",
    )
    assert build_partial_sessions(signals).count() == 48
    assert collect_sorted_rows(sessionize(signals), "session_no", "signal_count") == [
        (1, 200_000)
    ]


def test_heavily_duplicated_signals_are_numbered_without_gaps(spark, tmp_path):
    rows = [signal(time=None)] * 9 + [signal()] * 12 + [signal(muscle_group="A")] * 4
    rows += [
        signal(time="2024-01-15 10:59"),
        signal(time="2024-01-15 11:00"),
        signal(2),
    ]
    data_dir = write_tables(tmp_path, emg_signals=rows)
    numbered = number_activations(read_table(spark, data_dir, "emg_signals"), max_run=4)
    assert_matches_sql(numbered, signals_sql.NUMBERED_ACTIVATIONS, data_dir)


@pytest.mark.parametrize("edges_per_task", [60, 1_000_000])
def test_finds_connected_components_with_long_chains_and_a_hub(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "_EDGES_PER_TASK", edges_per_task)
    shuffled = random.Random(1).sample(range(1000, 1300), 300)
    chains = [list(range(200)), shuffled, [2000, 2001]]
    node_keys = [
        (node, f"link {chain[position]}")
        for chain in chains
        for position in range(len(chain) - 1)
        for node in chain[position : position + 2]
    ]
    hub = [*range(5000, 6000), shuffled[-1]]
    node_keys += [(node, "placeholder") for node in hub] + [(9000, "alone")]
    ids, keys = zip(*node_keys)
    node_keys_df = spark.createDataFrame(pa.table({"id": ids, "key": keys}))

    result = connect_by_keys(node_keys_df, ["key"])

    expected = {node: min(chain) for chain in chains for node in chain}
    expected |= dict.fromkeys(hub, 1000)
    assert collect_sorted_rows(result) == sorted(expected.items())


@pytest.mark.parametrize("devices", [800, 2400])
def test_rank_devices_bounds_partition_size_as_device_count_grows(
    spark, monkeypatch, devices
):
    monkeypatch.setattr(sensors, "_SIGNALS_PER_TASK", 1000)
    signals = spark.range(10 * devices).selectExpr(
        "id DIV 10 AS user_id",
        "IF(id % 20 < 10, 'hand', 'thigh') AS prosthesis_type",
        "IF(id % 2 = 0, 'Biceps', NULL) AS muscle_group",
        "CAST(1 + id % 7 AS DECIMAL(5, 2)) AS signal_amplitude",
        "timestamp_seconds(3600 * (1 + id % 10)) AS signal_time",
    )
    ranked = sensors.rank_devices(signals)
    partition_counts = ranked.groupBy(spark_partition_id()).agg(
        F.sum("signal_count").alias("signals")
    )
    assert collect_sorted_rows(partition_counts, "signals")[-1] < (1500,)
    assert collect_sorted_rows(ranked, "user_id", "signal_count") == [
        (user_id, 10) for user_id in range(devices)
    ]
