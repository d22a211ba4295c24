"""Tests that skew-resistant operations match their standard equivalents and distribute work across tasks."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarterbook.distributed import joins, sizing
from quarterbook.distributed.graphs import connected_components, compute_hop_counts
from quarterbook.distributed.joins import lookup_join, skew_join_optimization
from quarterbook.distributed.numbering import (
    SMALL_GROUP_ROWS,
    with_row_number,
    top_n,
    top_n_per_group,
)
from quarterbook.distributed.sizing import repartition_blocks
from quarterbook.distributed.workspace import materialize, get_shared_folder
from quarterbook.session import session_settings
from tests.helpers import assert_same_rows, get_physical_plan


def largest_partition_share(df) -> float:
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, no_broadcast, monkeypatch, how):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    row_keys = (
        ["hot rows"] * 60
        + ["hot lookup"] * 3
        + ["both"] * 20
        + [None] * 40
        + ["unmatched"] * 30
        + ["a", "b"]
    )
    lookup_keys = (
        ["hot rows"] * 2
        + ["hot lookup"] * 50
        + ["both"] * 20
        + [None] * 9
        + ["unused"] * 40
        + ["a"]
    )
    df = spark.createDataFrame(
        [(key, 1, i % 4) for i, key in enumerate(row_keys)],
        "key string, year int, n int",
    )
    lookup = spark.createDataFrame(
        [(key, 1, None) for key in lookup_keys], "key string, year int, detail string"
    )

    joined = lookup_join(df, lookup, ["key", "year"], how)
    assert "_salt" in get_physical_plan(joined)
    assert joined.columns == df.join(lookup, ["key", "year"], how).columns
    assert_same_rows(joined, df.join(lookup, ["key", "year"], how))


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_skewed_left_key_is_distributed_across_partitions(
    spark, no_broadcast, many_partitions, hot_key
):
    df = spark.range(400_000).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id % 1000) AS key", "id"
    )
    lookup = spark.range(1000).selectExpr("id AS key", "id AS detail")
    assert largest_partition_share(df.join(lookup, "key", "left")) >= 0.5
    assert largest_partition_share(lookup_join(df, lookup, "key", "left")) < 0.25


def test_skewed_lookup_key_is_distributed_across_partitions(
    spark, no_broadcast, many_partitions
):
    df = spark.range(1000).selectExpr("id AS key")
    lookup = spark.range(400_000).selectExpr(
        "if(id % 2 = 0, 0, id % 1000) AS key", "id"
    )
    joined = lookup_join(df, lookup, "key", "left", even_rows=True)
    assert joined.count() == df.join(lookup, "key", "left").count()
    assert largest_partition_share(joined) < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_aqe_skew_join_matches_standard_join(spark, no_broadcast, how):
    df = spark.createDataFrame(
        [(key,) for key in ["a", "a", "b", "", None, None, "unmatched"]], "key string"
    )
    lookup = spark.createDataFrame(
        [(key, 1) for key in ["a", "a", "b", "", *[None] * 9]], "key string, detail int"
    )
    with skew_join_optimization(spark):
        for right_df in (lookup, lookup.limit(0)):
            assert_same_rows(
                lookup_join(df, right_df, "key", how), df.join(right_df, "key", how)
            )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_aqe_distributes_hot_key_without_salting(
    spark, no_broadcast, many_partitions, hot_key
):
    df = spark.range(0, 400_000, numPartitions=8).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id % 1000) AS key", "id"
    )
    lookup = spark.range(1000).selectExpr("id AS key", "id AS detail")
    small_partition_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    with session_settings(spark, small_partition_conf), skew_join_optimization(spark):
        joined = lookup_join(df, lookup, "key", "left")
        assert "_salt" not in get_physical_plan(joined)
        sizes = materialize(joined).groupBy("_metadata.file_name").count().collect()
    assert max(size for _, size in sizes) < 0.25 * 400_000


@pytest.mark.parametrize(
    "matches, settings",
    [
        (20, {}),
        (1, {"spark.sql.adaptive.enabled": "false"}),
        (1, {"spark.sql.adaptive.skewJoin.enabled": "false"}),
        (1, {"spark.sql.shuffle.partitions": "2001"}),
    ],
)
def test_falls_back_to_salting_when_aqe_cannot_detect_skew(
    spark, no_broadcast, matches, settings
):
    df = spark.range(100_000).selectExpr("if(id % 2 = 0, 0, id % 100) AS key")
    lookup = spark.range(100 * matches).selectExpr("id % 100 AS key", "id AS detail")
    with session_settings(spark, settings), skew_join_optimization(spark):
        assert "_salt" in get_physical_plan(lookup_join(df, lookup, "key", "left"))


def test_lookup_is_broadcast_only_within_threshold(spark):
    df, lookup = (
        spark.range(count).selectExpr("xxhash64(id) AS key")
        for count in (1_000_000, 200_000)
    )
    assert "BroadcastHashJoin" in get_physical_plan(lookup_join(df, lookup, "key"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        assert "Broadcast" not in get_physical_plan(lookup_join(df, lookup, "key"))


def test_lookup_with_underestimated_size_is_not_broadcast(spark):
    exploded = spark.range(1).selectExpr(
        "explode(sequence(1, 100000)) AS key", "repeat('x', id + 1000) AS detail"
    )
    df = spark.range(10_000_000).selectExpr("int(id) AS key")
    assert "Broadcast" in get_physical_plan(df.join(exploded, "key"))
    assert "Broadcast" not in get_physical_plan(
        lookup_join(df, exploded, "key", even_rows=True)
    )


@pytest.mark.parametrize(
    "count", [5000, 10 * SMALL_GROUP_ROWS], ids=["small groups", "hot groups"]
)
@pytest.mark.parametrize("within", [[], ["state"]])
def test_with_row_number_matches_window_function(spark, many_partitions, within, count):
    state_expr = "CASE WHEN id % 2 = 0 THEN 'SP' WHEN id % 3 > 0 THEN NULL ELSE string(id % 50) END AS state"
    df = spark.range(count).selectExpr(
        state_expr, "if(id % 5 = 0, NULL, id % 37) AS value"
    )
    order_by = [F.desc_nulls_first("value"), "state"]
    expected = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )
    assert_same_rows(with_row_number(df, order_by, "place", within), expected)


def test_with_row_number_distributes_single_group_of_identical_rows(
    spark, many_partitions
):
    count = 2 * SMALL_GROUP_ROWS
    df = spark.range(0, count, numPartitions=8).selectExpr(
        "string(id < 0) AS state", "id * 0 AS value"
    )
    numbered = with_row_number(df, ["value"], "place", ["state"])
    assert sorted(row.place for row in numbered.collect()) == list(range(1, count + 1))
    assert largest_partition_share(numbered) <= 0.5


def test_with_row_number_uses_precomputed_sizes_to_split_large_groups(spark):
    df = spark.range(6).selectExpr("id % 2 AS key", "id")
    group_sizes = spark.createDataFrame(
        [(0, 3), (1, 2 * SMALL_GROUP_ROWS)], "key bigint, rows bigint"
    )
    numbered = with_row_number(df, ["id"], "place", ["key"], sizes=group_sizes)
    assert "_block" in get_physical_plan(numbered)
    assert_same_rows(numbered, [(i % 2, i, i // 2 + 1) for i in range(6)])


@pytest.mark.parametrize("count", [3, 100])
def test_top_n_ranks_from_one_even_with_fewer_than_n_rows(
    spark, many_partitions, count
):
    top_df = top_n(spark.range(20), [F.desc("id")], count)
    assert_same_rows(
        top_df, [(rank, 20 - rank) for rank in range(1, min(count, 20) + 1)]
    )


def test_top_n_per_group_limits_rows_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).selectExpr("id % 3 AS key", "id"), ["key"], ["id"], 2
    )
    assert "Partial" in get_physical_plan(top_df).split("Exchange")[1]


def test_blocks_of_single_file_are_distributed_across_partitions(
    spark, many_partitions
):
    blocks = spark.range(40, numPartitions=1).selectExpr(
        "'one file' AS path", "id AS block_no"
    )
    assert (
        largest_partition_share(repartition_blocks(blocks, "path", "block_no")) < 0.35
    )


def test_repartition_blocks_skips_shuffle_when_max_file_size_fits_per_core_share(
    spark, monkeypatch
):
    blocks = spark.range(1000)
    shuffled = repartition_blocks(blocks, "id")
    monkeypatch.setattr(sizing, "LARGEST_VALUE_BYTES", 1)
    unshuffled = repartition_blocks(blocks, "id")
    assert "Exchange" in get_physical_plan(
        shuffled
    ) and "Exchange" not in get_physical_plan(unshuffled)
    assert_same_rows(unshuffled, shuffled)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(10, 60)),
        (1, 2),
        (2, 3),
        (3, 1),
        (1, 2),
        (7, 7),
    ]
    expected = [(node, 100) for node in chain] + [
        (node, 10) for node in (99, *range(10, 60))
    ]
    components = connected_components(
        spark.createDataFrame(edges, "node int, neighbour int")
    )
    assert_same_rows(components, [*expected, (1, 1), (2, 1), (3, 1)])


def test_hop_counts_use_shortest_path_from_any_source(spark):
    chain = [(node, node == 0, [node + 1, 0]) for node in range(13)]
    nodes = [*chain, (20, True, [9, 404]), (21, False, [0]), (22, False, None)]
    hops = compute_hop_counts(
        spark.createDataFrame(nodes, "node int, is_source boolean, targets array<int>")
    )
    expected = [(node, node if node < 9 else node - 8) for node in range(13)]
    assert_same_rows(hops, [*expected, (20, 0), (21, None), (22, None)])


def test_materialize_writes_to_shared_folder(spark):
    materialized = materialize(spark.range(3))
    assert materialized.inputFiles()
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
