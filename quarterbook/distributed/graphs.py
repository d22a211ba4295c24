"""Iterative graph algorithms. Each iteration is materialized, so executor loss recomputes only that iteration."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.workspace import materialize

# Merge the materialized BFS levels once there are this many, to keep query plans small.
_LEVELS_PER_MERGE = 16


def compute_hop_counts(nodes: DataFrame) -> DataFrame:
    """Compute the minimum hop count from any source to each node, using breadth-first search with no depth limit.

    ``nodes`` has one row per ``node``, with an ``is_source`` flag and a ``targets`` adjacency list.
    Targets missing from ``nodes`` are not expanded. The result has ``node`` and ``hops`` (null if unreachable).

    The graph is materialized once. Each level joins only its frontier to it, so the rest is scanned but not shuffled.
    """
    nodes = materialize(nodes)
    frontier = materialize(
        nodes.where("is_source").select("node", F.lit(0).alias("hops"))
    )
    levels = [frontier]
    for hops in count(1):
        visited = reduce(DataFrame.union, levels)
        observation = Observation()
        expanded = lookup_join(
            nodes.select("node", "targets"), frontier, "node", even_rows=True
        )
        targets = expanded.select(
            F.explode(F.array_compact("targets")).alias("node"),
            F.lit(hops).alias("hops"),
        )
        unvisited = targets.distinct().join(visited, "node", "left_anti")
        frontier = materialize(
            unvisited.observe(observation, F.count("*").alias("nodes"))
        )
        if not observation.get["nodes"]:
            return nodes.select("node").join(visited, "node", "left")
        levels = (
            [*levels, frontier]
            if len(levels) < _LEVELS_PER_MERGE
            else [materialize(visited), frontier]
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of the undirected ``edges`` (``node``, ``neighbour``) with their ``component``.

    The label is the smallest node ID in the component. Nodes that have only self-loops are excluded.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours. This contracts any
    graph by a constant factor on average, so even a long chain takes a logarithmic number of shrinking iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The first iteration uses the
    smallest node ID instead, which immediately resolves the pairs and stars that make up most components.
    """
    edges = edges.select("node", "neighbour").where(F.col("node") != F.col("neighbour"))
    edges = materialize(edges)
    edges = edges.union(edges.select("neighbour", "node"))
    mappings = []
    for seed in count():
        mapping_df = materialize(_select_min_neighbours(edges, seed))
        mappings.append(mapping_df)
        edges = _relabel(_relabel(edges, "node", mapping_df), "neighbour", mapping_df)
        edges = materialize(edges.where(F.col("node") != F.col("neighbour")).distinct())
        if edges.isEmpty():
            break
    labels = materialize(
        reduce(
            lambda acc, mapping: _relabel(mapping, "component", acc), reversed(mappings)
        )
    )
    min_nodes = labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
    return _relabel(labels, "component", min_nodes)


def _select_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(column):
        node_hash = F.xxhash64(F.lit(seed), column) if seed else F.lit(0)
        return F.struct(node_hash.alias("hash"), F.col(column).alias("holder"))

    min_key = F.min(F.least(build_sort_key("node"), build_sort_key("neighbour")))
    return edges.groupBy("node").agg(min_key["holder"].alias("component"))


def _relabel(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``mapping_df``. Unmapped nodes are unchanged."""
    labels = mapping_df.select(
        F.col("node").alias(column), F.col("component").alias("_merged_into")
    )
    joined_df = lookup_join(df, labels, column, "left")
    return joined_df.withColumn(column, F.coalesce("_merged_into", column)).select(
        *df.columns
    )
