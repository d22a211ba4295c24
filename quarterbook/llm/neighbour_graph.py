"""Approximate k-nearest-neighbour graph construction with NN-descent, which searches neighbours of neighbours.

See Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic similarity measures", 2011.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.numbering import first_row_per_group
from quarterbook.distributed.workspace import eager_shuffle_cleanup, materialize
from quarterbook.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_lists,
)
from quarterbook.llm.parcels import (
    PARCELS,
    block_count,
    hash_to_block,
    cogroup_blocks,
    pack_rows,
    pack_nodes,
    find_indices,
    unpack_rows,
    with_wanted_nodes,
)

_FIRST_GROUPS_PER_NODE = 8
_FIRST_GROUP_SIZE = 2048
_DIRECTIONS_PER_LEVEL = 512
_PROPOSALS_PER_MEETING = 3
_CIRCLES_PER_PRODUCT = 64

_OFFERS = pa.schema(
    {
        "node": pa.int64(),
        "neighbours": pa.list_(pa.int64()),
        "distances": pa.list_(pa.float64()),
    }
)
_REVERSE_LISTS = _OFFERS.append(pa.field("fresh", pa.list_(pa.bool_())))


class NeighbourGraph(NamedTuple):
    """``nodes`` holds each distinct ``vector`` and its ``links``; ``members`` maps each ``vec_id`` to its ``node``."""

    nodes: DataFrame
    members: DataFrame
    dimensions: int
    degree: int


def build_graph(
    vectors: DataFrame,
    degree: int = 24,
    min_change: float = 0.2,
    max_iterations: int = 20,
) -> NeighbourGraph:
    """Link each row (``vec_id``, ``embedding``) to about ``degree`` nearest neighbours and as many reverse neighbours.

    Neighbour lists are initialized from random projection buckets. Each iteration joins every node's neighbours and
    reverse neighbours, and proposes them to each other as candidates where that improves their lists. Iteration stops
    when the fraction of new entries is at most ``min_change``. Each iteration is materialized, and no vector is
    broadcast or collected.

    Identical vectors are deduplicated into one node, identified by their smallest id. A row is dropped if its id is
    null, or its vector is null, zero, has a null or non-finite component, or differs from the most common length.
    For duplicate ids, the vector that sorts first is kept. Other columns are ignored. Empty input gives an empty graph.
    """
    with eager_shuffle_cleanup(vectors.sparkSession):
        valid_vectors = filter_valid_vectors(vectors)
        length_counts = (
            valid_vectors.groupBy(F.size("vector").alias("length"))
            .count()
            .orderBy(F.desc("count"), "length")
        )
        dimensions, _ = length_counts.first() or (1, 0)
        members = _map_duplicates_to_nodes(
            valid_vectors.where(F.size("vector") == dimensions)
        )
        nodes = members.where(F.col("vec_id") == F.col("node")).select("node", "vector")
        node_count = nodes.count()
        num_blocks = block_count(
            nodes.sparkSession, node_count * (2 * degree + 1) * (4 * dimensions + 16)
        )

        candidates = _init_neighbours(nodes, node_count, degree, num_blocks)
        element_types = {
            "neighbours": "bigint",
            "distances": "double",
            "fresh": "boolean",
        }
        graph = nodes.withColumn("block", hash_to_block(F.col("node"), num_blocks))
        graph = graph.withColumns(
            {
                name: F.array().cast(f"array<{dtype}>")
                for name, dtype in element_types.items()
            }
        )
        for _ in range(max_iterations + 1):
            graph, update_count = _merge_candidates(graph, candidates, degree)
            neighbourhoods = materialize(
                _build_neighbourhoods(graph, degree, num_blocks)
            )
            if update_count <= min_change * node_count * degree:
                break
            kth_distance = F.coalesce(
                F.get("distances", degree - 1), F.lit(math.inf)
            ).alias("worst")
            packed_nodes = pack_nodes(
                graph.select("node", "vector", kth_distance), num_blocks
            )
            candidates = with_wanted_nodes(
                neighbourhoods,
                packed_nodes,
                num_blocks,
                lambda batch, fetched: _propose_candidates(
                    batch, fetched, degree, num_blocks
                ),
            )
        links = neighbourhoods.select(
            "node",
            F.array_remove(F.array_distinct("wanted"), F.col("node")).alias("links"),
        )
        return NeighbourGraph(
            materialize(nodes.join(links, "node")),
            members.drop("vector"),
            dimensions,
            degree,
        )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with a non-null id and a finite, non-zero vector, deduplicated by id."""
    rows = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").alias("vector")
    )
    # Spark orders NaN above infinity.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    has_no_nulls = F.size(F.array_compact("vector")) == F.size("vector")
    rows = rows.where(
        F.col("vec_id").isNotNull()
        & (max_abs > 0)
        & (max_abs < math.inf)
        & has_no_nulls
    )
    return materialize(first_row_per_group(rows, ["vec_id"], ["vector"]))


def to_vector_matrix(rows: pa.Table) -> np.ndarray:
    """Convert the ``vector`` column to a matrix."""
    return from_lists(rows["vector"])[0].reshape(len(rows), -1)


def _map_duplicates_to_nodes(rows: DataFrame) -> DataFrame:
    rows = rows.withColumns(
        {"hash": F.xxhash64("vector"), "check": F.xxhash64(F.lit(1), "vector")}
    )
    hash_groups = rows.groupBy("hash", "check").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    joined = lookup_join(
        rows,
        materialize(hash_groups.where(F.col("copies") > 1)),
        ["hash", "check"],
        "left",
    )
    return materialize(
        joined.select("vec_id", F.coalesce("node", "vec_id").alias("node"), "vector")
    )


def _init_neighbours(
    nodes: DataFrame, node_count: int, degree: int, num_blocks: int
) -> DataFrame:
    """Find each node's initial nearest neighbours over several rounds of random projection bucketing.

    A round shuffles one copy of each vector and an NN-descent iteration shuffles dozens, so good initialization saves
    most of the shuffling. Oversized buckets are split into several groups by hash. The first round ignores the
    projections, which connects distant regions.
    """
    num_buckets = max(math.ceil(1.25 * node_count / _FIRST_GROUP_SIZE), 1)
    num_levels = max(math.ceil(math.log(num_buckets, _DIRECTIONS_PER_LEVEL)), 1)
    num_directions = math.ceil(num_buckets ** (1 / num_levels))

    @F.arrow_udf("array<bigint>")
    def assign_buckets(vectors: pa.Array) -> pa.Array:
        matrix = from_lists(vectors)[0].reshape(len(vectors), -1)
        matrix = (matrix / np.abs(matrix).max(axis=1, keepdims=True)).astype(np.float32)
        rng = np.random.default_rng(0)
        bucket_ids = np.zeros((len(matrix), _FIRST_GROUPS_PER_NODE), np.int64)
        for round_index in np.repeat(np.arange(1, _FIRST_GROUPS_PER_NODE), num_levels):
            directions = rng.standard_normal(
                (matrix.shape[1], num_directions), np.float32
            )
            directions /= np.linalg.norm(directions, axis=0)
            bucket_ids[:, round_index] = bucket_ids[:, round_index] * num_directions + (
                matrix @ directions
            ).argmax(axis=1)
        return to_lists(
            bucket_ids.ravel(), np.arange(len(matrix) + 1) * _FIRST_GROUPS_PER_NODE
        )

    def find_nearest_in_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        (sq_distances,), (scale,) = _squared_distances(to_vector_matrix(group)[None])
        np.fill_diagonal(sq_distances, np.inf)
        ids = group["node"].to_numpy()
        k = min(degree, len(group) - 1)
        nearest = np.array([row.argpartition(k)[:k].copy() for row in sq_distances])
        distances = np.sqrt(np.take_along_axis(sq_distances, nearest, axis=1)) * scale
        list_values = {
            "neighbours": ids[nearest].ravel(),
            "distances": distances.ravel(),
        }
        return _route_lists(ids, np.full(len(ids), k), list_values, num_blocks)

    bucketed = materialize(nodes.withColumn("cells", assign_buckets("vector")))
    assignments = bucketed.select(
        "node", "vector", F.posexplode("cells").alias("deal", "cell")
    )
    group_counts = materialize(
        assignments.groupBy("deal", "cell").agg(
            F.ceil(F.count("*") / _FIRST_GROUP_SIZE).alias("groups")
        )
    )
    assignments = lookup_join(assignments, group_counts, ["deal", "cell"])
    assignments = assignments.withColumn(
        "group", F.pmod(F.xxhash64("node", "deal"), "groups")
    ).drop("groups")
    return assignments.groupBy("deal", "cell", "group").applyInArrow(
        find_nearest_in_group, PARCELS
    )


def _merge_candidates(
    graph: DataFrame, candidates: DataFrame, degree: int
) -> tuple[DataFrame, int]:
    """Merge candidates into each node's nearest neighbours. Return the graph and its count of new (``fresh``) entries."""

    def merge_block(local_nodes: pa.Table, packed_candidates: pa.Table) -> pa.Table:
        combined = pa.concat_tables(
            [
                local_nodes.select(_OFFERS.names).cast(_OFFERS),
                unpack_rows(packed_candidates, _OFFERS),
            ]
        )
        targets, neighbours, distances = _entries(combined, local_nodes["node"])
        is_new = np.arange(len(targets)) >= len(
            from_lists(local_nodes["neighbours"])[0]
        )
        selected, sizes = _select_nearest_entries(
            targets, _codes(neighbours)[1], distances, is_new, len(local_nodes), degree
        )
        columns = {"neighbours": neighbours, "distances": distances, "fresh": is_new}
        merged = {
            name: to_lists(values[selected], lengths_to_offsets(sizes))
            for name, values in columns.items()
        }
        return pa.table(
            {
                "node": local_nodes["node"],
                "vector": local_nodes["vector"],
                "block": local_nodes["block"],
                **merged,
            }
        )

    observation = Observation()
    update_count = F.sum(F.size(F.array_remove("fresh", False))).alias("changed")
    schema = ", ".join(f"{name} {dtype}" for name, dtype in graph.dtypes)
    graph = materialize(
        cogroup_blocks(graph.drop("fresh"), candidates, merge_block, schema).observe(
            observation, update_count
        )
    )
    return graph, observation.get["changed"] or 0


def _build_neighbourhoods(graph: DataFrame, degree: int, num_blocks: int) -> DataFrame:
    """Build each node's neighbourhood (``wanted``): the node, its neighbours and its nearest reverse neighbours."""

    def reverse_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (neighbours, offsets), (distances, _), (is_new, _) = map(
                from_lists, batch.columns[1:]
            )
            (ids, targets), sources = _codes(neighbours), parent_indices(offsets)
            selected, sizes = _select_nearest_entries(
                targets, sources, distances, is_new, len(ids), degree
            )
            nodes = batch["node"].to_numpy()[sources[selected]]
            list_values = {
                "neighbours": nodes,
                "distances": distances[selected],
                "fresh": is_new[selected],
            }
            yield from _route_lists(ids, sizes, list_values, num_blocks).to_batches()

    def combine_neighbours(local_nodes: pa.Table, packed_reverse: pa.Table) -> pa.Table:
        reverse_lists = unpack_rows(packed_reverse, _REVERSE_LISTS)
        (targets, sources, distances), (reverse_is_new, _) = _entries(
            reverse_lists, local_nodes["node"]
        ), from_lists(reverse_lists["fresh"])
        selected, sizes = _select_nearest_entries(
            targets,
            _codes(sources)[1],
            distances,
            reverse_is_new,
            len(local_nodes),
            degree,
        )
        (neighbours, offsets), (forward_is_new, _) = from_lists(
            local_nodes["neighbours"]
        ), from_lists(local_nodes["fresh"])
        order = np.argsort(
            np.concatenate(
                [
                    np.arange(len(local_nodes)),
                    parent_indices(offsets),
                    targets[selected],
                ]
            ),
            kind="stable",
        )
        columns = {
            "wanted": np.concatenate(
                [local_nodes["node"].to_numpy(), neighbours, sources[selected]]
            ),
            "fresh": np.concatenate(
                [
                    np.zeros(len(local_nodes), bool),
                    forward_is_new,
                    reverse_is_new[selected],
                ]
            ),
        }
        output_offsets = lengths_to_offsets(1 + np.diff(offsets) + sizes)
        list_columns = {
            name: to_lists(values[order], output_offsets)
            for name, values in columns.items()
        }
        return pa.table(
            {"block": local_nodes["block"], "node": local_nodes["node"], **list_columns}
        )

    reverse_neighbours = graph.select(*_REVERSE_LISTS.names).mapInArrow(
        reverse_edges, PARCELS
    )
    schema = "block bigint, node bigint, wanted array<bigint>, fresh array<boolean>"
    return cogroup_blocks(
        graph.drop("vector", "distances"),
        reverse_neighbours,
        combine_neighbours,
        schema,
    )


def _propose_candidates(
    neighbourhoods: pa.Table, fetched: pa.Table, degree: int, num_blocks: int
) -> pa.Table:
    """Run the NN-descent local join, proposing each member's nearest nodes in the neighbourhood as candidates.

    Pairs in which neither member is new (``fresh``) have already been compared and are skipped.
    """
    ids = fetched["node"].to_numpy()
    vectors = to_vector_matrix(fetched)
    kth_distances = fetched["worst"].to_numpy()
    (member_ids, offsets), (is_new, _) = from_lists(
        neighbourhoods["wanted"]
    ), from_lists(neighbourhoods["fresh"])
    node_indices = find_indices(fetched["node"], member_ids)
    # Sort each neighbourhood so that duplicate members are adjacent and can be masked out.
    sizes = np.diff(offsets)
    entry_indices = offsets[:-1, None] + np.minimum(
        np.arange(sizes.max()), sizes[:, None] - 1
    )
    entry_indices = np.take_along_axis(
        entry_indices,
        np.argsort(member_ids[entry_indices], axis=1, kind="stable"),
        axis=1,
    )
    candidates = []
    for start in range(0, len(entry_indices), _CIRCLES_PER_PRODUCT):
        batch = entry_indices[start : start + _CIRCLES_PER_PRODUCT]
        members = node_indices[batch]
        is_old = ~is_new[batch]
        is_duplicate = np.diff(members, axis=1, prepend=-1) == 0
        sq_distances, scales = _squared_distances(vectors[members])
        skip_mask = (
            is_old[:, :, None] & is_old[:, None, :]
            | is_duplicate[:, None, :]
            | np.eye(batch.shape[1], dtype=bool)
        )
        np.putmask(sq_distances, skip_mask, np.inf)
        top_n_cutoffs = np.sort(sq_distances, axis=2)[:, :, :_PROPOSALS_PER_MEETING][
            :, :, -1
        ]
        thresholds = np.minimum(
            top_n_cutoffs,
            np.minimum(kth_distances[members] / scales[:, None], 1e15) ** 2,
        ).astype(np.float32)
        flat_indices = np.flatnonzero(
            sq_distances
            <= np.where(is_duplicate, np.float32(-1), thresholds)[:, :, None]
        )
        group, target, source = np.unravel_index(flat_indices, sq_distances.shape)
        candidates.append(
            (
                members[group, target],
                members[group, source],
                np.sqrt(sq_distances.take(flat_indices)) * scales[group],
            )
        )
    return _select_top_candidates(
        ids, *map(np.concatenate, zip(*candidates)), degree, num_blocks
    )


def _squared_distances(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise squared distances within each vector group, in units of the group's scale, and the scales.

    Translating and scaling each group to the unit cube keeps float32 accurate enough for tight groups and huge values.
    """
    groups = groups / 2 - groups[:, :1] / 2
    scales = np.maximum(np.abs(groups).max(axis=(1, 2)), np.finfo(groups.dtype).tiny)
    groups = (groups / scales[:, None, None]).astype(np.float32, copy=False)
    sq_distances = groups @ np.ascontiguousarray(groups.transpose(0, 2, 1))
    sq_norms = sq_distances.diagonal(axis1=1, axis2=2).copy()
    sq_distances *= -2
    sq_distances += sq_norms[:, :, None]
    sq_distances += sq_norms[:, None, :]
    return np.maximum(sq_distances, 0, out=sq_distances), 2 * scales.astype(np.float64)


def _select_top_candidates(
    ids, targets, sources, distances, degree: int, num_blocks: int
) -> pa.Table:
    """Build one candidate list per target, pruned before the shuffle. ``targets`` and ``sources`` index into ``ids``."""
    selected, sizes = _select_nearest_entries(
        targets, sources, distances, np.zeros(len(targets), bool), len(ids), degree
    )
    return _route_lists(
        ids,
        sizes,
        {"neighbours": ids[sources[selected]], "distances": distances[selected]},
        num_blocks,
    )


def _route_lists(
    ids: np.ndarray,
    sizes: np.ndarray,
    list_values: dict[str, np.ndarray],
    num_blocks: int,
) -> pa.Table:
    """Split the flat ``list_values``, given in ``ids`` order, into per-node lists and pack them by destination block."""
    ids = ids[sizes > 0]
    offsets = lengths_to_offsets(sizes[sizes > 0])
    rows = pa.table(
        {
            "node": ids,
            **{name: to_lists(values, offsets) for name, values in list_values.items()},
        }
    )
    return pack_rows(rows, hash_to_block(ids, num_blocks))


def _entries(
    neighbour_lists: pa.Table, nodes: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten neighbour lists into parallel arrays: the owning node's index in ``nodes``, neighbour id and distance."""
    (neighbours, offsets), (distances, _) = from_lists(
        neighbour_lists["neighbours"]
    ), from_lists(neighbour_lists["distances"])
    return (
        np.repeat(
            find_indices(nodes, neighbour_lists["node"].to_numpy()), np.diff(offsets)
        ),
        neighbours,
        distances,
    )


def _codes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ids and the index of each input id among them."""
    codes, unique_ids = pd.factorize(ids, sort=True)
    return unique_ids, codes


def _select_nearest_entries(
    targets, sources, distances, is_new, target_count: int, degree: int
):
    """Return the entry indices of each target's nearest distinct sources, and their count per target.

    Deduplication prefers existing entries over new ones.
    """
    pair_keys = targets << 32 | sources
    order = np.argsort(pair_keys << 1 | is_new)
    order = order[np.diff(pair_keys[order], prepend=-1) != 0]
    order = order[np.argsort(distances[order])]
    order = order[np.argsort(targets[order] << 32 | np.arange(len(order)))]
    sizes = np.bincount(targets[order], minlength=target_count)
    return order[
        concat_ranges(lengths_to_offsets(sizes)[:-1], np.minimum(sizes, degree))
    ], np.minimum(sizes, degree)
