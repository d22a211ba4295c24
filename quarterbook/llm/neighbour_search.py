"""Approximate nearest neighbour search by beam search over a neighbour graph, with recall checked by brute force."""

import logging
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.numbering import top_n_per_group
from quarterbook.distributed.workspace import eager_shuffle_cleanup, materialize
from quarterbook.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_lists,
)
from quarterbook.llm.neighbour_graph import (
    NeighbourGraph,
    filter_valid_vectors,
    to_vector_matrix,
)
from quarterbook.llm.parcels import (
    process_requests,
    block_count,
    hash_to_block,
    argsort_by_block,
    cogroup_blocks,
    pack_rows,
    pack_nodes,
    find_indices,
    unpack_rows,
    with_wanted_nodes,
)

log = logging.getLogger(__name__)

_WIDEST_BEAM = 1 << 14
_MOST_ENTRY_NODES = 128
_COMPONENTS_PER_SLICE = 1 << 16

# Per-query beam state, sorted by distance. ``waiting`` flags unexpanded nodes; ``wanted`` is the next frontier.
_BEAMS = {
    "nodes": "bigint",
    "scores": "double",
    "waiting": "boolean",
    "wanted": "bigint",
}
_SCORED = pa.schema(
    {
        "query_id": pa.int64(),
        "nodes": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)


def find_nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    count: int = 10,
    beam: int = 512,
    min_recall: float = 0.93,
    recall_sample_size: int = 100,
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours per query (``vec_id``, ``embedding``), excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the Euclidean distance in double precision.
    Ties are broken by the smaller ``vec_id``. Each query keeps its ``beam`` nearest visited nodes and expands them,
    nearest first, until all are expanded. It starts from fixed entry nodes, plus its own node if it is in the graph.

    Recall is measured against a brute-force search for up to ``recall_sample_size`` queries, and logged. While it is
    below ``min_recall``, the search continues with double the beam width.

    Queries are validated by the same rules as the input to ``build_graph``; invalid queries return no rows.
    """
    with eager_shuffle_cleanup(queries.sparkSession):
        queries = filter_valid_vectors(queries).where(
            F.size("vector") == graph.dimensions
        )
        exact = materialize(
            find_exact_neighbours(
                graph,
                queries.orderBy(F.xxhash64("vec_id")).limit(recall_sample_size),
                count,
            )
        )
        beam = max(beam, count + 1)
        entry_points = _starts(graph, queries, min(beam // 2, _MOST_ENTRY_NODES))
        top_k = F.arrays_zip(
            *(
                F.slice(f"{name}s", 1, count + 1).alias(name)
                for name in ("node", "score")
            )
        )
        while True:
            beams = _beam_search(graph, entry_points, beam)
            neighbours = materialize(
                _rank_neighbours(
                    graph, beams.select("query_id", F.inline(top_k)), count
                )
            )
            measured_recall = recall(neighbours, exact)
            log.info("recall with a beam of %d: %.3f", beam, measured_recall)
            if measured_recall >= min_recall:
                return neighbours
            if beam >= _WIDEST_BEAM:
                raise RuntimeError(
                    f"The recall is only {measured_recall:.3f}. Build the graph with a higher degree."
                )
            beam *= 2
            entry_points = beams.select(
                "query_id", "vector", F.col("nodes").alias("wanted")
            )


def find_exact_neighbours(
    graph: NeighbourGraph, queries: DataFrame, count: int
) -> DataFrame:
    """Find exact neighbours by broadcasting a small set of queries (``vec_id``, ``vector``) and scanning every node."""
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(
        [tuple(row) for row in queries.collect()]
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            vectors = to_vector_matrix(batch)
            for query_id, vector in broadcast_queries.value:
                scores = _euclidean_distances(vectors, np.array(vector))
                top_k = _top_k_indices(nodes, scores, count + 1)
                columns = {
                    "query_id": np.full(len(top_k), query_id),
                    "node": nodes[top_k],
                    "score": scores[top_k],
                }
                yield pa.record_batch(columns)

    scored = graph.nodes.select("node", "vector").mapInArrow(
        score_partition, "query_id bigint, node bigint, score double"
    )
    return _rank_neighbours(graph, materialize(scored), count)


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours retrieved, counting distance ties as hits, or 1 if ``exact`` is empty."""
    max_distances = exact.groupBy("query_id").agg(F.max("score").alias("farthest"))
    exact_count = exact.count()
    return (
        approximate.join(max_distances, "query_id")
        .where(F.col("score") <= F.col("farthest"))
        .count()
        / exact_count
        if exact_count
        else 1.0
    )


def _starts(graph: NeighbourGraph, queries: DataFrame, entry_count: int) -> DataFrame:
    """Return each query with its entry nodes in the ``wanted`` column."""
    entry_nodes = [
        node
        for (node,) in graph.nodes.select("node")
        .orderBy(F.xxhash64("node"))
        .limit(entry_count)
        .collect()
    ]
    frontier = F.array_union(
        F.array_compact(F.array("node")), F.lit(np.array(entry_nodes, np.int64))
    ).alias("wanted")
    entry_points = queries.join(graph.members, "vec_id", "left").select(
        F.col("vec_id").alias("query_id"), "vector", frontier
    )
    return entry_points.where(F.size("wanted") > 0)


def _beam_search(
    graph: NeighbourGraph, entry_points: DataFrame, beam: int
) -> DataFrame:
    """Run beam search for all queries in synchronous iterations and return each query's final beam.

    Each iteration fetches the links of the frontier nodes and routes each query to the blocks that hold their targets.
    Only scores that qualify for its beam are returned, so each visited node shuffles an id rather than a vector.
    """
    frontier_size = beam // 2
    blocks = _search_block_count(graph, entry_points.count(), frontier_size)
    links = materialize(pack_nodes(graph.nodes.select("node", "links"), blocks))
    vectors = materialize(pack_nodes(graph.nodes.select("node", "vector"), blocks))
    empty_columns = (
        F.array().cast(f"array<{dtype}>").alias(name)
        for name, dtype in _BEAMS.items()
        if name != "wanted"
    )
    block = hash_to_block(F.col("query_id"), blocks).alias("block")
    active, finished = (
        materialize(
            entry_points.select(block, "query_id", "vector", *empty_columns, "wanted")
        ),
        [],
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in active.dtypes)
    while True:
        progress = Observation()
        is_active = F.size("wanted") > 0
        max_distance = F.coalesce(F.get("scores", beam - 1), F.lit(math.inf))
        queries = active.withColumn("worst", max_distance).drop("scores", "waiting")
        visits = with_wanted_nodes(
            queries,
            links,
            blocks,
            lambda group, fetched: _expand_frontier(group, fetched, blocks),
        )
        scored = process_requests(
            vectors,
            visits,
            lambda nodes, requests: _score_visited_nodes(nodes, requests, blocks),
        )
        updated = cogroup_blocks(
            active,
            scored,
            lambda group, packed: _update_beams(group, packed, beam, frontier_size),
            schema,
        )
        updated = materialize(
            updated.observe(progress, F.count_if(is_active).alias("open"))
        )
        finished.append(updated.where(~is_active))
        active = updated.where(is_active)
        if not progress.get["open"]:
            return reduce(DataFrame.union, finished)


def _search_block_count(
    graph: NeighbourGraph, query_count: int, frontier_size: int
) -> int:
    """Estimate the blocks needed for the graph, one iteration's visits and a copy of each query per visited block."""
    vector_bytes = 4 * graph.dimensions + 32
    visits_per_query = (frontier_size + 1) * (2 * graph.degree + 1)
    fixed_bytes = (
        graph.nodes.count() * (vector_bytes + 16 * graph.degree)
        + query_count * visits_per_query * 32
    )
    blocks, required_blocks = 0, 1
    while required_blocks > blocks:
        blocks = required_blocks
        required_blocks = block_count(
            graph.nodes.sparkSession,
            fixed_bytes + query_count * min(visits_per_query, blocks) * vector_bytes,
        )
    return blocks


def _expand_frontier(queries: pa.Table, adjacency: pa.Table, blocks: int) -> pa.Table:
    """Build one scoring request per query and block for frontier nodes and their links, skipping nodes in the beam."""
    (links, link_offsets), (frontier, offsets) = from_lists(
        adjacency["links"]
    ), from_lists(queries["wanted"])
    ids = adjacency["node"].to_numpy()
    link_counts = np.diff(link_offsets)
    candidates = []
    for indices, beam_nodes in zip(
        np.split(find_indices(adjacency["node"], frontier), offsets[1:-1]),
        _to_numpy_arrays(queries["nodes"]),
    ):
        reached = np.sort(
            np.concatenate(
                [
                    links[concat_ranges(link_offsets[indices], link_counts[indices])],
                    ids[indices],
                    beam_nodes,
                ]
            )
        )
        is_new = np.append(True, reached[1:] != reached[:-1])
        is_new[np.searchsorted(reached, np.sort(beam_nodes))] = False
        candidates.append(reached[is_new])
    nodes = np.concatenate(candidates)
    query_indices = parent_indices(lengths_to_offsets(list(map(len, candidates))))
    order = argsort_by_block(node_blocks := hash_to_block(nodes, blocks))
    group_keys = (node_blocks * len(queries) + query_indices)[order]
    group_starts = np.flatnonzero(np.diff(group_keys, prepend=-1))
    target_blocks, row_indices = np.divmod(group_keys[group_starts], len(queries))
    rows = queries.select(["query_id", "vector", "worst"]).take(row_indices)
    return pack_rows(
        rows.append_column(
            "nodes", to_lists(nodes[order], np.append(group_starts, len(nodes)))
        ),
        target_blocks,
    )


def _score_visited_nodes(
    local_nodes: pa.Table, visits: pa.Table, blocks: int
) -> pa.Table:
    """Score the visited nodes and route those within the beam's maximum distance back to each query's block."""
    nodes, offsets = from_lists(visits["nodes"])
    vectors = to_vector_matrix(local_nodes)
    node_indices = find_indices(local_nodes["node"], nodes)
    queries = to_vector_matrix(visits)
    query_indices = parent_indices(offsets)
    scores = np.empty(len(nodes))
    chunk_size = max(_COMPONENTS_PER_SLICE // vectors.shape[1], 1)
    for start in range(0, len(nodes), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = _euclidean_distances(
            vectors.take(node_indices[chunk], axis=0),
            queries.take(query_indices[chunk], axis=0),
        )
    in_range = scores <= visits["worst"].to_numpy()[query_indices]
    sizes = np.bincount(query_indices[in_range], minlength=len(visits))
    query_ids = visits["query_id"].to_numpy()[sizes > 0]
    offsets = lengths_to_offsets(sizes[sizes > 0])
    rows = pa.table(
        [
            query_ids,
            to_lists(nodes[in_range], offsets),
            to_lists(scores[in_range], offsets),
        ],
        schema=_SCORED,
    )
    return pack_rows(rows, hash_to_block(query_ids, blocks))


def _update_beams(
    queries: pa.Table, packed_scores: pa.Table, beam: int, frontier_size: int
) -> pa.Table:
    """Merge scored nodes into each beam, prune it, and select the nearest unexpanded nodes as the next frontier."""
    scored = unpack_rows(packed_scores, _SCORED)
    query_indices = find_indices(queries["query_id"], scored["query_id"].to_numpy())
    scored = scored.take(np.argsort(query_indices))
    (candidates, offsets), (distances, _) = from_lists(scored["nodes"]), from_lists(
        scored["scores"]
    )
    splits = offsets[
        lengths_to_offsets(np.bincount(query_indices, minlength=len(queries)))[1:-1]
    ]
    beam_columns = [
        _to_numpy_arrays(queries[name]) for name in ("nodes", "scores", "waiting")
    ]
    updated_beams = []
    for nodes, scores, unexpanded, new_nodes, new_scores in zip(
        *beam_columns, np.split(candidates, splits), np.split(distances, splits)
    ):
        nodes = np.append(nodes, new_nodes)
        scores = np.append(scores, new_scores)
        top_k = _top_k_indices(nodes, scores, beam)
        unexpanded = np.append(unexpanded, np.ones(len(new_nodes), bool))[top_k]
        in_frontier = unexpanded & (unexpanded.cumsum() <= frontier_size)
        updated_beams.append(
            (
                nodes[top_k],
                scores[top_k],
                unexpanded & ~in_frontier,
                nodes[top_k[in_frontier]],
            )
        )
    result = queries.select(["block", "query_id", "vector"])
    for name, lists in zip(_BEAMS, zip(*updated_beams)):
        result = result.append_column(
            name,
            to_lists(np.concatenate(lists), lengths_to_offsets(list(map(len, lists)))),
        )
    return result


def _to_numpy_arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    values, offsets = from_lists(column)
    return np.split(values, offsets[1:-1])


def _euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    differences = vectors.astype(np.float64)
    differences -= query
    return np.sqrt(np.square(differences, out=differences).sum(axis=1))


def _top_k_indices(nodes: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` lowest scores in ascending order, breaking ties by the smaller node id."""
    candidates = np.flatnonzero(scores <= np.sort(scores)[:count][-1])
    return candidates[np.lexsort((nodes[candidates], scores[candidates]))[:count]]


def _rank_neighbours(graph: NeighbourGraph, scored: DataFrame, count: int) -> DataFrame:
    """Rank the member rows of the scored nodes. Ties are broken by id, so only each node's lowest ids can qualify."""
    top_members = materialize(
        top_n_per_group(graph.members, ["node"], ["vec_id"], count + 1).drop("rank")
    )
    candidates = lookup_join(scored, top_members, "node").where(
        F.col("vec_id") != F.col("query_id")
    )
    return top_n_per_group(candidates, ["query_id"], ["score", "vec_id"], count).select(
        "query_id", "rank", "vec_id", "score"
    )
