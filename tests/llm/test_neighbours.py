import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterbook.llm import neighbour_graph, neighbour_search, parcels
from quarterbook.llm.jobs import find_nearest_embeddings
from quarterbook.llm.neighbour_graph import build_graph
from quarterbook.llm.neighbour_search import find_nearest_neighbours
from quarterbook.llm.tables import SCHEMAS
from tests.helpers import assert_same_rows
from tests.llm.corpus import create_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force(vectors: dict, query_ids, k=10):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - matrix[ids == query_id], axis=1)
        nearest = [
            index for index in np.lexsort((ids, distances)) if ids[index] != query_id
        ][:k]
        yield from (
            (query_id, rank, int(ids[index]), float(distances[index]))
            for rank, index in enumerate(nearest, 1)
        )


def test_nn_descent_and_single_narrow_beam_search_have_high_recall(spark):
    vectors = dict(
        enumerate(np.random.default_rng(0).standard_normal((3000, 8)).tolist())
    )
    vectors_df = create_df(spark, vectors.items(), VECTORS_SCHEMA)
    graph = build_graph(vectors_df, degree=12)
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force(vectors, range(0, 3000, 50))
    }
    links = dict(graph.nodes.select("node", "links").collect())
    assert len(links) == len(vectors)
    assert np.mean([vec_id in links[query_id] for query_id, vec_id in expected]) > 0.9

    actual = find_nearest_neighbours(
        graph, vectors_df.where("vec_id % 50 = 0"), beam=24, min_recall=0
    ).collect()
    true_positives = [row for row in actual if (row.query_id, row.vec_id) in expected]
    assert len(actual) == len(expected) and len(true_positives) > 0.97 * len(expected)
    assert all(
        row.score == pytest.approx(expected[row.query_id, row.vec_id], rel=1e-12)
        for row in true_positives
    )


def test_search_handles_ties_duplicates_and_invalid_rows(spark):
    valid = {
        1: [1.0, 2.0],
        2: [2.0, 1.0],
        3: [3e38, -3e38],
        -4: [0.0, 1.0],
    } | dict.fromkeys(range(20, 50), [1.0, 1.0])
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid.items(),
        *enumerate(invalid, 5),
        (None, [1.0, 1.0]),
        (1, [1.0, 2.0]),
        (2, [9.0, 9.0]),
    ]
    rows = create_df(spark, rows, VECTORS_SCHEMA).withColumns(
        {"node": F.lit(0), "vector": F.lit(1)}
    )
    assert_same_rows(
        find_nearest_neighbours(build_graph(rows), rows), brute_force(valid, valid)
    )


@pytest.mark.parametrize("size", [0, 1, 3])
def test_job_returns_all_candidates_when_fewer_than_k(spark, tmp_path, size):
    vectors = {50 * i: [1.0, float(i)] for i in range(size)}
    embeddings_df = create_df(
        spark, [(*row, None) for row in vectors.items()], SCHEMAS["embeddings"]
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = brute_force(vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0])
    assert_same_rows(find_nearest_embeddings(spark, str(tmp_path)), expected)


def test_search_fetches_links_without_vectors_and_widens_beam_to_meet_min_recall(
    spark, monkeypatch
):
    vectors = dict(
        enumerate(np.random.default_rng(1).standard_normal((600, 32)).tolist())
    )
    vectors_df = create_df(spark, vectors.items(), VECTORS_SCHEMA)
    graph = build_graph(vectors_df, degree=8)
    original_fetch = neighbour_search.with_wanted_nodes

    def fetch_links(requests_df, nodes, *args):
        assert "vector" not in nodes.columns
        assert parcels.unpack_rows(nodes.limit(1).toArrow()).column_names == [
            "node",
            "links",
        ]
        return original_fetch(requests_df, nodes, *args)

    monkeypatch.setattr(neighbour_search, "with_wanted_nodes", fetch_links)
    actual = find_nearest_neighbours(
        graph, vectors_df.where("vec_id % 30 = 0"), beam=12, min_recall=0.98
    ).collect()
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force(vectors, range(0, 600, 30))
    }
    assert len(actual) == len(expected)
    assert len({(row.query_id, row.vec_id) for row in actual} & expected) >= 0.98 * len(
        expected
    )


def test_nn_descent_recovers_from_poor_initial_graph_with_many_blocks_and_extreme_ids(
    spark, monkeypatch
):
    monkeypatch.setattr(parcels, "FETCHED_BYTES", 80_000)
    monkeypatch.setattr(neighbour_graph, "_FIRST_GROUP_SIZE", 32)
    ids = [-(2**63), 2**63 - 1, *(i << 40 for i in range(-750, 750))]
    # The large offset from the origin makes all vectors point in nearly the same direction.
    vectors = dict(
        zip(
            ids,
            (1000 + np.random.default_rng(2).standard_normal((len(ids), 8))).tolist(),
        )
    )
    links = dict(
        build_graph(create_df(spark, vectors.items(), VECTORS_SCHEMA), degree=12)
        .nodes.select("node", "links")
        .collect()
    )
    assert links.keys() == vectors.keys()
    assert (
        np.mean(
            [
                vec_id in links[query_id]
                for query_id, _, vec_id, _ in brute_force(vectors, ids[:100])
            ]
        )
        > 0.9
    )
