import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarterbook.llm import metric_join
from quarterbook.llm.jobs import group_near_duplicates
from quarterbook.llm.near_duplicates import (
    find_near_duplicate_components,
    find_similar_pairs,
)
from tests.helpers import assert_same_rows, read_table_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, create_df, generate_text


def build_shingles(text, size=5):
    words = tuple(re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)))
    return frozenset(
        words[start : start + size]
        for start in range(max(len(words) - size + 1, min(len(words), 1)))
    )


def all_links(shingle_sets, threshold_percent=80):
    for (left_id, left), (right_id, right) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            yield left_id, right_id, overlap / (len(left) + len(right) - overlap)


def find_connected_components(docs):
    shingle_sets = {row[0]: build_shingles(row[1]) for row in docs}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id, _ in all_links(shingle_sets):
        components.update(
            dict.fromkeys(merged := components[left_id] | components[right_id], merged)
        )
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    ]


@pytest.fixture(scope="module")
def drifting_docs():
    """Return a long chain of cumulatively edited texts, many variants of one text, and texts that share a prefix."""
    rng = random.Random(0)
    edited_words = generate_text(0, 90).split()
    base_words = generate_text(1, 90).split()
    texts = []
    for step in range(70):
        edited_words[rng.randrange(30, 90)] = f"edit{step}"
        texts.append(" ".join(edited_words))
        texts.append(
            " ".join(
                f"own{step}" if rng.random() < 0.02 else word for word in base_words
            )
        )
        texts.append(
            generate_text(2, 40) + " " + generate_text(step + 3, rng.randrange(2, 30))
        )
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower the size limits so that small inputs exercise distributed partitioning, in-task partitioning and tiling."""
    monkeypatch.setattr(metric_join, "BLOCK_SETS", 16)
    monkeypatch.setattr(metric_join, "LEAF_SETS", 4)
    monkeypatch.setattr(metric_join, "PIVOTS", 2)


@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=4),
    st.sampled_from([0.1, 0.2, 0.4]),
)
@settings(deadline=None)
def test_sets_within_max_distance_share_a_voronoi_cell(sets, max_distance):
    distances = np.array(
        [[1 - len(left & right) / len(left | right) for right in sets] for left in sets]
    )
    cell_membership = metric_join.assign_voronoi_cells(
        distances[:, :3], max_distance
    ).astype(int)
    assert (
        (cell_membership @ cell_membership.T)[distances <= max_distance + 1e-12] > 0
    ).all()


def test_components_are_exact_when_regions_are_partitioned(
    spark, drifting_docs, small_blocks
):
    assert_same_rows(
        find_near_duplicate_components(create_df(spark, drifting_docs)),
        find_connected_components(drifting_docs),
    )


def test_similarity_join_finds_all_similar_pairs(spark, drifting_docs, small_blocks):
    representative_ids = {
        build_shingles(text, 3): doc_id for doc_id, text in reversed(drifting_docs)
    }
    documents_df, pairs_df = find_similar_pairs(
        create_df(spark, drifting_docs), shingle_words=3, percent=90
    )
    expected_representatives = [
        (doc_id, representative_ids[build_shingles(text, 3)])
        for doc_id, text in drifting_docs
    ]
    assert_same_rows(documents_df.drop("n_shingles"), expected_representatives)
    assert_same_rows(
        pairs_df,
        all_links(
            {doc_id: shingles for shingles, doc_id in representative_ids.items()}, 90
        ),
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = generate_text(1, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\n",
        "one two",
        generate_text(2, 8),
        generate_text(2, 9),
        generate_text(3, 7),
        generate_text(3, 8),
    ]
    docs = list(
        enumerate(
            [*texts, long_text, long_text + " more", "a " * 9, "a " * 5, "a " * 4], -5
        )
    )
    null_or_duplicate_id_docs = [(None, "one"), docs[5], (docs[18][0], "a smaller set")]
    conflicting_df = create_df(spark, docs + null_or_duplicate_id_docs).withColumns(
        {"n_shingles": F.lit("x"), "region": F.lit(1)}
    )
    assert_same_rows(
        find_near_duplicate_components(conflicting_df), find_connected_components(docs)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_components(create_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, generated_dir):
    assert_same_rows(
        group_near_duplicates(spark, generated_dir),
        find_connected_components(read_table_tuples(generated_dir, "documents")),
    )
