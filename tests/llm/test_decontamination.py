import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarterbook.llm.decontamination import find_contamination
from quarterbook.llm.jobs import flag_benchmark_overlap
from tests.helpers import assert_same_rows, get_physical_plan, read_table_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, create_df, generate_text

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force(docs, items):
    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, min(len(words), 1))):
            ngram_index[words[start : start + 13]].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, words in ((row[0], split_words(row[1])) for row in docs):
        hit_positions, item_ids = set(), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[words[start : start + length]] - {None}
        yield doc_id, len(words), sorted(hit_positions), sorted(item_ids), len(
            hit_positions
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 400])
def test_find_contamination_matches_brute_force(spark, shard_bytes):
    passage = generate_text(1, 13).split()
    items = [
        (1, " ".join(passage)),
        (10, " ".join(passage)),
        (10, "ÉtÉ 14 isn"),
        (2, generate_text(2, 60, 2)),
        (3, "one"),
    ]
    items += [
        (4, generate_text(4, 7, 2)),
        (5, None),
        (6, "?!"),
        (None, "nul byte"),
        (3, "one"),
    ]
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, "-".join(passage).upper() + " " + generate_text(5, 247)),
        (11, generate_text(5, 248) + " " + ", ".join(passage)),
        (12, " ".join(passage[:6])),
        (13, " ".join(passage[6:])),
        (14, generate_text(6, 200_000, 2)),
        *[(None, "one two")] * 2,
    ]
    conflicting_df = create_df(spark, docs).withColumns(
        {"n_words": F.lit("x"), "a.b": F.lit(1)}
    )
    result_df = find_contamination(
        conflicting_df, create_df(spark, items, ITEMS_SCHEMA), shard_bytes=shard_bytes
    )
    assert "a.b" in result_df.columns and "Exchange" not in get_physical_plan(result_df)
    expected = list(brute_force(docs, items))
    assert [row[-1] for row in expected if row[0] in (10, 11, 12, 13)] == [
        True,
        False,
        False,
        False,
    ]
    assert_same_rows(result_df.drop("text", "a.b"), expected)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            create_df(spark, []), create_df(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    result_df = find_contamination(
        create_df(spark, [(1, "a b")]), create_df(spark, [], ITEMS_SCHEMA)
    )
    assert_same_rows(result_df, [(1, "a b", 2, [], [], 0, False)])


def test_job_matches_brute_force(spark, generated_dir):
    rows = brute_force(
        read_table_tuples(generated_dir, "documents"),
        read_table_tuples(generated_dir, "benchmark"),
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, _, item_ids, n_hit, is_contaminated in rows
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(flag_benchmark_overlap(spark, generated_dir), expected)
