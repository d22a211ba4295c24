import random

from pyspark.sql import functions as F

from quarterbook.llm.jobs import drop_repeated_lines
from quarterbook.llm.line_dedup import remove_repeated_lines
from tests.helpers import assert_same_rows, get_physical_plan, read_table_tuples
from tests.llm.corpus import create_df


def brute_force(docs):
    seen_windows = set()
    for doc_id, text, *_ in sorted(docs):
        lines, removed_indices = text.split("\n") if text else [], set()
        nonblank_lines = [
            (index, line.strip(" \t\r"))
            for index, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for window_lines in zip(nonblank_lines, nonblank_lines[1:], nonblank_lines[2:]):
            window = tuple(content for _, content in window_lines)
            if window in seen_windows:
                removed_indices.update(
                    range(window_lines[0][0], window_lines[-1][0] + 1)
                )
            seen_windows.add(window)
        deduplicated_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        yield doc_id, deduplicated_text if text else text, len(lines), len(
            removed_indices
        )


def test_removes_repeated_line_windows(spark):
    docs = [
        (1, "a\nb\nc\nd"),
        (2, "x\n a\r\n\nb\nc\nd\ny\na\nb"),
        (3, "b\nc\nd"),
        (4, "z\nz\nz\nz\nz"),
        (5, None),
        (6, ""),
        *[(7, "p\nq\nr\n")] * 2,
        (7, "keep\na\nb\nc"),
        (8, "m\nn\no"),
        (None, "m\nn\no"),
    ]
    conflicting_df = create_df(spark, docs).withColumns(
        {"n_lines": F.lit("x"), "lines": F.lit(1), "first": F.lit(2)}
    )
    deduplicated_df = remove_repeated_lines(conflicting_df)
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "n_lines",
        "lines",
        "first",
        "n_removed",
    ]
    expected = [
        (1, "a\nb\nc\nd", 4, 0),
        (2, "x\ny\na\nb", 9, 5),
        (3, "", 3, 3),
        (4, "z", 5, 4),
        (5, None, 0, 0),
        (6, "", 0, 0),
        *[(7, "p\nq\nr\n", 4, 0)] * 2,
        (7, "keep", 4, 3),
        (8, "", 3, 3),
        (None, "m\nn\no", 3, 0),
    ]
    assert_same_rows(deduplicated_df.drop("lines", "first"), expected)


def test_handles_skewed_windows_and_long_text_with_shuffle_joins(spark, as_if_large):
    rng = random.Random(0)
    docs = [
        (doc_id, "\n".join(rng.choices(["a", "b", "c", "", f"{doc_id}"], k=12)))
        for doc_id in range(60)
    ]
    docs.append((60, "\n".join(str(rng.randrange(25)) for _ in range(20_000))))
    assert_same_rows(remove_repeated_lines(create_df(spark, docs)), brute_force(docs))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_df(spark, [])).collect() == []


def test_job_matches_brute_force_and_uses_no_python_udfs(spark, generated_dir):
    deduplicated_df = drop_repeated_lines(spark, generated_dir)
    assert "Python" not in get_physical_plan(
        deduplicated_df
    ) and "Arrow" not in get_physical_plan(deduplicated_df)
    assert_same_rows(
        deduplicated_df, brute_force(read_table_tuples(generated_dir, "documents"))
    )
