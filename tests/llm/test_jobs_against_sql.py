"""Check the corpus jobs that have a reference SQL query against its results. All text written here is synthetic."""

import duckdb
import pyarrow.parquet as pq
import pytest

from quarterbook.llm import jobs, jobs_sql
from quarterbook.llm.tables import SCHEMAS
from quarterbook.sources.tables import table_path
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text

JOBS_WITH_SQL = [
    jobs.archive_pages,
    jobs.drop_repeated_lines,
    jobs.group_near_duplicates,
    jobs.flag_benchmark_overlap,
]


def assert_job_matches_sql(spark, job, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.register(name, pq.read_table(table_path(data_dir, name)))
        expected = connection.sql(getattr(jobs_sql, job.__name__.upper()))
        actual = job(spark, data_dir)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory) -> str:
    """Write a skewed corpus in which a third of the documents are exact duplicates.

    The rest are edge cases, texts that share a footer, and a chain in which only neighboring texts are similar.
    """
    folder = tmp_path_factory.mktemp("skewed")
    words = generate_text(1, 200).split()
    footer = "\n\n".join(generate_text(seed, 6) for seed in (2, 3, 4))
    overlapping_texts = [
        " ".join(words[start : start + 100]) for start in range(0, 100, 10)
    ]
    texts_with_footer = [
        f"{generate_text(seed, 30)}\n{footer} \r\n{footer}" for seed in range(10, 20)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        *texts_with_footer,
        *[generate_text(5, 300)] * 14,
    ]
    items = [
        " ".join(words[20:40]).upper(),
        generate_text(3, 6),
        generate_text(3, 6),
        "ONE!",
        "",
        None,
    ]
    tables = {
        "documents": [
            (doc_id, text, None, None, None) for doc_id, text in enumerate(texts, -3)
        ],
        "pages": [(page_id, None, text) for page_id, text in enumerate(texts, -3)],
        "benchmark": list(enumerate(items, 8)),
    }
    for name, rows in tables.items():
        create_df(spark, rows, SCHEMAS[name]).write.parquet(table_path(folder, name))
    return str(folder)


@pytest.mark.parametrize("job", JOBS_WITH_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, job, generated_dir):
    assert_job_matches_sql(spark, job, generated_dir)


@pytest.mark.parametrize("job", JOBS_WITH_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql_on_skewed_data_without_broadcast_joins(
    spark, job, skewed_dir, no_broadcast
):
    assert_job_matches_sql(spark, job, skewed_dir)
