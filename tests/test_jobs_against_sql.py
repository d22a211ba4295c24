"""Every job with a reference SQL query returns the same rows as that query."""

import importlib
import importlib.util

import pytest

from quarterbook.jobs import get_all_jobs
from quarterbook.plans import (
    exports,
    quality,
    reports,
    serving,
    serving_sql,
    statistics,
    validation,
)
from tests.helpers import assert_matches_sql


def get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


JOBS_WITH_SQL = [job for job in get_all_jobs().values() if get_reference_sql(job)]


@pytest.mark.parametrize("job", JOBS_WITH_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, job, data_dir):
    assert_matches_sql(job(spark, data_dir), data_dir, get_reference_sql(job))


@pytest.mark.parametrize("job", JOBS_WITH_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql_on_large_table_code_paths(
    spark, job, odd_dir, as_if_large
):
    assert_matches_sql(job(spark, odd_dir), odd_dir, get_reference_sql(job))


@pytest.mark.parametrize(
    "tax_id", ["55555555000155", "99999999000199", "22222222000122", "404"]
)
def test_single_history_lookup_matches_batch_sql(spark, odd_dir, tax_id):
    query = serving_sql.SERVE_EXPENSE_HISTORIES.replace(
        "SELECT tax_id FROM company_requests", f"'{tax_id}'"
    )
    assert_matches_sql(
        serving.serve_expense_histories(spark, odd_dir, tax_id=tax_id), odd_dir, query
    )


@pytest.fixture(scope="module")
def validated_dir(spark, odd_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("output")
    validation.validate_enriched_ledger(spark, odd_dir, output_dir)
    return str(output_dir)


@pytest.mark.parametrize(
    "job",
    [
        statistics.latest_quarters_statistics,
        statistics.outlier_expense_lines,
        reports.top_growth_companies,
        serving.paginate_company_directory,
        quality.quality_by_period_and_state,
        exports.export_histories_json,
    ],
    ids=lambda job: job.__name__,
)
def test_job_matches_reference_sql_on_stored_validated_lines(
    spark, job, odd_dir, validated_dir
):
    assert_matches_sql(job(spark, validated_dir), odd_dir, get_reference_sql(job))
