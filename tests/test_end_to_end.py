"""Tests that end-to-end jobs match the report SQL run against an independently computed reference ledger."""

import pyarrow.parquet as pq

from quarterbook.columns import FLAGS
from quarterbook.plans import end_to_end, reports_sql, statistics_sql
from tests import brute_force
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    csv_rows,
    read_reported_counts,
    run_sql,
    write_tables,
)
from tests.odd_tables import make_registry_row

HEADLINE_REPORTS_SQL = f"""
SELECT 'top_growth_companies' AS report, legal_name, state_code, growth_pct AS measure
FROM ({reports_sql.TOP_GROWTH_COMPANIES})
UNION ALL SELECT 'top_states_by_expense', NULL, state_code, total::DOUBLE
FROM ({reports_sql.TOP_STATES_BY_EXPENSE})
UNION ALL SELECT 'state_company_breakdown', legal_name, state_code, total::DOUBLE
FROM ({reports_sql.STATE_COMPANY_BREAKDOWN})
UNION ALL SELECT 'companies_often_above_mean', legal_name, state_code, periods_above::DOUBLE
FROM ({reports_sql.COMPANIES_OFTEN_ABOVE_MEAN})
"""


def write_reference_tables(data_dir: str, archives: dict, reference_dir) -> str:
    """Write the archives' ledger and the latest registry download as input tables and return their directory."""
    files = {path: data for path, (_, data) in brute_force.unpack(archives).items()}
    return write_tables(
        reference_dir,
        ledger_lines=[
            (key, str(amount), *period)
            for _, key, amount, *period in brute_force.ledger(files)
        ],
        registry=[
            make_registry_row(*row[3:])
            for row in brute_force.registrations(data_dir, newest_only=True)
        ],
    )


def get_latest_archives(data_dir: str) -> dict:
    latest_paths = {
        f"{site}/{year}/{name}"
        for site, _, _, year, name, _ in brute_force.Crawler(data_dir).latest()
    }
    return {
        path: members
        for path, members in brute_force.read_archive_members(data_dir).items()
        if path in latest_paths
    }


def test_archives_to_company_statistics(spark, data_dir, tmp_path):
    reference_dir = write_reference_tables(
        data_dir, brute_force.read_archive_members(data_dir), tmp_path
    )
    output_dir = tmp_path / "output"
    result = end_to_end.archives_to_company_statistics(spark, data_dir, output_dir)

    assert_matches_sql(result, reference_dir, statistics_sql.AGGREGATE_COMPANY_EXPENSES)
    counts = read_reported_counts(output_dir)
    assert (
        counts["ledger_lines"]
        == run_sql(reference_dir, "SELECT count(*) FROM ledger_lines")[1][0][0]
    )
    assert (
        counts["companies"]
        == result.count()
        == len(csv_rows(output_dir / "company_statistics_csv"))
    )
    assert counts.keys() >= {
        "extracted_files",
        "broken_archives",
        "skipped_files",
        "lines",
        "reportable_lines",
    }


def test_rerun_overwrites_all_stage_outputs(spark, generated_dir, odd_dir, tmp_path):
    reference_dir = write_reference_tables(
        odd_dir, brute_force.read_archive_members(odd_dir), tmp_path
    )
    output_dir = tmp_path / "output"
    end_to_end.archives_to_company_statistics(spark, generated_dir, output_dir)
    result = end_to_end.archives_to_company_statistics(spark, odd_dir, output_dir)

    assert_matches_sql(result, reference_dir, statistics_sql.AGGREGATE_COMPANY_EXPENSES)
    validated = pq.read_table(output_dir / "validated")
    assert validated.num_rows == read_reported_counts(output_dir)["lines"]
    assert set(FLAGS) <= set(validated.column_names)


def test_refresh_reports_from_listings(spark, data_dir, tmp_path):
    reference_dir = write_reference_tables(
        data_dir, get_latest_archives(data_dir), tmp_path
    )
    assert_matches_sql(
        end_to_end.refresh_reports_from_listings(spark, data_dir),
        reference_dir,
        HEADLINE_REPORTS_SQL,
    )


def test_refresh_with_large_table_code_paths(spark, odd_dir, as_if_large, tmp_path):
    reference_dir = write_reference_tables(
        odd_dir, get_latest_archives(odd_dir), tmp_path
    )
    assert_matches_sql(
        end_to_end.refresh_reports_from_listings(spark, odd_dir),
        reference_dir,
        HEADLINE_REPORTS_SQL,
    )


def test_refresh_recovers_from_interrupted_load(spark, odd_dir, tmp_path):
    def collect_tables():
        return [
            spark.table(f"refreshed.{table}").collect()
            for table in ("expenses", "registrations", "aggregates")
        ]

    reports = end_to_end.refresh_reports_from_listings(
        spark, odd_dir, tmp_path, "refreshed"
    ).collect()
    original_tables = collect_tables()
    assert all(original_tables)

    # Simulate an interrupted load: a dropped table and a partially written file.
    spark.sql("DROP TABLE refreshed.expenses")
    (
        tmp_path / "warehouse/expenses/fiscal_year=2025/part-unfinished.parquet"
    ).write_bytes(b"PAR1")

    assert_same_rows(
        end_to_end.refresh_reports_from_listings(spark, odd_dir, tmp_path, "refreshed"),
        reports,
    )
    for actual, expected in zip(collect_tables(), original_tables):
        assert_same_rows(actual, expected)
