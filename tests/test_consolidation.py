"""Tests for parsing raw filings and consolidating them into the ledger."""

from decimal import Decimal

from quarterbook.plans import consolidation
from tests import brute_force
from tests.helpers import assert_same_rows, csv_rows, read_reported_counts

SKIPPED_FILES = [
    ("a/2025/extraido/1T2025.xlsx", "unsupported"),
    ("b/extraido/latin.csv", "not_utf8"),
    ("b/extraido/empty.csv", "missing_columns"),
    ("b/extraido/mark only.csv", "missing_columns"),
    ("b/extraido/accent.csv", "missing_columns"),
]
FILES_WITHOUT_EXPENSES = [
    ("b/extraido/header only.csv", "no_expense_lines"),
    ("b/extraido/no expenses.csv", "no_expense_lines"),
]


def test_resolve_filing_headers(spark, data_dir):
    files = brute_force.read_landed_files(data_dir)
    expected = [
        (path, *brute_force.detect_filing_layout(path, data))
        for path, data in files.items()
    ]
    assert_same_rows(consolidation.resolve_filing_headers(spark, data_dir), expected)


def test_read_filing_files(spark, data_dir):
    expected = brute_force.parse_filing_records(brute_force.read_landed_files(data_dir))
    assert_same_rows(consolidation.read_filing_files(spark, data_dir), expected)


def test_consolidate_expense_files(spark, data_dir):
    expected = [
        (key, amount, year, label, amount is not None and amount <= 0)
        for _, key, amount, year, label in brute_force.ledger(
            brute_force.read_landed_files(data_dir)
        )
    ]
    assert_same_rows(consolidation.consolidate_expense_files(spark, data_dir), expected)


def test_read_filing_files_reports_skip_reasons(spark, odd_dir, tmp_path):
    consolidation.read_filing_files(spark, odd_dir, tmp_path)
    assert_same_rows(csv_rows(tmp_path / "reports/skipped_files"), SKIPPED_FILES)


def test_rerun_overwrites_plain_and_gzip_ledgers(
    spark, generated_dir, odd_dir, tmp_path
):
    consolidation.consolidate_expense_files(spark, generated_dir, tmp_path)
    ledger = consolidation.consolidate_expense_files(spark, odd_dir, tmp_path)

    output_rows = csv_rows(tmp_path / "ledger")
    assert list(output_rows[0]) == ledger.columns
    assert (
        len(output_rows)
        == ledger.count()
        == read_reported_counts(tmp_path)["ledger_lines"]
    )
    assert_same_rows(csv_rows(tmp_path / "ledger_gzip"), output_rows)
    assert all(
        path.suffix == ".gz" for path in (tmp_path / "ledger_gzip").glob("part-*")
    )
    assert_same_rows(
        csv_rows(tmp_path / "reports/skipped_files"),
        SKIPPED_FILES + FILES_WITHOUT_EXPENSES,
    )


def test_parses_decimal_commas_when_enabled(spark, odd_dir):
    ledger = consolidation.consolidate_expense_files(spark, odd_dir, decimal_comma=True)
    assert_same_rows(
        ledger.where("reg_id = '003' AND fiscal_year = 2025").select("amount"),
        [(Decimal("12.50"),)],
    )
