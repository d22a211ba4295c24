"""Tests for audit and history jobs, using small synthetic datasets and hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

from quarterbook.plans import exports, quality, registry, reports, statements
from tests.helpers import (
    assert_same_rows,
    json_rows,
    read_reported_counts,
    write_tables,
)
from tests.odd_tables import LATE, make_registry_csv, make_registry_row


def to_money(text: str) -> Decimal:
    return Decimal(text).quantize(Decimal("0.01"))


def make_delivery_lines(
    delivery_id: int, day: int, *lines: tuple, path: str = "a/2025/extraido/1T2025.csv"
) -> list[tuple]:
    """Build delivery rows from (key, account code, closing balance) tuples, duplicating each row."""
    return [
        (
            delivery_id,
            line_no,
            path,
            datetime(2026, 1, day),
            key,
            code,
            "Despesas" * code.startswith("4"),
            "0",
            closing_balance,
        )
        for line_no, (key, code, closing_balance) in enumerate(lines, 1)
    ] * 2


def test_suggest_key_repairs(spark, tmp_path):
    keys = ["12", "12", "0012.0", "012", "7", "12a", "99", None]
    data_dir = write_tables(
        tmp_path,
        ledger_lines=[(key, "2.50", 2025, "1T2025") for key in keys],
        registry=[
            make_registry_row(key, "1", "Alfa") for key in ("012", "012", "07", "007")
        ],
    )
    # No suggestion for the rest: 012 already matches, 7 is ambiguous, and the others match no registry key.
    expected = [("12", "012", 2, to_money("5")), ("0012.0", "012", 1, to_money("2.5"))]
    assert_same_rows(quality.suggest_key_repairs(spark, data_dir), expected)


def test_list_missed_quarters(spark, tmp_path):
    periods_by_key = {
        "1": ["2T2023", "2T2024", "4T2024", "3T2024_v2"],
        "2": ["4T2023", "1T2024", "1T2024"],
        "3": ["1T2025"],
        " ": ["1T2023", "1T2025"],
    }
    lines = [
        (key, "x", None, label)
        for key, labels in periods_by_key.items()
        for label in labels
    ]
    gaps = quality.list_missed_quarters(
        spark, write_tables(tmp_path, ledger_lines=lines)
    )
    assert_same_rows(gaps, [("1", "3T2023", "1T2024", 3), ("1", "3T2024", "3T2024", 1)])


def test_reports_ignoring_spelling_return_original_spelling(spark, tmp_path):
    companies = {
        "1": ("Saúde Sul", "SP"),
        "2": ("saude sul  ", "sp"),
        "3": (" Saúde Sul", "SP"),
    }
    data_dir = write_tables(
        tmp_path,
        ledger_lines=[
            ("1", "10", 2025, "1T2025"),
            ("2", "30", 2025, "2T2025"),
            ("3", "2", 2025, "1T2025"),
        ],
        registry=[
            make_registry_row(key, key, name, state_code=state)
            for key, (name, state) in companies.items()
        ],
    )
    # A leading space makes a name distinct. No company exceeds the mean line amount twice, so that report is empty.
    expected = [
        ("top_growth_companies", "Saúde Sul", "SP", 200.0),
        ("top_growth_companies", " Saúde Sul", "SP", 0.0),
        ("top_states_by_expense", None, "SP", 42.0),
        ("state_company_breakdown", "Saúde Sul", "SP", 40.0),
        ("state_company_breakdown", " Saúde Sul", "SP", 2.0),
    ]
    assert_same_rows(reports.reports_ignoring_spelling(spark, data_dir), expected)


def test_export_answers_json(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        ledger_lines=[("1", "10", 2025, "1T2025"), ("1", "20", 2025, "2T2025")],
        registry=[
            make_registry_row("1", "11", "Alfa"),
            make_registry_row("2", "22", "Beta"),
        ],
        company_requests=[(1, LATE, "11"), (1, LATE, "11"), (2, LATE, "22")],
        search_requests=[
            (1, "ALF", None, None),
            (2, "beta", None, None),
            (3, "(", None, None),
        ],
    )
    counts = exports.export_answers_json(spark, data_dir, tmp_path)
    assert_same_rows(
        counts, [("searches", 3, 1), ("profiles", 2, 1), ("statistics", 1, 1)]
    )
    pages = [
        (1, "ok", 1, 10, 1, [("11", "Alfa", "SP")]),
        (2, "ok", 1, 10, 0, []),
        (3, "rejected", 1, 10, None, None),
    ]
    assert_same_rows(json_rows(tmp_path / "answers/searches"), pages)
    profiles = [
        (1, "11", True, "Alfa", "Cooperativa", "SP"),
        (2, "22", False, None, None, None),
    ]
    assert_same_rows(json_rows(tmp_path / "answers/profiles"), profiles)
    assert_same_rows(
        json_rows(tmp_path / "answers/statistics"), [(30, 15, [("11", "Alfa", 30)])]
    )


def test_check_statement_sums(spark, tmp_path):
    lines = [
        ("1", "4", "9"),
        (" 1", "41", "5"),
        ("1", "4111", "2"),
        ("1", "4111", "2"),
        ("1", "425", "4"),
    ]
    lines += [("1", "3", "1"), ("1", "31", "x"), ("2", "4", "7")]
    checks = statements.check_statement_sums(
        spark, write_tables(tmp_path, filing_lines=make_delivery_lines(1, 1, *lines))
    )
    expected = [
        (1, "1", "4", to_money("9"), 2, to_money("9"), "ok"),
        (1, "1", "41", to_money("5"), 1, to_money("4"), "mismatch"),
        (1, "1", "3", to_money("1"), 1, None, "unreadable"),
    ]
    assert_same_rows(checks, expected)


def test_restatements_and_ratios(spark, tmp_path):
    original = make_delivery_lines(
        9, 1, ("1", "41", "5"), ("1", "42", "6"), ("1", "43", "x"), ("1", "3", "1")
    )
    restated = make_delivery_lines(
        2,
        2,
        ("1", "41", "5"),
        ("1", "42", "10"),
        ("1", "4", "15"),
        ("1", "3", "60"),
        ("8", "3", "-1"),
    )
    data_dir = write_tables(
        tmp_path,
        filing_lines=original + restated,
        registry=[make_registry_row("1", "11", "Alfa")],
    )
    changes = [
        (2, 9, "1", "42", "changed", to_money("6"), to_money("10"), to_money("4")),
        (2, 9, "1", "43", "removed", to_money("0"), None, to_money("0")),
        (2, 9, "1", "4", "added", None, to_money("15"), to_money("15")),
    ]
    assert_same_rows(
        statements.restatement_changes(spark, data_dir).drop("file_path"), changes
    )
    ratios = [
        ("Alfa", "SP", to_money("60"), to_money("15"), 0.25),
        (None, None, to_money("-1"), to_money("0"), None),
    ]
    assert_same_rows(
        statements.expense_to_income_ratio(spark, data_dir).drop(
            "fiscal_year", "period_label"
        ),
        ratios,
    )


def test_build_registry_history(spark, tmp_path, empty_dir):
    first_date = date(2026, 1, 10)
    last_date = date(2026, 1, 20)
    header = "REGISTRO_OPERADORA;CNPJ;Razao_Social;Modalidade;UF"
    data_dir = write_tables(
        tmp_path / "data",
        registry=[
            make_registry_row(" 1", "11", "Alfa", ""),
            make_registry_row("2", "22", "Beta", ""),
            make_registry_row("", "", ""),
        ],
        registry_files=[
            (
                1,
                first_date,
                make_registry_csv("1;11;Alfa Nova;;SP", "2;22;Beta;;SP", header=header),
            ),
            (2, date(2026, 1, 15), make_registry_csv(header=header)),
            (
                3,
                last_date,
                make_registry_csv("1;11;Alfa;;SP", "1;11;Alfa Nova;;SP", header=header),
            ),
        ],
        filing_lines=[
            row
            for day in (9, 10, 20)
            for row in make_delivery_lines(
                day, day, ("1", "4", str(day)), ("2", "4", "x")
            )
        ],
    )
    expected = [
        ("1", "Alfa", None, first_date, 1, to_money("9")),
        ("1", "Alfa", last_date, None, 1, to_money("20")),
        ("1", "Alfa Nova", first_date, None, 2, to_money("30")),
        ("2", "Beta", None, last_date, 2, to_money("0")),
    ]
    history = registry.build_registry_history(spark, data_dir, tmp_path)
    assert_same_rows(history.drop("tax_id", "modality", "state_code"), expected)
    assert read_reported_counts(tmp_path)["lines_without_version"] == 1
    assert registry.build_registry_history(spark, empty_dir).isEmpty()
