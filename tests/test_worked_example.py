"""End-to-end tests from raw files to every report, using three filings small enough to verify by hand.

The companies and their tax IDs are synthetic.
"""

import json
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from quarterbook.cli import main
from quarterbook.operators import (
    directory,
    enrichment,
    lookups,
    quality,
    reports,
    search,
    statistics,
)
from quarterbook.operators.expenses import Expenses
from quarterbook.plans.consolidation import consolidate_expense_files
from quarterbook.plans.registry import read_registry_files
from quarterbook.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows, csv_rows, json_rows, read_reported_counts
from tests.odd_tables import make_registry_csv, make_filing_csv, make_zip_archive

FILINGS = {
    "1T2025": make_filing_csv(
        "100001;Despesas administrativas;100.00",
        "100001;EVENTOS conhecidos;200.00",
        "100002;Sinistros a liquidar;400.00",
        "100003;Despesa financeira;-50.00",
        "999999;Despesas diversas;70.00",
        "100001;Receitas;999.00",
    ),
    "2T2025": make_filing_csv(
        "450.00; 100001 ;Despesas",
        "12,50;100002;Despesas",
        "0;100003;Despesas",
        "30.00;100004;Eventos",
        header="Saldo Final;Reg Ans;descricao_conta",
    ),
    "3T2025": make_filing_csv(
        "100001;Despesas;600.00",
        "100002;Sinistros;300.00",
        "100003;Eventos;80.00",
        "100005;Despesas;20.00",
        "100002;Despesas;abc",
    ),
}

ALFA = "Alfa Saúde"
BETA = "Beta Vida"
GAMA = "Gama Med"
DELTA = "Delta Plan"

REGISTRY_CSV = make_registry_csv(
    f"100001;01234567000189;{ALFA};;Cooperativa;;;;;;SP",
    f"100002;22.333.444/0001-55;{BETA};;Autogestão;;;;;;RJ",
    f"100003;333;{GAMA};;Filantropia;;;;;;SP",
    f"100004;44555666000177;{DELTA};;Cooperativa;;;;;;MG",
    f"100004;44555666000177;{DELTA};;Odontologia;;;;;;MG",
    "100005;; ;;Cooperativa;;;;;;BA",
)


@pytest.fixture(scope="module")
def imported_dir(spark, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("example")
    year_dir = root / "1999/landing área/2025"
    (year_dir / "extraido").mkdir(parents=True)
    (root / "registry").mkdir()
    (root / "registry/cadastro.csv").write_bytes(REGISTRY_CSV)
    for period, content in FILINGS.items():
        (year_dir / f"extraido/{period}.csv").write_bytes(content)
        (year_dir / f"{period}.zip").write_bytes(
            make_zip_archive((f"{period}.csv", content))
        )
    dir_args = [
        "--landing-dir",
        str(year_dir.parent),
        "--registry-dir",
        str(root / "registry"),
    ]
    main(["import_landing_folder", str(root / "tables"), *dir_args])
    return str(root / "tables")


@pytest.fixture(scope="module", params=["ledger and registry", "validated lines"])
def expenses(request, spark, imported_dir) -> Expenses:
    ledger_df = consolidate_expense_files(spark, imported_dir)
    registry_df = read_registry_files(spark, imported_dir).cache()
    if request.param == "validated lines":
        return Expenses(
            enrichment.validate(ledger_df, enrichment.build_company_lookup(registry_df))
        )
    return Expenses(ledger_df, registry_df)


def test_archive_paths_are_relative_to_landing_dir(imported_dir):
    paths = pq.read_table(f"{imported_dir}/filing_archives.parquet")[
        "archive_path"
    ].to_pylist()
    assert sorted(paths) == [f"2025/{period}.zip" for period in FILINGS]


def test_cli_computes_statistics_from_archives(imported_dir, tmp_path):
    main(
        [
            "archives_to_company_statistics",
            imported_dir,
            "--output-dir",
            str(tmp_path),
            "--decimal-comma",
        ]
    )
    result = pq.read_table(
        tmp_path / "results/archives_to_company_statistics",
        columns=["legal_name", "total"],
    )
    assert_same_rows(
        result.to_pylist(),
        [(ALFA, 1350), (BETA, Decimal("712.50")), (GAMA, 80), (DELTA, 60)],
    )
    counts = read_reported_counts(tmp_path)
    assert [
        counts[stage]
        for stage in ("files", "ledger_lines", "lines", "reportable_lines")
    ] == [3, 14, 15, 10]


def test_cli_serves_single_requests_from_stored_lines(imported_dir, tmp_path, capsys):
    stored_dir = str(tmp_path / "stored")
    main(["archives_to_company_statistics", imported_dir, "--output-dir", stored_dir])

    def run_job(job, file_format, *options):
        main(
            [
                job,
                stored_dir,
                *options,
                "--output-dir",
                str(tmp_path),
                "--format",
                file_format,
            ]
        )
        return (json_rows if file_format == "json" else csv_rows)(
            tmp_path / "results" / job
        )

    [page] = run_job(
        "serve_company_search_pages",
        "json",
        "--text",
        "33",
        "--page-no",
        "2",
        "--page-size",
        "1",
    )
    assert (page["total"], page["entries"]) == (
        2,
        [{"tax_id": "333", "legal_name": GAMA, "state_code": "SP"}],
    )
    [profile] = run_job("serve_company_profiles", "json", "--tax-id", "404")
    assert (profile["found"], profile["legal_name"]) == (False, None)
    history = run_job("serve_expense_histories", "csv", "--tax-id", "333")
    assert [entry["amount"] for entry in history] == ["-50.00", "0.00", "80.00"]
    [overall] = run_job("serve_overall_statistics", "csv", "--count", "1")
    assert json.loads(overall["top_companies"]) == [
        {"tax_id": "01234567000189", "legal_name": ALFA, "total": 1350}
    ]

    main(["serve_overall_statistics", stored_dir])
    assert re.search(r"mean +\| 207\.27 ", capsys.readouterr().out)


def test_cli_error_includes_missing_table_name(spark, tmp_path):
    with pytest.raises(SystemExit, match="No input table at .*ledger_lines"):
        main(["top_states_by_expense", str(tmp_path)])


def test_quality_flag_counts(expenses):
    assert_same_rows(quality.count_quality_flags(expenses), [(15, 2, 2, 2, 2, 5, 2)])


def test_company_statistics(expenses):
    assert_same_rows(
        statistics.company_statistics(expenses).selectExpr(
            "legal_name", "total", "mean", "round(stddev, 2)"
        ),
        [
            (ALFA, 1350, 337.5, 228.67),
            (BETA, 700, 350.0, 70.71),
            (GAMA, 80, 80.0, None),
            (DELTA, 60, 30.0, 0.0),
        ],
    )


def test_overall_statistics(expenses):
    row = statistics.compute_overall_statistics(expenses).first()
    assert (row.total, row.mean) == (2280, pytest.approx(2280 / 11))
    assert [company[1:] for company in row.top_companies] == [
        (ALFA, 1350),
        (BETA, 700),
        (GAMA, 80),
        (DELTA, 60),
    ]


def test_warehouse_reports(expenses):
    period_totals_df = expenses.tally(reports.COMPANY_PERIOD_COLUMNS)
    assert_same_rows(
        reports.top_growth(period_totals_df).drop("state_code"),
        [
            (1, ALFA, 300, 600, 100.0),
            (2, " ", 20, 20, 0.0),
            (3, DELTA, 60, 60, 0.0),
            (4, BETA, 400, 300, -25.0),
            (5, GAMA, -50, 80, None),
        ],
    )
    expected_states = [
        (1, "SP", 1380),
        (2, "RJ", 700),
        (3, None, 70),
        (4, "MG", 60),
        (5, "BA", 20),
    ]
    assert_same_rows(reports.top_states(period_totals_df), expected_states)
    expected_means = [("1T2025", 144.0), ("2T2025", 127.5), ("3T2025", 250.0)]
    assert_same_rows(
        reports.compute_period_means(period_totals_df).select("period_label", "mean"),
        expected_means,
    )
    assert_same_rows(
        reports.find_companies_above_mean(period_totals_df),
        [(ALFA, "SP", 3), (BETA, "RJ", 2)],
    )


def test_search_and_pagination(spark, expenses, monkeypatch):
    monkeypatch.setattr(search, "ENTRIES_PER_BLOCK", 2)
    searches = [
        ("ALFA", 1, 4),
        ("33[3]", 1, 4),
        ("saude", 1, 4),
        (None, 2, 4),
        (None, 3, 4),
        (None, 0, 4),
    ]
    requests_df = spark.createDataFrame(
        [(i, *params) for i, params in enumerate(searches)], SCHEMAS["search_requests"]
    )
    pages_df = directory.search_pages(
        directory.build_company_directory(expenses), requests_df
    )
    assert_same_rows(
        pages_df.select("search_id", "total", "entries.legal_name"),
        [
            (0, 1, [ALFA]),
            (1, 2, [BETA, GAMA]),
            (2, 0, []),
            (3, 6, [GAMA, DELTA]),
            (4, 6, []),
            (5, None, None),
        ],
    )
    with pytest.raises(ValueError, match="page_size"):
        directory.paginate(directory.build_company_directory(expenses), page_size=101)


def test_profiles_and_histories(spark, expenses):
    request_rows = [
        (1, None, "44555666000177"),
        (2, None, "22.333.444/0001-55"),
        (3, None, "22333444000155"),
    ]
    requests_df = spark.createDataFrame(request_rows, SCHEMAS["company_requests"])
    assert_same_rows(
        lookups.resolve_lookup_requests(
            requests_df, lookups.build_company_profiles(expenses)
        ).select("request_id", "modality"),
        [(1, "Cooperativa"), (2, "Autogestão"), (3, None)],
    )
    history_df = lookups.build_expense_histories(
        lookups.materialize_requested_lines(
            expenses, requests_df.where("request_id > 1")
        )
    )
    assert_same_rows(
        history_df.select("entry_no", "period_label", "amount"),
        [
            (1, "1T2025", 400),
            (2, "2T2025", None),
            (3, "3T2025", None),
            (4, "3T2025", 300),
        ],
    )


def test_stddev_is_numerically_stable_for_large_amounts_with_low_variance(spark):
    ledger_rows = [
        ("1", "1000000000.01"),
        ("1", "1000000000.03"),
        (" 1", "1000000000.05"),
        ("2", "1000000000.07"),
    ]
    ledger_df = spark.createDataFrame(ledger_rows, "reg_id string, amount_raw string")
    registry_df = spark.createDataFrame(
        [(reg_id, None, ALFA, None, "SP") for reg_id in "12"],
        "reg_id string, tax_id string, legal_name string, modality string, state_code string",
    )
    stddev = (
        statistics.company_statistics(Expenses(ledger_df, registry_df)).first().stddev
    )
    assert stddev == pytest.approx((20 / 3) ** 0.5 / 100, rel=1e-4)
