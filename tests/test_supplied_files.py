"""CSV files written by another program give the same answers and tables as the library's own validated lines."""

import csv
import gzip

import pytest

from quarterbook.operators.expenses import Expenses
from quarterbook.plans import statistics, statistics_sql, supplied, validation_sql
from quarterbook.sinks.output import OutputFolder
from quarterbook.sinks.warehouse import STAGE_LAYOUTS, Warehouse
from quarterbook.sources.stage_files import VALIDATED_HEADERS
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    csv_rows,
    run_sql,
    write_tables,
)
from tests.odd_tables import LATE

EXPENSE_FIELDS = STAGE_LAYOUTS["expenses"][1]
VALIDATED_SQL = f"""(
    SELECT *, flag_amount_nonpositive AS ledger_flag_nonpositive FROM ({validation_sql.VALIDATE_ENRICHED_LEDGER}))"""


def write_csv(path, data_dir: str, statement: str) -> str:
    """Write a SQL result to CSV and return the path. Python's csv module serializes booleans as True and False."""
    columns, rows = run_sql(data_dir, statement)
    with open(path, "w", encoding="utf-8", newline="") as file:
        header = [VALIDATED_HEADERS.get(name, name) for name in columns]
        csv.writer(file, lineterminator="\n").writerows([header, *rows])
    return str(path)


@pytest.mark.parametrize(
    "fields",
    [
        EXPENSE_FIELDS,
        [field for field in reversed(EXPENSE_FIELDS) if field != "amount"],
    ],
)
def test_report_resolves_validated_csv_columns_by_header(
    spark, odd_dir, tmp_path, fields
):
    write_csv(
        tmp_path / "validated.csv",
        odd_dir,
        f"SELECT {', '.join(fields)} FROM {VALIDATED_SQL}",
    )
    result_df = statistics.aggregate_company_expenses(spark, str(tmp_path))
    assert_matches_sql(result_df, odd_dir, statistics_sql.AGGREGATE_COMPANY_EXPENSES)


def test_answer_from_csv_writes_outputs(spark, odd_dir, tmp_path):
    validated_csv = write_csv(
        tmp_path / "lines.csv",
        odd_dir,
        f"SELECT {', '.join(EXPENSE_FIELDS)} FROM {VALIDATED_SQL}",
    )
    results = supplied.answer_from_csv(
        spark, validated_csv, odd_dir, tmp_path
    ).collect()
    totals = [row.total for row in results if row.answer == "statistics"]
    assert [row["total"] for row in csv_rows(tmp_path / "company_statistics_csv")] == [
        *map(str, sorted(totals)[::-1])
    ]
    history_counts = {
        (row.tax_id, row.match_count)
        for row in results
        if row.answer == "profile" and row.match_count
    }
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "histories")).groupBy("tax_id").count(),
        history_counts,
    )
    search_counts = [
        (row.request_id, row.match_count) for row in results if row.answer == "search"
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "search_pages")).select("search_id", "total"),
        search_counts,
    )


def test_answer_from_csv_handles_null_duplicate_and_malformed_lines(spark, tmp_path):
    # Synthetic data: Alfa has two tax IDs, tax ID 11 has two names, and tax ID 33 has no valid amount.
    lines = ["11,Alfa,,SP,2025,1T2025,,2"] * 2 + [
        "11,Beta,Coop,RJ,2024,4T2024,,-1",
        "22,Alfa,,SP,2025,1T2025,,5",
    ]
    lines += ["33,Gama,,,,,x,", ",,,,2025,1T2025,,7"]
    (tmp_path / "lines.csv").write_text(
        "\n".join([",".join(VALIDATED_HEADERS.values()), *lines])
    )
    requests = [
        (1, LATE, "11"),
        (1, LATE, "11"),
        (2, LATE, "33"),
        (3, LATE, None),
        (4, LATE, "404"),
    ]
    data_dir = write_tables(
        tmp_path, company_requests=requests, search_requests=[(1, None, None, None)]
    )
    expected = [
        ("statistics", None, None, "Alfa", None, "SP", None, 9, 3.0, 3**0.5),
        ("overall", None, None, None, None, None, None, 16, 4.0, None),
        ("top", None, "22", "Alfa", None, None, None, 5, None, None),
        ("top", None, "11", "Alfa", None, None, None, 4, None, None),
        ("profile", 1, "11", "Beta", "Coop", "RJ", 3, 3, None, None),
        ("profile", 2, "33", "Gama", None, None, 1, 0, None, None),
        ("profile", 3, None, None, None, None, 0, 0, None, None),
        ("profile", 4, "404", None, None, None, 0, 0, None, None),
        ("search", 1, None, None, None, None, 5, None, None, None),
    ]
    assert_same_rows(
        supplied.answer_from_csv(spark, str(tmp_path / "lines.csv"), data_dir), expected
    )


def test_pre_aggregates_are_not_reused_for_other_grouping_keys_or_filters(spark):
    rows = [
        ("SP", 2024, "1"),
        ("SP", 2025, "2"),
        ("SP", 2025, "-4"),
        (None, 2025, "8"),
        ("RJ", 2024, "x"),
    ]
    lines_df = spark.createDataFrame(
        rows, "state_code string, fiscal_year int, amount_raw string"
    )
    pre_aggregated = Expenses(lines_df).summed(["state_code"])
    assert_same_rows(
        pre_aggregated.tally(["state_code"]), [("SP", 3, -1), (None, 1, 8)]
    )
    assert_same_rows(
        pre_aggregated.tally(["fiscal_year"]), [(2024, 1, 1), (2025, 3, 6)]
    )
    assert_same_rows(
        pre_aggregated.where(lines_df.fiscal_year == 2024).tally(["state_code"]),
        [("SP", 1, 1)],
    )


def test_load_stage_files_maps_columns_by_position_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    validated_csv = write_csv(
        tmp_path / "lines.csv",
        odd_dir,
        f"SELECT {', '.join(EXPENSE_FIELDS)} FROM {VALIDATED_SQL}",
    )
    aggregates_csv = write_csv(
        tmp_path / "sums.csv", odd_dir, "VALUES ('NA', ' SP', 1.005, '1e16', NULL)"
    )
    for _ in range(2):
        loaded_df = supplied.load_stage_files(
            spark, validated_csv, aggregates_csv, tmp_path, "supplied"
        )
        _, rows = run_sql(
            odd_dir, f"SELECT {', '.join(loaded_df.columns)} FROM {VALIDATED_SQL}"
        )
        expected = [[None if value == "" else value for value in row] for row in rows]
        assert_same_rows(
            spark.table("supplied.expenses").select(*loaded_df.columns), expected
        )
        [aggregate_row] = spark.table("supplied.aggregates").collect()
        assert [*map(str, aggregate_row)] == ["NA", " SP", "1.01", "None", "None"]


def test_staged_files_are_compressed_and_round_trip(spark, tmp_path):
    # Synthetic data: a name containing the special characters that require CSV quoting.
    name = ' Saúde, "NA"\\\n S.A. '
    base_row = dict.fromkeys(EXPENSE_FIELDS, "False") | {
        "legal_name": name,
        "fiscal_year": "2025",
    }
    lines_df = spark.createDataFrame(
        [base_row | {"reg_id": f"{i:08}"} for i in range(2000)]
    )
    aggregates_df = spark.createDataFrame(
        [(name, "SP", "1", "1", "0")], STAGE_LAYOUTS["aggregates"][1]
    )
    warehouse = Warehouse(OutputFolder(spark, tmp_path), "staged")
    paths = warehouse.stage("expenses", lines_df.coalesce(2)), warehouse.stage(
        "aggregates", aggregates_df
    )
    compressed = b"".join(
        path.read_bytes() for path in (tmp_path / "stage/expenses").glob("part-*")
    )
    assert 0 < 5 * len(compressed) < len(gzip.decompress(compressed))
    loaded_df = supplied.load_stage_files(spark, *paths, tmp_path, "staged")
    assert_same_rows(
        loaded_df.select("reg_id", "legal_name"),
        [(f"{i:08}", name) for i in range(2000)],
    )
