"""Round-trip tests: sink output can be read back unchanged by Spark and by other tools."""

import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from quarterbook.operators.expenses import Expenses
from quarterbook.operators.lookups import (
    build_expense_histories,
    build_history_documents,
    materialize_requested_lines,
)
from quarterbook.plans import (
    consolidation,
    exports,
    serving,
    statistics,
    statistics_sql,
    validation,
    warehouse,
)
from quarterbook.plans.common_sql import IS_REPORTABLE, WITH_JOINED
from quarterbook.sinks.commits import CommitFolder, KeyedTable
from quarterbook.sinks.output import OutputFolder
from quarterbook.sinks.warehouse import Warehouse
from quarterbook.sources.landing import read_landed_files
from quarterbook.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    csv_rows,
    json_rows,
    read_reported_counts,
    run_sql,
)
from tests.odd_tables import REGISTRY

EDGE_CASE_STRINGS = [
    *(
        "007",
        " a ",
        "NA",
        "null",
        "NULL",
        "#x",
        '"',
        '""',
        'a"',
        '"a',
        "\\",
        '\\"',
        "a,b",
        "a;b",
        "\t",
        "é",
    ),
    *(
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\n",
        "\r",
        "\r\n",
        "\n\n",
        "\0",
        "\0a",
        "\N{BYTE ORDER MARK}a",
        "",
        None,
    ),
]


@pytest.mark.parametrize("compressed", [False, True])
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@example(values=EDGE_CASE_STRINGS)
@given(values=st.lists(st.text('a ,"\\\r\n#', max_size=6), min_size=100))
def test_csv_round_trip_preserves_non_empty_strings(
    spark, tmp_path_factory, compressed, values
):
    df = spark.createDataFrame(
        [(value, value, value) for value in values], "a string, b string, c string"
    )
    result_df = OutputFolder(spark, tmp_path_factory.mktemp("csv")).write_csv(
        "texts", df, compressed=compressed
    )
    assert_same_rows(result_df, [(value or None,) * 3 for value in values])


def test_write_overwrites_only_the_target_dataset(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    output = OutputFolder(spark, tmp_path)
    output.write_table("other", spark.range(2))
    output.write_table(
        "numbers", spark.range(4).selectExpr("id", "id AS part"), ["part"]
    )
    assert (
        output.write_table(
            "numbers", spark.range(1).selectExpr("id", "id AS part"), ["part"]
        ).count()
        == 1
    )
    assert (tmp_path / "notes.txt").exists() and pq.read_table(
        tmp_path / "other"
    ).num_rows == 2


def test_large_binary_rows_are_split_across_row_groups(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for i in range(5):
        (tmp_path / f"landing/{i}.zip").write_bytes(
            random.Random(i).randbytes(12 << 20)
        )
    OutputFolder(spark, tmp_path).write_table(
        "files", read_landed_files(spark, str(tmp_path / "landing")).coalesce(1)
    )
    [part_file] = (tmp_path / "files").glob("part-*")
    assert pq.read_metadata(part_file).num_row_groups > 1


def test_upserts_are_correct_across_snapshots_and_replayed_commits(spark, tmp_path):
    schema = "key int, value int"
    table = KeyedTable(
        CommitFolder(spark, str(tmp_path), schema), ["key"], snapshot_every=3
    )
    expected = {}
    for commit_id in range(8):
        changes = (
            {commit_id: commit_id, None: commit_id, commit_id // 2: -commit_id}
            if commit_id != 3
            else {}
        )
        expected.update(changes)
        table.upsert(commit_id, spark.createDataFrame(list(changes.items()), schema))
        table.upsert(commit_id, spark.createDataFrame([(99, 99)], schema))
        assert_same_rows(table.read(), expected.items())
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "commit=6",
        "commit=7",
    }


def test_jobs_read_ledger_from_csv_stage_files(spark, odd_dir, tmp_path):
    ledger_df = consolidation.consolidate_expense_files(
        spark, odd_dir, tmp_path / "first"
    )
    stage_path = str(tmp_path / "first/ledger")

    validated_df = validation.validate_ledger_amounts(
        spark, odd_dir, tmp_path / "second", ledger_csv=stage_path
    )
    assert_same_rows(validated_df.select(*ledger_df.columns), ledger_df)
    assert read_reported_counts(tmp_path / "second") == {
        "lines": len(csv_rows(tmp_path / "second/checked_amounts")),
        "amount_invalid": ledger_df.where("amount IS NULL").count(),
        "amount_nonpositive": ledger_df.where("amount <= 0").count(),
    }
    enriched_df = validation.enrich_ledger(spark, odd_dir, ledger_csv=stage_path)
    assert (
        enriched_df.where("legal_name = 'Beta'").count()
        == ledger_df.where("reg_id = '002'").count()
    )


def test_company_statistics_are_written_in_descending_total_order(
    spark, generated_dir, many_partitions, tmp_path
):
    statistics.aggregate_company_expenses(spark, generated_dir, tmp_path)
    totals = [
        Decimal(row["total"]) for row in csv_rows(tmp_path / "company_statistics_csv")
    ]
    reportable_count = run_sql(
        generated_dir,
        f"{WITH_JOINED} SELECT count(*) FROM joined WHERE {IS_REPORTABLE}",
    )[1][0][0]
    assert totals == sorted(totals, reverse=True)
    assert read_reported_counts(tmp_path) == {
        "reportable_lines": reportable_count,
        "companies": len(totals),
    }


@pytest.mark.parametrize("dropped", [[], ["amount"]])
def test_company_statistics_from_stored_validated_lines(
    spark, odd_dir, tmp_path, dropped
):
    lines_path = str(tmp_path / "lines")
    validation.validate_enriched_ledger(spark, odd_dir, tmp_path)
    spark.read.parquet(str(tmp_path / "validated")).drop(*dropped).write.parquet(
        lines_path
    )
    result_df = statistics.aggregate_company_expenses(
        spark, odd_dir, validated_dir=lines_path
    )
    assert_matches_sql(result_df, odd_dir, statistics_sql.AGGREGATE_COMPANY_EXPENSES)


def test_every_line_is_either_reportable_or_quarantined(spark, odd_dir, tmp_path):
    quarantined_df = validation.quarantine_unreportable_lines(spark, odd_dir, tmp_path)
    reportable_table = pq.read_table(
        tmp_path / "screened/outcome=reportable", columns=["reg_id", "amount_raw"]
    )
    _, expected = run_sql(
        odd_dir,
        f"{WITH_JOINED} SELECT reg_id, amount_raw FROM joined WHERE {IS_REPORTABLE}",
    )
    _, [(joined_count,)] = run_sql(
        odd_dir, f"{WITH_JOINED} SELECT count(*) FROM joined"
    )
    assert_same_rows(reportable_table.to_pylist(), expected)
    assert reportable_table.num_rows + quarantined_df.count() == joined_count


def test_requested_ids_without_history_are_reported(spark, odd_dir, tmp_path):
    serving.serve_expense_histories(spark, odd_dir, tmp_path)
    assert_same_rows(
        csv_rows(tmp_path / "reports/tax_ids_without_history"),
        [(" 333",), ("10101010000110",), ("404",)],
    )


def test_json_histories_are_sorted_and_preserve_nulls_and_decimal_precision(
    spark, odd_dir, tmp_path
):
    exports.export_histories_json(spark, odd_dir, tmp_path)
    histories = [document["history"] for document in json_rows(tmp_path / "histories")]

    def period_sort_key(entry):
        return [
            (entry[name] is None, entry[name])
            for name in ("fiscal_year", "period_label")
        ]

    entries = [entry for history in histories for entry in history]
    assert all(history == sorted(history, key=period_sort_key) for history in histories)
    assert all(
        list(entry) == ["fiscal_year", "period_label", "amount"] for entry in entries
    )
    assert {None, Decimal("9999999999999999.99")} <= {
        entry["amount"] for entry in entries
    }


def test_long_history_is_split_into_documents_of_bounded_size(
    spark, odd_dir, many_partitions
):
    expenses = Expenses(
        read_table(spark, odd_dir, "ledger_lines"),
        read_table(spark, odd_dir, "registry"),
    )
    histories_df = build_expense_histories(materialize_requested_lines(expenses))
    documents = (
        build_history_documents(histories_df, entries_per_document=7)
        .orderBy("tax_id", "part")
        .collect()
    )
    assert max(len(document.history) for document in documents) == 7
    expected_entries = (
        histories_df.orderBy("tax_id", "entry_no").drop("tax_id", "entry_no").collect()
    )
    assert [
        entry for document in documents for entry in document.history
    ] == expected_entries


def test_warehouse_tables_are_typed_and_queryable_after_repeated_loads(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        totals = warehouse.load_warehouse_tables(
            spark, odd_dir, tmp_path, "loaded"
        ).collect()
    for row in totals:
        assert (
            spark.sql(f"SELECT count(*) FROM loaded.{row.table_name}").first()[0]
            == row.row_count
        )

    dtypes = dict(spark.table("loaded.expenses").dtypes)
    assert (dtypes["reg_id"], dtypes["amount"], dtypes["flag_name_blank"]) == (
        "string",
        "decimal(18,2)",
        "boolean",
    )
    assert "tax_id_digits" not in dtypes
    expected_registrations = [
        tuple(value or None for value in (*row[:5], row[-1])) for row in REGISTRY
    ]
    assert_same_rows(spark.table("loaded.registrations"), expected_registrations)
    overflow_df = spark.sql(
        "SELECT total, mean FROM loaded.aggregates WHERE legal_name = 'Enorme'"
    )
    assert_same_rows(overflow_df, [(None, Decimal("9499999999999999.99"))])


def test_external_stage_files_load_by_column_position(spark, tmp_path):
    # A synthetic row, with the header and boolean flags formatted as external tools write them.
    line = '007,12.5,2025,1T2025,False,01234567000189,"Alfa, ""A""",,SP,False,1,12.5,False,False,0123,0,True,surplus'
    (tmp_path / "stage.csv").write_text(f"any,header\r\n{line}\r\n")
    loaded_df = Warehouse(OutputFolder(spark, tmp_path), "by_position").load(
        "expenses", str(tmp_path / "stage.csv")
    )
    expected_fields = (
        "007",
        "01234567000189",
        'Alfa, "A"',
        None,
        "SP",
        "1T2025",
        "12.5",
        Decimal("12.50"),
    )
    assert_same_rows(
        loaded_df, [(*expected_fields, False, False, False, True, False, True, 2025)]
    )
