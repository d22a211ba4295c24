"""Tests that table compaction preserves rows and commit history, and deletes only what the current run wrote."""

from datetime import timedelta

import pytest

from quarterbook.distributed import files
from quarterbook.incremental.ledger import StoredLedger
from quarterbook.plans.maintenance import compact_table
from quarterbook.sinks.commits import CommitFolder
from quarterbook.sources.tables import read_table
from tests.helpers import assert_same_rows, csv_rows, write_tables
from tests.odd_tables import LATE, make_filing_csv


def append_commits(spark, table_dir, commit_numbers, tidy=False) -> CommitFolder:
    table = CommitFolder(spark, str(table_dir), "id bigint")
    for commit_no in commit_numbers:
        table.append(
            commit_no, spark.range(commit_no // 2, commit_no // 2 + 1, numPartitions=1)
        )
        if tidy:
            table.tidy()
    return table


def test_incremental_compaction_limits_file_and_folder_counts(spark, tmp_path):
    table = append_commits(spark, tmp_path, range(50), tidy=True)
    assert len(table.read().inputFiles()) == 8 and len(list(tmp_path.iterdir())) <= 16
    assert table.numbers() == list(range(50)) and table.next_number() == 50
    assert_same_rows(table.read(), [(commit_no // 2,) for commit_no in range(50)])
    assert_same_rows(table.read_numbered([7, 8]), [(3, 7), (4, 8)])


def test_append_is_idempotent_after_compaction(spark, tmp_path):
    append_commits(spark, tmp_path / "table", [1, 2, 3])
    assert_same_rows(compact_table(spark, str(tmp_path / "table")), [(3, 3, 1, 3)])
    table = append_commits(spark, tmp_path / "table", [4, 1])
    assert_same_rows(compact_table(spark, table.path), [(2, 4, 1, 4)])
    assert [folder.name for folder in (tmp_path / "table").iterdir()] == ["merged=1-4"]
    assert_same_rows(table.read(), [(0,), (1,), (1,), (2,)])


def test_interrupted_compaction_is_ignored_and_prior_run_folders_are_reported_not_deleted(
    spark, tmp_path, monkeypatch
):
    table = append_commits(spark, tmp_path / "table", [0, 1])
    # Simulate partial output from an interrupted compaction.
    (tmp_path / "table/merged=0-1").mkdir()
    (tmp_path / "table/merged=0-1/part-unfinished.parquet").write_bytes(b"PAR1")
    assert_same_rows(table.read(), [(0,), (0,)])

    monkeypatch.setattr(files, "_own_folders", set())
    compact_table(spark, table.path, tmp_path / "output")
    assert_same_rows(table.read(), [(0,), (0,)])
    superseded_folders = [
        (str(folder),) for folder in (tmp_path / "table").glob("commit=*")
    ]
    assert len(superseded_folders) == 2
    assert_same_rows(
        csv_rows(tmp_path / "output/reports/superseded_folders"), superseded_folders
    )


def test_compacted_ledger_excludes_superseded_and_uncommitted_lines(spark, tmp_path):
    ledger = StoredLedger(spark, str(tmp_path / "ledger"))

    def make_filing_batch(day: int):
        file = (
            "extraido/1T2025.csv",
            LATE + timedelta(day),
            make_filing_csv(f"00{day};Despesas;1"),
        )
        return read_table(
            spark,
            write_tables(tmp_path / str(day), filing_files=[file]),
            "filing_files",
        )

    ledger.ingest(make_filing_batch(1))
    ledger.ingest(make_filing_batch(2))
    ledger.store_lines(ledger.next_commit(), make_filing_batch(3))
    compact_table(spark, str(tmp_path / "ledger"))
    assert_same_rows(ledger.lines().select("reg_id"), [("002",)])
    ledger.ingest(make_filing_batch(4))
    assert_same_rows(ledger.lines().select("reg_id"), [("004",)])


def test_compaction_rejects_non_table_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        compact_table(spark, str(tmp_path))
