"""Stored tables reach the same state regardless of how input is batched across runs or where a run is interrupted."""

import os
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarterbook.columns import COMPANY_DETAIL_COLUMNS
from quarterbook.incremental import ledger as stored_ledger
from quarterbook.incremental.ledger import StoredLedger
from quarterbook.incremental.registry import StoredRegistry
from quarterbook.incremental.restatements import RestatedLedger
from quarterbook.plans import incremental, incremental_sql
from quarterbook.plans.acquisition import unpack_archives
from quarterbook.plans.landing import import_landing_folder
from quarterbook.sources.registry_files import parse_registrations_by_header
from quarterbook.sources.tables import read_table
from tests import brute_force
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    read_reported_counts,
    read_table_rows,
    write_tables,
)
from tests.odd_tables import (
    FILING_FILES,
    REGISTRY,
    REGISTRY_FILES,
    make_registry_csv,
    make_zip_archive,
)


def totals_per_file(data_dir) -> list[tuple]:
    amounts_by_path = {}
    for path, _, amount, *_ in brute_force.ledger(
        brute_force.read_landed_files(data_dir)
    ):
        amounts_by_path.setdefault(path, []).append(amount or 0)
    return [
        (path, len(amounts), sum(amounts, Decimal("0.00")))
        for path, amounts in amounts_by_path.items()
    ]


def get_merged_registry(data_dir) -> list[tuple]:
    rows = [
        (
            brute_force.stripped(row["reg_id"]),
            *(row[column] for column in COMPANY_DETAIL_COLUMNS),
            None,
        )
        for row in read_table_rows(data_dir, "registry")
    ]
    downloads = [(*row[3:], row[2]) for row in brute_force.registrations(data_dir)]
    for download_date in sorted({row[-1] for row in downloads}):
        updates = [row for row in downloads if row[-1] == download_date]
        updated_keys = {row[0] for row in updates}
        rows = [row for row in rows if row[0] not in updated_keys] + updates
    return [row for row in rows if row[0] is not None]


@pytest.mark.parametrize(
    "job", [incremental.ingest_landed_files, incremental.resume_interrupted_ingest]
)
def test_ingest_stores_each_line_once_and_rerun_is_noop(spark, job, data_dir, tmp_path):
    assert_same_rows(job(spark, data_dir, tmp_path), totals_per_file(data_dir))
    mtimes_before = get_file_mtimes(tmp_path)
    assert_same_rows(job(spark, data_dir, tmp_path), totals_per_file(data_dir))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_processed_files_are_not_reparsed_even_if_skipped(
    spark, odd_dir, tmp_path, monkeypatch
):
    files_df = read_table(spark, odd_dir, "filing_files")
    ledger = StoredLedger(spark, str(tmp_path))
    ledger.ingest(files_df.where(F.year("modified_at") == 2024))
    processed_paths = {row.file_path for row in ledger.files().collect()}
    assert {
        "a/2025/extraido/1T2025.csv",
        "a/2025/extraido/1T2025.xlsx",
        "b/extraido/empty.csv",
    } <= processed_paths

    parsed_paths = set()
    original_consolidate = stored_ledger.consolidate

    def consolidate_spy(batch_df, **kwargs):
        parsed_paths.update(row.file_path for row in batch_df.collect())
        return original_consolidate(batch_df, **kwargs)

    monkeypatch.setattr(stored_ledger, "consolidate", consolidate_spy)
    ledger.ingest(files_df)
    assert parsed_paths and not parsed_paths & processed_paths


def test_new_files_does_not_read_bytes_from_processed_part_files(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", filing_files=FILING_FILES[:1])
    ledger = StoredLedger(spark, str(tmp_path / "ledger"))
    ledger.ingest(read_table(spark, data_dir, "filing_files"))
    [processed_part] = (tmp_path / "data").rglob("part-*")
    os.utime(processed_part, (0, 0))

    write_tables(data_dir, filing_files=FILING_FILES[1:2])
    new_files_df = ledger.new_files(read_table(spark, data_dir, "filing_files"))
    # Corrupt the processed part file so that any attempt to read it fails.
    processed_part.write_bytes(b"?" * processed_part.stat().st_size)
    assert_same_rows(new_files_df, FILING_FILES[1:2])


def test_reimporting_landing_folder_adds_only_new_files(spark, tmp_path):
    data_dir, landing_dir, registry_dir = (
        str(tmp_path / name) for name in ("data", "landing", "registry")
    )
    (tmp_path / "landing/a/2025/extraido").mkdir(parents=True)
    (tmp_path / "registry").mkdir()
    (tmp_path / "registry/cadastro.csv").write_bytes(make_registry_csv("001;1;Alfa"))
    for day, (path, _, content) in enumerate(FILING_FILES[:2], start=1):
        (tmp_path / "landing" / path).write_bytes(content)
        os.utime(tmp_path / "registry/cadastro.csv", (0, day * 86_400))
        row_counts_df = import_landing_folder(
            spark, data_dir, landing_dir, registry_dir
        )
        assert_same_rows(
            row_counts_df,
            [("filing_archives", 0), ("filing_files", day), ("registry_files", day)],
        )

    mtimes_before = get_file_mtimes(data_dir)
    import_landing_folder(spark, data_dir, landing_dir, registry_dir)
    assert get_file_mtimes(data_dir) == mtimes_before
    assert brute_force.read_landed_files(data_dir) == {
        path: content for path, _, content in FILING_FILES[:2]
    }


def test_import_includes_hidden_and_empty_files_and_replaces_changed_archives(
    spark, tmp_path
):
    data_dir = str(tmp_path / "data")
    year_dir = tmp_path / "landing/_a/2025"
    (year_dir / "extraido").mkdir(parents=True)
    for name, content in {
        "extraido/_2T2025.csv": b"x",
        "extraido/.3T2025.csv": b"",
        "1T2025.zip": b"",
    }.items():
        (year_dir / name).write_bytes(content)
    for content, broken_count, unpacked_count in (
        (b"", 1, 0),
        (make_zip_archive(("1T2025.csv", b"repaired")), 0, 1),
        (b"", 1, 0),
    ):
        (year_dir / "1T2025.zip").write_bytes(content)
        os.utime(year_dir / "1T2025.zip", (0, 0))
        row_counts_df = import_landing_folder(
            spark, data_dir, str(tmp_path / "landing")
        )
        assert_same_rows(row_counts_df, [("filing_archives", 1), ("filing_files", 2)])
        assert (
            unpack_archives(spark, data_dir, tmp_path / "output").count()
            == unpacked_count
        )
        assert (
            read_reported_counts(tmp_path / "output")["broken_archives"] == broken_count
        )


def test_lines_are_not_visible_until_their_files_are_committed(
    spark, odd_dir, tmp_path
):
    files_df = read_table(spark, odd_dir, "filing_files")
    ledger = StoredLedger(spark, str(tmp_path))
    ledger.store_lines(ledger.next_commit(), files_df)
    # Simulate the partial write left by an interrupted commit.
    (tmp_path / "files/commit=0").mkdir(parents=True)
    (tmp_path / "files/commit=0/part-unfinished.parquet").write_bytes(b"PAR1")
    assert ledger.lines().isEmpty()

    ledger.ingest(files_df)
    assert_same_rows(
        ledger.lines(), brute_force.ledger(brute_force.read_landed_files(odd_dir))
    )


def test_restatement_merge_is_order_independent_and_idempotent(
    spark, odd_dir, tmp_path
):
    lines_df = read_table(spark, odd_dir, "filing_lines")
    ledger = RestatedLedger(spark, str(tmp_path))
    for predicate in (
        "delivery_id >= 3 AND line_no > 10",
        "delivery_id <= 3",
        "line_no <= 20",
    ):
        ledger.merge(lines_df.where(predicate))
    assert_matches_sql(
        ledger.lines(), odd_dir, incremental_sql.REPLACE_RESTATED_FILINGS
    )


def test_restatement_without_expense_lines_deletes_existing_lines_for_its_path(
    spark, odd_dir, tmp_path
):
    lines_df = read_table(spark, odd_dir, "filing_lines")
    ledger = RestatedLedger(spark, str(tmp_path))
    ledger.merge(lines_df.where("delivery_id = 5"))
    assert not ledger.lines().isEmpty()
    ledger.merge(lines_df.where("delivery_id = 9"))
    assert ledger.lines().isEmpty()


def test_upsert_registry_downloads(spark, data_dir):
    assert_same_rows(
        incremental.upsert_registry_downloads(spark, data_dir),
        get_merged_registry(data_dir),
    )


def test_replaying_registry_downloads_is_idempotent(spark, odd_dir, tmp_path):
    incremental.upsert_registry_downloads(spark, odd_dir, tmp_path)
    registry = StoredRegistry(spark, str(tmp_path / "stored_registry"))
    records_df = parse_registrations_by_header(
        read_table(spark, odd_dir, "registry_files")
    )
    for download_date in sorted(
        {row["downloaded_on"] for row in read_table_rows(odd_dir, "registry_files")},
        reverse=True,
    ):
        registry.merge(
            records_df.where(F.col("downloaded_on") == download_date), download_date
        )
        assert_same_rows(registry.read(), get_merged_registry(odd_dir))
    expected_keyless = [("Sem Registro",), (None,), ("Sem Chave",), ("Sem Chave",)]
    assert_same_rows(registry.keyless().select("legal_name"), expected_keyless)


def test_incremental_upsert_merges_only_dates_with_new_files(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data", registry=REGISTRY, registry_files=REGISTRY_FILES
    )
    incremental.upsert_registry_downloads(spark, data_dir, tmp_path / "output")
    late_dates = [date(2026, 1, 12), date(2026, 2, 2), date(2026, 4, 6)]
    late_files = [
        (day.month + 10, day, make_registry_csv(f"00{day.month};1;Atrasada"))
        for day in late_dates
    ]
    write_tables(data_dir, registry_files=late_files)

    merged_dates = []
    original_merge = StoredRegistry.merge

    def merge_spy(registry, records_df, download_date):
        merged_dates.append(download_date)
        original_merge(registry, records_df, download_date)

    monkeypatch.setattr(StoredRegistry, "merge", merge_spy)
    for _ in range(2):
        result_df = incremental.upsert_registry_downloads(
            spark, data_dir, tmp_path / "output"
        )
        assert merged_dates == late_dates
        assert_same_rows(result_df, get_merged_registry(data_dir))
