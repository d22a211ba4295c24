"""The ledger is updated when new downloads replace earlier ones. All archives are synthetic."""

from decimal import Decimal

from quarterbook.incremental.downloads import DownloadedLedger
from quarterbook.plans.incremental import refresh_ledger_from_downloads
from quarterbook.sinks.output import OutputFolder
from tests.helpers import (
    assert_same_rows,
    csv_rows,
    get_file_mtimes,
    reassemble_files,
    write_tables,
)
from tests.odd_tables import LATE, make_filing_csv, make_zip_archive

ONE = make_filing_csv("001;Despesas;1")
TWO = make_filing_csv("001;Despesas;2", "001;Despesas;2")


def test_refresh_replaces_changed_files_without_rewriting_unchanged_files(
    spark, tmp_path
):
    def run_refresh(run_name, archives, landed_files):
        tables = {"filing_archives": archives, "filing_files": landed_files}
        rows = {
            table: [(path, LATE, data) for path, data in files.items()]
            for table, files in tables.items()
        }
        return refresh_ledger_from_downloads(
            spark, write_tables(tmp_path / run_name, **rows), tmp_path / "output"
        )

    initial_archives = {
        "a.zip": make_zip_archive(("1T.csv", ONE), ("2T.csv", ONE)),
        "b.zip": make_zip_archive(("3T.csv", ONE), ("4T.csv", ONE)),
    }
    run_refresh(
        "first",
        {**initial_archives, "c.zip": b"", "d.zip": make_zip_archive(("7T.csv", ONE))},
        {"extraido/6T.csv": ONE},
    )
    updated_archives = {
        "a.zip": make_zip_archive(("1T.csv", ONE), ("2T.csv", TWO)),
        "b.zip": make_zip_archive(("3T.csv", b"")),
        "c.zip": make_zip_archive(("5T.csv", TWO)),
        "d.zip": b"cut off",
    }
    landed_files = {"extraido/6T.csv": TWO, "extraido/1T.csv": TWO}
    statuses = [
        "unchanged",
        "replaced",
        "replaced",
        "unchanged",
        "new",
        "replaced",
        "unchanged",
    ]
    expected_files = {
        f"extraido/{i}T.csv": data
        for i, data in enumerate([ONE, TWO, b"", ONE, TWO, TWO, ONE], 1)
    }
    totals = {
        ONE: (1, Decimal("1.00")),
        TWO: (2, Decimal("4.00")),
        b"": (0, Decimal("0.00")),
    }
    expected = [
        (path, status, *totals[data])
        for (path, data), status in zip(expected_files.items(), statuses)
    ]
    assert_same_rows(run_refresh("second", updated_archives, landed_files), expected)
    assert_same_rows(
        csv_rows(tmp_path / "output/reports/broken_archives"), [("d.zip",)]
    )
    assert_same_rows(
        csv_rows(tmp_path / "output/reports/skipped_files"),
        [("extraido/3T.csv", "missing_columns")],
    )
    assert (
        reassemble_files(
            DownloadedLedger(OutputFolder(spark, tmp_path / "output")).blocks()
        )
        == expected_files
    )
    assert spark.read.parquet(str(tmp_path / "output/extracted/commit=1")).count() == 4

    mtimes_before = [
        get_file_mtimes(tmp_path / "output" / name)
        for name in ("extracted", "downloaded_ledger")
    ]
    assert_same_rows(
        run_refresh("third", updated_archives, landed_files),
        [(row[0], "unchanged", *row[2:]) for row in expected],
    )
    assert [
        get_file_mtimes(tmp_path / "output" / name)
        for name in ("extracted", "downloaded_ledger")
    ] == mtimes_before
