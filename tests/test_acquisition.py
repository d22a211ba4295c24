"""Tests for selecting archives, unpacking them and expanding their members into lines."""

import hashlib
import re

from quarterbook.operators.unpacking import unpack
from quarterbook.plans import acquisition
from quarterbook.sinks.output import OutputFolder
from quarterbook.sources.archives import scan_archives
from quarterbook.sources.tables import read_table
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    csv_rows,
    reassemble_files,
    get_physical_plan,
    read_reported_counts,
)
from tests.odd_tables import make_zip_archive


def test_unpack_archives(spark, data_dir, tmp_path):
    archives = brute_force.read_archive_members(data_dir)
    files = brute_force.unpack(archives)
    expected = [
        (path, origin, len(data), hashlib.sha256(data).hexdigest())
        for path, (origin, data) in files.items()
    ]

    assert_same_rows(acquisition.unpack_archives(spark, data_dir, tmp_path), expected)
    broken = [(path,) for path, members in archives.items() if members is None]
    assert_same_rows(csv_rows(tmp_path / "reports/broken_archives"), broken)
    expected_counts = {
        "archives": len(archives),
        "extracted_files": len(files),
        "broken_archives": len(broken),
    }
    assert read_reported_counts(tmp_path) == expected_counts


def test_unpacking_is_idempotent_and_prevents_path_traversal(spark, odd_dir, tmp_path):
    expected = [
        (path, data)
        for path, (_, data) in brute_force.unpack(
            brute_force.read_archive_members(odd_dir)
        ).items()
    ]
    for _ in range(2):
        archives_df = read_table(spark, odd_dir, "filing_archives")
        stored = reassemble_files(
            acquisition.store_unpacked(
                archives_df, OutputFolder(spark, tmp_path)
            ).blocks()
        )
        assert_same_rows(stored.items(), expected)
    assert "a/2025/extraido/3T2025 revisão.csv" in stored


def test_acquire_latest_archives(spark, data_dir, tmp_path):
    archives = brute_force.read_archive_members(data_dir)
    expected = []
    for site, start_url, rank, year, name, _ in brute_force.Crawler(data_dir).latest():
        path = f"{site}/{year}/{name}"
        if archives.get(path) is None:
            outcome = "broken" if path in archives else "pending", None, None
        else:
            outcome = (
                "unpacked",
                len(archives[path]),
                sum(len(data) for *_, data in archives[path]),
            )
        expected.append((start_url, rank, path, *outcome))

    assert_same_rows(
        acquisition.acquire_latest_archives(spark, data_dir, tmp_path), expected
    )
    selected_paths = {row[2] for row in expected}
    pending_paths = [
        row["archive_path"] for row in csv_rows(tmp_path / "reports/pending_archives")
    ]
    assert sorted(pending_paths) == sorted(selected_paths - archives.keys())
    expected_files = brute_force.unpack(
        {path: archives[path] for path in selected_paths & archives.keys()}
    )
    assert read_reported_counts(tmp_path)["extracted_files"] == len(expected_files)


def test_expand_archive_lines(spark, data_dir):
    expected = []
    for path, members in brute_force.read_archive_members(data_dir).items():
        if members is None:
            expected.append((path, None, None, None, None, "broken_archive"))
        for member_no, name, data in members or []:
            if not name.lower().endswith((".csv", ".txt")):
                continue
            try:
                *lines, last_line = re.split("\r?\n", data.decode("utf-8-sig"))
            except UnicodeDecodeError:
                expected.append((path, member_no, name, None, None, "not_utf8"))
                continue
            numbered_lines = enumerate([*lines, last_line] if last_line else lines, 1)
            expected.extend(
                (path, member_no, name, line_no, line, None)
                for line_no, line in numbered_lines
            )
    assert_same_rows(acquisition.expand_archive_lines(spark, data_dir), expected)


def test_corrupt_archives_never_fail_the_job_or_yield_incorrect_bytes(spark):
    # Corrupt a synthetic archive at each byte offset in turn.
    content = b"001;Despesas;1\n" * 5
    valid_zip = make_zip_archive(("1T2025.csv", content))
    corrupted_zips = [
        (
            f"{offset}-{mask}",
            valid_zip[:offset]
            + bytes([valid_zip[offset] ^ mask])
            + valid_zip[offset + 1 :],
        )
        for offset in range(len(valid_zip))
        for mask in (0x01, 0x04, 0x06, 0xFF)
    ]
    archives_df = spark.createDataFrame(
        corrupted_zips, "archive_path string, zip_bytes binary"
    )
    rows = scan_archives(archives_df).collect()
    is_broken = {
        row.archive_path: row.members is None for row in rows if row.member_no is None
    }
    assert len(is_broken) == len(corrupted_zips) and set(is_broken.values()) == {
        True,
        False,
    }
    extracted = [(row.archive_path, row.content) for row in rows if row.member_no]
    assert_same_rows(
        extracted, [(path, content) for path, broken in is_broken.items() if not broken]
    )


def test_decompressed_bytes_are_stored_without_a_shuffle(spark, odd_dir, as_if_large):
    archives_df = read_table(spark, odd_dir, "filing_archives")
    expected = brute_force.unpack(brute_force.read_archive_members(odd_dir))
    assert "Exchange" not in get_physical_plan(unpack(archives_df))
    stored = reassemble_files(
        acquisition.store_unpacked(archives_df, OutputFolder(spark)).blocks()
    )
    assert stored == {path: data for path, (_, data) in expected.items()}
