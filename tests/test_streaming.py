"""Streams store the same rows whatever the order and batching of their input, and wherever they stop."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from quarterbook.distributed.workspace import get_shared_folder
from quarterbook.sinks import commits
from quarterbook.sinks.commits import CommitFolder
from quarterbook.sources import tables
from quarterbook.streaming import intake, intake_sql, monitors, monitors_sql
from tests import brute_force, odd_tables
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    csv_rows,
    executed_plans,
    run_sql,
    read_table_rows,
    write_tables,
)
from tests.test_consolidation import SKIPPED_FILES, FILES_WITHOUT_EXPENSES


def streamed_ledger(data_dir) -> list[tuple]:
    return brute_force.ledger(brute_force.read_landed_files(data_dir))


def known_archives(data_dir) -> list[tuple]:
    days = {}
    for page in read_table_rows(data_dir, "listing_pages"):
        for url in {
            url
            for _, href, url in brute_force.links(page)
            if href.endswith(".zip") and url
        }:
            days.setdefault(url, []).append(page["fetched_at"].date())
    return [(url, min(seen), max(seen), len(seen)) for url, seen in days.items()]


def make_sql_runner(statement):
    return lambda data_dir: run_sql(data_dir, statement)[1]


STREAMING_CASES = [
    (intake.stream_consolidate_files, "filing_files", streamed_ledger),
    (
        intake.stream_drop_redelivered_lines,
        "filing_lines",
        make_sql_runner(intake_sql.STREAM_DROP_REDELIVERED_LINES),
    ),
    (
        intake.stream_validate_filing_lines,
        "filing_lines",
        make_sql_runner(intake_sql.STREAM_VALIDATE_FILING_LINES),
    ),
    (
        intake.stream_company_lookups,
        "company_requests",
        make_sql_runner(intake_sql.STREAM_COMPANY_LOOKUPS),
    ),
    (
        monitors.stream_company_statistics,
        "ledger_lines",
        make_sql_runner(monitors_sql.STREAM_COMPANY_STATISTICS),
    ),
    (
        monitors.stream_daily_intake_quality,
        "filing_lines",
        make_sql_runner(monitors_sql.STREAM_DAILY_INTAKE_QUALITY),
    ),
    (monitors.stream_new_archive_links, "listing_pages", known_archives),
]


def test_stream_consolidate_files(spark, data_dir):
    assert_same_rows(
        intake.stream_consolidate_files(spark, data_dir), streamed_ledger(data_dir)
    )


def test_streamed_files_that_add_nothing_are_reported(spark, odd_dir, tmp_path):
    intake.stream_consolidate_files(spark, odd_dir, tmp_path)
    assert_same_rows(
        csv_rows(tmp_path / "reports/skipped_files"),
        SKIPPED_FILES + FILES_WITHOUT_EXPENSES,
    )


def test_a_missing_table_is_not_taken_for_an_empty_one(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="filing_files"):
        intake.stream_consolidate_files(spark, str(tmp_path))


def test_a_flood_of_copies_is_combined_in_each_task_without_python(spark, tmp_path):
    lines = odd_tables.FILING_LINES[:1] * 50_000 + odd_tables.FILING_LINES[1:2]
    with executed_plans(spark) as plans:
        assert (
            intake.stream_drop_redelivered_lines(
                spark, write_tables(tmp_path, filing_lines=lines)
            ).count()
            == 2
        )
    trees = [plan.partition("\n\n")[0] for plan in plans]
    [reading] = [tree for tree in trees if "ExistingRDD" in tree]
    assert "Aggregate" in reading.rpartition("Exchange")[2] and not any(
        "Arrow" in tree for tree in trees
    )


def test_many_batches_leave_few_folders_and_no_scratch_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    monkeypatch.setattr(commits, "FOLDERS_PER_MERGE", 2)
    for part in range(5):
        data_dir = write_tables(
            tmp_path / "data", filing_lines=odd_tables.FILING_LINES[part::4]
        )
    scratch = Path(
        get_shared_folder(spark).removeprefix("file:"), "quarterbook/scratch"
    )
    before = set(scratch.glob(f"{spark.sparkContext.applicationId}/*"))
    lines = intake.stream_drop_redelivered_lines(spark, data_dir, tmp_path)
    assert set(scratch.glob(f"{spark.sparkContext.applicationId}/*")) == before
    assert {path.split("/")[-2] for path in lines.inputFiles()} == {
        "merged=0-3",
        "commit=4",
    }
    assert_matches_sql(lines, data_dir, intake_sql.STREAM_DROP_REDELIVERED_LINES)


def test_a_stream_reports_skipped_files_while_it_runs(spark, odd_dir, tmp_path):
    with ThreadPoolExecutor() as background:
        running = background.submit(
            intake.stream_consolidate_files, spark, odd_dir, tmp_path, every="1 second"
        )
        while not (spark.streams.active or running.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            assert_same_rows(
                csv_rows(tmp_path / "reports/skipped_files"),
                SKIPPED_FILES + FILES_WITHOUT_EXPENSES,
            )
        finally:
            query.stop()


def test_stream_new_archive_links(spark, data_dir):
    assert_same_rows(
        monitors.stream_new_archive_links(spark, data_dir), known_archives(data_dir)
    )


def test_a_backlog_is_worked_off_in_batches_of_bounded_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    data_dir = write_tables(tmp_path / "data", registry=odd_tables.REGISTRY)
    for part in range(4):
        write_tables(data_dir, ledger_lines=odd_tables.LEDGER_LINES[part::4])
    statistics = monitors.stream_company_statistics(spark, data_dir, tmp_path)
    assert len(list(tmp_path.glob("streamed_statistics/table/commit=*"))) == 4
    assert_matches_sql(statistics, data_dir, monitors_sql.STREAM_COMPANY_STATISTICS)


def test_a_stream_that_keeps_running_picks_up_later_files(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", filing_lines=odd_tables.FILING_LINES[0::2]
    )
    with ThreadPoolExecutor() as background:
        running = background.submit(
            monitors.stream_daily_intake_quality, spark, data_dir, every="1 second"
        )
        while not (spark.streams.active or running.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            # Written elsewhere and moved in, so that the stream never meets half a file.
            [later] = Path(
                write_tables(
                    tmp_path / "later", filing_lines=odd_tables.FILING_LINES[1::2]
                )
            ).rglob("part-*")
            later.rename(Path(tables.table_path(data_dir, "filing_lines"), later.name))
            while query.isActive and query.lastProgress.batchId < 1:
                query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(
        running.result(), data_dir, monitors_sql.STREAM_DAILY_INTAKE_QUALITY
    )


@pytest.mark.parametrize(
    "job, table, expected",
    STREAMING_CASES,
    ids=[job.__name__ for job, _, _ in STREAMING_CASES],
)
def test_a_stream_resumes_after_stops_before_and_after_a_write(
    spark, job, table, expected, tmp_path, monkeypatch
):
    rows = random.Random(3).sample(
        odd_tables.TABLES[table], len(odd_tables.TABLES[table])
    )
    data_dir = write_tables(
        tmp_path / "data", **{**odd_tables.TABLES, table: rows[0::3]}
    )
    output_dir = tmp_path / "output"
    write = CommitFolder.write

    def stop_before_writing(*_):
        raise RuntimeError("stopped on purpose")

    def stop_after_writing(*arguments):
        write(*arguments)
        stop_before_writing()

    assert_same_rows(job(spark, data_dir, output_dir), expected(data_dir))
    for late_rows, stop in (
        (rows[1::3], stop_after_writing),
        (rows[2::3], stop_before_writing),
    ):
        write_tables(data_dir, **{table: late_rows})
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(CommitFolder, "write", stop)
            job(spark, data_dir, output_dir)
        assert_same_rows(job(spark, data_dir, output_dir), expected(data_dir))
