"""Jobs that load stored tables incrementally. Pass the same ``output_dir`` on every run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.incremental.downloads import DownloadedLedger
from quarterbook.incremental.ledger import StoredLedger
from quarterbook.incremental.registry import StoredRegistry
from quarterbook.incremental.restatements import RestatedLedger
from quarterbook.plans.inputs import parse_registry
from quarterbook.sinks.output import OutputFolder
from quarterbook.sources.registry_files import LATIN_1
from quarterbook.sources.tables import read_table

FIRST_LOAD_BEFORE = date(2025, 1, 1)


def ingest_landed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    decimal_comma: bool = False,
) -> DataFrame:
    """Ingest files added or changed since the last run into the stored ledger and return its totals per file."""
    ledger = StoredLedger(
        spark, OutputFolder(spark, output_dir).path("stored_ledger"), decimal_comma
    )
    ledger.ingest(read_table(spark, data_dir, "filing_files"))
    return ledger.totals_per_file()


def resume_interrupted_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_before: date = FIRST_LOAD_BEFORE,
) -> DataFrame:
    """Simulate crash recovery by building the stored ledger in three runs, leaving the second uncommitted.

    The first run loads files modified before ``first_load_before``. The second writes the remaining files' lines
    but not their file metadata. The third completes the load. The totals match those of ``ingest_landed_files``.
    """
    files_df = read_table(spark, data_dir, "filing_files")
    ledger = StoredLedger(spark, OutputFolder(spark, output_dir).path("stored_ledger"))
    ledger.ingest(files_df.where(F.col("modified_at") < F.lit(first_load_before)))
    if (pending_files_df := ledger.new_files(files_df)) is not None:
        ledger.store_lines(ledger.next_commit(), pending_files_df)
    ledger.ingest(files_df)
    return ledger.totals_per_file()


def refresh_ledger_from_downloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    decimal_comma: bool = False,
) -> DataFrame:
    """Refresh a stored ledger from all archives and extracted filings, parsing only those that changed."""
    archives_df, files_df = (
        read_table(spark, data_dir, name)
        for name in ("filing_archives", "filing_files")
    )
    return DownloadedLedger(OutputFolder(spark, output_dir), decimal_comma).refresh(
        archives_df, files_df
    )


def replace_restated_filings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_before: date = FIRST_LOAD_BEFORE,
    decimal_comma: bool = False,
) -> DataFrame:
    """Load lines received before ``first_load_before``, merge in the rest, and return the restated ledger."""
    lines_df = read_table(spark, data_dir, "filing_lines")
    ledger = RestatedLedger(
        spark, OutputFolder(spark, output_dir).path("restated_ledger"), decimal_comma
    )
    is_first_load = F.col("received_at") < F.lit(first_load_before)
    ledger.merge(lines_df.where(is_first_load))
    ledger.merge(lines_df.where(~is_first_load))
    return ledger.lines()


def upsert_registry_downloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_encoding: str = LATIN_1,
) -> DataFrame:
    """Seed the stored registry, upsert the raw downloads day by day, and return the stored registrations.

    Subsequent runs merge only the days that have new files.
    """
    output = OutputFolder(spark, output_dir)
    registry = StoredRegistry(spark, output.path("stored_registry"))
    registry.seed(read_table(spark, data_dir, "registry"))
    files_df = read_table(spark, data_dir, "registry_files")
    downloaded_on = F.col("downloaded_on")
    if pending_days := registry.days_to_merge(files_df):
        updates_df = parse_registry(
            files_df.where(downloaded_on.isin(pending_days)), output, registry_encoding
        )
        for day in pending_days:
            registry.merge(updates_df.where(downloaded_on == day), day)
            registry.record_files(files_df.where(downloaded_on == day), day)
    return registry.read()
