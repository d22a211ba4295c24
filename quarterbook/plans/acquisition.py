"""Jobs that process downloaded archives. Corrupt archives are reported and never fail a job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.distributed.joins import lookup_join
from quarterbook.operators import discovery, unpacking
from quarterbook.operators.unpacking import UnpackResult
from quarterbook.plans.discovery import discover_latest_archives
from quarterbook.sinks.output import OutputFolder
from quarterbook.sources.archives import read_archive_lines
from quarterbook.sources.tables import read_table


def expand_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text lines of all archives, for inspecting filings without unpacking them."""
    return read_archive_lines(read_table(spark, data_dir, "filing_archives"))


def unpack_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack every archive, and return the size and hash of each file.

    The ``unpacked_files`` table maps each path to its archive member, and ``unpacked`` holds the members' blocks.
    """
    output = OutputFolder(spark, output_dir)
    return store_unpacked(
        read_table(spark, data_dir, "filing_archives"), output
    ).files.drop("member_no")


def acquire_latest_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack each site's latest archives, and return whether each is unpacked, broken or still pending.

    This job downloads nothing; ``reports/pending_archives`` lists the archives for an external downloader to fetch.
    """
    selected, unpacked = store_latest_archives(
        data_dir, OutputFolder(spark, output_dir)
    )
    return unpacking.with_unpack_status(selected, unpacked.rows).select(
        "start_url", "rank", "archive_path", "status", "member_count", "unpacked_bytes"
    )


def store_latest_archives(
    data_dir: str, output: OutputFolder
) -> tuple[DataFrame, UnpackResult]:
    """Select the latest archives and unpack those that have landed. Return the selection and the unpack result."""
    latest = discovery.with_archive_path(
        discover_latest_archives(output.spark, data_dir)
    )
    selected = output.write_table("selected_archives", latest)
    landed = read_table(output.spark, data_dir, "filing_archives")
    output.report_rows(
        "pending_archives", discovery.find_pending_downloads(selected, landed)
    )
    archives = lookup_join(
        landed, selected, "archive_path", "left_semi", even_rows=True
    )
    return selected, store_unpacked(archives, output)


def store_unpacked(archives: DataFrame, output: OutputFolder) -> UnpackResult:
    """Write the archive contents and the extracted file metadata, and report corrupt archives."""
    counts = {"archives": F.count_if(F.col("member_no").isNull())}
    rows = output.write_table("unpacked", unpacking.unpack(archives), counts=counts)
    files = output.write_table(
        "unpacked_files",
        unpacking.resolve_path_collisions(rows),
        counts={"extracted_files": F.count("*")},
    )
    output.report_rows("broken_archives", unpacking.broken_archives(rows))
    return UnpackResult(rows, files)
