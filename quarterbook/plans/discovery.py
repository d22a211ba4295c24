"""Jobs that parse fetched directory listings to find published archives and pending downloads."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import discovery
from quarterbook.sources.tables import read_table


def extract_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text, href and absolute URL of every link on every fetched page."""
    return discovery.explode_links(read_table(spark, data_dir, "listing_pages"))


def find_statement_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the link to the accounting statements on each site's start page."""
    pages_df = read_table(spark, data_dir, "listing_pages")
    return discovery.statement_folders(
        discovery.get_current_links(pages_df, start_pages_only=True)
    )


def list_filing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the year folders in each listing, ranked newest first."""
    return discovery.find_year_folders(_read_current_pages(spark, data_dir))


def discover_latest_archives(
    spark: SparkSession, data_dir: str, count: int = discovery.LATEST_ARCHIVES
) -> DataFrame:
    """Return the archives a refresh processes: the latest quarterly archives in each site's most recent year."""
    return discovery.select_latest_archives(_read_current_pages(spark, data_dir), count)


def build_archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of the archives each site publishes, across all years."""
    return discovery.build_manifest(_read_current_pages(spark, data_dir))


def pending_archive_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target path and URL of each archive not yet downloaded, for use in a backfill."""
    downloaded_df = read_table(spark, data_dir, "filing_archives")
    return discovery.find_pending_downloads(
        build_archive_manifest(spark, data_dir), downloaded_df
    )


def crawl_listing_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's link distance from a start page, to show the crawl depth required."""
    return discovery.compute_listing_depths(_read_current_pages(spark, data_dir))


def _read_current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.get_current_links(read_table(spark, data_dir, "listing_pages"))
