"""Jobs that process the company registry and its raw downloads."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.columns import COMPANY_DETAIL_COLUMNS
from quarterbook.operators.enrichment import build_company_lookup
from quarterbook.operators.history import registry_history
from quarterbook.operators.ledger import expense_lines
from quarterbook.operators.names import find_similar_names
from quarterbook.operators.registry import diff_registries
from quarterbook.plans.inputs import parse_registry, read_latest_download
from quarterbook.sinks.output import OutputFolder
from quarterbook.sources import registry_files
from quarterbook.sources.tables import read_table


def read_registry_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_encoding: str = registry_files.LATIN_1,
) -> DataFrame:
    """Parse registrations from every raw download by column name, keeping source file and record lineage."""
    files_df = read_table(spark, data_dir, "registry_files")
    return parse_registry(
        files_df, OutputFolder(spark, output_dir), registry_encoding
    ).drop("trade_name")


def validate_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each registration's key and flag duplicate keys, malformed tax IDs and blank names."""
    flags = ("flag_duplicate_key", "flag_tax_id_invalid", "flag_name_blank")
    return build_company_lookup(
        read_table(spark, data_dir, "registry"),
        (*COMPANY_DETAIL_COLUMNS, "tax_id_digits", *flags),
    )


def registry_change_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_encoding: str = registry_files.LATIN_1,
) -> DataFrame:
    """Return the keys added, removed or changed in the latest download relative to the stored registry.

    Unreadable files in the download are reported, because their keys appear as removed.
    """
    latest_df = parse_registry(
        read_latest_download(spark, data_dir),
        OutputFolder(spark, output_dir),
        registry_encoding,
    )
    return diff_registries(read_table(spark, data_dir, "registry"), latest_df)


def build_registry_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_encoding: str = registry_files.LATIN_1,
) -> DataFrame:
    """Write each key's version history across all downloads, with the expense lines received during each version."""
    output = OutputFolder(spark, output_dir)
    downloads_df = parse_registry(
        read_table(spark, data_dir, "registry_files"), output, registry_encoding
    )
    lines_df = expense_lines(read_table(spark, data_dir, "filing_lines"))
    history = registry_history(
        read_table(spark, data_dir, "registry"), downloads_df, lines_df
    )
    [(unattributed_count,)] = history.unattributed.groupBy().sum("line_count").collect()
    output.report_counts({"lines_without_version": unattributed_count or 0})
    return output.write_table("registry_history", history.versions)


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-state names within an edit distance of two: likely one company that name-based reports would split."""
    return find_similar_names(read_table(spark, data_dir, "registry"))
