"""End-to-end jobs, from raw downloads to reports. Rerunning a job overwrites all of its output."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import enrichment, reports
from quarterbook.operators.expenses import Expenses
from quarterbook.plans.acquisition import store_latest_archives, store_unpacked
from quarterbook.plans.consolidation import consolidate_and_report
from quarterbook.plans.inputs import parse_registry, read_latest_download
from quarterbook.plans.statistics import store_company_statistics
from quarterbook.plans.validation import store_validated
from quarterbook.plans.warehouse import build_rounded_aggregates
from quarterbook.sinks.output import OutputFolder
from quarterbook.sinks.warehouse import DATABASE, Warehouse
from quarterbook.sources.registry_files import LATIN_1
from quarterbook.sources.tables import read_table


def archives_to_company_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    decimal_comma: bool = False,
    registry_encoding: str = LATIN_1,
) -> DataFrame:
    """Compute company statistics from all downloaded archives and the latest raw registry, writing each stage."""
    output = OutputFolder(spark, output_dir)
    files_df = store_unpacked(
        read_table(spark, data_dir, "filing_archives"), output
    ).blocks()
    registry = parse_registry(
        read_latest_download(spark, data_dir), output, registry_encoding
    )
    validated_df = store_validated(
        _build_validated_lines(files_df, registry, output, decimal_comma), output
    )
    return store_company_statistics(Expenses(validated_df), output)


def refresh_reports_from_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = DATABASE,
    decimal_comma: bool = False,
    registry_encoding: str = LATIN_1,
) -> DataFrame:
    """Rebuild the warehouse from each site's latest archives and return the four summary reports."""
    output = OutputFolder(spark, output_dir)
    _, unpacked = store_latest_archives(data_dir, output)
    registry = parse_registry(
        read_latest_download(spark, data_dir), output, registry_encoding
    )
    validated_df = _build_validated_lines(
        unpacked.blocks(), registry, output, decimal_comma
    )

    warehouse = Warehouse(output, database)
    expenses = Expenses(warehouse.replace("expenses", validated_df))
    warehouse.replace("registrations", registry)
    warehouse.replace("aggregates", build_rounded_aggregates(expenses))
    return reports.build_summary_reports(expenses.tally(reports.COMPANY_PERIOD_COLUMNS))


def _build_validated_lines(
    files: DataFrame, registry: DataFrame, output: OutputFolder, decimal_comma: bool
) -> DataFrame:
    lines_df = consolidate_and_report(files, output, decimal_comma)
    return enrichment.validate(
        lines_df.drop("file_path"), enrichment.build_company_lookup(registry)
    )
