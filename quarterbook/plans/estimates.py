"""Jobs that use approximate aggregations or machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.models import forecast, peers, titles
from quarterbook.operators import estimates
from quarterbook.plans.inputs import read_ledger
from quarterbook.sinks.output import OutputFolder
from quarterbook.sources.tables import read_table


def approx_filers_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct filers per period, per year and overall."""
    return estimates.estimate_distinct_filers(read_ledger(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of positive line amounts per modality and state."""
    return estimates.estimate_amount_quantiles(
        read_ledger(spark, data_dir), read_table(spark, data_dir, "registry")
    )


def approx_heavy_filers(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find heavy hitters: filers that account for at least ``1 / one_in`` of the ledger's lines, approximately."""
    return estimates.find_heavy_hitters(read_ledger(spark, data_dir), one_in)


def forecast_company_expenses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each filer's latest quarter with a forecast from earlier quarters, and report error metrics."""
    forecasts_df = forecast.forecast_latest_quarter(read_ledger(spark, data_dir))
    output = OutputFolder(spark, output_dir)
    return output.write_table(
        "forecasts", forecasts_df, counts=forecast.forecast_errors()
    ).drop("last_total")


def classify_expense_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify held-out and uncoded lines as expense or not by title. Report model and keyword baseline errors."""
    classified_df = titles.classify_lines(read_table(spark, data_dir, "filing_lines"))
    output = OutputFolder(spark, output_dir)
    return output.write_table(
        "classified_lines", classified_df, counts=titles.held_out_errors()
    )


def cluster_company_peers(
    spark: SparkSession, data_dir: str, groups: int = 5
) -> DataFrame:
    """Cluster filers into peer groups by line count and mean line amount."""
    return peers.peer_groups(read_ledger(spark, data_dir), groups)
