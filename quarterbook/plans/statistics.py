"""Jobs that compute per-company and overall statistics for positive expense lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.columns import COMPANY_KEY_COLUMNS
from quarterbook.operators import statistics
from quarterbook.operators.expenses import Expenses
from quarterbook.plans.inputs import read_expenses
from quarterbook.sinks.output import OutputFolder


def aggregate_company_expenses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    validated_dir: str | None = None,
) -> DataFrame:
    """Compute each company's expense total, mean and standard deviation, and export them as CSV by descending total.

    If ``validated_dir`` is given, read the validated lines stored there instead of the ledger and the registry.
    """
    expenses = (
        Expenses(spark.read.parquet(validated_dir))
        if validated_dir
        else read_expenses(spark, data_dir)
    )
    return store_company_statistics(expenses, OutputFolder(spark, output_dir))


def latest_quarters_statistics(
    spark: SparkSession, data_dir: str, quarters: int = 3
) -> DataFrame:
    """Compute company statistics for the standard reporting window: the latest quarters of the most recent year."""
    recent_expenses = statistics.filter_latest_quarters(
        read_expenses(spark, data_dir), quarters
    )
    return statistics.company_statistics(recent_expenses).drop("line_count")


def serve_overall_statistics(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return a single dashboard row with the total and mean of all positive expenses and the top companies."""
    return statistics.compute_overall_statistics(read_expenses(spark, data_dir), count)


def top_companies_per_state(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top companies by total expenses in each state."""
    return statistics.find_top_companies_by_state(read_expenses(spark, data_dir), count)


def outlier_expense_lines(
    spark: SparkSession, data_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Return each company's outlier lines by z-score. These are often amounts with a missing decimal point."""
    return statistics.find_outlier_lines(read_expenses(spark, data_dir), deviations)


def store_company_statistics(expenses: Expenses, output: OutputFolder) -> DataFrame:
    """Write company statistics as a table and sorted CSV, record line and company counts, and return the statistics."""
    counts = {
        "reportable_lines": F.coalesce(F.sum("line_count"), F.lit(0)),
        "companies": F.count("*"),
    }
    stored_df = output.write_table(
        "company_statistics", statistics.company_statistics(expenses), counts=counts
    )
    result_df = stored_df.drop("line_count")
    output.write_csv(
        "company_statistics_csv",
        result_df.orderBy(F.desc("total"), *COMPANY_KEY_COLUMNS),
    )
    return result_df
