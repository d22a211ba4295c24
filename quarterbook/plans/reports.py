"""Warehouse reports over the full ledger: growth, state totals and companies above the period mean."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.columns import COMPANY_KEY_COLUMNS, PERIOD_COLUMNS
from quarterbook.operators import reports
from quarterbook.operators.reports import COMPANY_PERIOD_COLUMNS
from quarterbook.plans.inputs import read_expenses


def company_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total expenses and line count per company and period."""
    return reports.compute_period_totals(
        read_expenses(spark, data_dir).tally(COMPANY_PERIOD_COLUMNS)
    )


def company_first_last_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's first and last filing periods with their totals."""
    return reports.compute_first_last_totals(
        read_expenses(spark, data_dir).tally(COMPANY_PERIOD_COLUMNS)
    )


def top_growth_companies(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the companies with the highest expense growth between their own first and last periods."""
    return reports.top_growth(
        read_expenses(spark, data_dir).tally(COMPANY_PERIOD_COLUMNS), count
    )


def quarterly_company_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each company's expenses from one filed period to the next."""
    return reports.compute_period_changes(
        read_expenses(spark, data_dir).tally(COMPANY_PERIOD_COLUMNS)
    )


def top_states_by_expense(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the states with the highest total expenses."""
    return reports.top_states(
        read_expenses(spark, data_dir).tally(["state_code"]), count
    )


def state_company_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies within each state by total expenses, including their mean line amount."""
    return reports.rank_companies_by_state(
        read_expenses(spark, data_dir).tally(COMPANY_KEY_COLUMNS)
    )


def state_mean_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's share of total expenses and its mean expenses per company."""
    return reports.compute_state_shares(
        read_expenses(spark, data_dir).tally(COMPANY_KEY_COLUMNS)
    )


def period_line_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean expense line amount per period."""
    return reports.compute_period_means(
        read_expenses(spark, data_dir).tally(PERIOD_COLUMNS)
    )


def compare_to_period_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's total per period, flagging totals above that period's mean line amount."""
    return reports.flag_above_period_mean(
        read_expenses(spark, data_dir).tally(COMPANY_PERIOD_COLUMNS)
    )


def companies_often_above_mean(
    spark: SparkSession, data_dir: str, min_periods: int = 2
) -> DataFrame:
    """Return the companies whose total exceeded the mean line amount in at least ``min_periods`` periods."""
    return reports.find_companies_above_mean(
        read_expenses(spark, data_dir).tally(COMPANY_PERIOD_COLUMNS), min_periods
    )


def company_totals_ignoring_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per state and company, merging names that differ only in case, accents or trailing spaces."""
    return reports.aggregate_by_normalized_name(
        read_expenses(spark, data_dir).tally(COMPANY_KEY_COLUMNS)
    )


def reports_ignoring_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four summary reports, emulating a case- and accent-insensitive database collation."""
    return reports.build_summary_reports(
        reports.canonicalize_spelling(
            read_expenses(spark, data_dir).tally(COMPANY_PERIOD_COLUMNS)
        )
    )
