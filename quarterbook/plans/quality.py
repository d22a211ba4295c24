"""Jobs that measure data quality and audit how the pipeline's rules affect the totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.columns import PERIOD_COLUMNS
from quarterbook.operators import audits, quality
from quarterbook.operators.ledger import EXPENSE_KEYWORDS
from quarterbook.plans.inputs import read_expenses, read_ledger
from quarterbook.sources.tables import read_table


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the line count for each quality flag and the share of lines with an invalid tax ID."""
    counts_df = quality.count_quality_flags(read_expenses(spark, data_dir))
    return counts_df.withColumn(
        "tax_id_invalid_share", F.try_divide("tax_id_invalid", "line_count")
    )


def quality_by_period_and_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quality flags per period and state to show where bad data comes from."""
    return quality.count_quality_flags(
        read_expenses(spark, data_dir), [*PERIOD_COLUMNS, "state_code"]
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, lines and companies remaining at each stage, from raw lines to company statistics."""
    return quality.count_rows_by_stage(
        read_table(spark, data_dir, "filing_lines"),
        read_table(spark, data_dir, "registry"),
    )


def unregistered_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger keys that resolve to no tax ID, with the cause and the unattributed amount."""
    return audits.find_unregistered_keys(
        read_ledger(spark, data_dir), read_table(spark, data_dir, "registry")
    )


def suggest_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest registry keys for unmatched keys corrupted by spreadsheet formatting, with the amounts affected."""
    return audits.key_repairs(
        read_ledger(spark, data_dir), read_table(spark, data_dir, "registry")
    )


def list_missed_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each filer's quarterly filings, which the growth and change reports silently ignore."""
    return audits.find_filing_gaps(read_ledger(spark, data_dir))


def duplicate_registration_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each duplicate registry key inflates the reported totals."""
    return audits.duplicate_key_excess(
        read_ledger(spark, data_dir), read_table(spark, data_dir, "registry")
    )


def group_related_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group registrations connected by shared tax IDs and sum each group's expenses across takeovers."""
    return audits.takeover_totals(
        read_ledger(spark, data_dir), read_table(spark, data_dir, "registry")
    )


def reconcile_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-state totals across the warehouse reports, overall statistics and company statistics."""
    return audits.reconciled_totals(read_expenses(spark, data_dir))


def keyword_filter_audit(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = EXPENSE_KEYWORDS
) -> DataFrame:
    """Show which account titles the expense keywords match or miss, with each title's line count and total."""
    return audits.keyword_coverage(
        read_table(spark, data_dir, "filing_lines"), keywords
    )


def expenses_without_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much subtotal lines and opening balances inflate each statement's expenses."""
    return audits.subtotal_inflation(read_table(spark, data_dir, "filing_lines"))
