"""Jobs that analyze full financial statements as filed, including account codes and restatements."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import statements
from quarterbook.sources.tables import read_table


def check_statement_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each subtotal in each filed statement equals the sum of its direct child accounts."""
    return statements.check_subtotals(read_table(spark, data_dir, "filing_lines"))


def expense_to_income_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expense-to-income ratio per company and period, which is comparable across company sizes."""
    lines, registry = (
        read_table(spark, data_dir, name) for name in ("filing_lines", "registry")
    )
    return statements.compute_expense_ratios(lines, registry)


def restatement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expense accounts added, removed or changed by each restatement, with the difference in amount."""
    return statements.find_restated_accounts(
        read_table(spark, data_dir, "filing_lines")
    )
