"""Data quality metrics and quarantine rules for lines excluded from company statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.columns import COMPANY_KEY_COLUMNS, COMPANY_FLAGS
from quarterbook.distributed.workspace import materialize
from quarterbook.functions import ColumnOrName
from quarterbook.functions.amounts import positive_or_null
from quarterbook.functions.text import is_blank
from quarterbook.operators.enrichment import build_company_lookup, join_companies
from quarterbook.operators.expenses import Expenses
from quarterbook.operators.ledger import expense_lines, with_amount
from quarterbook.operators.statistics import is_attributable


def count_quality_flags(
    expenses: Expenses, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``line_count`` and a count for each of the six quality flags, per group or overall if ungrouped."""
    partial_counts = expenses.partial(
        [*group_columns, *COMPANY_FLAGS],
        F.count("*").alias("lines"),
        F.count("cents").alias("valid"),
        F.count(positive_or_null("cents")).alias("positive"),
    )
    line_count = F.col("lines")
    valid_count = F.col("valid")
    positive_count = F.col("positive")
    counts = {
        "line_count": line_count,
        "amount_invalid": line_count - valid_count,
        "amount_nonpositive": valid_count - positive_count,
        **{
            flag.removeprefix("flag_"): F.when(F.col(flag), line_count)
            for flag in COMPANY_FLAGS
        },
    }
    return partial_counts.groupBy(*group_columns).agg(
        *(_sum_or_zero(count).alias(name) for name, count in counts.items())
    )


def with_quarantine_reason(enriched: DataFrame) -> DataFrame:
    """Add the first ``reason`` a line is excluded from company statistics, or null if it is reportable."""
    reason = (
        F.when(F.col("amount").isNull(), "amount_invalid")
        .when(F.col("amount") <= 0, "amount_nonpositive")
        .when(is_blank("legal_name"), "name_blank")
        .when(is_blank("state_code"), "state_blank")
    )
    return with_amount(enriched).withColumn("reason", reason)


def count_rows_by_stage(filing_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the ``row_count`` at each pipeline ``stage``, from raw lines to company statistics."""
    filer_counts = materialize(
        expense_lines(filing_lines)
        .groupBy("reg_id")
        .agg(
            F.count("*").alias("lines"),
            F.count(positive_or_null("amount")).alias("positive"),
        )
    )
    file_counts = filing_lines.groupBy("file_path").agg(F.count("*").alias("lines"))
    company_counts = (
        join_companies(
            filer_counts, build_company_lookup(registry, COMPANY_KEY_COLUMNS)
        )
        .groupBy(*COMPANY_KEY_COLUMNS)
        .agg(
            F.sum("lines").alias("lines"),
            F.when(is_attributable(), F.sum("positive")).alias("reportable"),
        )
    )
    stage_counts = [
        file_counts.agg(
            F.count("*").alias("files"), _sum_or_zero("lines").alias("raw")
        ),
        filer_counts.agg(_sum_or_zero("lines").alias("expenses")),
        company_counts.agg(
            _sum_or_zero("lines").alias("enriched"),
            _sum_or_zero("reportable").alias("reportable"),
            F.count_if(F.col("reportable") > 0).alias("companies"),
        ),
    ]
    files, expenses, companies = (
        df.unpivot([], df.columns, "stage", "row_count") for df in stage_counts
    )
    return files.union(expenses).union(companies)


def _sum_or_zero(column: ColumnOrName) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
