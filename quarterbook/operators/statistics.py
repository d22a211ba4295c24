"""Statistics for positive expense lines, per company and overall."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.columns import COMPANY_KEY_COLUMNS, PERIOD_COLUMNS
from quarterbook.distributed.filters import filter_without_pushdown
from quarterbook.distributed.numbering import top_n, top_n_per_group
from quarterbook.distributed.workspace import materialize
from quarterbook.functions.amounts import positive_or_null, mean_from_total, sum_amounts
from quarterbook.functions.text import is_blank
from quarterbook.operators.expenses import Expenses

STATISTICS_COLUMNS = (*COMPANY_KEY_COLUMNS, "total", "mean", "stddev", "line_count")

_TAXPAYER_COLUMNS = ("tax_id", "legal_name")


def is_attributable() -> Column:
    """Return whether a row identifies a company by a non-blank name and state. The tax id is not checked."""
    return ~is_blank("legal_name") & ~is_blank("state_code")


def compute_company_aggregates(expenses: Expenses) -> DataFrame:
    """Return partial aggregates, with variance terms, of each company's reportable (positive, attributable) lines."""
    return expenses.tally(COMPANY_KEY_COLUMNS, positive=True, spread=True).where(
        is_attributable()
    )


def with_mean_and_stddev(aggregates: DataFrame) -> DataFrame:
    """Add the ``mean`` amount and sample ``stddev`` (null for a single line) to aggregates with variance terms."""
    variance = F.try_divide("squares", F.col("line_count") - 1)
    return aggregates.withColumns(
        {"mean": mean_from_total("total", "line_count"), "stddev": F.sqrt(variance)}
    )


def company_statistics(expenses: Expenses) -> DataFrame:
    """Return the total, mean, stddev and count of each company's reportable lines. Names are compared exactly."""
    return with_mean_and_stddev(compute_company_aggregates(expenses)).select(
        *STATISTICS_COLUMNS
    )


def find_outlier_lines(expenses: Expenses, z_threshold: float = 3.0) -> DataFrame:
    """Return the reportable lines whose absolute ``z_score`` within their company exceeds ``z_threshold``."""
    stats = materialize(
        company_statistics(expenses)
        .where(F.col("stddev") > 0)
        .select(*COMPANY_KEY_COLUMNS, "mean", "stddev")
    )
    z_score = (positive_or_null("amount").cast("double") - F.col("mean")) / F.col(
        "stddev"
    )
    lines = expenses.lines_of(stats, COMPANY_KEY_COLUMNS).select(
        *COMPANY_KEY_COLUMNS, *PERIOD_COLUMNS, "amount", z_score.alias("z_score")
    )
    return filter_without_pushdown(lines, F.abs("z_score") > z_threshold)


def compute_overall_statistics(expenses: Expenses, limit: int = 5) -> DataFrame:
    """Return one row with the ``total``, ``mean`` and ``top_companies`` over all positive lines.

    The total and mean include unregistered lines. Companies are keyed by tax id and name, and both must be non-null.
    """
    aggregates = materialize(expenses.tally(_TAXPAYER_COLUMNS, positive=True))
    top = top_n(
        aggregates.dropna(subset=_TAXPAYER_COLUMNS),
        [F.desc("total"), *_TAXPAYER_COLUMNS],
        limit,
    )
    ranked = top.select(
        F.struct("rank", F.struct(*_TAXPAYER_COLUMNS, "total").alias("company")).alias(
            "ranked"
        )
    )
    return aggregates.unionByName(ranked, allowMissingColumns=True).agg(
        sum_amounts("total").alias("total"),
        mean_from_total(F.sum("total"), F.sum("line_count")).alias("mean"),
        F.sort_array(F.collect_list("ranked"))["company"].alias("top_companies"),
    )


def find_top_companies_by_state(expenses: Expenses, limit: int = 5) -> DataFrame:
    """Return each state's top companies, keyed by tax id and name, ranked by their total of positive lines."""
    aggregates = expenses.tally(
        ["state_code", *_TAXPAYER_COLUMNS], positive=True
    ).dropna(subset=_TAXPAYER_COLUMNS)
    top = top_n_per_group(
        aggregates, ["state_code"], [F.desc("total"), *_TAXPAYER_COLUMNS], limit
    )
    return top.select("state_code", "rank", *_TAXPAYER_COLUMNS, "total")


def filter_latest_quarters(expenses: Expenses, num_quarters: int = 3) -> Expenses:
    """Filter expenses to the last ``num_quarters`` quarters of the latest year, never extending into earlier years.

    Only labels such as ``2T2025`` that match the line's fiscal year count as quarters. The quarters are collected
    first so that the scan of the amounts can prune all other periods.
    """
    year = F.col("fiscal_year")
    label = F.col("period_label")
    is_quarter = label.rlike(r"\A[1-4]T") & (
        F.substr(label, F.lit(3)) == year.cast("string")
    )
    quarters = filter_without_pushdown(
        expenses.lines.select(*PERIOD_COLUMNS).distinct(), is_quarter
    )
    latest = quarters.orderBy(year.desc(), label.desc()).take(num_quarters)
    if not latest:
        return expenses.where(F.lit(False))
    return expenses.where(
        (year == latest[0].fiscal_year)
        & label.isin([row.period_label for row in latest])
    )
