"""Warehouse reports over all valid amounts, including zero and negative ones.

Each report takes ``aggregates`` (see ``Expenses.tally``) grouped by at least its own grouping columns, so one
aggregation by ``COMPANY_PERIOD_COLUMNS`` can serve them all from a single scan of the lines. Strings are compared
exactly, and a null name or state forms its own group unless a report says otherwise.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.columns import COMPANY_KEY_COLUMNS, PERIOD_COLUMNS
from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.numbering import with_row_number, top_n
from quarterbook.distributed.workspace import materialize
from quarterbook.functions.amounts import growth_pct, mean_from_total, sum_amounts
from quarterbook.functions.text import fold_spelling
from quarterbook.operators.expenses import merge_partial_aggregates

COMPANY_PERIOD_COLUMNS = (*COMPANY_KEY_COLUMNS, *PERIOD_COLUMNS)


def compute_period_totals(aggregates: DataFrame) -> DataFrame:
    """Return the total and line count per company and period."""
    return merge_partial_aggregates(aggregates, COMPANY_PERIOD_COLUMNS).select(
        *COMPANY_PERIOD_COLUMNS, "total", "line_count"
    )


def compute_first_last_totals(
    aggregates: DataFrame, order_by: Column | None = None
) -> DataFrame:
    """Return each named company's first and last period, as keys like ``2025_2T2025``, with their totals.

    Periods are sorted by ``order_by``, or lexicographically by key if it is omitted. A single aggregation finds
    both periods and their totals, which avoids a self-join.
    """
    period_key = F.concat_ws("_", *PERIOD_COLUMNS)
    sort_key = period_key if order_by is None else order_by
    return (
        _compute_named_period_totals(aggregates)
        .groupBy(*COMPANY_KEY_COLUMNS)
        .agg(
            F.min_by(period_key, sort_key).alias("first_period"),
            F.max_by(period_key, sort_key).alias("last_period"),
            F.min_by("total", sort_key).alias("first_total"),
            F.max_by("total", sort_key).alias("last_total"),
        )
    )


def top_growth(aggregates: DataFrame, limit: int = 5) -> DataFrame:
    """Return the companies with the highest percentage growth from their first period's total to their last.

    A company with a single period has zero growth. If the first total is not positive, growth is null and the
    company ranks last.
    """
    first_last = compute_first_last_totals(aggregates, F.struct(*PERIOD_COLUMNS)).drop(
        "first_period", "last_period"
    )
    growth = first_last.withColumn(
        "growth_pct", growth_pct("first_total", "last_total")
    )
    return top_n(growth, [F.desc_nulls_last("growth_pct"), *COMPANY_KEY_COLUMNS], limit)


def compute_period_changes(aggregates: DataFrame) -> DataFrame:
    """Return each named company's total per period, with its previous filed period's total and the growth.

    Each window partition holds one row per period, regardless of how many lines the company has.
    """
    company_window = Window.partitionBy(*COMPANY_KEY_COLUMNS).orderBy(*PERIOD_COLUMNS)
    return (
        _compute_named_period_totals(aggregates)
        .select(
            *COMPANY_PERIOD_COLUMNS,
            "total",
            F.lag("total").over(company_window).alias("previous_total"),
        )
        .withColumn("growth_pct", growth_pct("previous_total", "total"))
    )


def top_states(aggregates: DataFrame, limit: int = 5) -> DataFrame:
    """Return the states with the largest totals. The null state, which holds unmatched lines, is also ranked."""
    states = merge_partial_aggregates(aggregates, ["state_code"]).select(
        "state_code", "total"
    )
    return top_n(states, [F.desc("total"), "state_code"], limit)


def aggregate_by_state_and_company(aggregates: DataFrame) -> DataFrame:
    """Return the total and mean line amount per state and company."""
    mean = mean_from_total("total", "line_count").alias("mean")
    return merge_partial_aggregates(aggregates, COMPANY_KEY_COLUMNS).select(
        "state_code", "legal_name", "total", mean
    )


def rank_companies_by_state(aggregates: DataFrame) -> DataFrame:
    """Return ``aggregate_by_state_and_company`` with each company's ``rank`` in its state, by descending total."""
    companies = materialize(aggregate_by_state_and_company(aggregates))
    ranked = with_row_number(
        companies, [F.desc("total"), "legal_name"], "rank", ["state_code"]
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def compute_state_shares(aggregates: DataFrame) -> DataFrame:
    """Return each state's total, company count, mean total per company and ``share`` of all expenses."""
    states = materialize(
        merge_partial_aggregates(aggregates, COMPANY_KEY_COLUMNS)
        .groupBy("state_code")
        .agg(sum_amounts("total").alias("total"), F.count("*").alias("company_count"))
    )
    grand_total = states.agg(F.sum("total").cast("double")).scalar()
    return states.withColumns(
        {
            "mean_per_company": mean_from_total("total", "company_count"),
            "share": F.try_divide(F.col("total").cast("double"), grand_total),
        }
    )


def compute_period_means(aggregates: DataFrame) -> DataFrame:
    """Return the line count and mean line amount per period, across all companies."""
    mean = mean_from_total("total", "line_count").alias("mean")
    return merge_partial_aggregates(aggregates, PERIOD_COLUMNS).select(
        *PERIOD_COLUMNS, "line_count", mean
    )


def flag_above_period_mean(aggregates: DataFrame) -> DataFrame:
    """Flag whether each company's period total is strictly above that period's mean line amount.

    This compares a total with a per-line mean, so companies with many lines exceed it easily.
    """
    totals = materialize(
        merge_partial_aggregates(aggregates, COMPANY_PERIOD_COLUMNS).dropna(
            subset=PERIOD_COLUMNS
        )
    )
    period_totals = merge_partial_aggregates(totals, PERIOD_COLUMNS).toDF(
        *PERIOD_COLUMNS, "period_lines", "period_total"
    )
    # Cross-multiply for an exact comparison, since the mean may not be representable as a decimal or double.
    is_above_mean = F.col("total") * F.col("period_lines") > F.col("period_total")
    return lookup_join(totals, period_totals, PERIOD_COLUMNS).select(
        *COMPANY_PERIOD_COLUMNS,
        "total",
        mean_from_total("period_total", "period_lines").alias("period_mean"),
        is_above_mean.cast("int").alias("above_mean"),
    )


def find_companies_above_mean(aggregates: DataFrame, min_periods: int = 2) -> DataFrame:
    """Return the companies above the period mean in at least ``min_periods`` periods, consecutive or not."""
    counts = (
        flag_above_period_mean(aggregates)
        .groupBy(*COMPANY_KEY_COLUMNS)
        .agg(F.sum("above_mean").alias("periods_above"))
    )
    return counts.where(F.col("periods_above") >= min_periods)


def build_summary_reports(aggregates: DataFrame) -> DataFrame:
    """Union the four main reports from a single scan, as rows of ``report``, company or state, and ``measure``."""
    totals = materialize(merge_partial_aggregates(aggregates, COMPANY_PERIOD_COLUMNS))
    states = top_states(totals).withColumn("legal_name", F.lit(None).cast("string"))
    reports = {
        "top_growth_companies": (top_growth(totals), "growth_pct"),
        "top_states_by_expense": (states, "total"),
        "state_company_breakdown": (aggregate_by_state_and_company(totals), "total"),
        "companies_often_above_mean": (
            find_companies_above_mean(totals),
            "periods_above",
        ),
    }
    report_dfs = (
        df.select(
            F.lit(name).alias("report"),
            *COMPANY_KEY_COLUMNS,
            F.col(measure).cast("double").alias("measure"),
        )
        for name, (df, measure) in reports.items()
    )
    return reduce(DataFrame.union, report_dfs)


def canonicalize_spelling(aggregates: DataFrame) -> DataFrame:
    """Replace each name and state with its lexicographically smallest variant, so reports group variants together.

    This mirrors how a database with a case- and accent-insensitive collation groups and displays them.
    """
    columns = [column for column in COMPANY_KEY_COLUMNS if column in aggregates.columns]
    result = normalized = materialize(
        aggregates.withColumns(
            {f"{column}_key": fold_spelling(column) for column in columns}
        )
    )
    for column in columns:
        canonical_spellings = normalized.groupBy(f"{column}_key").agg(
            F.min(column).alias(column)
        )
        result = lookup_join(
            result.drop(column), canonical_spellings, f"{column}_key", "left"
        )
    return result.select(*aggregates.columns)


def aggregate_by_normalized_name(aggregates: DataFrame) -> DataFrame:
    """Return the total and mean per normalized state and name, with the name's minimum spelling and variant count."""
    return (
        merge_partial_aggregates(aggregates, COMPANY_KEY_COLUMNS)
        .withColumns(
            {
                "state_key": fold_spelling("state_code"),
                "name_key": fold_spelling("legal_name"),
            }
        )
        .groupBy("state_key", "name_key")
        .agg(
            F.min("legal_name").alias("legal_name"),
            F.count_distinct("legal_name").alias("spellings"),
            sum_amounts("total").alias("total"),
            mean_from_total(F.sum("total"), F.sum("line_count")).alias("mean"),
        )
    )


def _compute_named_period_totals(aggregates: DataFrame) -> DataFrame:
    return merge_partial_aggregates(aggregates, COMPANY_PERIOD_COLUMNS).dropna(
        subset=COMPANY_PERIOD_COLUMNS
    )
