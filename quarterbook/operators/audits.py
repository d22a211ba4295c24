"""Audit the amounts that the pipeline's simple rules drop, double-count or leave unattributed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.columns import COMPANY_KEY_COLUMNS, COMPANY_DETAIL_COLUMNS
from quarterbook.distributed.filters import filter_without_pushdown
from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.workspace import materialize
from quarterbook.functions.amounts import (
    positive_or_null,
    total_or_zero,
    parse_amount,
    sum_amounts,
    sum_cents,
)
from quarterbook.functions.quarters import quarter_label, quarter_number
from quarterbook.functions.text import empty_to_null, is_blank, strip
from quarterbook.operators.expenses import (
    Expenses,
    aggregate_by_filer,
    merge_partial_aggregates,
)
from quarterbook.operators.ledger import EXPENSE_KEYWORDS, is_expense
from quarterbook.operators.registry import (
    conform_registry,
    normalize_key,
    group_registrations,
)
from quarterbook.operators.statistics import is_attributable

_STATEMENT_KEY = ("delivery_id", "reg_id")


def find_unregistered_keys(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Return ledger keys whose lines end up without a tax id, with the ``cause``, line count and total."""
    registry_keys = conform_registry(registry).dropna(subset="reg_id").groupBy("reg_id")
    registry_keys = registry_keys.agg(
        F.bool_or(F.col("tax_id").isNull()).alias("lacks_tax_id")
    )
    cause = (
        F.when(F.col("reg_id").isNull(), "no_key")
        .when(F.col("lacks_tax_id").isNull(), "not_in_registry")
        .when(F.col("lacks_tax_id"), "no_tax_id")
    )
    filers = aggregate_by_filer(ledger).join(registry_keys, "reg_id", "left")
    return filers.select("reg_id", cause.alias("cause"), "line_count", "total").dropna(
        subset="cause"
    )


def key_repairs(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Return unmatched keys with their numerically equal registry key (``repaired_id``), line count and total.

    A key parsed as a number upstream may have lost or gained leading zeros, or end in ``.0``. No repair is suggested
    when several registry keys have the same numeric value.
    """
    numeric_key = empty_to_null(
        F.regexp_extract("reg_id", r"\A0*([1-9][0-9]*+|0)(?:\.0++)?\z", 1)
    ).alias("number")
    unambiguous_keys = (
        conform_registry(registry)
        .groupBy(numeric_key)
        .agg(F.min("reg_id").alias("repaired_id"), F.max("reg_id").alias("greatest"))
        .where(F.col("repaired_id") == F.col("greatest"))
    )
    filers = materialize(aggregate_by_filer(ledger)).select("*", numeric_key)
    repairs = filers.join(unambiguous_keys, "number").where(
        F.col("reg_id") != F.col("repaired_id")
    )
    return repairs.select("reg_id", "repaired_id", "line_count", "total")


def find_filing_gaps(ledger: DataFrame) -> DataFrame:
    """Find each range of consecutive missing quarters between a filer's first and last filing.

    The quarter is derived only from the period label. Each filer's window partition has one row per quarter.
    """
    filed_periods = normalize_key(ledger).select("reg_id", "period_label").distinct()
    filed_quarters = filed_periods.withColumn("quarter", quarter_number("period_label"))
    quarter = F.col("quarter")
    previous = F.col("previous")
    return (
        filter_without_pushdown(
            filed_quarters, ~is_blank("reg_id") & quarter.isNotNull()
        )
        .withColumn(
            "previous",
            F.lag(quarter).over(Window.partitionBy("reg_id").orderBy(quarter)),
        )
        .where(quarter > previous + 1)
        .select(
            "reg_id",
            quarter_label(previous + 1).alias("first_missed"),
            quarter_label(quarter - 1).alias("last_missed"),
            (quarter - previous - 1).alias("missed_quarters"),
        )
    )


def duplicate_key_excess(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each duplicate registry key with its true ``total`` and the ``excess_total`` caused by join fan-out."""
    duplicate_keys = (
        conform_registry(registry)
        .dropna(subset="reg_id")
        .groupBy("reg_id", *COMPANY_DETAIL_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy("reg_id")
        .agg(F.sum("copies").alias("registrations"), F.count("*").alias("versions"))
        .where(F.col("registrations") > 1)
    )
    return duplicate_keys.join(
        aggregate_by_filer(ledger), "reg_id", "left"
    ).withColumns(
        {
            "line_count": F.coalesce("line_count", F.lit(0)),
            "total": total_or_zero("total"),
            "excess_total": total_or_zero(
                F.col("total") * (F.col("registrations") - 1)
            ),
        }
    )


def takeover_totals(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each registry key with the size and total expenses of its group of related registrations."""
    members = materialize(
        group_registrations(registry).join(aggregate_by_filer(ledger), "reg_id", "left")
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), sum_amounts("total").alias("group_total")
    )
    totals = lookup_join(members.select("reg_id", "group_id"), groups, "group_id")
    return totals.select("reg_id", "group_id", "group_size", "group_total")


def reconciled_totals(expenses: Expenses) -> DataFrame:
    """Reconcile the totals of the three report families for each state.

    The warehouse reports show ``all_total``. Subtracting ``negative_total`` gives the ``positive_total`` of the overall
    statistics; also subtracting ``unattributed_total`` gives the ``reportable_total`` of the company statistics.
    """
    partial_aggregates = expenses.partial(
        COMPANY_KEY_COLUMNS,
        F.count("cents").alias("lines"),
        sum_cents("cents").alias("valid"),
        sum_cents(positive_or_null("cents")).alias("positive"),
    )
    return (
        partial_aggregates.where(F.col("lines") > 0)
        .groupBy("state_code")
        .agg(
            sum_amounts("valid").alias("all_total"),
            sum_amounts(F.col("valid") - F.col("positive")).alias("negative_total"),
            sum_amounts("positive").alias("positive_total"),
            sum_amounts(F.when(is_attributable(), F.col("positive"))).alias(
                "reportable_total"
            ),
            sum_amounts(F.when(~is_attributable(), F.col("positive"))).alias(
                "unattributed_total"
            ),
        )
    )


def keyword_coverage(
    filing_lines: DataFrame, keywords: Sequence[str] = EXPENSE_KEYWORDS
) -> DataFrame:
    """Return each account title with its matching expense ``keywords``, line count and total.

    Lines are pre-aggregated by raw title so that only distinct titles are normalized and searched.
    """
    raw_title_totals = filing_lines.groupBy("description").agg(
        F.count("*").alias("line_count"),
        F.sum(parse_amount("closing_raw")).alias("total"),
    )
    titles = merge_partial_aggregates(
        raw_title_totals.withColumn("title", F.lower(strip("description"))), ["title"]
    )
    matched_keywords = F.filter(
        F.lit(list(keywords)), lambda keyword: F.col("title").contains(F.lower(keyword))
    )
    return titles.withColumn("keywords", matched_keywords).select(
        "title",
        "keywords",
        (F.size("keywords") > 0).alias("kept"),
        "line_count",
        "total",
    )


def subtotal_inflation(
    filing_lines: DataFrame, keywords: Sequence[str] = EXPENSE_KEYWORDS
) -> DataFrame:
    """Sum each statement's expenses: gross, excluding subtotal lines, and also excluding opening balances.

    A statement is one filer in one delivery. A line is a subtotal if its account code is a prefix of a longer code
    in the same statement. Each code is exploded into its prefixes to avoid comparing codes pairwise.
    """
    coded_lines = normalize_key(filing_lines.dropna(subset=["reg_id", "account_code"]))
    account_key = [*_STATEMENT_KEY, "account_code"]
    balances = (
        parse_amount(f"{balance}_raw").alias(balance)
        for balance in ("opening", "closing")
    )
    expense_lines = (
        coded_lines.where(is_expense(keywords))
        .select(*account_key, "line_no", *balances)
        .distinct()
    )
    prefixes = (
        coded_lines.where(F.col("account_code") != "")
        .withColumn(
            "length", F.explode(F.sequence(F.lit(0), F.length("account_code") - 1))
        )
        .select(*_STATEMENT_KEY, F.left("account_code", "length").alias("account_code"))
    )
    accounts = (
        expense_lines.unionByName(prefixes, allowMissingColumns=True)
        .groupBy(*account_key)
        .agg(
            F.every(F.col("line_no").isNotNull()).alias("is_detail"),
            F.count("line_no").alias("lines"),
            F.sum("closing").alias("closing"),
            F.sum(F.col("closing") - F.col("opening")).alias("movement"),
        )
    )
    is_detail = F.col("is_detail")
    return (
        accounts.where(F.col("lines") > 0)
        .groupBy(*_STATEMENT_KEY)
        .agg(
            F.sum(F.when(is_detail, 0).otherwise(F.col("lines"))).alias(
                "subtotal_lines"
            ),
            sum_amounts("closing").alias("gross_total"),
            sum_amounts(F.when(is_detail, F.col("closing"))).alias("detail_total"),
            sum_amounts(F.when(is_detail, F.col("movement"))).alias("detail_movement"),
        )
    )
