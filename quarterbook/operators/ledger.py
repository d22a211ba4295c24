"""Build the ledger from raw accounting lines: expense lines with an amount and a period.

A line's closing balance is used as its expense, as filed. Subtotal lines and opening balances are not
removed; ``audits.subtotal_inflation`` measures the resulting overstatement.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.columns import PERIOD_COLUMNS
from quarterbook.distributed.filters import filter_without_pushdown
from quarterbook.distributed.workspace import materialize
from quarterbook.functions.amounts import (
    is_nonpositive,
    parse_amount,
    parse_cents,
    parse_comma_amount,
    parse_point_amount,
    to_cents,
)
from quarterbook.functions.paths import period_columns
from quarterbook.functions.text import contains_any
from quarterbook.sources.filings import USABLE, extracted_files, scan_filings

# A line is an expense if its account title contains one of these words: expense(s), claim, insured event.
EXPENSE_KEYWORDS = ("despesa", "despesas", "sinistro", "evento")

NO_EXPENSE_LINES = "no_expense_lines"


class ConsolidationResult(NamedTuple):
    """The expense lines and per-file status from consolidating a set of filings."""

    lines: DataFrame
    """The expense lines: ``file_path``, ``reg_id``, ``amount_raw``, ``amount``, and their year and period."""

    files: DataFrame
    """Each ``file_path`` with its ``expense_lines`` count, and a ``status`` giving the reason if the count is 0."""


def is_expense(keywords: Sequence[str] = EXPENSE_KEYWORDS) -> Column:
    """Check whether ``description`` contains any keyword, using a case-insensitive substring match."""
    return contains_any("description", keywords)


def expense_lines(
    filing_lines: DataFrame,
    keywords: Sequence[str] = EXPENSE_KEYWORDS,
    decimal_comma: bool = False,
) -> DataFrame:
    """Filter parsed filing lines to expenses, adding ``amount`` and the period derived from the file path."""
    amount = parse_amount("closing_raw", decimal_comma)
    return filing_lines.where(is_expense(keywords)).withColumns(
        {"amount": amount, **period_columns("file_path")}
    )


def consolidate(
    files: DataFrame,
    keywords: Sequence[str] = EXPENSE_KEYWORDS,
    decimal_comma: bool = False,
    carried: Sequence[str] = (),
) -> ConsolidationResult:
    """Read the extracted filings into one ledger in a single pass, keeping duplicates, and report each file's status.

    The ``carried`` columns of each file are passed through to the per-file report.
    """
    scanned = scan_filings(extracted_files(files), *carried).withColumn(
        "is_line", F.col("record_no").isNotNull()
    )
    filtered = materialize(
        filter_without_pushdown(scanned, ~F.col("is_line") | is_expense(keywords))
        .drop("record_no", "description")
        .withColumn("amount", parse_amount("amount_raw", decimal_comma))
    )
    has_no_expenses = (F.col("status") == USABLE) & (F.col("expense_lines") == 0)
    return ConsolidationResult(
        lines=filtered.where("is_line").select(
            "file_path", "reg_id", "amount_raw", "amount", *PERIOD_COLUMNS
        ),
        files=filtered.groupBy("file_path", *carried, "status")
        .agg(F.count_if("is_line").alias("expense_lines"))
        .withColumn(
            "status",
            F.when(has_no_expenses, NO_EXPENSE_LINES).otherwise(F.col("status")),
        ),
    )


def find_files_without_lines(files: DataFrame) -> DataFrame:
    """Return the consolidated ``files`` that contributed no ledger lines, with the ``reason``."""
    return files.where(F.col("status") != USABLE).select(
        "file_path", F.col("status").alias("reason")
    )


def select_ledger_columns(lines: DataFrame, *leading_columns: str) -> DataFrame:
    """Select any ``leading_columns``, followed by the five columns of the published ledger."""
    flag = is_nonpositive("amount").alias("flag_amount_nonpositive")
    return with_amount(lines).select(
        *leading_columns, "reg_id", "amount", *PERIOD_COLUMNS, flag
    )


def with_amount(lines: DataFrame, decimal_comma: bool = False) -> DataFrame:
    """Parse ``amount_raw`` into ``amount``, unless that column already exists."""
    if "amount" in lines.columns:
        return lines
    return lines.withColumn("amount", parse_amount("amount_raw", decimal_comma))


def with_cents(lines: DataFrame, decimal_comma: bool = False) -> DataFrame:
    """Add the amount as integer ``cents``, which are faster to parse and sum."""
    cents = (
        to_cents("amount")
        if "amount" in lines.columns
        else parse_cents("amount_raw", decimal_comma)
    )
    return lines.withColumn("cents", cents)


def validate_amounts(lines: DataFrame, decimal_comma: bool = False) -> DataFrame:
    """Add ``amount`` and its two quality flags, which are non-null and mutually exclusive. No line is dropped."""
    flags = {
        "flag_amount_invalid": F.col("amount").isNull(),
        "flag_amount_nonpositive": is_nonpositive("amount"),
    }
    return with_amount(lines, decimal_comma).withColumns(flags)


def with_notation(lines: DataFrame) -> DataFrame:
    """Add ``amount``, parsed with either decimal separator, and its ``notation``: point, comma or invalid."""
    notation = (
        F.when(F.col("point").isNotNull(), "point")
        .when(F.col("amount").isNotNull(), "comma")
        .otherwise("invalid")
    )
    return (
        lines.withColumn("point", parse_point_amount("amount_raw"))
        .withColumn("amount", F.coalesce("point", parse_comma_amount("amount_raw")))
        .select(*lines.columns, notation.alias("notation"), "amount")
    )
