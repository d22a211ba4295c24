"""Serving jobs for company listing, search, profile and expense history requests.

Each job processes a table of requests in batch, or a single request built from its arguments.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.operators import directory, lookups
from quarterbook.operators.expenses import Expenses
from quarterbook.plans.inputs import read_expenses
from quarterbook.sinks.output import OutputFolder
from quarterbook.sources.tables import read_table


def paginate_company_directory(
    spark: SparkSession, data_dir: str, page_size: int = directory.DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return the full directory of filing companies with deterministic pagination."""
    return directory.paginate(_read_directory(spark, data_dir), page_size)


def serve_company_search_pages(
    spark: SparkSession,
    data_dir: str,
    text: str | None = None,
    page_no: int = 1,
    page_size: int = directory.DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return the requested page of matching companies and the total match count for each saved search pattern.

    If ``text`` is given, run only that search and return the given page. An empty string matches every company.
    """
    if text is None:
        searches = read_table(spark, data_dir, "search_requests")
    else:
        searches = _create_single_row_df(
            spark, search_id=1, search_text=text, page_no=page_no, page_size=page_size
        )
    return directory.search_pages(_read_directory(spark, data_dir), searches)


def search_companies_literal(
    spark: SparkSession, data_dir: str, text: str | None = None
) -> DataFrame:
    """Search company names and tax ids by literal substring, for each saved search or only for ``text`` if given."""
    searches = (
        read_table(spark, data_dir, "search_requests")
        if text is None
        else _create_single_row_df(spark, search_text=text)
    )
    return directory.search_by_substring(_read_directory(spark, data_dir), searches)


def serve_company_profiles(
    spark: SparkSession, data_dir: str, tax_id: str | None = None
) -> DataFrame:
    """Look up the filing company's name, modality and state for each request, or only for ``tax_id`` if given."""
    expenses, requests = _read_lookups(spark, data_dir, tax_id)
    return lookups.resolve_lookup_requests(
        requests, lookups.build_company_profiles(expenses)
    ).drop("history_lines")


def serve_expense_histories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tax_id: str | None = None,
) -> DataFrame:
    """Return the expense lines in period order for each requested tax id, or only for ``tax_id`` if given.

    Tax ids with no expense lines are written to a report.
    """
    expenses, requests = _read_lookups(spark, data_dir, tax_id)
    lines = lookups.materialize_requested_lines(expenses, requests)
    unmatched_ids = (
        requests.select("tax_id").dropna().subtract(lines.select("tax_id").distinct())
    )
    OutputFolder(spark, output_dir).report_rows(
        "tax_ids_without_history", unmatched_ids
    )
    return lookups.build_expense_histories(lines)


def _read_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.build_company_directory(read_expenses(spark, data_dir))


def _read_lookups(
    spark: SparkSession, data_dir: str, tax_id: str | None
) -> tuple[Expenses, DataFrame]:
    """Return the expenses and the lookup requests, restricted to ``tax_id`` if given."""
    expenses = read_expenses(spark, data_dir)
    if tax_id is None:
        return expenses, read_table(spark, data_dir, "company_requests")
    return expenses.of_tax_id(tax_id), _create_single_row_df(
        spark, request_id=1, tax_id=tax_id
    )


def _create_single_row_df(spark: SparkSession, **values: str | int) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )
