"""Commands that run on user-supplied CSV files, without the ledger or the registry."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.columns import COMPANY_DETAIL_COLUMNS, DIRECTORY_COLUMNS
from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.workspace import materialize
from quarterbook.functions.amounts import total_or_zero
from quarterbook.operators import directory, lookups, statistics
from quarterbook.operators.expenses import Expenses
from quarterbook.plans.statistics import store_company_statistics
from quarterbook.sinks.output import OutputFolder
from quarterbook.sinks.warehouse import DATABASE, Warehouse
from quarterbook.sources.stage_files import read_validated_csv
from quarterbook.sources.tables import read_table


def answer_from_csv(
    spark: SparkSession,
    validated_csv: str,
    requests_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute all serving results from a validated CSV and the two request tables in ``requests_dir``.

    Writes the company statistics, search pages and requested histories. The ``answer`` column identifies each
    returned row's type: per-company ``statistics``, ``overall`` statistics, ``top`` companies, a ``profile`` with
    its line count and total, or a ``search`` with its match count.
    """
    output = OutputFolder(spark, output_dir)
    expenses = Expenses(materialize(read_validated_csv(spark, validated_csv))).summed(
        DIRECTORY_COLUMNS
    )
    requests, searches = (
        read_table(spark, requests_dir, name)
        for name in ("company_requests", "search_requests")
    )

    pages = output.write_table(
        "search_pages",
        directory.search_pages(directory.build_company_directory(expenses), searches),
    )
    requested_lines = lookups.materialize_requested_lines(
        expenses, requests, keep=lookups.PROFILE_COLUMNS
    )
    companies = lookups.build_company_profiles(Expenses(requested_lines))
    output.write_table(
        "histories", lookups.build_expense_histories(requested_lines, companies)
    )
    overall_stats = materialize(statistics.compute_overall_statistics(expenses))
    profiles = lookups.resolve_lookup_requests(requests, companies)
    profiles = lookup_join(
        profiles, materialize(expenses.tally(["tax_id"])), "tax_id", "left"
    )
    results_by_type = {
        "statistics": store_company_statistics(expenses, output),
        "overall": overall_stats,
        "top": overall_stats.select(F.inline("top_companies")),
        "profile": profiles.withColumns(
            {"match_count": F.col("history_lines"), "total": total_or_zero("total")}
        ),
        "search": pages.selectExpr("search_id as request_id", "total as match_count"),
    }
    labeled_dfs = (
        df.withColumn("answer", F.lit(result_type))
        for result_type, df in results_by_type.items()
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs
    )
    return combined_df.select(
        "answer",
        "request_id",
        *COMPANY_DETAIL_COLUMNS,
        "match_count",
        "total",
        "mean",
        "stddev"
    )


def load_stage_files(
    spark: SparkSession,
    validated_csv: str,
    aggregates_csv: str,
    output_dir: str | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Recreate ``expenses`` and ``aggregates`` from 17- and 5-column staging files, and return the stored expenses.

    Columns are mapped by position. Amounts and flags are loaded as is.
    """
    warehouse = Warehouse(OutputFolder(spark, output_dir), database)
    warehouse.load("aggregates", aggregates_csv)
    expenses = warehouse.load("expenses", validated_csv)
    leading_columns = ["reg_id", *COMPANY_DETAIL_COLUMNS, "fiscal_year"]
    return expenses.select(*leading_columns, *expenses.drop(*leading_columns).columns)
