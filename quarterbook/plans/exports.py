"""Jobs that export files for downstream systems and compute their results by reading those files back."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.columns import COMPANY_DETAIL_COLUMNS, PERIOD_COLUMNS
from quarterbook.distributed.joins import skew_join_optimization
from quarterbook.functions.amounts import sum_amounts
from quarterbook.operators import enrichment, ledger, lookups
from quarterbook.plans.inputs import read_expenses, read_ledger_parallel
from quarterbook.plans.serving import serve_company_profiles, serve_company_search_pages
from quarterbook.plans.statistics import serve_overall_statistics
from quarterbook.sinks.output import OutputFolder
from quarterbook.sources.tables import read_table


def stage_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the enriched lines to CSV staging files and return them as the next job would read them."""
    detail_columns = (*COMPANY_DETAIL_COLUMNS, "flag_unregistered")
    companies_df = enrichment.build_company_lookup(
        read_table(spark, data_dir, "registry"), detail_columns
    )
    with skew_join_optimization(spark):
        enriched_df = enrichment.join_companies(
            read_ledger_parallel(spark, data_dir), companies_df
        )
        staged_df = ledger.with_amount(enriched_df).select(
            "reg_id", "amount", *PERIOD_COLUMNS, *detail_columns
        )
        return OutputFolder(spark, output_dir).write_csv("enriched_stage", staged_df)


def export_compressed_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the ledger as gzipped CSV and return per-period control totals computed from the exported files."""
    lines_df = ledger.select_ledger_columns(read_ledger_parallel(spark, data_dir))
    exported_df = OutputFolder(spark, output_dir).write_csv(
        "ledger_gzip", lines_df, compressed=True
    )
    return exported_df.groupBy(*PERIOD_COLUMNS).agg(
        F.count("*").alias("line_count"),
        F.count_if("flag_amount_nonpositive").alias("nonpositive_count"),
        sum_amounts("amount").alias("total"),
    )


def export_histories_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every company's history as JSON Lines and return control totals computed from the exported files."""
    expenses = read_expenses(spark, data_dir)
    histories_df = lookups.build_expense_histories(
        lookups.materialize_requested_lines(expenses)
    )
    exported_df = OutputFolder(spark, output_dir).write_json(
        "histories", lookups.build_history_documents(histories_df)
    )
    period_totals_df = (
        exported_df.select("tax_id", F.inline("history"))
        .groupBy("tax_id", *PERIOD_COLUMNS)
        .agg(
            F.count("*").alias("entries"),
            F.count("amount").alias("valid"),
            F.sum("amount").alias("total"),
        )
    )
    return period_totals_df.groupBy("tax_id").agg(
        F.sum("entries").alias("entry_count"),
        F.sum(F.col("entries") - F.col("valid")).alias("null_amounts"),
        F.count("*").alias("period_count"),
        sum_amounts("total").alias("total"),
    )


def export_answers_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all search and lookup responses, plus the overall statistics, as JSON Lines for a web server.

    Returns the ``documents`` and ``companies`` counts in the exported files for each ``kind`` under ``answers``.
    """
    output = OutputFolder(spark, output_dir)

    def export(kind: str, responses_df: DataFrame, company_count: Column) -> DataFrame:
        return output.write_json(f"answers/{kind}", responses_df).agg(
            F.lit(kind).alias("kind"),
            F.count("*").alias("documents"),
            F.coalesce(F.sum(company_count), F.lit(0)).alias("companies"),
        )

    return (
        export(
            "searches",
            serve_company_search_pages(spark, data_dir),
            F.array_size("entries"),
        )
        .union(
            export(
                "profiles",
                serve_company_profiles(spark, data_dir),
                F.col("found").cast("int"),
            )
        )
        .union(
            export(
                "statistics",
                serve_overall_statistics(spark, data_dir),
                F.array_size("top_companies"),
            )
        )
    )
