"""Streaming jobs that maintain aggregate tables incrementally. Late-arriving rows update the groups they belong to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.columns import COMPANY_KEY_COLUMNS
from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.workspace import materialize
from quarterbook.functions.amounts import positive_or_null, parse_amount, sum_amounts
from quarterbook.operators import discovery, ledger, statistics
from quarterbook.operators.expenses import Expenses, merge_partial_aggregates
from quarterbook.sinks.output import OutputFolder
from quarterbook.sources.listings import with_links
from quarterbook.sources.tables import read_table, stream_table
from quarterbook.streaming.runner import StreamRun

_COMPANY_TALLIES = "legal_name string, state_code string, line_count bigint, total decimal(28,2), squares double"


def stream_company_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    decimal_comma: bool = False,
) -> DataFrame:
    """Incrementally update each company's total, mean and standard deviation as ledger lines arrive.

    The output table serves as the state. Each micro-batch is pre-aggregated per filer before the registry join,
    then merged into the existing rows of only the affected companies.
    """
    registry = read_table(spark, data_dir, "registry")
    run = StreamRun(OutputFolder(spark, output_dir), "streamed_statistics", every)
    table = run.keyed_table(
        f"{_COMPANY_TALLIES}, mean double, stddev double", COMPANY_KEY_COLUMNS
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.commits.has(batch_id):
            return
        aggregates = statistics.compute_company_aggregates(
            Expenses(batch_df, registry, decimal_comma)
        )
        if batch_id > 0:
            incoming_df = materialize(aggregates)
            existing_df = lookup_join(
                table.read().select(*incoming_df.columns),
                incoming_df,
                COMPANY_KEY_COLUMNS,
                "left_semi",
                even_rows=True,
            )
            aggregates = merge_partial_aggregates(
                existing_df.unionByName(incoming_df), COMPANY_KEY_COLUMNS
            )
        table.upsert(batch_id, statistics.with_mean_and_stddev(aggregates))

    run.for_each_batch(
        stream_table(spark, data_dir, "ledger_lines").writeStream, upsert_batch
    )
    return table.read().select(*statistics.STATISTICS_COLUMNS)


def stream_daily_intake_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    decimal_comma: bool = False,
) -> DataFrame:
    """Maintain line counts, expense counts and expense amount quality metrics per received date."""
    is_expense = F.col("is_expense")
    amount = F.col("amount")
    daily_metrics = (
        stream_table(spark, data_dir, "filing_lines")
        .withColumn("is_expense", ledger.is_expense())
        .withColumn(
            "amount", F.when(is_expense, parse_amount("closing_raw", decimal_comma))
        )
        .groupBy(F.col("received_at").cast("date").alias("received_on"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_expense).alias("expense_lines"),
            F.count_if(is_expense & amount.isNull()).alias("amount_invalid"),
            F.count_if(amount <= 0).alias("amount_nonpositive"),
            sum_amounts(positive_or_null(amount)).alias("positive_total"),
        )
    )
    return StreamRun(OutputFolder(spark, output_dir), "daily_intake", every).upsert(
        daily_metrics, ["received_on"]
    )


def stream_new_archive_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each linked archive URL with its first and last seen dates and the number of fetches that link to it."""
    fetches = with_links(
        stream_table(spark, data_dir, "listing_pages").select(
            "url", "fetched_at", "html"
        )
    )
    archive_urls = F.array_compact(
        F.filter("links", discovery.is_archive_link)["target_url"]
    )
    archive_links = fetches.select(
        F.explode(F.array_distinct(archive_urls)).alias("archive_url"),
        F.col("fetched_at").cast("date").alias("day"),
    )
    archives = archive_links.groupBy("archive_url").agg(
        F.min("day").alias("first_seen_on"),
        F.max("day").alias("last_seen_on"),
        F.count("*").alias("fetch_count"),
    )
    return StreamRun(OutputFolder(spark, output_dir), "known_archives", every).upsert(
        archives, ["archive_url"]
    )
