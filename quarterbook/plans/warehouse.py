"""Jobs that recreate the typed warehouse tables and bulk-load them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.columns import FLAGS
from quarterbook.functions.amounts import AMOUNT_TYPE, TOTAL_TYPE, sum_amounts
from quarterbook.operators import enrichment, statistics
from quarterbook.operators.expenses import Expenses
from quarterbook.plans.inputs import read_ledger_parallel, read_latest_download
from quarterbook.sinks.output import OutputFolder
from quarterbook.sinks.warehouse import DATABASE, Warehouse
from quarterbook.sources import registry_files
from quarterbook.sources.tables import read_table


def load_warehouse_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Stage and load ``expenses``, ``registrations`` and ``aggregates``, and return control totals for each."""
    warehouse = Warehouse(OutputFolder(spark, output_dir), database)
    ledger = read_ledger_parallel(spark, data_dir)
    registry = read_table(spark, data_dir, "registry")

    def stage_and_load(table: str, df: DataFrame) -> DataFrame:
        return warehouse.load(table, warehouse.stage(table, df))

    def load_expenses_and_aggregates() -> tuple[DataFrame, DataFrame]:
        validated_df = enrichment.validate(
            ledger, enrichment.build_company_lookup(registry)
        )
        stored_df = stage_and_load(
            "expenses",
            validated_df.withColumn(
                "ledger_flag_nonpositive", F.col("flag_amount_nonpositive")
            ),
        )
        return stored_df, stage_and_load(
            "aggregates", build_rounded_aggregates(Expenses(stored_df))
        )

    load_tasks = load_expenses_and_aggregates, lambda: stage_and_load(
        "registrations", registry
    )
    (expenses, aggregates), registrations = warehouse.output.side_by_side(*load_tasks)
    return (
        _compute_control_totals(
            "expenses", expenses, sum_amounts("amount"), F.count_if(F.greatest(*FLAGS))
        )
        .union(_compute_control_totals("registrations", registrations))
        .union(_compute_control_totals("aggregates", aggregates, sum_amounts("total")))
    )


def load_registry_by_position(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = DATABASE,
    registry_encoding: str = registry_files.LATIN_1,
) -> DataFrame:
    """Recreate and return ``registrations`` from the latest raw download, mapping columns by position."""
    records = registry_files.parse_registrations_by_position(
        read_latest_download(spark, data_dir), registry_encoding
    )
    return Warehouse(OutputFolder(spark, output_dir), database).replace(
        "registrations", records
    )


def build_rounded_aggregates(expenses: Expenses) -> DataFrame:
    """Build the ``aggregates`` table rows. The mean uses decimal division so that half a cent always rounds up."""
    unrounded = {
        "total": F.col("total"),
        "mean": F.col("total") / F.col("line_count"),
        "stddev": F.col("stddev"),
    }
    rounded = {name: column.try_cast(AMOUNT_TYPE) for name, column in unrounded.items()}
    return statistics.company_statistics(expenses).withColumns(rounded)


def _compute_control_totals(
    table: str,
    df: DataFrame,
    total: Column | None = None,
    flagged_count: Column | None = None,
) -> DataFrame:
    return df.agg(
        F.lit(table).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count("legal_name").alias("named_rows"),
        F.lit(total).cast(TOTAL_TYPE).alias("amount_total"),
        F.lit(flagged_count).cast("bigint").alias("flagged_rows"),
    )
