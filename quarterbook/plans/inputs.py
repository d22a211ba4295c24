"""Input readers shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.distributed.files import exists
from quarterbook.distributed.sizing import repartition_if_small
from quarterbook.distributed.workspace import materialize
from quarterbook.operators.expenses import Expenses
from quarterbook.sinks.output import OutputFolder
from quarterbook.sources import registry_files
from quarterbook.sources.stage_files import read_ledger_stage, read_validated_csv
from quarterbook.sources.tables import VALIDATED_SCHEMA, read_table, table_path

# Table name for validated lines in a job's output folder.
VALIDATED_TABLE = "validated"

# Adjacent lines share a filer and period, so repartitioning them in contiguous blocks improves compression.
_LINES_KEPT_TOGETHER = 128


def read_expenses(spark: SparkSession, data_dir: str) -> Expenses:
    """The ledger with the stored registry or, from a folder without a ledger, the validated lines stored in it.

    The output folder of a job that validates lines can therefore be the input folder of any report, and so can
    a folder with a ``validated.csv``.
    """
    validated_path = f"{data_dir}/{VALIDATED_TABLE}"
    if not exists(spark, table_path(data_dir, "ledger_lines")):
        if exists(spark, validated_path):
            return Expenses(spark.read.schema(VALIDATED_SCHEMA).parquet(validated_path))
        if exists(spark, f"{validated_path}.csv"):
            return Expenses(read_validated_csv(spark, f"{validated_path}.csv"))
    return Expenses(
        read_table(spark, data_dir, "ledger_lines"),
        read_table(spark, data_dir, "registry"),
    )


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger table."""
    return read_table(spark, data_dir, "ledger_lines")


def read_ledger_parallel(
    spark: SparkSession, data_dir: str, ledger_csv: str | None = None
) -> DataFrame:
    """Read the ledger for parallel writes, from the staging files at ``ledger_csv`` if given, else from its table."""
    if ledger_csv:
        return repartition_if_small(read_ledger_stage(spark, ledger_csv))
    return repartition_if_small(
        read_ledger(spark, data_dir),
        F.floor(F.col("_metadata.row_index") / _LINES_KEPT_TOGETHER),
    )


def read_latest_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw files of the latest registry download."""
    return registry_files.select_latest_download(
        read_table(spark, data_dir, "registry_files")
    )


def parse_registry(
    files_df: DataFrame, output: OutputFolder, encoding: str
) -> DataFrame:
    """Parse raw registry files once and return their registrations. Report files skipped for missing columns."""
    scanned_df = materialize(registry_files.scan_registry_files(files_df, encoding))
    output.report_rows(
        "skipped_registry_files", registry_files.select_skipped_files(scanned_df)
    )
    return registry_files.select_registrations(scanned_df)
