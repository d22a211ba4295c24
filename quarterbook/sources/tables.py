"""Read input tables. Each is a Parquet file or folder at ``<data_dir>/<name>.parquet`` with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.distributed.files import exists
from quarterbook.distributed.joins import lookup_join

SCHEMAS = {
    "listing_pages": """
        page_id bigint, site string, url string, is_start boolean, fetched_at timestamp_ntz, html string""",
    "filing_archives": "archive_path string, downloaded_at timestamp_ntz, zip_bytes binary",
    "filing_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "filing_lines": """
        delivery_id bigint, line_no int, file_path string, received_at timestamp_ntz, reg_id string,
        account_code string, description string, opening_raw string, closing_raw string""",
    "ledger_lines": "reg_id string, amount_raw string, fiscal_year int, period_label string",
    "registry": """
        reg_id string, tax_id string, legal_name string, trade_name string, modality string, street string,
        street_no string, complement string, district string, city string, state_code string""",
    "registry_files": "file_id bigint, downloaded_on date, file_bytes binary",
    "company_requests": "request_id bigint, requested_at timestamp_ntz, tax_id string",
    "search_requests": "search_id bigint, search_text string, page_no int, page_size int",
}

VALIDATED_SCHEMA = """
    reg_id string, amount_raw string, fiscal_year int, period_label string, tax_id string, legal_name string,
    modality string, state_code string, amount decimal(18,2), tax_id_digits string, flag_amount_invalid boolean,
    flag_amount_nonpositive boolean, flag_unregistered boolean, flag_duplicate_key boolean,
    flag_tax_id_invalid boolean, flag_name_blank boolean"""

# Maximum input per core in one micro-batch, so a backlog is committed incrementally.
BATCH_BYTES_PER_CORE = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, excluding rows of files that a later import has replaced."""
    _require_table(spark, table_path(data_dir, name))
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    if not exists(spark, replaced_rows_path(data_dir, name)):
        return df
    return drop_replaced_rows(with_file_name(df), data_dir, name).select(*df.columns)


def with_file_name(df: DataFrame) -> DataFrame:
    """Add the ``file_name`` of each row's source Parquet file to a batch or streaming table scan."""
    return df.withColumn("file_name", F.col("_metadata.file_name"))


def drop_replaced_rows(rows: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Drop rows that a later import has replaced. Requires the column added by ``with_file_name``."""
    if not exists(rows.sparkSession, replaced_rows_path(data_dir, name)):
        return rows
    replaced_df = read_replaced_rows(rows.sparkSession, data_dir, name)
    return lookup_join(
        rows, replaced_df, replaced_df.columns, "left_anti", even_rows=True
    )


def replaced_rows_path(data_dir: str, name: str) -> str:
    """Return the path where imports write tombstones for replaced rows. The table itself is append-only."""
    return f"{data_dir}/{name}.replaced"


def read_replaced_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the key (the table's first column) and Parquet ``file_name`` of each replaced row."""
    path = replaced_rows_path(data_dir, name)
    schema = f"{SCHEMAS[name].split(',')[0]}, file_name string"
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else spark.createDataFrame([], schema)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream, processing existing files first and then new files as they arrive."""
    _require_table(spark, table_path(data_dir, name))
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # Spark streams a plain path only if it is a directory. A single-alternative glob also matches a single file.
    glob_pattern = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(glob_pattern)
    )


def _require_table(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"No input table at {path}")
