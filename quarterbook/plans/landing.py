"""Ingestion of downloaded files from landing folders into the input tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.distributed.files import exists
from quarterbook.distributed.numbering import first_row_per_group
from quarterbook.distributed.workspace import materialize
from quarterbook.functions.paths import is_extracted
from quarterbook.sinks.output import BINARY_PARQUET_OPTIONS
from quarterbook.sources.landing import list_files, with_file_bytes
from quarterbook.sources.tables import (
    SCHEMAS,
    read_table,
    read_replaced_rows,
    replaced_rows_path,
    table_path,
)


def import_landing_folder(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    registry_dir: str | None = None,
) -> DataFrame:
    """Update the input tables under ``data_dir`` from a landing folder and return the file count per table.

    Loads ``filing_archives``, ``filing_files`` and, if ``registry_dir`` is given, ``registry_files``. Only new files
    and files whose size or modification time changed are read. A changed file replaces the previous version at the
    same path, except that a registry file modified on a different day counts as a separate download.
    """
    path = F.col("file_path")
    modified_at = F.col("modified_at")
    content = F.col("file_bytes")
    files_df = list_files(spark, landing_dir)
    archive_columns = {
        "archive_path": path,
        "downloaded_at": modified_at,
        "zip_bytes": content,
    }
    sources = {
        "filing_archives": (
            files_df.where(path.endswith(".zip")),
            landing_dir,
            archive_columns,
        ),
        "filing_files": (
            files_df.where(is_extracted(path)),
            landing_dir,
            {"file_path": path, "file_bytes": content},
        ),
    }
    if registry_dir:
        day = modified_at.cast("date")
        registry_columns = {
            "file_id": F.xxhash64(path, day),
            "downloaded_on": day,
            "file_bytes": content,
        }
        sources["registry_files"] = (
            list_files(spark, registry_dir),
            registry_dir,
            registry_columns,
        )
    counts = []
    for table, source in sources.items():
        _import_changed_files(*source, data_dir, table)
        counts.append(
            read_table(spark, data_dir, table).agg(
                F.lit(table).alias("table"), F.count("*").alias("files")
            )
        )
    return reduce(DataFrame.union, counts)


def _import_changed_files(
    files_df: DataFrame,
    source_dir: str,
    columns: dict[str, Column],
    data_dir: str,
    table: str,
) -> None:
    """Append new and changed files, then write tombstones for the rows they replace. The first column is the key.

    Tombstones are derived from the table alone, so the next run recovers from a failure between the two steps.
    """
    spark = files_df.sparkSession
    path = table_path(data_dir, table)
    key = next(iter(columns))
    version_columns = [key, "modified_at", "size_bytes"]
    is_new_table = not exists(spark, path)

    def read_versions() -> tuple[DataFrame, DataFrame]:
        schema = f"{SCHEMAS[table].split(',')[0]}, modified_at timestamp_ntz, size_bytes bigint"
        df = spark.read.schema(schema).parquet(path)
        df = df.select(
            *version_columns, "_metadata.file_name", "_metadata.file_modification_time"
        )
        return df, first_row_per_group(
            df, [key], [F.desc("file_modification_time"), F.desc("modified_at")]
        )

    if not is_new_table:
        files_df = materialize(
            files_df.withColumn(key, columns[key]).join(
                read_versions()[1], version_columns, "left_anti"
            )
        )
    if is_new_table or not files_df.isEmpty():
        aliased_columns = [column.alias(name) for name, column in columns.items()]
        new_rows_df = with_file_bytes(files_df, source_dir).select(
            *aliased_columns, "modified_at", "size_bytes"
        )
        new_rows_df.write.mode("append").options(**BINARY_PARQUET_OPTIONS).parquet(path)
    if not is_new_table:
        stored_df, latest_df = (df.select(key, "file_name") for df in read_versions())
        tombstones_df = materialize(
            stored_df.subtract(
                latest_df.union(read_replaced_rows(spark, data_dir, table))
            )
        )
        if not tombstones_df.isEmpty():
            tombstones_df.write.mode("append").parquet(
                replaced_rows_path(data_dir, table)
            )
