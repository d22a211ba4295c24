"""Read raw files from a landing folder on any filesystem that PyArrow supports.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, so tasks list and read the
folder directly. Each file becomes one row, which Spark limits to 2 GiB.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quarterbook.distributed.files import exists, qualify_path
from quarterbook.distributed.sizing import get_shuffle_partitions
from quarterbook.distributed.workspace import materialize
from quarterbook.sources.blocks import to_arrow_batches

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILE_FIELDS = {
    "file_path": pa.string(),
    "modified_at": pa.timestamp("us"),
    "size_bytes": pa.int64(),
}
_LISTING_SCHEMA = pa.schema({**_FILE_FIELDS, "is_folder": pa.bool_()})
_CONTENT_SCHEMA = pa.schema({**_FILE_FIELDS, "content": pa.binary()})


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list ``file_path``, ``modified_at`` and ``size_bytes`` for all files, regardless of name or size.

    Paths are relative to ``folder`` so that a parent folder cannot be mistaken for a year. Each directory level is
    listed by one Spark job.
    """
    if not exists(spark, folder):
        raise FileNotFoundError(f"No landing folder at {folder}")
    root = qualify_path(spark, folder)

    def list_children(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        fs, base_path = _resolve_filesystem(root)
        for parent in (
            parent for batch in batches for parent in batch["parent"].to_pylist()
        ):
            for entry in fs.get_file_info(FileSelector(f"{base_path}/{parent}")):
                metadata = (
                    (entry.mtime_ns or 0) // 1000,
                    entry.size,
                    entry.type == FileType.Directory,
                )
                yield dict(
                    zip(_LISTING_SCHEMA.names, (parent + entry.base_name, *metadata))
                )

    schema = from_arrow_schema(_LISTING_SCHEMA, prefer_timestamp_ntz=True)
    parents = spark.range(1, numPartitions=1).select(F.lit("").alias("parent"))
    files_by_level = []
    while True:
        listing_df = materialize(
            parents.mapInArrow(
                lambda batches: to_arrow_batches(
                    list_children(batches), _LISTING_SCHEMA
                ),
                schema,
            )
        )
        files_by_level.append(listing_df.where(~F.col("is_folder")).drop("is_folder"))
        parents = listing_df.where("is_folder").select(
            F.concat("file_path", F.lit("/")).alias("parent")
        )
        if parents.isEmpty():
            return reduce(DataFrame.union, files_by_level)
        parents = parents.repartition(get_shuffle_partitions(spark), "parent")


def with_file_bytes(listing_df: DataFrame, folder: str) -> DataFrame:
    """Add ``file_bytes`` to rows from ``list_files``. Only the files in ``listing_df`` are opened."""
    spark = listing_df.sparkSession
    root = qualify_path(spark, folder)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        fs, base_path = _resolve_filesystem(root)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(f"{base_path}/{row['file_path']}") as file:
                yield {**row, "content": file.read()}

    schema = from_arrow_schema(_CONTENT_SCHEMA, prefer_timestamp_ntz=True)
    repartitioned_df = listing_df.select(*_FILE_FIELDS).repartition(
        get_shuffle_partitions(spark), "file_path"
    )
    return repartitioned_df.mapInArrow(
        lambda batches: to_arrow_batches(read_files(batches), _CONTENT_SCHEMA), schema
    ).toDF(*_FILE_FIELDS, "file_bytes")


def read_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Recursively read all files into a DataFrame with the ``filing_files`` schema."""
    return with_file_bytes(list_files(spark, landing_dir), landing_dir).drop(
        "size_bytes"
    )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe="/:@")
    )
