"""Output folder for a job's datasets, data quality reports and metrics."""

import json
import logging
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from quarterbook.distributed.files import write_text
from quarterbook.distributed.workspace import new_folder_path
from quarterbook.session import session_settings
from quarterbook.sources.stage_files import DIALECT, read_stage

log = logging.getLogger(__name__)

# Compressed and multiline CSV files are not splittable, so cap the number of records per file.
RECORDS_PER_CSV_FILE = 1_000_000

# By default, Parquet checks the page size at most once every 100 rows, so pages overflow when rows hold entire
# files. Readers decompress one row group at a time, so keep row groups small too.
BINARY_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.block.size": 32 << 20,
}

# Concurrent writers let a task write a few partitions without first sorting its rows by the partition columns.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

Counts = Mapping[str, Column]


def get_parquet_options(df: DataFrame) -> dict:
    """Return the Parquet write options for binary data if the DataFrame has a binary column, else an empty dict."""
    return BINARY_PARQUET_OPTIONS if "binary" in dict(df.dtypes).values() else {}


class OutputFolder:
    """Writes named datasets under a root folder. Writing to an existing name overwrites only that dataset.

    ``root`` defaults to a new folder under ``<spark.checkpoint.dir>/quarterbook/output``, separate from the
    scratch data. The ``counts`` argument of the write methods maps metric names to aggregates that are observed
    during the write, without an extra pass. The metrics are logged and saved to ``counts.json``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_folder_path(spark, "output")
        self.counts = {}
        self._counting = threading.Lock()

    def path(self, name: str) -> str:
        """Return the path of the named dataset."""
        return f"{self.root}/{name}"

    def write_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        counts: Counts | None = None,
    ) -> DataFrame:
        """Write the DataFrame as Parquet and read it back."""
        with (
            session_settings(self.spark, _CONCURRENT_WRITERS_CONF),
            self._writer(df, counts) as writer,
        ):
            writer.options(**get_parquet_options(df)).partitionBy(
                *partition_by
            ).parquet(self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def write_csv(
        self,
        name: str,
        df: DataFrame,
        separator: str = ",",
        compressed: bool = False,
        counts: Counts | None = None,
        fast: bool = False,
    ) -> DataFrame:
        """Write the DataFrame as UTF-8 CSV with a header and quotes escaped by doubling, and read it back.

        All values round-trip unchanged, except that empty strings become null. A sorted DataFrame keeps its row
        order across part files in filename order. ``fast`` speeds up compression but produces somewhat larger files.
        """
        options = {
            **DIALECT,
            "sep": separator,
            "emptyValue": "",
            "compression": "gzip" if compressed else "none",
            "zlib.compress.level": "BEST_SPEED" if fast else "DEFAULT_COMPRESSION",
            "maxRecordsPerFile": RECORDS_PER_CSV_FILE,
        }
        with self._writer(df, counts) as writer:
            writer.options(**options).csv(self.path(name))
        return read_stage(self.spark, self.path(name), df.schema, separator)

    def write_stage(self, name: str, df: DataFrame, separator: str = ",") -> str:
        """Write staging CSV files for a downstream loader and return their path.

        Joined rows repeat their company's details and flags, so even fast gzip compression greatly reduces their size.
        """
        self.write_csv(name, df, separator, compressed=True, fast=True)
        return self.path(name)

    def write_json(
        self, name: str, df: DataFrame, counts: Counts | None = None
    ) -> DataFrame:
        """Write the DataFrame as JSON Lines, including null fields, and read it back."""
        with self._writer(df, counts) as writer:
            writer.json(self.path(name), ignoreNullFields=False)
        return self.spark.read.schema(df.schema).json(self.path(name), mode="FAILFAST")

    def report_rows(self, name: str, df: DataFrame) -> None:
        """Write rows that need review, such as skipped files, as CSV under ``reports`` and record the row count."""
        self.write_csv(f"reports/{name}", df, counts={name: F.count("*")})

    def report_counts(self, counts: Mapping[str, float | None]) -> None:
        """Log the metrics and merge them into ``counts.json``."""
        for name, value in counts.items():
            log.info("%s: %s", name, value)
        with self._counting:
            self.counts.update(counts)
            write_text(
                self.spark,
                self.path("counts.json"),
                json.dumps(self.counts, indent=2) + "\n",
            )

    def side_by_side[Written](self, *write_fns: Callable[[], Written]) -> list[Written]:
        """Run independent writes concurrently so that one write's small stages do not leave the cluster idle."""
        with (
            session_settings(self.spark, _CONCURRENT_WRITERS_CONF),
            ThreadPoolExecutor() as pool,
        ):
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(write_fn))
                for write_fn in write_fns
            ]
            return [future.result() for future in futures]

    @contextmanager
    def _writer(
        self, df: DataFrame, counts: Counts | None
    ) -> Iterator[DataFrameWriter]:
        observation = Observation()
        if counts:
            df = df.observe(
                observation,
                *(agg_expr.alias(name) for name, agg_expr in counts.items()),
            )
        yield df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if counts:
            self.report_counts(observation.get)
