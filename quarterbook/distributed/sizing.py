"""DataFrame size estimation and size-based repartitioning."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from quarterbook.functions import ColumnOrName

# Spark's minimum file split size per scan task, regardless of how many cores are idle.
_SMALLEST_SPLIT_BYTES = 4 << 20

# Spark's size limit for a single value, such as the binary content of a file.
LARGEST_VALUE_BYTES = 2 << 30

# The planner defaults to exabytes for sources without statistics, so estimates above this mean the size is unknown.
_LARGEST_REAL_ESTIMATE = 1 << 55

# Spark's broadcast threshold is meant for compressed files, whose rows take several times as much memory.
_MEMORY_PER_STORED_BYTE = 8
_LARGEST_BROADCAST_BYTES = 1 << 30

# Upper bound on the size of a fixed-width field, or on the offset and padding of a variable-width field.
_BYTES_PER_FIELD = 16
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate without running a job. It is enough to tell small inputs from large ones."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the approximate in-memory size of the DataFrame with a full scan."""
    variable_width_columns = [
        field.name for field in df.schema if isinstance(field.dataType, _VARIABLE_WIDTH)
    ]
    concatenated = F.concat_ws(
        "", *(F.col(name).cast("string") for name in variable_width_columns)
    )
    row_bytes = F.octet_length(concatenated) + _BYTES_PER_FIELD * len(df.columns)
    [(total_bytes,)] = df.agg(F.sum(row_bytes)).collect()
    return total_bytes or 0


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The most ``measured_bytes`` that may be broadcast, which follows ``spark.sql.autoBroadcastJoinThreshold``."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    threshold = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    return min(threshold * _MEMORY_PER_STORED_BYTE, _LARGEST_BROADCAST_BYTES)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions for this session."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Repartition a DataFrame that is too small to use every core, ahead of expensive per-row work.

    A larger DataFrame already has enough partitions and is not shuffled. Pass evenly distributed ``columns``
    to avoid the sort that round-robin partitioning requires.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(df) >= num_cores * _SMALLEST_SPLIT_BYTES:
        return df
    return df.repartition(num_cores, *columns)


def repartition_blocks(blocks: DataFrame, *key: str) -> DataFrame:
    """Repartition file blocks by ``key`` so that a large file is not parsed entirely by the task that split it.

    The shuffle is skipped once the input per core reaches the maximum row size, as no file can then cause a straggler.
    """
    num_cores = blocks.sparkSession.sparkContext.defaultParallelism
    if (
        num_cores * LARGEST_VALUE_BYTES
        <= estimate_size_bytes(blocks)
        <= _LARGEST_REAL_ESTIMATE
    ):
        return blocks
    return blocks.repartition(*key)
