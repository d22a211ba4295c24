"""Ranking and row numbering that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.distributed.sizing import get_shuffle_partitions
from quarterbook.distributed.workspace import materialize
from quarterbook.functions import ColumnOrName

# Groups with at most this many rows are not worth splitting across tasks.
SMALL_GROUP_ROWS = 10_000


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    name: str,
    group_by: Sequence[str] = (),
    counted_in: DataFrame | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number column ``name``, ordered by ``order_by`` within each group or globally.

    This is a skew-aware ``row_number``. Regular groups use a plain window. Only groups larger than two average
    partitions are sorted across multiple tasks.

    ``df`` is scanned more than once. If it is expensive, materialize it first or pass a cheaper DataFrame with the
    same rows as ``counted_in``. To skip counting, pass ``sizes`` with each group's row count in a ``rows`` column.
    """
    if not group_by:
        return _with_distributed_row_number(
            df.withColumn("_all", F.lit(0)), order_by, name, ["_all"]
        ).drop("_all")
    if sizes is None:
        sizes = (
            (df if counted_in is None else counted_in)
            .groupBy(*group_by)
            .agg(F.count("*").alias("rows"))
        )
    avg_partition_rows = sizes.agg(F.sum("rows")).scalar() / get_shuffle_partitions(
        sizes.sparkSession
    )
    skewed_groups = sizes.where(
        F.col("rows") > F.greatest(2 * avg_partition_rows, F.lit(SMALL_GROUP_ROWS))
    )
    # Skewed groups are fewer than partitions. A hash collision only sends a small group down the distributed path.
    skewed_hashes = [
        row[0] for row in skewed_groups.select(F.xxhash64(*group_by)).collect()
    ]
    is_skewed = (
        F.xxhash64(*group_by).isin(skewed_hashes) if skewed_hashes else F.lit(False)
    )

    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    non_skewed_df = df.where(~is_skewed).withColumn(name, row_number.cast("bigint"))
    if not skewed_hashes:
        return non_skewed_df
    return non_skewed_df.union(
        _with_distributed_row_number(df.where(is_skewed), order_by, name, group_by)
    )


def top_n(df: DataFrame, order_by: Sequence[ColumnOrName], count: int) -> DataFrame:
    """Return the top ``count`` rows with a leading ``rank`` column. Only these rows move to a single partition."""
    top_df = df.orderBy(*order_by).limit(count).coalesce(1)
    rank = F.row_number().over(
        Window.partitionBy(F.spark_partition_id()).orderBy(*order_by)
    )
    return top_df.select(rank.alias("rank"), *df.columns)


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    count: int,
) -> DataFrame:
    """Return the first ``count`` rows of each group, ordered by ``order_by``, with a ``rank`` column.

    Spark applies the limit in each task before the shuffle, so a skewed group shuffles only a few rows. This
    requires ``count`` to be at most ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= count)


def first_row_per_group(
    df: DataFrame, group_by: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group, ordered by ``order_by``."""
    return top_n_per_group(df, group_by, order_by, 1).drop("rank")


def _with_distributed_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str, group_by: Sequence[str]
) -> DataFrame:
    """Number the rows of a few large groups using range partitioning and cumulative per-partition offsets."""
    # Ties may be numbered in any order, so the input partition ID can be used to split long runs of them.
    sorted_df = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*group_by, *order_by, "_origin")
        .sortWithinPartitions(*group_by, *order_by)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_block"),
            F.monotonically_increasing_id().alias("_at"),
        )
    )
    offset_key = F.struct("_block", *group_by)
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0))
    # There is one offset per (partition, group) pair, so at most partition count + group count rows are broadcast.
    offsets_df = (
        sorted_df.groupBy("_block", *group_by)
        .agg(F.count("*").alias("_rows"), F.min("_at").alias("_first_at"))
        .select(
            offset_key.alias("_run"),
            (preceding_rows + 1 - F.col("_first_at")).alias("_shift"),
        )
    )
    joined_df = sorted_df.join(F.broadcast(offsets_df), offset_key == F.col("_run"))
    return joined_df.select(*df.columns, (F.col("_at") + F.col("_shift")).alias(name))
