"""An equi-join that handles key skew on either side."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.distributed.sizing import (
    get_broadcast_threshold,
    measure_size_bytes,
    get_shuffle_partitions,
)
from quarterbook.distributed.workspace import materialize
from quarterbook.session import session_settings

# Target number of joined rows per salt bucket of a hot key.
ROWS_PER_SALT = 10_000

# Approximate number of rows sampled per salt to detect hot keys. The join itself uses all rows.
_COUNTED_ROWS_PER_SALT = 100

# Salts are hash-partitioned, so several per partition are needed to balance the load.
_MAX_SALTS_PER_PARTITION = 8

# Maximum lookup size per task for a shuffle hash join. Larger lookups use a sort-merge join, which can spill to disk.
_MAX_HASHED_BYTES = 64 << 20

# Adaptive query execution (AQE) balances join input, not output. That is sufficient as long as no key has more
# matches than this, which is Spark's default skew factor.
_MAX_UNSALTED_MATCHES = 5

_FILTERING_JOINS = ("left_semi", "left_anti")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    even_rows: bool = False,
) -> DataFrame:
    """Perform a skew-aware inner, left, semi or anti join, equivalent to ``rows.join(lookup, on, how)``.

    The lookup size is measured because the planner's estimate ignores compression and exploded arrays. It is
    broadcast if it fits within ``get_broadcast_threshold``. Otherwise both sides are shuffled and hot keys are salted.

    Measuring the size and counting keys rescan the inputs, so materialize expensive ones first. Set ``even_rows``
    if ``rows`` cannot be skewed, such as after aggregating by the join key, so that it is scanned only once.
    For other inputs, ``skew_join_optimization`` avoids the second scan.
    """
    if how not in ("inner", "left", *_FILTERING_JOINS):
        raise ValueError(f"Unsupported join type: {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    lookup = lookup.dropna(subset=keys)
    if how in _FILTERING_JOINS:
        lookup = lookup.select(*keys).distinct()

    size = measure_size_bytes(lookup)
    if size <= get_broadcast_threshold(rows.sparkSession):
        return rows.join(F.broadcast(lookup), keys, how)

    strategy = (
        "shuffle_hash"
        if size <= _MAX_HASHED_BYTES * get_shuffle_partitions(rows.sparkSession)
        else "merge"
    )
    if _spark_splits_skewed_joins(rows.sparkSession) and not _has_high_fanout(
        lookup, keys
    ):
        return rows.join(lookup.hint(strategy), keys, how)
    hot_keys = materialize(
        _find_hot_keys(rows.limit(0) if even_rows else rows, lookup, keys)
    )
    if hot_keys.isEmpty():
        return rows.join(lookup.hint(strategy), keys, how)
    return _salted_join(rows, lookup, keys, how, hot_keys, strategy)


def skew_join_optimization(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which AQE splits skewed join partitions based on shuffle statistics.

    This lets ``lookup_join`` skip counting the keys of ``rows``. Both build and execute the join inside the block.
    """
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": advisory_size,
    }
    return session_settings(spark, settings)


def _spark_splits_skewed_joins(spark: SparkSession) -> bool:
    aqe_flags = ("enabled", "skewJoin.enabled", "forceOptimizeSkewedJoin")
    if any(
        spark.conf.get(f"spark.sql.adaptive.{flag}").lower() != "true"
        for flag in aqe_flags
    ):
        return False
    # Above this partition count, Spark records only average block sizes unless configured to track skewed blocks.
    max_partitions = int(
        spark.conf.get("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    tracks_skewed_blocks = (
        float(spark.conf.get("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )
    return tracks_skewed_blocks or get_shuffle_partitions(spark) <= max_partitions


def _has_high_fanout(lookup: DataFrame, keys: list[str]) -> bool:
    key_counts = lookup.groupBy(*keys).agg(F.count("*").alias("_matches"))
    # Disable partition coalescing so that no task aggregates more keys than a join task would hash.
    with session_settings(
        lookup.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        return key_counts.where(F.col("_matches") > _MAX_UNSALTED_MATCHES).count() > 0


def _find_hot_keys(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys with the largest estimated join output, with their salt count and the side to split.

    The number of keys is capped at the shuffle partition count, which bounds the broadcast size. Any omitted key
    produces no more rows than roughly one average partition.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    tagged_keys = rows.select(*keys, F.lit(True).alias("_is_row")).union(
        lookup.select(*keys, F.lit(False))
    )
    sample_fraction = min(1.0, _COUNTED_ROWS_PER_SALT / ROWS_PER_SALT)
    row_count = F.count_if("_is_row") / sample_fraction
    lookup_count = F.count_if(~F.col("_is_row")) / sample_fraction
    joined_row_count = F.greatest(row_count, F.lit(1.0)) * F.greatest(
        lookup_count, F.lit(1.0)
    )
    larger_side = F.when(row_count >= lookup_count, "rows").otherwise("lookup")
    max_salts = F.lit(num_partitions * _MAX_SALTS_PER_PARTITION)
    num_salts = F.ceil(F.least(F.col("_joined_rows") / ROWS_PER_SALT, max_salts)).cast(
        "int"
    )
    return (
        tagged_keys.sample(sample_fraction, seed=0)
        .groupBy(*keys)
        .agg(joined_row_count.alias("_joined_rows"), larger_side.alias("_dealt_side"))
        .where(F.col("_joined_rows") > ROWS_PER_SALT)
        .orderBy(F.desc("_joined_rows"))
        .limit(num_partitions)
        .select(F.struct(*keys).alias("_key"), num_salts.alias("_salts"), "_dealt_side")
    )


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: DataFrame,
    strategy: str,
) -> DataFrame:
    """Join by splitting each hot key's larger side across salt buckets and replicating its smaller side to each."""
    salted_rows = _with_salt(rows, keys, hot_keys, "rows")
    salted_lookup = _with_salt(lookup, keys, hot_keys, "lookup")
    joined_df = salted_rows.join(salted_lookup.hint(strategy), [*keys, "_salt"], how)
    if how == "left":
        # A replicated row always matches in at least one salt bucket, so drop its unmatched replicas.
        joined_df = joined_df.where(
            ~F.col("_rows_copied") | F.col("_lookup_copied").isNotNull()
        )
    return joined_df.drop("_salt", "_rows_copied", "_lookup_copied")


def _with_salt(
    df: DataFrame, keys: list[str], hot_keys: DataFrame, side: str
) -> DataFrame:
    # Hash the input partition ID to spread identical rows. Unlike a random number, it is stable across retries.
    row_salt = F.pmod(
        F.hash(*df.columns, F.spark_partition_id()), F.coalesce("_salts", F.lit(1))
    )
    is_replicated = F.coalesce(F.col("_dealt_side") != side, F.lit(False))
    salts = F.when(is_replicated, F.sequence(F.lit(0), F.col("_salts") - 1)).otherwise(
        F.array("_own_salt")
    )
    # Null struct fields compare as equal, so frequent null keys are salted like any other hot key.
    return (
        df.join(F.broadcast(hot_keys), F.struct(*keys) == F.col("_key"), "left")
        .withColumn("_own_salt", row_salt)
        .select(
            *df.columns,
            is_replicated.alias(f"_{side}_copied"),
            F.explode(salts).alias("_salt"),
        )
    )
