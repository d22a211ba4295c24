"""Single-pass ledger summaries that shuffle sketches or counts instead of individual lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.columns import PERIOD_COLUMNS
from quarterbook.distributed.workspace import materialize
from quarterbook.functions.amounts import AMOUNT_TYPE, from_cents, positive_or_null
from quarterbook.functions.text import is_blank
from quarterbook.operators.enrichment import build_company_lookup, join_companies
from quarterbook.operators.ledger import with_cents
from quarterbook.operators.registry import normalize_key
from quarterbook.session import session_settings

# 2^15 HyperLogLog registers give distinct counts a standard error of about 0.6 percent.
_DISTINCT_SKETCH_BITS = 15

# A KLL sketch of this size has a rank error below 0.1 percent, with 99 percent confidence.
_QUANTILE_SKETCH_SIZE = 4096

# Tasks with more groups fall back to sort-based aggregation. The default of 128 is below modalities times states.
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024"
}

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_filers(ledger: DataFrame) -> DataFrame:
    """Return the exact ``line_count`` and approximate distinct ``filers`` at each ``scope``: period, year or all.

    Only the period sketches are built from lines. The wider scopes merge those sketches.
    """
    # Hash the key because the sketch ignores empty strings, and an empty key must still count as a filer.
    filer_hash = F.when(F.col("reg_id").isNotNull(), F.xxhash64("reg_id"))
    period_sketches = (
        normalize_key(ledger)
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg(filer_hash, _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    scope = F.col("scope")
    default_total_row = ledger.sparkSession.range(1).select(
        F.lit("all").alias("scope"), F.lit(0).alias("lines")
    )
    return (
        period_sketches.withColumn("scope", F.explode(F.lit(["period", "year", "all"])))
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy(
            scope,
            F.when(scope != "all", F.col("fiscal_year")).alias("fiscal_year"),
            F.when(scope == "period", F.col("period_label")).alias("period_label"),
        )
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("filers"),
        )
    )


def estimate_amount_quantiles(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the exact count and approximate ``QUANTILES`` of positive amounts per modality and state.

    The sketch stores integer cents, so each estimate is exactly one of the input amounts, however large.
    """
    group_columns = ["modality", "state_code"]
    lines = with_cents(
        join_companies(
            ledger.drop(*PERIOD_COLUMNS), build_company_lookup(registry, group_columns)
        )
    )
    sketches = lines.groupBy(*group_columns).agg(
        F.count(positive_or_null("cents")).alias("line_count"),
        F.kll_sketch_agg_bigint(positive_or_null("cents"), _QUANTILE_SKETCH_SIZE).alias(
            "sketch"
        ),
    )
    quantiles = (
        from_cents(F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)))
        .cast(AMOUNT_TYPE)
        .alias(name)
        for name, rank in QUANTILES.items()
    )
    with session_settings(ledger.sparkSession, _SKETCH_AGGREGATION_CONF):
        return materialize(
            sketches.where(F.col("line_count") > 0).select(
                *group_columns, "line_count", *quantiles
            )
        )


def find_heavy_hitters(ledger: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return the keys that account for at least ``1 / share_denominator`` of all lines with a non-blank key.

    Counting per key uses map-side aggregation and reads one column, so a sketch would save very little;
    ``estimated_lines`` is therefore exact.
    """
    raw_key_counts = ledger.groupBy("reg_id").agg(F.count("*").alias("lines"))
    filer_counts = materialize(
        normalize_key(raw_key_counts)
        .groupBy("reg_id")
        .agg(F.sum("lines").alias("estimated_lines"))
    ).where(~is_blank("reg_id"))
    counts_with_total = filer_counts.withColumn(
        "all_lines", filer_counts.agg(F.sum("estimated_lines")).scalar()
    )
    return counts_with_total.where(
        F.col("estimated_lines") * share_denominator >= F.col("all_lines")
    )
