"""Registry history (SCD Type 2): the versions of each key's details, with validity ranges from download dates."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.columns import COMPANY_DETAIL_COLUMNS
from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.workspace import materialize
from quarterbook.functions.amounts import sum_amounts
from quarterbook.functions.text import empty_to_null
from quarterbook.operators.registry import normalize_key

_VERSION_COLUMNS = ["reg_id", *COMPANY_DETAIL_COLUMNS]


class RegistryHistory(NamedTuple):
    """The dated registry ``versions``, and the ``line_count`` of each key and snapshot with no matching version."""

    versions: DataFrame
    unattributed: DataFrame


def registry_history(
    registry: DataFrame, downloads: DataFrame, expense_lines: DataFrame
) -> RegistryHistory:
    """Collapse consecutive snapshots with the same key and details into versions, and total the lines received in each.

    The snapshots are the stored registry, with empty strings as null, then each date in ``downloads``. ``valid_from``
    is inclusive and ``valid_to`` is exclusive; null means unbounded. Lines are pre-aggregated per key and
    snapshot, so matching them to versions is an equi-join rather than a date range join.
    """
    download_dates = sorted(
        day for (day,) in downloads.select("downloaded_on").distinct().collect()
    )
    baseline = registry.select(
        *(empty_to_null(column).alias(column) for column in _VERSION_COLUMNS),
        F.lit(0).alias("snapshot")
    )
    later_snapshots = downloads.select(
        *_VERSION_COLUMNS, _snapshot_index_as_of(F.col("downloaded_on"), download_dates)
    )
    snapshots = materialize(
        normalize_key(baseline)
        .union(later_snapshots)
        .dropna(subset="reg_id")
        .distinct()
    )

    snapshot_index = _snapshot_index_as_of(
        F.to_date("received_at"), download_dates
    ).alias("snapshot")
    lines = (
        normalize_key(expense_lines)
        .select("delivery_id", "line_no", "reg_id", "amount", snapshot_index)
        .distinct()
    )
    aggregates = F.count("*").alias("line_count"), sum_amounts("amount").alias("total")
    totals = materialize(lines.groupBy("reg_id", "snapshot").agg(*aggregates))

    # Gaps and islands: the snapshot index minus the row number is constant across consecutive snapshots.
    island_id = F.col("snapshot") - F.row_number().over(
        Window.partitionBy(_VERSION_COLUMNS).orderBy("snapshot")
    )
    snapshot_dates = F.lit([None, *download_dates]).cast("array<date>")
    islands = (
        lookup_join(snapshots, totals, ["reg_id", "snapshot"], "left")
        .withColumn("run", island_id)
        .groupBy(*_VERSION_COLUMNS, "run")
    )
    versions = islands.agg(
        F.get(snapshot_dates, F.min("snapshot")).alias("valid_from"),
        F.get(snapshot_dates, F.max("snapshot") + 1).alias("valid_to"),
        F.coalesce(F.sum("line_count"), F.lit(0)).alias("line_count"),
        sum_amounts("total").alias("total"),
    )
    snapshot_keys = snapshots.select("reg_id", "snapshot").distinct()
    return RegistryHistory(
        versions.drop("run"),
        totals.join(snapshot_keys, ["reg_id", "snapshot"], "left_anti"),
    )


def _snapshot_index_as_of(as_of_date: Column, download_dates: list[date]) -> Column:
    return F.size(
        F.filter(
            F.lit(download_dates).cast("array<date>"),
            lambda downloaded_on: downloaded_on <= as_of_date,
        )
    )
