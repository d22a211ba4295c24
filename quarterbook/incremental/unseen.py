"""Detect new rows in a file scan without fully reading data that has already been processed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.workspace import materialize


def find_new_rows(
    scan: DataFrame, processed: DataFrame, key_cols: list[str]
) -> DataFrame | None:
    """Return the rows of ``scan`` whose unique key is not in ``processed``, or ``None`` if there are none.

    New rows are identified from ``key_cols`` alone. The remaining columns are then read only from files modified
    at or after the earliest file that contains a new row.
    """
    if processed.isEmpty():
        return None if scan.isEmpty() else scan
    stored_at = F.unix_micros("_metadata.file_modification_time")
    new_keys = materialize(
        scan.select(*key_cols, stored_at.alias("stored_at")).join(
            processed, key_cols, "left_anti"
        )
    )
    [(min_stored_at,)] = new_keys.agg(F.min("stored_at")).collect()
    if min_stored_at is None:
        return None
    return lookup_join(
        scan.where(stored_at >= min_stored_at),
        new_keys,
        key_cols,
        "left_semi",
        even_rows=True,
    )
