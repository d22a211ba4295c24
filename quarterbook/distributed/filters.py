"""Filtering without predicate pushdown, for columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Return the same rows as ``df.where(condition)`` while preventing predicate pushdown.

    When Spark pushes a filter towards the scan, it inlines a column's full expression at every reference in the
    condition. For a column parsed from text, this repeats the parsing many times. Exploding an array that is
    non-null only for matching rows has the same effect as a filter, but is not pushed down.
    """
    return df.select(
        "*", F.explode(F.when(condition, F.lit([True]))).alias("_kept")
    ).drop("_kept")
