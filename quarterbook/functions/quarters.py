"""Conversions between quarter labels, such as ``2T2025``, and sequential quarter numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbook.functions import ColumnOrName, as_column


def quarter_number(label: ColumnOrName) -> Column:
    """Return the sequential quarter number, or null unless the label is a digit 1-4, ``T`` and a four-digit year."""
    label = as_column(label)
    number = (
        F.substring(label, 3, 4).try_cast("int") * 4
        + F.substring(label, 1, 1).try_cast("int")
        - 1
    )
    return F.when(label.rlike(r"\A[1-4]T[0-9]{4}\z"), number)


def quarter_label(number: ColumnOrName) -> Column:
    """Convert a sequential quarter number to its label."""
    number = as_column(number)
    return F.format_string("%dT%04d", number % 4 + 1, F.floor(number / 4))
