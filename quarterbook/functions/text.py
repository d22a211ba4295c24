"""Text cleaning and matching."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbook.functions import ColumnOrName, as_column

# With (?U), \s matches all Unicode whitespace. Spark's default trim removes only U+0020.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"
_NON_WHITESPACE_PATTERN = r"(?U)\S"

BYTE_ORDER_MARK = "\ufeff".encode()


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace, including tabs and non-breaking spaces."""
    text = as_column(text)
    # Skip the slow regex in the common case where the text starts and ends with visible ASCII.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(
        F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")
    )


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only whitespace. Never returns null."""
    return as_column(text).isNull() | ~as_column(text).rlike(_NON_WHITESPACE_PATTERN)


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]+", "")


def contains_any(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Check whether the text contains any keyword as a substring. Returns false for null text.

    Matching is case-insensitive but accent-sensitive. A single regex scans the text once and avoids
    creating a lowercase copy of every line.
    """
    if not keywords:
        return F.lit(False)
    pattern = "|".join(re.escape(keyword) for keyword in keywords)
    flags = "(?i)" if pattern.isascii() else "(?iu)"
    return as_column(text).isNotNull() & as_column(text).rlike(flags + pattern)


def fold_spelling(text: ColumnOrName) -> Column:
    """Normalize text into a comparison key that ignores case, accents and trailing spaces.

    Spark has no built-in Unicode decomposition, so that step runs in a pandas UDF. Apply this to names
    after aggregation, not to individual ledger lines.
    """
    decompose = F.pandas_udf(lambda texts: texts.str.normalize("NFD"), "string")
    return F.rtrim(F.lower(F.regexp_replace(decompose(text), r"\p{M}+", "")))


def strip_byte_order_mark(data: ColumnOrName) -> Column:
    """Remove the leading UTF-8 byte order mark (BOM) from binary data, if present."""
    data = as_column(data)
    has_bom = F.substring(data, 1, len(BYTE_ORDER_MARK)) == F.lit(BYTE_ORDER_MARK)
    return F.when(has_bom, F.substr(data, F.lit(len(BYTE_ORDER_MARK) + 1))).otherwise(
        data
    )
