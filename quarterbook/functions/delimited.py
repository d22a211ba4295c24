"""Column expressions that split semicolon-delimited text into records and fields.

Each filing has its own header, but Spark's CSV reader applies one header to all files, and ``from_csv``
needs the field count in advance. These expressions allow the schema to vary by row.

Records end at LF, CRLF or CR. A field that starts with a double quote may contain semicolons, line breaks and
quotes escaped by doubling. A quote anywhere else, or one that is never closed, is treated as a literal character.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbook.functions import ColumnOrName, as_column
from quarterbook.functions.text import empty_to_null

# Possessive quantifiers keep regex stack usage independent of record length.
_QUOTED_PATTERN = r'(?:"[^"]*+")++'
RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^;\r\n]){_QUOTED_PATTERN}|")++'
_QUOTED_OR_LITERAL_QUOTE_PATTERN = rf'((?<![^;]){_QUOTED_PATTERN})|(")'

# The capture group matches the content of a quoted field, or otherwise the whole field.
_QUOTED_CONTENT_PATTERN = r'(?<=")[^"]*+(?:""[^"]*+)*+(?=";)'
_RAW_FIELD_PATTERN = rf'(?<!")(?:{_QUOTED_PATTERN})?+[^;]*+'
_FIELD_PATTERN = rf'"?({_QUOTED_CONTENT_PATTERN}|{_RAW_FIELD_PATTERN})"?;'


def split_records(text: ColumnOrName) -> Column:
    """Split text into raw records, including the header. Empty lines are skipped."""
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into an array of escaped fields. Use ``get_field`` to read their values."""
    record = as_column(record)
    return F.when(record.contains('"'), _split_quoted_fields(record)).otherwise(
        F.split(record, ";")
    )


def get_field(fields: ColumnOrName, position: ColumnOrName) -> Column:
    """Return the unescaped value at a 1-based position, or null if the field is empty or missing."""
    field = F.get(fields, as_column(position) - 1)
    return empty_to_null(F.replace(field, F.lit('""'), F.lit('"')))


def _split_quoted_fields(record: Column) -> Column:
    # Escape literal quotes by doubling them, so ``get_field`` can unescape quoted and unquoted fields the same way.
    escaped = F.regexp_replace(record, _QUOTED_OR_LITERAL_QUOTE_PATTERN, "$1$2$2")
    normalized = F.when(record.contains('""'), escaped).otherwise(record)
    return F.regexp_extract_all(
        F.concat(normalized, F.lit(";")), F.lit(_FIELD_PATTERN), 1
    )
