"""Column expressions for parsing file paths. Paths are ``/``-separated and relative to the landing folder."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbook.functions import ColumnOrName
from quarterbook.functions.text import empty_to_null

# Folder next to the archives that holds their extracted members.
EXTRACTION_FOLDER = "extraido"

TEXT_EXTENSIONS = (".csv", ".txt")


def extract_file_name(path: ColumnOrName) -> Column:
    """Return the last segment of the path."""
    return F.substring_index(path, "/", -1)


def extract_folder(path: ColumnOrName) -> Column:
    """Return the path up to and including its last ``/``, or an empty string if it has none."""
    return F.regexp_extract(path, r"(?s)\A.*/", 0)


def is_extracted(path: ColumnOrName, marker: str = EXTRACTION_FOLDER) -> Column:
    """Return whether the folder part of the path contains ``marker``. The file name is ignored."""
    return extract_folder(path).contains(marker)


def is_text_file(path: ColumnOrName) -> Column:
    """Return whether the file extension is ``.csv`` or ``.txt`` (case-insensitive)."""
    return F.lower(F.regexp_extract(path, r"\.[^.]*\z", 0)).isin(*TEXT_EXTENSIONS)


def extract_fiscal_year(path: ColumnOrName) -> Column:
    """Return the last four-digit path segment as an integer, or null if there is none."""
    return _last_matching_segment(path, "[0-9]{4}").cast("int")


def extract_period_label(path: ColumnOrName) -> Column:
    """Return the last segment that contains ``T`` and ends in ``.csv``, with ``.csv`` removed, such as ``2T2025``.

    Matching is case-sensitive, so ``.txt`` and ``.CSV`` files are read but get no period label.
    """
    return F.replace(
        _last_matching_segment(path, r"[^/T]*+T[^/]*\.csv"), F.lit(".csv"), F.lit("")
    )


def period_columns(path: ColumnOrName) -> dict[str, Column]:
    """Return the ``fiscal_year`` and ``period_label`` expressions for the path, for use with ``withColumns``."""
    return {
        "fiscal_year": extract_fiscal_year(path),
        "period_label": extract_period_label(path),
    }


def extraction_path(archive_path: ColumnOrName, member_name: ColumnOrName) -> Column:
    """Return the destination path of an extracted archive member.

    Empty, ``.`` and ``..`` segments are dropped from the member name to prevent path traversal.
    """
    segments = F.filter(
        F.split(member_name, "/"), lambda segment: ~segment.isin("", ".", "..")
    )
    return F.concat(
        extract_folder(archive_path),
        F.lit(f"{EXTRACTION_FOLDER}/"),
        F.array_join(segments, "/"),
    )


def _last_matching_segment(path: ColumnOrName, pattern: str) -> Column:
    return empty_to_null(
        F.regexp_extract(path, rf"(?s)\A(?:.*/)?({pattern})(?:/|\z)", 1)
    )
