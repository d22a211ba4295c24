"""Parse accounting lines from raw filings (``file_path`` with ``file_bytes`` or blocks), using each file's header."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.columns import PERIOD_COLUMNS
from quarterbook.distributed.sizing import repartition_blocks
from quarterbook.functions import paths
from quarterbook.functions.delimited import split_fields, split_records, get_field
from quarterbook.sources.blocks import block_text, split_files_into_blocks, header_text

# Substrings of an upper-cased header name that identify the source column for each field.
HEADER_MARKERS = {
    "description": ("DESCRICAO",),
    "reg_id": ("REG_ANS", "REG ANS"),
    "amount": ("VL_SALDO_FINAL", "SALDO FINAL"),
}

USABLE = "usable"

_LAYOUT_COLUMNS = ["file_path", "status", "description_at", "reg_id_at", "amount_at"]


def extracted_files(files: DataFrame) -> DataFrame:
    """Filter to files in an extraction folder. Only these are filings."""
    return files.where(paths.is_extracted("file_path"))


def build_file_inventory(files: DataFrame) -> DataFrame:
    """Return each file's name and size, with the year and period parsed from its path."""
    return files.select(
        "file_path",
        paths.extract_file_name("file_path").alias("file_name"),
        F.octet_length("file_bytes").cast("bigint").alias("size_bytes"),
    ).withColumns(paths.period_columns("file_path"))


def detect_filing_layouts(files: DataFrame) -> DataFrame:
    """Return each file's ``status`` and the positions of its description, key and amount columns.

    If several headers match, the last is used. Matching is accent-sensitive. The status is ``usable`` or the
    first failed check: ``unsupported`` (by extension), ``not_utf8`` or ``missing_columns``.
    """
    return _with_layout(
        split_files_into_blocks(files, "file_path").where(F.col("block_no") == 0)
    ).select(*_LAYOUT_COLUMNS)


def scan_filings(files: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse every data record into ``reg_id``, ``description`` and ``amount_raw`` in a single pass.

    Rows include their file's path, status, year and period, and a 1-based ``record_no``. Every file, usable or not,
    also produces one placeholder row with null ``record_no`` and values, so all files can be reported without a
    second read. A file's ``passthrough_columns`` are copied to each of its rows.
    """
    blocks = _with_layout(
        repartition_blocks(
            split_files_into_blocks(files, "file_path", *passthrough_columns),
            "file_path",
            "block_no",
        )
    )
    records = F.posexplode_outer(
        F.when(F.col("status") == USABLE, split_records(block_text()))
    ).alias("index", "record")
    numbered_df = (
        blocks.withColumns(paths.period_columns("file_path"))
        .select(
            *_LAYOUT_COLUMNS,
            *PERIOD_COLUMNS,
            "block_no",
            "records_before",
            *passthrough_columns,
            records,
        )
        .where(F.col("index").isNotNull() | (F.col("block_no") == 0))
        .withColumn("position", F.col("records_before") + F.col("index") + 1)
    )
    # Keep the header record as the file's placeholder row.
    is_data = F.col("position") > 1
    return numbered_df.withColumn(
        "fields", F.when(is_data, split_fields("record"))
    ).select(
        "file_path",
        *passthrough_columns,
        "status",
        *PERIOD_COLUMNS,
        F.when(is_data, F.col("position") - 1).alias("record_no"),
        get_field("fields", "reg_id_at").alias("reg_id"),
        get_field("fields", "description_at").alias("description"),
        get_field("fields", "amount_at").alias("amount_raw"),
    )


def select_filing_records(scanned_df: DataFrame) -> DataFrame:
    """Select the data records from ``scan_filings`` output, with their ``file_path`` and ``record_no``."""
    return scanned_df.where(F.col("record_no").isNotNull()).drop(
        "status", *PERIOD_COLUMNS
    )


def select_unusable_files(scanned_df: DataFrame) -> DataFrame:
    """Select the ``file_path`` and failure ``reason`` of each unusable file from ``scan_filings`` output."""
    return scanned_df.where(F.col("status") != USABLE).select(
        "file_path", F.col("status").alias("reason")
    )


def _with_layout(blocks: DataFrame) -> DataFrame:
    is_supported = paths.is_text_file("file_path")
    positions = {
        f"{field}_at": _last_matching_header_position(markers)
        for field, markers in HEADER_MARKERS.items()
    }
    has_missing_columns = reduce(
        or_, (F.col(position).isNull() for position in positions)
    )
    status = (
        F.when(~is_supported, "unsupported")
        .when(~F.col("is_utf8"), "not_utf8")
        .when(has_missing_columns, "missing_columns")
        .otherwise(USABLE)
    )
    header = split_fields(F.when(is_supported, header_text()))
    return (
        blocks.withColumn("header", header)
        .withColumns(positions)
        .withColumn("status", status)
    )


def _last_matching_header_position(markers: tuple[str, ...]) -> Column:
    def get_match_position(name, index):
        return F.when(
            reduce(or_, (F.upper(name).contains(marker) for marker in markers)),
            index + 1,
        )

    return F.array_max(F.transform("header", get_match_position))
