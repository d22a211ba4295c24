"""Parse registrations from raw registry downloads (``file_id``, ``downloaded_on``, ``file_bytes``).

Files with the same date form one download. All values are kept as strings to preserve leading zeros in IDs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.columns import COMPANY_DETAIL_COLUMNS
from quarterbook.distributed.sizing import repartition_blocks
from quarterbook.functions.delimited import split_fields, split_records, get_field
from quarterbook.functions.text import empty_to_null, strip
from quarterbook.sources.blocks import block_text, split_files_into_blocks, header_text

LATIN_1 = "ISO-8859-1"

# Maps each output column to its exact source header.
HEADERS = {
    "reg_id": "REGISTRO_OPERADORA",
    "tax_id": "CNPJ",
    "legal_name": "Razao_Social",
    "trade_name": "Nome_Fantasia",
    "modality": "Modalidade",
    "state_code": "UF",
}

# Columns required for enrichment.
REQUIRED_COLUMNS = ("reg_id", *COMPANY_DETAIL_COLUMNS)

# 1-based position of each stored column in the published layout. Fields 6 to 10 are the address.
POSITIONS = {
    "reg_id": 1,
    "tax_id": 2,
    "legal_name": 3,
    "trade_name": 4,
    "modality": 5,
    "state_code": 11,
}


def select_latest_download(files: DataFrame) -> DataFrame:
    """Filter to the latest download date. The date is collected first so the scan can skip older downloads."""
    latest = files.select("downloaded_on").orderBy(F.desc("downloaded_on")).first()
    return (
        files
        if latest is None
        else files.where(F.col("downloaded_on") == latest.downloaded_on)
    )


def parse_registrations_by_header(
    files: DataFrame, encoding: str = LATIN_1
) -> DataFrame:
    """Return one row per record, with its source file, ``record_no`` and the columns in ``HEADERS``.

    Columns can be in any order; if a header is duplicated, the first is used. Files missing a required column
    are skipped. ``reg_id`` is stripped; the other values are unchanged.
    """
    return select_registrations(scan_registry_files(files, encoding))


def parse_registrations_by_position(
    files: DataFrame, encoding: str = LATIN_1
) -> DataFrame:
    """Return one row per record with the columns in ``POSITIONS``, ignoring the file's header."""
    value_columns = [
        get_field("fields", F.lit(position)).alias(column)
        for column, position in POSITIONS.items()
    ]
    return (
        _explode_records(_decode_blocks(files, encoding))
        .where(F.col("record_no") > 0)
        .select(*value_columns)
    )


def scan_registry_files(files: DataFrame, encoding: str = LATIN_1) -> DataFrame:
    """Return ``parse_registrations_by_header`` rows plus one ``missing_headers`` row per skipped file, in one pass."""

    def find_header_position(header):
        return F.array_min(
            F.transform("header", lambda name, index: F.when(name == header, index + 1))
        )

    missing_headers = [
        F.when(F.col(f"{column}_at").isNull(), HEADERS[column])
        for column in REQUIRED_COLUMNS
    ]
    blocks = (
        _decode_blocks(files, encoding)
        .withColumns(
            {
                f"{column}_at": find_header_position(header)
                for column, header in HEADERS.items()
            }
        )
        .withColumn(
            "missing_headers", empty_to_null(F.concat_ws(" ", *missing_headers))
        )
        .withColumn("text", F.when(F.col("missing_headers").isNull(), F.col("text")))
    )
    value_columns = [
        get_field("fields", f"{column}_at").alias(column) for column in HEADERS
    ]
    return (
        _explode_records(blocks)
        .where(F.coalesce(F.col("record_no") > 0, F.col("block_no") == 0))
        .select(
            "file_id", "record_no", "downloaded_on", *value_columns, "missing_headers"
        )
        .withColumn("reg_id", strip("reg_id"))
    )


def select_registrations(scanned_df: DataFrame) -> DataFrame:
    """Select the registration records from ``scan_registry_files`` output."""
    return scanned_df.where(F.col("record_no").isNotNull()).drop("missing_headers")


def select_skipped_files(scanned_df: DataFrame) -> DataFrame:
    """Select the skipped files and their ``missing_headers`` from ``scan_registry_files`` output."""
    return scanned_df.where(F.col("record_no").isNull()).select(
        "file_id", "downloaded_on", "missing_headers"
    )


def _decode_blocks(files: DataFrame, encoding: str) -> DataFrame:
    """Split files into decoded blocks. When decoding as UTF-8, an invalid file has null text and lacks every column."""
    if encoding.upper() == "UTF-8":
        text, header = block_text(), header_text()
    else:
        text = F.decode("content", encoding)
        header = F.decode("header", encoding)
    blocks = repartition_blocks(
        split_files_into_blocks(files, "file_id", "downloaded_on"),
        "file_id",
        "block_no",
    )
    return blocks.withColumns({"text": text, "header": split_fields(header)})


def _explode_records(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per record with its ``fields``.

    The header has ``record_no`` 0. A block with no records produces one row with a null record.
    """
    records = blocks.select(
        "*", F.posexplode_outer(split_records("text")).alias("index", "record")
    )
    return records.withColumns(
        {
            "record_no": F.col("records_before") + F.col("index"),
            "fields": split_fields("record"),
        }
    )
