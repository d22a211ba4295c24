"""Read stage files: delimited UTF-8 files with a header, used to pass data between jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from quarterbook.functions.amounts import parse_amount
from quarterbook.sources.tables import SCHEMAS

# CSV options shared by the writer and reader. By default, Spark escapes with backslashes and trims values on write.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maps each column needed by reports and lookups to its header in a validated CSV.
VALIDATED_HEADERS = {
    "tax_id": "CNPJ",
    "legal_name": "RazaoSocial",
    "modality": "Modalidade",
    "state_code": "UF",
    "fiscal_year": "Ano",
    "period_label": "Trimestre",
    "amount_raw": "ValorDespesas",
    "amount": "ValorDespesas_num",
}


def read_stage(
    spark: SparkSession, path: str, schema: StructType | str, separator: str = ","
) -> DataFrame:
    """Read stage files with an explicit schema so that IDs are not inferred as numbers.

    Fields are mapped by position and extra fields are ignored. Empty strings become null. Values may be multiline.
    """
    return (
        spark.read.schema(schema)
        .options(**DIALECT, sep=separator, multiLine=True)
        .csv(path)
    )


def read_ledger_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read a ledger CSV with the ``ledger_lines`` schema, so the amount is read back as a string."""
    return read_stage(spark, path, SCHEMAS["ledger_lines"])


def read_validated_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``VALIDATED_HEADERS`` columns, in any order, from CSV files that all have the same header.

    Falls back to parsing the raw amount if the numeric amount column is missing. Accepts years such as ``2025.0``.
    """
    raw_df = spark.read.options(**DIALECT, multiLine=True, enforceSchema=False).csv(
        path
    )
    columns = {name: F.col(header) for name, header in VALIDATED_HEADERS.items()}
    columns["amount"] = parse_amount(
        columns[
            "amount" if VALIDATED_HEADERS["amount"] in raw_df.columns else "amount_raw"
        ]
    )
    columns["fiscal_year"] = columns["fiscal_year"].try_cast("double").try_cast("int")
    return raw_df.select(*(column.alias(name) for name, column in columns.items()))


def load_by_position(
    spark: SparkSession,
    path: str,
    layout: Sequence[str],
    schema: StructType,
    separator: str = ",",
) -> DataFrame:
    """Bulk-load stage files, mapping fields to ``layout`` by position and ignoring the header.

    Only the columns in ``schema`` are kept. Values that cannot be cast become null instead of
    failing the load; flags may be written as ``true``, ``True`` or ``1``.
    """
    string_schema = StructType([StructField(name, StringType()) for name in layout])

    def cast_field(field):
        if isinstance(field.dataType, DecimalType):
            return parse_amount(field.name).alias(field.name)
        return F.col(field.name).try_cast(field.dataType)

    return read_stage(spark, path, string_schema, separator).select(
        *map(cast_field, schema)
    )
