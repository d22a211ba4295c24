"""Jobs that read filings and consolidate them into the expense ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.distributed.workspace import materialize
from quarterbook.operators import ledger
from quarterbook.operators.ledger import EXPENSE_KEYWORDS
from quarterbook.sinks.output import OutputFolder
from quarterbook.sources import filings
from quarterbook.sources.tables import read_table


def list_extracted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in extraction folders, with their size and the year and period parsed from their paths."""
    return filings.build_file_inventory(
        filings.extracted_files(read_table(spark, data_dir, "filing_files"))
    )


def resolve_filing_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's description, key and amount columns, or the reason the file is unusable."""
    return filings.detect_filing_layouts(read_table(spark, data_dir, "filing_files"))


def read_filing_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all accounting lines of the extracted filings into a common schema, with file and record lineage."""
    files = filings.extracted_files(read_table(spark, data_dir, "filing_files"))
    scanned = materialize(filings.scan_filings(files))
    OutputFolder(spark, output_dir).report_rows(
        "skipped_files", filings.select_unusable_files(scanned)
    )
    return filings.select_filing_records(scanned)


def consolidate_expense_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    decimal_comma: bool = False,
    keywords: Sequence[str] = EXPENSE_KEYWORDS,
) -> DataFrame:
    """Build one expense ledger from all extracted filings, write it as plain and compressed CSV, and return it."""
    output = OutputFolder(spark, output_dir)
    lines = consolidate_and_report(
        read_table(spark, data_dir, "filing_files"), output, decimal_comma, keywords
    )
    ledger_lines = ledger.select_ledger_columns(lines)
    output.side_by_side(
        lambda: output.write_csv("ledger", ledger_lines),
        lambda: output.write_csv("ledger_gzip", ledger_lines, compressed=True),
    )
    return ledger_lines


def extract_expense_lines(
    spark: SparkSession,
    data_dir: str,
    decimal_comma: bool = False,
    keywords: Sequence[str] = EXPENSE_KEYWORDS,
) -> DataFrame:
    """Build the ledger from accounting lines already split into fields. Resent lines are not deduplicated."""
    lines = ledger.expense_lines(
        read_table(spark, data_dir, "filing_lines"), keywords, decimal_comma
    )
    return ledger.select_ledger_columns(lines, "delivery_id", "line_no")


def consolidate_and_report(
    files: DataFrame,
    output: OutputFolder,
    decimal_comma: bool = False,
    keywords: Sequence[str] = EXPENSE_KEYWORDS,
) -> DataFrame:
    """Return the files' expense lines, and report each file that was skipped or has none, with the reason."""
    consolidation = ledger.consolidate(files, keywords, decimal_comma)
    counts = {
        "files": F.count("*"),
        "ledger_lines": F.coalesce(F.sum("expense_lines"), F.lit(0)),
    }
    outcomes = output.write_table("file_outcomes", consolidation.files, counts=counts)
    output.report_rows("skipped_files", ledger.find_files_without_lines(outcomes))
    return consolidation.lines
