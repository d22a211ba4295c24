"""Streaming jobs that append incoming files, lines and requests to output tables."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.columns import COMPANY_FLAGS, DIRECTORY_COLUMNS
from quarterbook.distributed.workspace import materialize
from quarterbook.incremental.ledger import StoredLedger
from quarterbook.operators import enrichment, ledger, lookups
from quarterbook.plans.inputs import read_expenses
from quarterbook.sinks.output import OutputFolder
from quarterbook.sources.tables import (
    read_table,
    stream_table,
    with_file_name,
    drop_replaced_rows,
)
from quarterbook.streaming.runner import StreamRun

_FIRST_ARRIVALS = """
    delivery_id bigint, line_no int, file_path string, reg_id string, account_code string, description string,
    opening_raw string, closing_raw string"""

_VALIDATED_LINES = """
    delivery_id bigint, line_no int, reg_id string, amount decimal(18,2), tax_id string, legal_name string,
    state_code string, flag_amount_invalid boolean, flag_amount_nonpositive boolean, flag_unregistered boolean,
    flag_duplicate_key boolean, flag_tax_id_invalid boolean, flag_name_blank boolean"""

_ANSWERS = """
    request_id bigint, tax_id string, found boolean, legal_name string, modality string, state_code string,
    history_lines bigint"""


def stream_consolidate_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    decimal_comma: bool = False,
) -> DataFrame:
    """Append expense lines from incoming filings to a ledger, refreshing the skipped-files report on each batch."""
    output = OutputFolder(spark, output_dir)
    run = StreamRun(output, "streamed_ledger", every)
    stored_ledger = StoredLedger(spark, run.table_path, decimal_comma)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_ledger.append(
            batch_id, drop_replaced_rows(batch_df, data_dir, "filing_files")
        )
        output.report_rows(
            "skipped_files", ledger.find_files_without_lines(stored_ledger.files())
        )

    run.for_each_batch(
        with_file_name(stream_table(spark, data_dir, "filing_files")).writeStream,
        commit_batch,
    )
    return stored_ledger.lines()


def stream_drop_redelivered_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate accounting lines by ``delivery_id`` and ``line_no``, regardless of how late duplicates arrive."""
    run = StreamRun(OutputFolder(spark, output_dir), "first_arrivals", every)
    lines = stream_table(spark, data_dir, "filing_lines").drop("received_at")
    return run.append(lines, _FIRST_ARRIVALS, once_per=["delivery_id", "line_no"])


def stream_validate_filing_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    decimal_comma: bool = False,
) -> DataFrame:
    """Select, enrich and validate incoming expense lines against a registry snapshot taken at the start of the run."""
    registry = read_table(spark, data_dir, "registry")
    companies = materialize(
        enrichment.build_company_lookup(registry, (*DIRECTORY_COLUMNS, *COMPANY_FLAGS))
    )
    lines = ledger.expense_lines(
        stream_table(spark, data_dir, "filing_lines"), decimal_comma=decimal_comma
    )
    validated_df = ledger.validate_amounts(
        lines.select("delivery_id", "line_no", "reg_id", "amount")
    )
    run = StreamRun(OutputFolder(spark, output_dir), "streamed_validated", every)
    return run.append(
        validated_df,
        _VALIDATED_LINES,
        lambda batch_df: enrichment.join_companies(batch_df, companies),
    )


def stream_company_lookups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process each incoming company lookup request once, using a ledger snapshot taken at the start of the run."""
    profiles = lookups.build_company_profiles(read_expenses(spark, data_dir))
    requests = stream_table(spark, data_dir, "company_requests").drop("requested_at")
    run = StreamRun(OutputFolder(spark, output_dir), "answers", every)
    return run.append(
        requests,
        _ANSWERS,
        lambda batch_df: lookups.with_profiles(batch_df, profiles),
        ["request_id"],
    )
