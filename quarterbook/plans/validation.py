"""Jobs that enrich and validate ledger lines. Invalid lines are flagged and retained for auditing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.columns import AMOUNT_FLAGS, COMPANY_KEY_COLUMNS, FLAGS
from quarterbook.distributed.workspace import materialize
from quarterbook.operators import enrichment, ledger, quality
from quarterbook.plans.inputs import (
    VALIDATED_TABLE,
    parse_registry,
    read_ledger,
    read_ledger_parallel,
    read_latest_download,
)
from quarterbook.sinks.output import Counts, OutputFolder
from quarterbook.sources.registry_files import LATIN_1
from quarterbook.sources.tables import read_table


def validate_ledger_amounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ledger_csv: str | None = None,
    decimal_comma: bool = False,
) -> DataFrame:
    """Parse ledger amounts, flag invalid or non-positive values, and return all lines after writing them as CSV.

    The ledger is read from the CSV staging files at ``ledger_csv``, if given.
    """
    lines = read_ledger_parallel(spark, data_dir, ledger_csv)
    flagged_df = materialize(ledger.validate_amounts(lines, decimal_comma))
    OutputFolder(spark, output_dir).write_csv(
        "checked_amounts", flagged_df, counts=count_flags(*AMOUNT_FLAGS)
    )
    return flagged_df


def parse_decimal_comma_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ledger amounts, including those with a decimal comma, and label each line with its notation."""
    return ledger.with_notation(read_ledger(spark, data_dir))


def enrich_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ledger_csv: str | None = None,
    registry_encoding: str = LATIN_1,
) -> DataFrame:
    """Enrich the ledger with company details from the latest raw registry download, write it as CSV and return it.

    The ledger is read from the CSV staging files at ``ledger_csv``, if given.
    """
    output = OutputFolder(spark, output_dir)
    registry = parse_registry(
        read_latest_download(spark, data_dir), output, registry_encoding
    )
    enriched_df = materialize(
        enrichment.enrich(read_ledger_parallel(spark, data_dir, ledger_csv), registry)
    )
    output.write_csv(
        "enriched",
        enriched_df,
        counts=count_flags("flag_unregistered", "flag_duplicate_key"),
    )
    return enriched_df


def validate_enriched_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ledger_csv: str | None = None,
    decimal_comma: bool = False,
) -> DataFrame:
    """Write and return the ``validated`` table: every line with its company details and six data quality flags.

    The ledger is read from the CSV staging files at ``ledger_csv``, if given. Reports, statistics and lookups read
    the stored table when they are given ``output_dir`` as their input folder.
    """
    companies = enrichment.build_company_lookup(read_table(spark, data_dir, "registry"))
    lines = read_ledger_parallel(spark, data_dir, ledger_csv)
    return store_validated(
        enrichment.validate(lines, companies, decimal_comma),
        OutputFolder(spark, output_dir),
    )


def quarantine_unreportable_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write reportable and quarantined lines separately, and return the quarantined lines with their reasons.

    A single write partitions the lines into ``screened/outcome=reportable`` and ``screened/outcome=quarantined``.
    """
    companies = enrichment.build_company_lookup(
        read_table(spark, data_dir, "registry"), COMPANY_KEY_COLUMNS
    )
    lines = enrichment.join_companies(read_ledger_parallel(spark, data_dir), companies)
    outcome = F.when(F.col("reason").isNull(), "reportable").otherwise("quarantined")
    classified_df = quality.with_quarantine_reason(lines).withColumn("outcome", outcome)
    counts = {"lines": F.count("*"), "quarantined_lines": F.count("reason")}
    stored_df = OutputFolder(spark, output_dir).write_table(
        "screened", classified_df, ["outcome"], counts
    )
    return stored_df.where(F.col("outcome") == "quarantined").drop("outcome")


def store_validated(validated_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Store validated lines by year, count their flags, and return the stored table.

    Each file is in the order of tax ids, so that a lookup can skip most of it.
    """
    sorted_df = validated_df.sortWithinPartitions("fiscal_year", "tax_id")
    return output.write_table(
        VALIDATED_TABLE, sorted_df, ["fiscal_year"], count_flags(*FLAGS)
    )


def count_flags(*flags: str) -> Counts:
    """Return aggregate expressions for the total line count and the number of lines with each flag set."""
    return {
        "lines": F.count("*"),
        **{flag.removeprefix("flag_"): F.count_if(flag) for flag in flags},
    }
