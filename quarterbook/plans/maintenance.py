"""Maintenance of the tables that incremental and streaming jobs append to."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.distributed.files import list_child_names
from quarterbook.sinks.commits import CommitFolder
from quarterbook.sinks.output import OutputFolder

# A stored ledger has a lines folder plus one of these metadata tables, which marks the lines as committed.
_METADATA_TABLES = ("files", "deliveries")


def compact_table(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact a stored table's appends into fewer files and return its file and row counts before and after.

    Rows and the record of committed appends are preserved, and an interruption at any point loses no data. Run only
    while no job is writing to the table. Superseded folders are deleted only if this process wrote them; the rest
    are no longer read and are listed in ``reports/superseded_folders``.
    """
    names = list_child_names(spark, table_dir)
    folders = [
        f"{table_dir}/{name}"
        for name in (*_METADATA_TABLES, "lines")
        if name in names and "lines" in names
    ]
    tables = [CommitFolder.open(spark, folder) for folder in folders or [table_dir]]
    commit_numbers, counts, superseded = tables[0].numbers(), {}, []

    def record_counts(phase: str) -> None:
        counts[f"files_{phase}"] = sum(
            len(table.read(commit_numbers).inputFiles()) for table in tables
        )
        counts[f"rows_{phase}"] = tables[-1].read(commit_numbers).count()

    record_counts("before")
    for table in tables:
        table.compact(through=commit_numbers[-1])
        superseded += table.remove_superseded()
    record_counts("after")
    output = OutputFolder(spark, output_dir)
    output.report_rows(
        "superseded_folders",
        spark.createDataFrame([(path,) for path in superseded], "folder string"),
    )
    output.report_counts(counts)
    return spark.createDataFrame([tuple(counts.values())], list(counts))
