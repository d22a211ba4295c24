"""A persisted ledger that stays in sync when repaired or corrected downloads replace existing files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.workspace import materialize
from quarterbook.functions.amounts import total_or_zero
from quarterbook.incremental.ledger import StoredLedger
from quarterbook.operators import unpacking
from quarterbook.operators.ledger import find_files_without_lines
from quarterbook.sinks.commits import CommitFolder
from quarterbook.sinks.output import OutputFolder
from quarterbook.sources.archives import scan_archives
from quarterbook.sources.blocks import BLOCK_FIELDS, split_files_into_blocks
from quarterbook.sources.filings import extracted_files

_VERSION_KEY = ["file_path", "version"]
_MEMBER_KEY = ["archive_path", "member_no"]
_BLOCKS_SCHEMA = """
    file_path string, version string, block_no bigint, content binary, header binary, records_before bigint,
    is_utf8 boolean"""


class DownloadedLedger:
    """Stores extracted files, using their SHA-256 as the ``version``, and the ledger of their expense lines.

    Each run writes the blocks of changed files under the ledger's next commit number, so blocks and lines become
    visible together. Files that no longer appear in any archive are retained unchanged.
    """

    def __init__(self, output: OutputFolder, decimal_comma: bool = False):
        self._output = output
        self._blocks = CommitFolder(
            output.spark, output.path("extracted"), _BLOCKS_SCHEMA
        )
        self.ledger = StoredLedger(
            output.spark, output.path("downloaded_ledger"), decimal_comma
        )

    def blocks(self) -> DataFrame:
        """Return the blocks of the current version of each extracted file."""
        return self.ledger.current_rows(self._blocks)

    def refresh(
        self, archives: DataFrame, landed_files: DataFrame | None = None
    ) -> DataFrame:
        """Ingest all current archives and any pre-extracted filings. Archives take precedence on path conflicts.

        Only files whose content has changed are stored and parsed. Corrupt archives and skipped files are reported.
        Returns each file's ``change_kind`` in this run (new, replaced or unchanged), ``line_count`` and ``total``.
        """
        previous_versions = materialize(self.ledger.files().select(_VERSION_KEY))
        listings = materialize(scan_archives(archives, text=None, other=None))
        self._output.report_rows("broken_archives", unpacking.broken_archives(listings))
        members = unpacking.resolve_path_collisions(listings).withColumnRenamed(
            "sha256", "version"
        )
        changed = materialize(
            members.join(previous_versions, _VERSION_KEY, "left_anti").select(
                *_MEMBER_KEY, "version"
            )
        )
        unpacked = unpacking.unpack(
            lookup_join(archives, changed, "archive_path", "left_semi", even_rows=True)
        )
        blocks = lookup_join(unpacked, changed, _MEMBER_KEY).select(
            *_VERSION_KEY, *BLOCK_FIELDS
        )
        has_changes = not changed.isEmpty()

        if landed_files is not None:
            filings = extracted_files(landed_files).withColumn(
                "version", F.sha2("file_bytes", 256)
            )
            new_versions = filings.select(_VERSION_KEY).join(
                previous_versions, _VERSION_KEY, "left_anti"
            )
            changed = materialize(new_versions.join(members, "file_path", "left_anti"))
            filings = lookup_join(
                filings, changed, "file_path", "left_semi", even_rows=True
            )
            blocks = blocks.union(split_files_into_blocks(filings, *_VERSION_KEY))
            has_changes = has_changes or not changed.isEmpty()

        if has_changes:
            commit = self.ledger.next_commit()
            self._blocks.write(commit, blocks)
            self.ledger.append(commit, self._blocks.read([commit]))
        files = materialize(self.ledger.files())
        self._output.report_rows("skipped_files", find_files_without_lines(files))

        is_unchanged = F.col("version") == F.col("earlier")
        change_kind = (
            F.when(is_unchanged, "unchanged")
            .when(~is_unchanged, "replaced")
            .otherwise("new")
            .alias("change_kind")
        )
        return (
            files.join(
                previous_versions.toDF("file_path", "earlier"), "file_path", "left"
            )
            .join(self.ledger.totals_per_file(), "file_path", "left")
            .select(
                "file_path",
                change_kind,
                F.zeroifnull("line_count").alias("line_count"),
                total_or_zero("total").alias("total"),
            )
        )
