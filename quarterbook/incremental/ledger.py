"""A persisted ledger that ingests filing files incrementally and tracks the processed version of each file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.numbering import first_row_per_group
from quarterbook.distributed.workspace import materialize
from quarterbook.functions.amounts import sum_amounts
from quarterbook.incremental.unseen import find_new_rows
from quarterbook.operators.ledger import ConsolidationResult, consolidate
from quarterbook.sinks.commits import CommitFolder
from quarterbook.sources.filings import extracted_files

_LINES = "file_path string, reg_id string, amount decimal(18,2), fiscal_year int, period_label string"
_FILES = "file_path string, version string, status string, expense_lines bigint"


class StoredLedger:
    """A ledger committed in two steps: write the lines, then record their source files, including skipped ones.

    Lines become visible only once their files are recorded. If a run fails between the two steps, the lines stay
    hidden, their files are still treated as new, and the next run rewrites the same commit.

    A file is identified by its path and ``version``, which defaults to its modification time. A later commit of a
    path replaces all of that path's lines from earlier commits.
    """

    def __init__(self, spark: SparkSession, path: str, decimal_comma: bool = False):
        self._decimal_comma = decimal_comma
        self._lines = CommitFolder(spark, f"{path}/lines", _LINES)
        self._files = CommitFolder(spark, f"{path}/files", _FILES)

    def lines(self) -> DataFrame:
        """Return the current expense lines of all committed files."""
        return self.current_rows(self._lines)

    def totals_per_file(self) -> DataFrame:
        """Return the ``line_count`` and ``total`` of each file that has lines."""
        lines_by_file = self.lines().groupBy("file_path")
        return lines_by_file.agg(
            F.count("*").alias("line_count"), sum_amounts("amount").alias("total")
        )

    def files(self) -> DataFrame:
        """Return each file's latest ``commit``, its ``expense_lines`` and a ``status`` that explains a zero count."""
        return first_row_per_group(
            self._files.read_numbered(self._files.numbers()),
            ["file_path"],
            [F.desc("commit")],
        )

    def current_rows(self, table: CommitFolder) -> DataFrame:
        """Read a table that shares this ledger's commit numbers, excluding rows from superseded file versions."""
        commits = self._files.numbers()
        join_keys = ["file_path", "commit"]
        if len(commits) <= 1:
            return table.read(commits)
        superseded = (
            self._files.read_numbered(commits)
            .select(join_keys)
            .join(self.files(), join_keys, "left_anti")
        )
        return lookup_join(
            table.read_numbered(commits),
            materialize(superseded),
            join_keys,
            "left_anti",
        ).drop("commit")

    def ingest(self, files: DataFrame) -> None:
        """Append any unprocessed files. Writes nothing if there are none."""
        new_files = self.new_files(files)
        if new_files is not None:
            self.append(self.next_commit(), new_files)

    def new_files(self, files: DataFrame) -> DataFrame | None:
        """Find unprocessed filings in a file scan without reading their content. Returns ``None`` if there are none."""
        unprocessed = find_new_rows(
            _with_version(extracted_files(files)),
            self.files(),
            ["file_path", "version"],
        )
        return None if unprocessed is None else unprocessed.select(*files.columns)

    def next_commit(self) -> int:
        """Return the number of the next commit to write, reusing that of an incomplete commit."""
        return self._files.next_number()

    def append(self, commit: int, files: DataFrame) -> None:
        """Append the files under the given commit number. Does nothing if that commit is already complete."""
        if not self._files.has(commit):
            self.record_files(commit, self.store_lines(commit, files))

    def store_lines(self, commit: int, files: DataFrame) -> ConsolidationResult:
        """Parse the files and write their lines. This is the first step of a commit."""
        consolidation = consolidate(
            _with_version(files), decimal_comma=self._decimal_comma, carried=["version"]
        )
        self._lines.write(commit, consolidation.lines)
        return consolidation

    def record_files(self, commit: int, consolidation: ConsolidationResult) -> None:
        """Record the files as processed. This second step completes the commit and makes it visible."""
        self._files.write(commit, consolidation.files)
        self._lines.tidy()
        self._files.tidy()


def _with_version(files: DataFrame) -> DataFrame:
    return (
        files
        if "version" in files.columns
        else files.withColumn("version", F.col("modified_at").cast("string"))
    )
