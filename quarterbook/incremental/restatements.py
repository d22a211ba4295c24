"""A persisted ledger in which a corrected file supersedes the previous file at the same path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.numbering import first_row_per_group
from quarterbook.operators.ledger import expense_lines
from quarterbook.sinks.commits import CommitFolder

_LINES_SCHEMA = "delivery_id bigint, line_no int, file_path string, reg_id string, amount decimal(18,2)"
_DELIVERIES_SCHEMA = "file_path string, delivery_id bigint, received_at timestamp_ntz"

_LINE_KEY = ["delivery_id", "line_no"]


class RestatedLedger:
    """An append-only ledger. Each merge writes only its new expense lines, followed by their deliveries.

    Reads return the lines of the latest delivery for each path. A correction therefore supersedes all earlier lines
    for its path without rewriting the table, even if it has no expense lines itself, and merges can run in any order.
    A merge is committed once its deliveries are written.
    """

    def __init__(self, spark: SparkSession, path: str, decimal_comma: bool = False):
        self._decimal_comma = decimal_comma
        self._lines = CommitFolder(spark, f"{path}/lines", _LINES_SCHEMA)
        self._deliveries = CommitFolder(spark, f"{path}/deliveries", _DELIVERIES_SCHEMA)

    def merge(self, filing_lines: DataFrame) -> None:
        """Merge the expenses from unfiltered accounting lines, deduplicating resent and previously merged lines."""
        commit = self._deliveries.next_number()
        expenses = expense_lines(filing_lines, decimal_comma=self._decimal_comma)
        lines = expenses.select(*_LINE_KEY, "file_path", "reg_id", "amount").distinct()
        if commit > 0:
            existing_keys = lookup_join(
                self._stored_lines().select(*_LINE_KEY),
                filing_lines,
                "delivery_id",
                "left_semi",
            )
            lines = lines.join(existing_keys, _LINE_KEY, "left_anti")
        self._lines.write(commit, lines)
        deliveries = filing_lines.groupBy("file_path", "delivery_id")
        self._deliveries.write(
            commit, deliveries.agg(F.max("received_at").alias("received_at"))
        )
        self._lines.tidy()
        self._deliveries.tidy()

    def current_deliveries(self) -> DataFrame:
        """Return the most recently received delivery for each path, breaking ties by highest ``delivery_id``."""
        latest_first = [F.desc("received_at"), F.desc("delivery_id")]
        return first_row_per_group(self._deliveries.read(), ["file_path"], latest_first)

    def lines(self) -> DataFrame:
        """Return the expense lines of the current delivery for each path."""
        stored_lines = self._stored_lines()
        current_lines = lookup_join(
            stored_lines,
            self.current_deliveries(),
            ["file_path", "delivery_id"],
            "left_semi",
        )
        return current_lines.select(*stored_lines.columns)

    def _stored_lines(self) -> DataFrame:
        return self._lines.read(self._deliveries.numbers())
