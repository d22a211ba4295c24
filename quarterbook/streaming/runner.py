"""Write a streaming query to a table with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quarterbook.distributed.workspace import discarding_scratch, materialize
from quarterbook.session import session_settings
from quarterbook.sinks.commits import CommitFolder, KeyedTable
from quarterbook.sinks.output import OutputFolder

# State never expires, so keep it in RocksDB rather than on the heap and checkpoint only each batch's changes.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamRun:
    """A single run of a streaming job, with its table and checkpoint stored under ``name`` in the output folder.

    On restart, Spark replays the in-flight micro-batch with the same batch ID and input. Every sink here is
    idempotent: it commits each batch under its ID and skips batches that are already committed.
    """

    def __init__(self, output: OutputFolder, name: str, every: str | None = None):
        self.spark = output.spark
        self.table_path = output.path(f"{name}/table")
        self._checkpoint = output.path(f"{name}/checkpoint")
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    def append(
        self,
        stream_df: DataFrame,
        schema: str,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        once_per: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``transform`` to each micro-batch, append the result, and return the output table.

        ``once_per`` is an optional key for deduplicating across batches. Rows sharing a key must be exact duplicates.
        """
        table = CommitFolder(self.spark, self.table_path, schema)

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not table.has(batch_id):
                table.write(
                    batch_id,
                    transform(
                        first_arrivals(batch_df, table.read(), once_per)
                        if once_per
                        else batch_df
                    ),
                )
            table.tidy()

        self.for_each_batch(stream_df.writeStream, append_batch)
        return table.read()

    def upsert(self, aggregated_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Upsert the groups of a streaming aggregation as they change, and return the output table."""
        table = self.keyed_table(aggregated_df.schema.toNullable().toDDL(), key_columns)
        self.for_each_batch(
            aggregated_df.writeStream.outputMode("update"),
            _make_idempotent_writer(table.commits, table.upsert),
        )
        return table.read()

    def keyed_table(self, schema: str, key_columns: Sequence[str]) -> KeyedTable:
        """Return this job's output table as a ``KeyedTable`` with one row per key."""
        return KeyedTable(
            CommitFolder(self.spark, self.table_path, schema), key_columns
        )

    def for_each_batch(
        self, writer: DataStreamWriter, commit_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``commit_batch`` with each micro-batch and its ID until the input is exhausted or the query stops."""

        def commit_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
            with discarding_scratch(self.spark):
                commit_batch(batch_df, batch_id)

        writer = writer.foreachBatch(commit_and_clean_up).option(
            "checkpointLocation", self._checkpoint
        )
        with session_settings(self.spark, _ROCKSDB_STATE_STORE_CONF):
            query = writer.trigger(**self._trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def first_arrivals(
    batch_df: DataFrame, existing_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the distinct batch rows whose key is not in ``existing_df``, which serves as the deduplication state.

    Map-side deduplication leaves few rows to shuffle, even for a hot key. Only existing keys within the batch's
    min/max range of the first key column are read; if IDs increase over time, that is just the most recent data.
    """
    incoming_df = materialize(batch_df.distinct())
    [(min_key, max_key)] = incoming_df.agg(
        F.min(key_columns[0]), F.max(key_columns[0])
    ).collect()
    return incoming_df.join(
        existing_df.where(F.col(key_columns[0]).between(min_key, max_key)),
        list(key_columns),
        "left_anti",
    )


def _make_idempotent_writer(
    commits: CommitFolder, write_batch: Callable[[int, DataFrame], None]
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` callback that writes only uncommitted batches.

    A committed batch is still run against the noop sink, because Spark saves state only when a batch is computed.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if commits.has(batch_id):
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_id, batch_df)

    return commit_batch
