"""Materialization of intermediate results to shared storage, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quarterbook.distributed.files import register_owned_folder, remove_if_owned
from quarterbook.session import session_settings

_temp_tables: ContextVar[list[str] | None] = ContextVar("passing_tables", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder. On a cluster that would be a
    different folder on every machine, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarterbook-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder. Each purpose has its own root so scratch data can expire separately."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_shared_folder(spark)}/quarterbook/{purpose}/{app_id}/{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet in the shared folder and read it back.

    This truncates lineage, gives the planner the actual size of the result and enables column pruning for
    downstream reads.
    """
    spark = df.sparkSession
    path = new_folder_path(spark, "scratch")
    if (temp_paths := _temp_tables.get()) is not None:
        register_owned_folder(spark, path)
        temp_paths.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def discarding_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete tables written by ``materialize`` in this block, so micro-batches leave no scratch data."""
    token = _temp_tables.set(temp_paths := [])
    try:
        yield
    finally:
        _temp_tables.reset(token)
        for path in temp_paths:
            remove_if_owned(spark, path)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which shuffle files are deleted when a query ends, not at garbage collection.

    For iterative jobs that materialize every step, this limits shuffle disk usage to one step at a time.
    """
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
