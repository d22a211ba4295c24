"""Tables stored as numbered Parquet commit folders, so interrupted writes are invisible to readers and safe to retry.

Each table expects one writer at a time.
"""

import math
import re
from collections.abc import Sequence
from functools import reduce
from itertools import count, takewhile
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterbook.distributed.files import (
    list_child_names,
    register_owned_folder,
    exists,
    remove_if_owned,
    get_folder_size,
)
from quarterbook.distributed.numbering import first_row_per_group
from quarterbook.sinks.output import get_parquet_options

# Tiered compaction merges this many folders of similar age into one, so each row is rewritten only O(log n) times.
FOLDERS_PER_MERGE = 8

_MERGED_FILE_BYTES = 128 << 20
_FOLDER_NAME = re.compile(r"commit=(\d+)|merged=(\d+)-(\d+)")


class _CommitRange(NamedTuple):
    """A folder containing the rows of consecutive commits."""

    numbers: range
    folder: str
    is_merged: bool


class CommitFolder:
    """A table stored in ``<path>/commit=<number>`` folders. A commit is visible once its ``_SUCCESS`` marker exists.

    A completed ``merged=<first>-<last>`` folder contains the rows of those commits and supersedes every folder in
    its range. Its name also records that those commits completed.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table using its stored schema."""
        table = cls(spark, path, "")
        if not (parts := table._parts()):
            raise FileNotFoundError(f"No stored table at {path}")
        table.schema = (
            spark.read.parquet(parts[-1].folder).drop("commit").schema.toDDL()
        )
        return table

    def numbers(self) -> list[int]:
        """Return the completed commit numbers in ascending order."""
        return [number for part in self._parts() for number in part.numbers]

    def last_number(self) -> int | None:
        """Return the latest completed commit number, if any, without checking earlier commits."""
        latest_first = sorted(self._begun(), key=lambda part: -part.numbers.stop)
        return next(
            (part.numbers[-1] for part in latest_first if self._is_complete(part)), None
        )

    def has(self, number: int) -> bool:
        """Return whether the given commit is complete."""
        return exists(self.spark, f"{self.path}/commit={number}/_SUCCESS") or bool(
            self._parts(number, number)
        )

    def next_number(self) -> int:
        """Return the number following the latest completed commit, or 0 for a new table."""
        last_commit = self.last_number()
        return 0 if last_commit is None else last_commit + 1

    def write(self, number: int, rows: DataFrame) -> None:
        """Write a commit, overwriting any previous attempt. The commit must not have been merged yet."""
        self._write(
            f"commit={number}", rows.select(*StructType.fromDDL(self.schema).names)
        )

    def append(self, number: int, rows: DataFrame) -> None:
        """Write a commit unless it is already complete, making retries idempotent."""
        if not self.has(number):
            self.write(number, rows)

    def read(self, numbers: Sequence[int] | None = None) -> DataFrame:
        """Read the given commits, or all completed commits by default."""
        return self.read_numbered(self.numbers() if numbers is None else numbers).drop(
            "commit"
        )

    def read_numbered(self, numbers: Sequence[int]) -> DataFrame:
        """Read the given commits with a ``commit`` column. They must be consecutive among the completed commits."""
        parts = self._parts(numbers[0], numbers[-1]) if numbers else []
        df = self._read(parts)
        return (
            df.where(F.col("commit").between(numbers[0], numbers[-1])) if parts else df
        )

    def tidy(self) -> None:
        """Run tiered compaction once enough recent folders accumulate, so readers open only O(log n) folders."""
        for level in count(1):
            parts = self._parts()
            candidates = list(
                takewhile(
                    lambda part: len(part.numbers) < FOLDERS_PER_MERGE**level,
                    reversed(parts),
                )
            )
            if len(candidates) < FOLDERS_PER_MERGE:
                return
            self._merge(candidates[::-1])

    def compact(self, through: int) -> None:
        """Compact all commits up to and including ``through`` into one folder, with a file count based on data size."""
        parts = self._parts(last=through)
        if len(parts) > 1 or not all(part.is_merged for part in parts):
            self._merge(parts)

    def remove_superseded(self) -> list[str]:
        """Remove folders superseded by a merge if this process wrote them, and return those it did not write."""
        merged_parts = [part for part in self._parts() if part.is_merged]
        candidates = (part for part in self._begun() if part not in merged_parts)
        superseded = [
            part.folder
            for part in candidates
            if any(part.numbers[-1] in merged.numbers for merged in merged_parts)
        ]
        return [
            folder for folder in superseded if not remove_if_owned(self.spark, folder)
        ]

    def discard_before(self, number: int) -> None:
        """Remove this process's commits before ``number``. Use only when later commits make them obsolete."""
        for part in self._begun():
            if part.numbers[-1] < number:
                remove_if_owned(self.spark, part.folder)

    def _merge(self, parts: list[_CommitRange]) -> None:
        first = parts[0].numbers[0]
        last = parts[-1].numbers[-1]
        if sum(len(part.numbers) for part in parts) != last - first + 1:
            raise ValueError(
                f"The commits of {self.path} are not consecutive, so no range can record them."
            )
        # Cleanup of folders superseded by earlier merges is deferred until now to give active readers time to finish.
        self.remove_superseded()
        num_files = math.ceil(
            sum(get_folder_size(self.spark, part.folder) for part in parts)
            / _MERGED_FILE_BYTES
        )
        self._write(
            f"merged={first}-{last}", self._read(parts).coalesce(max(num_files, 1))
        )

    def _write(self, name: str, rows: DataFrame) -> None:
        register_owned_folder(self.spark, f"{self.path}/{name}")
        writer = rows.write.mode("overwrite").options(**get_parquet_options(rows))
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            f"{self.path}/{name}"
        )

    def _read(self, parts: list[_CommitRange]) -> DataFrame:
        """Read the given folders. ``commit`` is a data column in merged folders and a partition column otherwise."""
        schema, dfs = f"{self.schema}, commit bigint", []
        for is_merged, options in ((True, {}), (False, {"basePath": self.path})):
            if folders := [
                part.folder for part in parts if part.is_merged == is_merged
            ]:
                dfs.append(
                    self.spark.read.schema(schema).options(**options).parquet(*folders)
                )
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def _parts(self, first: int = 0, last: float = math.inf) -> list[_CommitRange]:
        """Return completed, non-superseded folders overlapping commits ``first`` to ``last``, in ascending order."""
        parts = []
        for part in sorted(
            self._begun(),
            key=lambda part: (part.numbers.start, -part.numbers.stop, -part.is_merged),
        ):
            overlaps_range = part.numbers[-1] >= first and part.numbers[0] <= last
            if (
                overlaps_range
                and (not parts or part.numbers[0] > parts[-1].numbers[-1])
                and self._is_complete(part)
            ):
                parts.append(part)
        return parts

    def _begun(self) -> list[_CommitRange]:
        matches = filter(
            None, map(_FOLDER_NAME.fullmatch, list_child_names(self.spark, self.path))
        )
        return [
            _CommitRange(
                range(int(match[1] or match[2]), int(match[1] or match[3]) + 1),
                f"{self.path}/{match[0]}",
                not match[1],
            )
            for match in matches
        ]

    def _is_complete(self, part: _CommitRange) -> bool:
        return exists(self.spark, f"{part.folder}/_SUCCESS")


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts numbered sequentially from 0.

    An upsert writes only the changed rows. Every ``snapshot_every``-th upsert writes a full snapshot instead, so a
    reader never merges more than that many commits.
    """

    def __init__(
        self, commits: CommitFolder, key: Sequence[str], snapshot_every: int = 16
    ):
        self.commits = commits
        self.key = key
        self.snapshot_every = snapshot_every

    def upsert(self, number: int, rows: DataFrame) -> None:
        """Insert or replace the rows, which must have unique keys. Retrying a completed upsert is a no-op."""
        active_commits = self._since_snapshot()
        if active_commits and number <= active_commits[-1]:
            return
        if (
            active_commits
            and number // self.snapshot_every > active_commits[0] // self.snapshot_every
        ):
            changes = rows.withColumn("commit", F.lit(number))
            rows = self._newest(
                self.commits.read_numbered(active_commits).unionByName(changes)
            )
            self.commits.discard_before(active_commits[0])
        self.commits.write(number, rows)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        active_commits = self._since_snapshot()
        if len(active_commits) <= 1:
            return self.commits.read(active_commits)
        return self._newest(self.commits.read_numbered(active_commits))

    def _since_snapshot(self) -> list[int]:
        last = self.commits.last_number()
        if last is None:
            return []
        return [
            number
            for number in range(last - last % self.snapshot_every, last + 1)
            if self.commits.has(number)
        ]

    def _newest(self, rows: DataFrame) -> DataFrame:
        return first_row_per_group(rows, self.key, [F.desc("commit")]).drop("commit")
