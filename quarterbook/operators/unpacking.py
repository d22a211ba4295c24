"""Unpack archives into their sibling extraction folder.

Unpacked files are stored as blocks in a table, keyed by path. Member names are never used as file system paths, and
small files do not each become a storage object. Functions that take ``unpacked`` expect the output of ``unpack``.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.numbering import first_row_per_group
from quarterbook.distributed.workspace import materialize
from quarterbook.functions.paths import extraction_path
from quarterbook.sources.archives import scan_archives

_MEMBER_KEY = ["archive_path", "member_no"]


class UnpackResult(NamedTuple):
    """The persisted ``rows`` from ``unpack`` and the ``files`` selected by ``resolve_path_collisions``."""

    rows: DataFrame
    files: DataFrame

    def blocks(self) -> DataFrame:
        """Return the file blocks, excluding those of the few members discarded in path collisions."""
        discarded = materialize(
            _select_members(self.rows)
            .select(_MEMBER_KEY)
            .join(self.files, _MEMBER_KEY, "left_anti")
        )
        blocks = self.rows.where(F.col("member_no").isNotNull()).drop("members")
        return lookup_join(blocks, discarded, _MEMBER_KEY, "left_anti")


def unpack(archives: DataFrame) -> DataFrame:
    """Return the listings and blocks from ``scan_archives``, adding each block's ``file_path``."""
    return scan_archives(archives).withColumn(
        "file_path", extraction_path("archive_path", "member_name")
    )


def resolve_path_collisions(unpacked: DataFrame) -> DataFrame:
    """Return one member per ``file_path``, with its ``archive_path``, ``member_no``, ``size_bytes`` and ``sha256``.

    On a collision, keep the member with the smallest ``archive_path``, then the highest ``member_no``. This uses
    only the listings, so archives are read once and their decompressed bytes are written without a shuffle.
    """
    return first_row_per_group(
        _select_members(unpacked), ["file_path"], ["archive_path", F.desc("member_no")]
    )


def broken_archives(unpacked: DataFrame) -> DataFrame:
    """Return the ``archive_path`` of each archive that cannot be unpacked."""
    return (
        _select_listings(unpacked)
        .where(F.col("members").isNull())
        .select("archive_path")
    )


def with_unpack_status(selected: DataFrame, unpacked: DataFrame) -> DataFrame:
    """Add a ``status`` to each selected ``archive_path``: pending (not yet landed), broken or unpacked.

    Unpacked archives also get ``member_count`` and ``unpacked_bytes``.
    """
    unpacked_bytes = F.aggregate(
        "members.size_bytes", F.lit(0).cast("bigint"), lambda total, size: total + size
    )
    statuses = _select_listings(unpacked).select(
        "archive_path",
        F.when(F.col("members").isNull(), "broken")
        .otherwise("unpacked")
        .alias("status"),
        F.array_size("members").alias("member_count"),
        unpacked_bytes.alias("unpacked_bytes"),
    )
    return lookup_join(selected, statuses, "archive_path", "left").fillna(
        {"status": "pending"}
    )


def _select_listings(unpacked: DataFrame) -> DataFrame:
    return unpacked.where(F.col("member_no").isNull()).select("archive_path", "members")


def _select_members(unpacked: DataFrame) -> DataFrame:
    file_path = extraction_path("archive_path", "member_name").alias("file_path")
    members = _select_listings(unpacked).select("archive_path", F.inline("members"))
    return members.select(file_path, *_MEMBER_KEY, "size_bytes", "sha256")
