"""Read the contents of downloaded ZIP archives (``archive_path``, ``zip_bytes``).

Spark has no ZIP codec, so tasks decompress members in Python, block by block, to support members of any size. An
archive is broken if it is not a readable ZIP or any member fails its checksum. ``member_no`` is the 1-based position
among all entries. Directory entries count toward the numbering but are not returned as members.
"""

import codecs
import hashlib
import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quarterbook.distributed.sizing import repartition_blocks
from quarterbook.functions.paths import TEXT_EXTENSIONS
from quarterbook.sources.blocks import (
    BLOCK_BYTES,
    BLOCK_FIELDS,
    DELIMITED,
    LINES,
    OPAQUE,
    RecordGrammar,
    block_text,
    iter_blocks,
    to_arrow_batches,
)

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MEMBER = {"member_no": pa.int32(), "member_name": pa.string()}
_MEMBERS = pa.list_(
    pa.struct({**_MEMBER, "size_bytes": pa.int64(), "sha256": pa.string()})
)
_OPENED = pa.schema(
    {"archive_path": pa.string(), "members": _MEMBERS, **_MEMBER, **BLOCK_FIELDS}
)

# Exceptions that zipfile raises for corrupt, encrypted or unsupported archives.
_UNREADABLE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def scan_archives(
    archives: DataFrame,
    text: RecordGrammar = DELIMITED,
    other: RecordGrammar | None = OPAQUE,
) -> DataFrame:
    """Return one listing row per archive plus the member blocks of each valid archive, in a single pass.

    A listing row has a null ``member_no``. Its ``members`` holds each member's number, name, ``size_bytes`` and
    ``sha256``, or is null if the archive is broken. ``.csv`` and ``.txt`` members are split with the ``text`` grammar.
    The rest are split with ``other``, or only listed if it is ``None``.
    """

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for archive in batch.to_struct_array():
                yield from _iter_archive_rows(**archive.as_py(), text=text, other=other)

    input_df = archives.select("archive_path", "zip_bytes")
    return input_df.mapInArrow(
        lambda batches: to_arrow_batches(iter_rows(batches), _OPENED),
        from_arrow_schema(_OPENED),
    )


def read_archive_lines(archives: DataFrame) -> DataFrame:
    """Read the physical lines of every ``.csv`` and ``.txt`` member, numbered per member, including empty lines.

    Each broken archive or non-UTF-8 member produces a single row with an ``error`` instead of its lines.
    """
    is_broken = F.col("member_no").isNull() & F.col("members").isNull()
    error = F.when(is_broken, "broken_archive").when(
        ~F.col("is_utf8") & (F.col("block_no") == 0), "not_utf8"
    )
    member_columns = ["archive_path", "member_no", "member_name"]
    blocks = scan_archives(archives, LINES, None).where(
        F.col("is_utf8") | error.isNotNull()
    )
    blocks = blocks.select(
        *member_columns,
        "records_before",
        block_text().alias("text"),
        error.alias("error"),
    )
    lines = F.regexp_extract_all(
        "text", F.lit(r"(?!\z)((?:[^\r\n]+|\r(?!\n))*+)(?:\r?\n|\z)"), 1
    )
    return (
        repartition_blocks(blocks, *member_columns, "records_before")
        .select("*", F.posexplode_outer(lines).alias("index", "line_text"))
        .where(F.col("index").isNotNull() | F.col("error").isNotNull())
        .select(
            *member_columns,
            (F.col("records_before") + F.col("index") + 1).alias("line_no"),
            "line_text",
            "error",
        )
    )


def _iter_archive_rows(
    archive_path: str,
    zip_bytes: bytes,
    text: RecordGrammar,
    other: RecordGrammar | None,
) -> Iterator[dict]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        entries = dict(enumerate(archive.infolist(), start=1))
        verified_entries = [
            {"member_no": member_no, **_verify_member(archive, entry)}
            for member_no, entry in entries.items()
        ]
    except _UNREADABLE:
        yield {"archive_path": archive_path}
        return
    members = [
        member
        for member in verified_entries
        if not entries[member["member_no"]].is_dir()
    ]
    yield {"archive_path": archive_path, "members": members}
    for member in members:
        if grammar := (
            text if member["member_name"].lower().endswith(TEXT_EXTENSIONS) else other
        ):
            for block in iter_blocks(
                _pieces(archive, entries[member["member_no"]]), grammar
            ):
                yield {"archive_path": archive_path, **member, **block}


def _verify_member(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> dict:
    """Decompress the entry to verify its checksum, discarding the content, and return its metadata."""
    size = 0
    digest = hashlib.sha256()
    decoder = codecs.getincrementaldecoder("utf-8")()
    is_utf8 = True
    for chunk in _pieces(archive, entry):
        size += len(chunk)
        digest.update(chunk)
        try:
            decoder.decode(chunk if is_utf8 else b"")
        except UnicodeDecodeError:
            is_utf8 = False
    is_utf8 = is_utf8 and not decoder.buffer
    return {
        "member_name": entry.filename,
        "size_bytes": size,
        "sha256": digest.hexdigest(),
        "is_utf8": is_utf8,
    }


def _pieces(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> Iterator[bytes]:
    with archive.open(entry) as stream:
        yield from iter(partial(stream.read, BLOCK_BYTES), b"")
