"""Split files of any size into record-aligned blocks that built-in expressions can parse independently.

Concatenating ``content`` in ``block_no`` order reproduces the file; an empty file has one empty block. Each block
also includes the metadata needed to parse it: the file's ``header`` record, the number of preceding records
(``records_before``), and whether the whole file is valid UTF-8 (``is_utf8``).

Whether a line break is inside quotes depends on all preceding bytes, so a single Python task splits each file.
"""

import re
import sys
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from quarterbook.functions.delimited import RECORD_PATTERN
from quarterbook.functions.text import BYTE_ORDER_MARK, strip_byte_order_mark

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1 << 20

# Maximum record size. At this limit, an open quote is treated as unterminated and an overlong line is split.
LONGEST_RECORD_BYTES = 64 << 20

BLOCK_FIELDS = {
    "block_no": pa.int64(),
    "content": pa.binary(),
    "header": pa.binary(),
    "records_before": pa.int64(),
    "is_utf8": pa.bool_(),
}

# Buffered rows are flushed to Spark once they reach this size.
_BATCH_BYTES = 8 << 20


class RecordGrammar(NamedTuple):
    """Regexes for one ``record`` and for a buffer's leading records that are ``finished`` regardless of later input."""

    record: re.Pattern
    finished: re.Pattern


_FINISHED_RECORD = (
    rb'[\r\n]*+(?:[^"\r\n]++|(?<![^;\r\n])(?:"[^"]*+")++(?!")|(?<=[^;\r\n])")++[\r\n]'
)

DELIMITED = RecordGrammar(
    re.compile(RECORD_PATTERN.encode()), re.compile(rb"(?:(?>%s))*+" % _FINISHED_RECORD)
)
LINES = RecordGrammar(re.compile(rb"[^\n]++\n?|\n"), re.compile(rb"(?s)(?:.*\n)?"))
OPAQUE = RecordGrammar(re.compile(rb"\A(?!)"), re.compile(rb"(?s).*"))


def split_files_into_blocks(files: DataFrame, *keys: str) -> DataFrame:
    """Split each row's ``file_bytes`` into blocks, keeping ``keys``. Files already stored as blocks pass through."""
    if "block_no" in files.columns:
        return files.select(*keys, *BLOCK_FIELDS)
    schema = pa.schema(
        [*to_arrow_schema(files.select(*keys).schema), *pa.schema(BLOCK_FIELDS)]
    )

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        chunks = chain.from_iterable(batch.to_pylist() for batch in batches)
        for _, file_chunks in groupby(chunks, lambda chunk: chunk["file_no"]):
            first_chunk = next(file_chunks)
            for block in iter_blocks(
                (chunk["piece"] for chunk in chain([first_chunk], file_chunks)),
                DELIMITED,
            ):
                yield first_chunk | block

    # Slice the bytes directly from the scan so that no row or Arrow batch holds a copy of a whole file.
    chunk_count = F.greatest(
        F.ceil(F.octet_length("file_bytes") / BLOCK_BYTES), F.lit(1)
    ).cast("int")
    is_utf8 = F.is_valid_utf8(F.col("file_bytes").cast("string"))
    chunks_df = files.select(
        "*",
        F.posexplode(F.array_repeat(is_utf8, chunk_count)).alias("piece_no", "is_utf8"),
    ).select(
        *keys,
        "is_utf8",
        (F.monotonically_increasing_id() - F.col("piece_no")).alias("file_no"),
        F.substring(
            "file_bytes", F.col("piece_no") * BLOCK_BYTES + 1, BLOCK_BYTES
        ).alias("piece"),
    )
    return chunks_df.mapInArrow(
        lambda batches: to_arrow_batches(iter_rows(batches), schema),
        from_arrow_schema(schema),
    )


def block_text() -> Column:
    """Decode ``content``, stripping the file's leading byte order mark (BOM). Return null for non-UTF-8 files."""
    content = F.when(
        F.col("block_no") == 0, strip_byte_order_mark("content")
    ).otherwise(F.col("content"))
    return F.when(F.col("is_utf8"), content.cast("string"))


def header_text() -> Column:
    """Decode ``header``, stripping any leading BOM. Return null for non-UTF-8 files."""
    return F.when(F.col("is_utf8"), strip_byte_order_mark("header").cast("string"))


def iter_blocks(pieces: Iterable[bytes], grammar: RecordGrammar) -> Iterator[dict]:
    """Yield blocks from one file's byte chunks, with all ``BLOCK_FIELDS`` except ``is_utf8``."""
    header = b""
    record_count = 0
    previous_content = b""
    for block_no, content in enumerate(_align_to_record_boundaries(pieces, grammar)):
        # Count a block's records only when another block follows, so the many single-block files skip this work.
        record_count += len(grammar.record.findall(previous_content))
        previous_content = (
            content if block_no else content.removeprefix(BYTE_ORDER_MARK)
        )
        if not block_no and (header_match := grammar.record.search(previous_content)):
            # Keep the BOM in the header: in other encodings, those bytes are part of the first column name.
            header = content[: len(content) - len(previous_content)] + header_match[0]
        yield {
            "block_no": block_no,
            "content": content,
            "header": header,
            "records_before": record_count,
        }


def to_arrow_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into size-bounded Arrow batches, estimating row size from the optional ``content`` field."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("content", b"")) + 256
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def _align_to_record_boundaries(
    pieces: Iterable[bytes], grammar: RecordGrammar
) -> Iterator[bytes]:
    buffer = b""
    split_threshold = BLOCK_BYTES
    is_first_block = True
    for chunk in pieces:
        if len(buffer) >= split_threshold:
            text = buffer.removeprefix(BYTE_ORDER_MARK) if is_first_block else buffer
            end = grammar.finished.match(text).end()
            if not end and len(buffer) >= LONGEST_RECORD_BYTES:
                end = max(
                    text.rfind(b"\n"), text.rfind(b"\r")
                ) + 1 or _find_last_char_offset(text)
            if end:
                yield buffer[: len(buffer) - len(text) + end]
                buffer, is_first_block = text[end:], False
            split_threshold = BLOCK_BYTES if end else 2 * len(buffer)
        buffer += chunk
    yield buffer


def _find_last_char_offset(text: bytes) -> int:
    """Return the byte offset of the last UTF-8 character, which may be incomplete."""
    return next(
        (
            offset
            for offset in range(len(text) - 1, len(text) - 5, -1)
            if text[offset] & 0xC0 != 0x80
        ),
        len(text),
    )
