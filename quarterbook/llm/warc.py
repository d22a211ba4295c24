"""Write web pages as WARC 1.1 files, and read WARC files of any size in parallel.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each task therefore
lists all candidate records in its split, along with the offset where each one's successor would begin. The real
records are those reachable from the start of the file through this successor chain.
"""

import base64
import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.distributed.files import exists
from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.workspace import materialize
from quarterbook.llm.batches import iter_slices
from quarterbook.llm.storage import new_file, open_file, require_empty_folder

RECORD_SCHEMA = """
    file string, offset bigint, record_type string, record_id string, refers_to string, page_id bigint, url string,
    payload_digest string, payload binary, error string"""

_VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_BYTES = len(b"WARC/1.1\r\n")
_GZIP_MAGIC_PATTERN = re.compile(rb"\x1f\x8b\x08")
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_URL_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")

# A header is rejected unless a blank line terminates it within this many lines.
_MAX_HEADER_LINES = 1000
_BATCH_BYTES = 4 << 20


class _Record(NamedTuple):
    fields: dict[str, str]
    block: bytes
    successor: int


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    compressed: bool = False,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``). Return each ``file``, its ``records`` and ``size``.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the largest id is a response, and the rest are revisits that refer to it. ``folder`` must be new or empty.
    Each task rolls over to a new file after ``file_bytes``; ``compressed`` writes each record as a gzip member.

    Null HTML becomes an empty payload, a null URL is written as ``about:blank``, and whitespace and control characters
    in URLs are percent-encoded. Null ids sort first. Duplicate rows each produce a record of the same type.
    Other columns are ignored. Empty input produces no files.
    """
    folder = require_empty_folder(pages.sparkSession, folder)
    date = (captured_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for span in iter_slices(batch["payload"])
            for row in batch[span].to_pylist()
        )
        records = (_format_record(row, date) for row in rows)
        for file_index, first_record in zip(count(), records):
            path = (
                f"{folder}/part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc"
                + ".gz" * compressed
            )
            record_count = size = 0
            with new_file(path) as file:
                for record in chain([first_record], records):
                    size += file.write(
                        gzip.compress(record, 6, mtime=0) if compressed else record
                    )
                    record_count += 1
                    if size >= file_bytes:
                        break
            yield pa.record_batch(
                {"file": [path], "records": [record_count], "size": [size]}
            )

    pages = pages.select(
        F.struct(F.col("page_id").cast("bigint").alias("page_id"), "url").alias("page"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    groups = pages.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = groups.agg(
        F.max("page").alias("response"), F.count("*").alias("pages")
    ).where(F.col("pages") > 1)
    with_response = lookup_join(
        pages, materialize(duplicates.drop("pages")), "digest", "left"
    )
    return materialize(
        with_response.mapInArrow(
            write_partition, "file string, records bigint, size bigint"
        )
    )


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = 16 << 20
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``folder`` in splits of ``split_bytes``, one row per record.

    ``payload`` is the record's block without its HTTP header, so it is empty for a revisit, whose ``refers_to`` is
    the ``record_id`` of its response. ``payload_digest`` is the declared SHA-1 in hexadecimal. A truncated or corrupt
    file yields one row with the offset and an ``error``; later records cannot be verified and are skipped.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for row in _read_split(
                entry["file"], entry["size"], entry["offset"], split_bytes
            ):
                rows.append(row)
                buffered_bytes += len(row.get("payload", b"")) + 256
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield _find_candidate_records(
                split["file"], split["size"], split["start"], split_bytes
            )

    if not exists(spark, folder):
        return spark.createDataFrame([], RECORD_SCHEMA)
    listing = spark.read.load(
        folder,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    files = listing.select(
        F.col("path").alias("file"), F.col("length").alias("size")
    ).where(F.col("size") > 0)
    starts = F.sequence(
        F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(split_bytes).cast("bigint")
    )
    splits = files.withColumn("start", F.explode(starts))
    [(total_bytes,)] = files.agg(F.sum("size")).collect()
    num_tasks = max(
        (total_bytes or 0) // max(split_bytes, _BATCH_BYTES),
        spark.sparkContext.defaultParallelism,
    )

    link_schema = (
        "file string, size bigint, offset bigint, successor bigint, exit bigint"
    )
    candidates = materialize(
        splits.repartition(num_tasks).mapInArrow(scan_splits, link_schema)
    )
    return (
        _find_split_entry_offsets(files, candidates)
        .repartition(num_tasks)
        .mapInArrow(read_splits, RECORD_SCHEMA)
    )


def _find_split_entry_offsets(files: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find the offsets where the successor chain from the start of each file enters a split.

    Uses pointer jumping: each iteration marks the target of every reached offset, then doubles all jump lengths.
    A file with n splits takes log n iterations over about one row per split.
    """
    jumps = candidates.select(
        "file", "size", "offset", F.nullif("exit", "size").alias("jump")
    )
    targets = (
        jumps.where(F.col("jump").isNotNull())
        .select("file", "size", F.col("jump").alias("offset"))
        .distinct()
    )
    entries = targets.union(files.withColumn("offset", F.lit(0))).join(
        jumps, ["file", "size", "offset"], "left"
    )
    entries = materialize(entries.withColumn("reached", F.col("offset") == 0))
    while not entries.where(
        (F.col("offset") == 0) & F.col("jump").isNotNull()
    ).isEmpty():
        active = entries.where(F.col("jump").isNotNull())
        reachable = active.where("reached").select(
            "file", F.col("jump").alias("offset"), F.lit(True).alias("marked")
        )
        next_jumps = active.select(
            "file", F.col("offset").alias("jump"), F.col("jump").alias("doubled")
        )
        entries = materialize(
            entries.join(reachable, ["file", "offset"], "left")
            .join(next_jumps, ["file", "jump"], "left")
            .selectExpr(
                "file",
                "size",
                "offset",
                "doubled as jump",
                "reached or marked is not null as reached",
            )
        )
    return entries.where("reached").select("file", "size", "offset")


def _find_candidate_records(
    path: str, size: int, start: int, split_bytes: int
) -> pa.RecordBatch:
    """Return the ``offset``, ``successor`` and chain ``exit`` of each candidate record in a split.

    The exit is the first offset on the chain that is not a candidate in this split, found by pointer jumping.
    """
    compressed = path.endswith(".gz")
    links = []
    with open_file(path) as file:
        file.seek(start)
        for match in (
            _GZIP_MAGIC_PATTERN if compressed else _VERSION_LINE_PATTERN
        ).finditer(file.read(split_bytes + _VERSION_BYTES)):
            offset = start + match.start()
            if match.start() < split_bytes and (
                record := _read_record_at(file, size, offset, compressed, False)
            ):
                links.append((offset, record.successor))
    offsets, successors = np.array(links, np.int64).reshape(-1, 2).T.copy()
    exits = successors
    for _ in range(len(offsets).bit_length()):
        target = np.minimum(np.searchsorted(offsets, exits), len(offsets) - 1)
        exits = np.where(offsets[target] == exits, exits[target], exits)
    file_columns = {
        "file": pa.repeat(path, len(links)),
        "size": np.full(len(links), size),
    }
    return pa.record_batch(
        {**file_columns, "offset": offsets, "successor": successors, "exit": exits}
    )


def _read_split(
    path: str, size: int, entry_offset: int, split_bytes: int
) -> Iterator[dict]:
    """Yield the records from a verified offset to the end of its split."""
    offset = entry_offset
    end = min((entry_offset // split_bytes + 1) * split_bytes, size)
    with open_file(path) as file:
        while offset < end and (
            record := _read_record_at(file, size, offset, path.endswith(".gz"), True)
        ):
            yield {"file": path, "offset": offset, **_record_to_row(record)}
            offset = record.successor
    # A break in the chain gets its own entry offset, so the error is reported only once.
    if offset == entry_offset:
        yield {
            "file": path,
            "offset": offset,
            "error": "no complete record begins here",
        }


def _read_record_at(
    file: BinaryIO, size: int, offset: int, compressed: bool, with_block: bool
) -> _Record | None:
    """Read the record at ``offset``, or return None if its header, content length or terminator is invalid."""
    file.seek(offset)
    if compressed:
        return _inflate_record(file, with_block)
    fields = _read_header(file)
    if not fields or not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    length = int(fields["content-length"])
    end = file.tell() + length
    if end + len(_BLANK_LINE) > size:
        return None
    block = file.read(length) if with_block else b""
    file.seek(end)
    return (
        _Record(fields, block, end + len(_BLANK_LINE))
        if file.read(len(_BLANK_LINE)) == _BLANK_LINE
        else None
    )


def _inflate_record(file: BinaryIO, with_block: bool) -> _Record | None:
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    content = io.BytesIO()
    try:
        while not decompressor.eof and (chunk := file.read(1 << 14)):
            content.write(decompressor.decompress(chunk))
    except zlib.error:
        return None
    record = (
        _read_record_at(content, content.tell(), 0, False, with_block)
        if decompressor.eof
        else None
    )
    if not record or record.successor != len(content.getbuffer()):
        return None
    return record._replace(successor=file.tell() - len(decompressor.unused_data))


def _read_header(file: BinaryIO) -> dict[str, str] | None:
    if not _VERSION_LINE_PATTERN.fullmatch(file.read(_VERSION_BYTES)):
        return None
    fields, name = {}, None
    for _ in range(_MAX_HEADER_LINES):
        line = file.readline().decode(errors="replace")
        if line == "\r\n":
            return fields
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip(" \t\r\n")
            continue
        name, colon, value = line.partition(":")
        if not colon:
            return None
        name = name.lower()
        fields[name] = value.strip(" \t\r\n")
    return None


def _record_to_row(record: _Record) -> dict:
    fields = record.fields
    digest = re.fullmatch("sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", ""))
    has_http_header = fields.get("content-type", "").startswith("application/http")
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "page_id": (
            int(fields["page-id"])
            if re.fullmatch("-?[0-9]+", fields.get("page-id", ""))
            else None
        ),
        "url": fields.get("warc-target-uri"),
        "payload_digest": base64.b32decode(digest[1]).hex() if digest else None,
        "payload": (
            record.block.partition(_BLANK_LINE)[2] if has_http_header else record.block
        ),
    }


def _format_record(row: dict, date: str) -> bytes:
    page = row["page"]
    response = row["response"]
    payload = row["payload"]

    def make_record_id(target):
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((target['page_id'], target['url'], row['digest']))).urn}>"

    def format_uri(target):
        return _UNSAFE_URL_CHAR_PATTERN.sub(
            lambda match: quote(match[0]), target["url"] or "about:blank"
        )

    is_revisit = response is not None and response["page_id"] != page["page_id"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block += b"" if is_revisit else payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": format_uri(page),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(response)
        fields["WARC-Refers-To-Target-URI"] = format_uri(response)
        fields["WARC-Refers-To-Date"] = date
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + _BLANK_LINE
