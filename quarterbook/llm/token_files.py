"""Read and write token ids as compressed binary files.

A folder contains ``part-<number>.tok`` files and a Parquet ``index`` table, written last, with one row per block.
Each file is a sequence of independently decodable blocks of whole documents. All numbers are little-endian.

    block  = "QTK1", CRC-32 of the rest, header, tables, words
    header = document count (u32), id count (u64), alphabet size (u32), table bytes (u32), CRC-32 of the ids as u32
    tables = deflated i64 arrays: delta-encoded document ids, null mask, document lengths, delta-encoded alphabet
             (the sorted distinct ids), word count per lane
    words  = range coder output (u32) for each id's index in the alphabet
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.distributed.files import qualify_path
from quarterbook.distributed.workspace import materialize
from quarterbook.llm.arrays import take_unchecked, lengths_to_offsets, to_binaries
from quarterbook.llm.range_coder import decode, encode
from quarterbook.llm.storage import new_file, open_file, require_empty_folder
from quarterbook.llm.tokens import (
    ID_TYPE,
    TokenizedDocuments,
    broadcast_tokenizer,
    tokenize,
)

INDEX_SCHEMA = "file string, offset bigint, size bigint, n_documents bigint, n_tokens bigint, start bigint"

_MAGIC = b"QTK1"
_FRAME, _HEADER = "<4sI", "<IQIII"
_FRAME_BYTES = struct.calcsize(_FRAME)
_HEADER_BYTES = struct.calcsize(_HEADER)
_BLOCKS_PER_TASK = 4


def write_token_files(
    docs: DataFrame,
    folder: str,
    eos_id: int = 2,
    block_ids: int = 1 << 21,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and write the ids in ascending ``doc_id`` order. Returns the index.

    ``folder`` must be new or empty. Documents are sorted globally, then each task tokenizes, encodes and writes one
    file in blocks of about ``block_ids`` ids. Documents are never split, so a long one produces a larger block.
    The index records each block's location and its global token offset, ``start``.

    Null or empty texts produce only ``eos_id``. Every row is written: null ids sort first, and duplicate ids are
    ordered by text hash. Other columns are ignored. Empty input produces an empty index and no token files.
    """
    spark = docs.sparkSession
    folder = require_empty_folder(spark, folder)
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = tokenize(batches, tokenizer, eos_id, block_ids)
        blocks = (
            (encode_block(group), len(group.doc_ids), len(group.ids))
            for group in groups
        )
        if (first_block := next(blocks, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():08d}.tok"
        entries = []
        offset = 0
        start = 0
        with new_file(f"{folder}/{file_name}") as file:
            for block, n_documents, n_tokens in chain([first_block], blocks):
                file.write(block)
                location = {"file": file_name, "offset": offset, "size": len(block)}
                entries.append(
                    {
                        **location,
                        "n_documents": n_documents,
                        "n_tokens": n_tokens,
                        "start": start,
                    }
                )
                offset, start = offset + len(block), start + n_tokens
        yield pa.RecordBatch.from_pylist(entries)

    # Salt with the input partition id so heavily duplicated rows, whose order is irrelevant, can span several files.
    rows = docs.selectExpr(
        "cast(doc_id as bigint)",
        "text",
        "xxhash64(text) as tie",
        "spark_partition_id() as origin",
    )
    sorted_docs = rows.repartitionByRange(
        "doc_id", "tie", "origin"
    ).sortWithinPartitions("doc_id", "tie")
    blocks = materialize(
        sorted_docs.select("doc_id", "text").mapInArrow(write_partition, INDEX_SCHEMA)
    )
    _add_file_offsets(blocks).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per stored document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. Blocks are distributed across tasks regardless of file.
    A corrupt block fails the job with an error that gives its file and byte offset.
    """
    folder = qualify_path(spark, folder)

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{entry['file']}") as file:
                file.seek(entry["offset"])
                block = file.read(entry["size"])
            try:
                doc_ids, ids, offsets = decode_block(block)
            except ValueError as error:
                raise ValueError(
                    f"{folder}/{entry['file']} at byte {entry['offset']}: {error}"
                ) from error
            columns = [
                doc_ids,
                entry["start"] + offsets[:-1],
                np.diff(offsets),
                to_binaries(ids, offsets),
            ]
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])

    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    n_blocks = index.count()
    n_partitions = max(
        n_blocks // _BLOCKS_PER_TASK,
        min(n_blocks, spark.sparkContext.defaultParallelism),
        1,
    )
    return index.repartition(n_partitions).mapInArrow(
        read_blocks, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def encode_block(documents: TokenizedDocuments) -> bytes:
    """Serialize tokenized documents into one compressed block."""
    is_present = np.bincount(documents.ids) > 0
    alphabet = np.flatnonzero(is_present)
    words, word_counts = encode(
        take_unchecked(np.cumsum(is_present, dtype=np.int32) - 1, documents.ids),
        len(alphabet),
    )
    columns = [
        np.diff(documents.doc_ids.fill_null(0).to_numpy(), prepend=0),
        documents.doc_ids.is_null().to_numpy(zero_copy_only=False),
        np.diff(documents.offsets),
        np.diff(alphabet, prepend=0),
        word_counts,
    ]
    tables = zlib.compress(np.concatenate(columns).astype("<i8"))
    sizes = len(documents.doc_ids), len(documents.ids), len(alphabet), len(tables)
    body = (
        struct.pack(_HEADER, *sizes, zlib.crc32(documents.ids))
        + tables
        + words.astype("<u4").tobytes()
    )
    return struct.pack(_FRAME, _MAGIC, zlib.crc32(body)) + body


def decode_block(block: bytes) -> TokenizedDocuments:
    """Deserialize a block into documents. Raises ``ValueError`` if its bytes or the decoded ids fail their checksum."""
    body = block[_FRAME_BYTES:]
    if len(body) < _HEADER_BYTES or struct.unpack_from(_FRAME, block) != (
        _MAGIC,
        zlib.crc32(body),
    ):
        raise ValueError("the block does not match its checksum")
    n_documents, n_ids, alphabet_size, table_bytes, ids_crc = struct.unpack_from(
        _HEADER, body
    )
    tables = np.frombuffer(
        zlib.decompress(body[_HEADER_BYTES : _HEADER_BYTES + table_bytes]), "<i8"
    )
    table_ends = np.cumsum([n_documents, n_documents, n_documents, alphabet_size])
    doc_id_deltas, is_null, lengths, alphabet_deltas, word_counts = np.split(
        tables, table_ends
    )
    words = np.frombuffer(body[_HEADER_BYTES + table_bytes :], "<u4")
    ids = take_unchecked(
        alphabet_deltas.cumsum().astype(ID_TYPE),
        decode(words, word_counts, n_ids, alphabet_size),
    )
    if zlib.crc32(ids) != ids_crc:
        raise ValueError("the decoded ids do not match their checksum")
    return TokenizedDocuments(
        pa.array(doc_id_deltas.cumsum(), mask=is_null.astype(bool)),
        ids,
        lengths_to_offsets(lengths),
    )


def _add_file_offsets(blocks: DataFrame) -> DataFrame:
    """Convert each block's ``start`` to a global token offset. There is at most one file per shuffle partition."""
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    file_totals = blocks.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    offsets = file_totals.select(
        "file",
        F.coalesce(F.sum("total").over(preceding_files), F.lit(0)).alias("before"),
    )
    return (
        blocks.join(F.broadcast(offsets), "file")
        .withColumn("start", F.col("start") + F.col("before"))
        .drop("before")
    )
