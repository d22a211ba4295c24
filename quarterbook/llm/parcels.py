"""Block-partitioned joins that shuffle the rows between each pair of blocks as a few Arrow IPC payloads (parcels).

Spark shuffles and sorts binary values much faster than many small rows or array elements.
"""

import math
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from quarterbook.llm.arrays import from_lists, lengths_to_offsets

# Approximate upper bound on the bytes a block receives, even if none of its requests can be deduplicated.
FETCHED_BYTES = 128 << 20

PARCELS = "block bigint, parcel binary"

_PARCEL_FIELDS = pa.schema({"block": pa.int64(), "parcel": pa.binary()})
_PARCEL_BYTES = 256 << 10
_PARCELS_PER_BATCH = 16
_PRIME, _MULTIPLIER = 2**31 - 1, 1_327_217_885


def block_count(spark: SparkSession, total_bytes: int) -> int:
    """Return the fewest blocks that use every core and fit ``FETCHED_BYTES``. Larger blocks deduplicate better."""
    return max(
        math.ceil(total_bytes / FETCHED_BYTES), spark.sparkContext.defaultParallelism
    )


def hash_to_block[Ids: (Column, np.ndarray)](ids: Ids, blocks: int) -> Ids:
    """Map each 64-bit id to a block. The hash cannot overflow and gives the same result in Spark and NumPy."""
    return (ids % _PRIME + _PRIME) * _MULTIPLIER % _PRIME % blocks


def argsort_by_block(block_ids: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``block_ids``."""
    return np.argsort(
        block_ids.astype(np.min_scalar_type(block_ids.max(initial=0))), kind="stable"
    )


def find_indices(ids: pa.ChunkedArray, wanted: np.ndarray) -> np.ndarray:
    """Return the index of each ``wanted`` id in ``ids``, which must be unique."""
    return pd.Index(ids.to_numpy()).get_indexer(wanted)


def pack_rows(
    rows: pa.Table, target_blocks: np.ndarray, row_indices: np.ndarray | None = None
) -> pa.Table:
    """Serialize all rows, or those at ``row_indices``, into a ``PARCELS`` table grouped by ``target_blocks``."""
    order, sizes = argsort_by_block(target_blocks), np.bincount(target_blocks)
    order, offsets = (
        order if row_indices is None else row_indices[order]
    ), lengths_to_offsets(sizes)
    max_rows = max(_PARCEL_BYTES * len(rows) // max(rows.nbytes, 1), 1)

    def serialize_blocks() -> Iterator[dict]:
        for block in np.flatnonzero(sizes):
            indices = order[offsets[block] : offsets[block + 1]]
            for start in range(0, len(indices), max_rows):
                with pa.ipc.new_stream(
                    sink := pa.BufferOutputStream(), rows.schema
                ) as writer:
                    writer.write(rows.take(indices[start : start + max_rows]))
                yield {"block": block, "parcel": sink.getvalue().to_pybytes()}

    batches = [
        pa.RecordBatch.from_pylist(chunk, _PARCEL_FIELDS)
        for chunk in batched(serialize_blocks(), _PARCELS_PER_BATCH)
    ]
    return pa.Table.from_batches(batches, _PARCEL_FIELDS)


def unpack_rows(packed_rows: pa.Table, fields: pa.Schema | None = None) -> pa.Table:
    """Deserialize packed rows into one table. The ``fields`` schema is required if the input may be empty."""
    tables = [
        pa.ipc.open_stream(payload.as_buffer()).read_all()
        for payload in packed_rows["parcel"]
    ]
    return pa.concat_tables(tables).combine_chunks() if tables else fields.empty_table()


def pack_nodes(nodes: DataFrame, blocks: int) -> DataFrame:
    """Serialize rows into a ``PARCELS`` DataFrame, assigning them to blocks by the hash of ``node``."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pack_rows(
                pa.table(batch), hash_to_block(batch["node"].to_numpy(), blocks)
            ).to_batches()

    return nodes.mapInArrow(pack_partition, PARCELS)


def cogroup_blocks(
    left: DataFrame,
    right: DataFrame,
    step: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str = PARCELS,
) -> DataFrame:
    """Cogroup two DataFrames by ``block`` and apply ``step`` to each pair of groups."""
    # Rename the key to avoid an ambiguous column reference when one DataFrame derives from the other.
    right = right.withColumnRenamed("block", "address")
    return (
        left.groupBy("block")
        .cogroup(right.groupBy("address"))
        .applyInArrow(step, schema)
    )


def process_requests(
    nodes: DataFrame,
    requests: DataFrame,
    handler: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Apply ``handler`` to each block's unpacked nodes and requests, and return its packed responses.

    ``nodes`` is the output of ``pack_nodes``. Blocks with no requests are skipped.
    """

    def process_block(packed_nodes: pa.Table, packed_requests: pa.Table) -> pa.Table:
        return (
            handler(unpack_rows(packed_nodes), unpack_rows(packed_requests))
            if len(packed_requests)
            else _PARCEL_FIELDS.empty_table()
        )

    return cogroup_blocks(nodes, requests, process_block)


def with_wanted_nodes(
    rows: DataFrame,
    nodes: DataFrame,
    blocks: int,
    step: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Apply ``step`` to each ``block`` of rows and the nodes in their ``wanted`` lists, and return its packed output.

    ``nodes`` is the output of ``pack_nodes``. Requests are deduplicated per block, so a frequently requested node
    does not become a hot join key.
    """

    def build_requests(group: pa.Table) -> pa.Table:
        wanted = np.sort(pd.unique(from_lists(group["wanted"])[0]))
        requests = pa.table(
            {"node": wanted, "asker": pa.repeat(group["asker"][0], len(wanted))}
        )
        return pack_rows(requests, hash_to_block(wanted, blocks))

    def lookup_nodes(local_nodes: pa.Table, block_requests: pa.Table) -> pa.Table:
        return pack_rows(
            local_nodes,
            block_requests["asker"].to_numpy(),
            find_indices(local_nodes["node"], block_requests["node"].to_numpy()),
        )

    requests = (
        rows.selectExpr("block as asker", "wanted")
        .groupBy("asker")
        .applyInArrow(build_requests, PARCELS)
    )
    return cogroup_blocks(
        rows,
        process_requests(nodes, requests, lookup_nodes),
        lambda group, responses: step(group, unpack_rows(responses)),
    )
