"""Pack documents into training sequences using Karmarkar-Karp multiway differencing."""

import math
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quarterbook.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_binaries,
    to_lists,
)
from quarterbook.llm.batches import map_batches
from quarterbook.llm.tokens import TokenizedDocuments, broadcast_tokenizer, tokenize

SEQUENCE_SCHEMA = """
    sequence_id bigint, n_tokens bigint, padded_length bigint, ids binary,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"""

# Approximate number of context windows that a task packs at a time. This bounds memory use while keeping the rounding
# overhead (at most one extra window per group) small.
WINDOWS_PER_GROUP = 1024


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    eos_token_id: int = 1,
    max_padding: float = 0.005,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, one per row. Every token appears exactly once.

    Each ``text`` is tokenized and terminated with ``eos_token_id``. Each full window of a long document becomes a
    sequence. The remainders are bin-packed into windows of nearly equal length, and are split further only if the
    padding fraction of those windows would exceed ``max_padding``. Packing is per partition and needs no shuffle.

    ``ids`` are little-endian unsigned 32-bit integers without padding. ``padded_length`` is the training length:
    ``capacity``, unless ``n_tokens`` is a power of two. Each entry in ``pieces`` describes ``length`` tokens taken
    from ``start`` in a document of ``doc_tokens`` tokens and placed at ``offset`` in the sequence. ``sequence_id`` is
    unique but not consecutive.

    Null or empty text produces only ``eos_token_id``. Rows with a null or duplicate ``doc_id`` are still packed, and
    pieces of equal length keep their input order. Other columns are ignored. Empty input produces no sequences.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 33
        for group in tokenize(
            batches, tokenizer, eos_token_id, WINDOWS_PER_GROUP * capacity
        ):
            sequences = _pack_group(group, capacity, max_padding, next_id)
            next_id += len(sequences)
            yield sequences

    return map_batches(
        docs.selectExpr("cast(doc_id as bigint)", "text"),
        pack_partition,
        SEQUENCE_SCHEMA,
    )


def balance(lengths: Sequence[int], num_windows: int) -> list[tuple[int, list[int]]]:
    """Partition items into at most ``num_windows`` balanced windows, returned as (load, item indices) pairs.

    Each item starts as its own partial partition. The two partitions with the largest difference between maximum and
    minimum load are merged, pairing the heaviest windows of one with the lightest of the other, until one partition
    remains. Empty windows are not stored, so the cost of a merge scales with the smaller partition.
    """
    partitions = [
        (-length, item, length, [(length, [item])])
        for item, length in enumerate(lengths)
    ]
    heapify(partitions)
    while len(partitions) > 1:
        (_, first_item, max_load, larger), (_, _, other_max_load, smaller) = heappop(
            partitions
        ), heappop(partitions)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        max_load = max(max_load, other_max_load)
        # The heaviest windows of each partition pair with the other's empty windows, so only the rest need merging.
        overlap = range(len(larger) + len(smaller) - num_windows)
        ascending = [heappop(larger) for _ in overlap]
        descending = [heappop(smaller) for _ in overlap][::-1]
        for (load, items), (other_load, other_items) in zip(ascending, descending):
            smaller.append((load + other_load, items + other_items))
            max_load = max(max_load, load + other_load)
        for window in smaller:
            heappush(larger, window)
        min_load = larger[0][0] if len(larger) == num_windows else 0
        heappush(partitions, (min_load - max_load, first_item, max_load, larger))
    return partitions[0][3] if partitions else []


def fit_windows(
    lengths: Sequence[int], capacity: int, max_padding: float
) -> list[list[int]] | None:
    """Return the items per window, adding windows until none overflows, or None if that needs too much padding."""
    num_windows = math.ceil(sum(lengths) / capacity)
    max_windows = math.ceil(num_windows / (1 - max_padding))
    while num_windows <= max_windows:
        windows = balance(lengths, num_windows)
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
        if not overflow:
            return [sorted(items) for _, items in windows]
        num_windows += math.ceil(overflow / capacity)
    return None


def _split_ranges(
    starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split ranges into pieces of at most ``max_length`` and return their starts and lengths."""
    counts = -(-lengths // max_length)
    offsets = concat_ranges(np.zeros_like(counts), counts) * max_length
    return np.repeat(starts, counts) + offsets, np.minimum(
        np.repeat(lengths, counts) - offsets, max_length
    )


def _assign_pieces_to_sequences(
    offsets: np.ndarray, capacity: int, max_padding: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the piece starts and lengths in sequence order, and the offsets that group the pieces into sequences."""
    remainders = np.diff(offsets) % capacity
    full_starts, full_lengths = _split_ranges(
        offsets[:-1], np.diff(offsets) - remainders, capacity
    )
    max_length, windows = capacity, None
    while windows is None:
        starts, lengths = _split_ranges(
            offsets[1:] - remainders, remainders, max_length
        )
        windows = fit_windows(lengths.tolist(), capacity, max_padding)
        max_length = max(max_length // 2, 1)
    order = np.array([item for items in windows for item in items], np.int64)
    sizes = np.array([1] * len(full_starts) + [len(items) for items in windows])
    return (
        np.append(full_starts, starts[order]),
        np.append(full_lengths, lengths[order]),
        lengths_to_offsets(sizes),
    )


def _pack_group(
    group: TokenizedDocuments, capacity: int, max_padding: float, first_id: int
) -> pa.RecordBatch:
    starts, lengths, piece_offsets = _assign_pieces_to_sequences(
        group.offsets, capacity, max_padding
    )
    doc_indices = np.searchsorted(group.offsets, starts, "right") - 1
    output_offsets = lengths_to_offsets(lengths)
    id_offsets = output_offsets[piece_offsets]
    n_tokens = np.diff(id_offsets)
    pieces = {
        "doc_id": group.doc_ids.take(doc_indices),
        "start": starts - group.offsets[doc_indices],
        "length": lengths,
        "doc_tokens": np.diff(group.offsets)[doc_indices],
        "offset": output_offsets[:-1] - id_offsets[parent_indices(piece_offsets)],
    }
    ids = np.concatenate(
        [
            group.ids[start:end]
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ]
    )
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(n_tokens)),
            "n_tokens": n_tokens,
            "padded_length": np.where(n_tokens & (n_tokens - 1), capacity, n_tokens),
            "ids": to_binaries(ids, id_offsets),
            "pieces": to_lists(
                pa.record_batch(pieces).to_struct_array(), piece_offsets
            ),
        }
    )
