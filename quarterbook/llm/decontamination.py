"""Detect benchmark contamination in documents using word-level Wu-Manber multi-pattern search."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.distributed.workspace import materialize
from quarterbook.llm.arrays import lengths_to_offsets, concat_ranges, to_lists
from quarterbook.llm.batches import with_text_columns
from quarterbook.llm.words import ASCII_NON_ALPHANUMERIC, find_words, extract_word_bytes

_HIT_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<bigint>"
_MULTIPLIER = np.uint32(2654435761)

# Number of words each cursor scans. All cursors in a slice of texts advance together in one vectorized operation.
_WORDS_PER_CURSOR = 128


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_percent: int = 5,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The patterns are an item's
    word n-grams of length ``ngram_size``, or the whole item if it is shorter. The new columns, which replace any with
    the same name, are ``n_words``, ``hit_words`` (zero-based positions of the words covered by any match),
    ``item_ids`` (matched items, in ascending order), ``n_hit``, and ``contaminated`` (true if at least one word and
    at least ``min_percent`` percent of all words are matched).

    The documents are not shuffled. The search tables are broadcast, so a benchmark larger than ``shard_bytes`` is
    hash-partitioned into shards of about that size, and the documents are searched once per shard.

    Null and empty texts have no words, and such items match nothing. Each row of ``docs`` is evaluated independently.
    Items with identical text are all reported. ``item_ids`` is deduplicated and omits nulls, although an item with a
    null ``item_id`` still produces matches.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").distinct()
    [(total_bytes,)] = items.agg(
        F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + 16)
    ).collect()
    n_shards = max(math.ceil((total_bytes or 0) / shard_bytes), 1)
    prev_hits_col = "_" * max(map(len, docs.columns)) + "hits"
    for shard in range(n_shards):
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        ).toArrow()
        search = partial(
            _search_texts,
            docs.sparkSession.sparkContext.broadcast(
                _build_search_tables(shard_items, ngram_size)
            ),
        )
        if shard == 0:
            docs = with_text_columns(docs, _HIT_SCHEMA, search)
            continue
        docs = materialize(
            docs.withColumn(prev_hits_col, F.struct("hit_words", "item_ids")).drop(
                "hit_words", "item_ids"
            )
        )
        merged = {
            name: F.sort_array(F.array_union(name, F.col(prev_hits_col)[name]))
            for name in ("hit_words", "item_ids")
        }
        docs = (
            with_text_columns(docs, _HIT_SCHEMA, search)
            .withColumns(merged)
            .drop(prev_hits_col)
        )
    n_hit = F.size("hit_words").cast("bigint")
    return docs.withColumns(
        {
            "n_hit": n_hit,
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= min_percent * F.col("n_words")),
        }
    )


def _build_search_tables(
    items: pa.Table, ngram_size: int
) -> tuple[pa.Array, list[dict]]:
    """Build the benchmark vocabulary and one search table per pattern length.

    Separate tables keep short items from reducing the shifts of longer patterns.
    A word's symbol is its vocabulary index plus one; out-of-vocabulary words map to 0.
    """
    words = find_words(
        items["text"].combine_chunks(), ASCII_NON_ALPHANUMERIC, lower=True
    )
    encoded = extract_word_bytes(words).dictionary_encode()
    symbols = encoded.indices.to_numpy().astype(np.uint32) + 1
    word_counts = np.diff(words.offsets)
    lengths = np.minimum(word_counts, ngram_size)
    tables = []
    for length in np.unique(lengths[lengths > 0]):
        item_indices = np.flatnonzero(lengths == length)
        ngram_counts = word_counts[item_indices] - length + 1
        patterns = np.lib.stride_tricks.sliding_window_view(symbols, length)[
            concat_ranges(words.offsets[item_indices], ngram_counts)
        ]
        tables.append(
            _build_pattern_table(
                patterns,
                items["item_id"]
                .take(np.repeat(item_indices, ngram_counts))
                .combine_chunks(),
            )
        )
    return encoded.dictionary, tables


def _build_pattern_table(patterns: np.ndarray, item_ids: pa.Array) -> dict:
    """Build the shift table and suffix buckets for equal-length patterns, given the item id of each pattern."""
    length = patterns.shape[1]
    block_size = min(3, (length + 1) // 2)
    hash_bits = max(len(patterns).bit_length() + 4, 18)
    suffix_hashes = _block_hashes(patterns[:, length - block_size :].T, hash_bits)
    order = np.lexsort([*patterns.T[::-1], suffix_hashes])
    patterns = patterns[order]
    suffix_hashes = suffix_hashes[order]
    item_ids = item_ids.take(order)
    unique_indices = np.flatnonzero(
        np.append(True, (patterns[1:] != patterns[:-1]).any(axis=1))
    )
    patterns = patterns[unique_indices]
    suffix_hashes = suffix_hashes[unique_indices]

    # A block's shift is its minimum distance in words from the end of any pattern, which is safe to skip.
    shifts = np.full(1 << hash_bits, min(length - block_size + 1, 255), np.uint8)
    for end in range(block_size, length + 1):
        shifts[_block_hashes(patterns[:, end - block_size : end].T, hash_bits)] = min(
            length - end, 255
        )
    return {
        "block": block_size,
        "bits": hash_bits,
        "shifts": shifts,
        "patterns": patterns,
        "bucket_keys": _bucket_keys(suffix_hashes, patterns[:, 0]),
        "item_offsets": np.append(unique_indices, len(item_ids)),
        "item_ids": item_ids,
    }


def _block_hashes(block: np.ndarray | list[np.ndarray], hash_bits: int) -> np.ndarray:
    hashes = np.uint32(0)
    for symbols in block:
        hashes = (hashes + symbols) * _MULTIPLIER
    return hashes >> (32 - hash_bits)


def _bucket_keys(suffix_hashes: np.ndarray, first_symbols: np.ndarray) -> np.ndarray:
    """Build sort keys that bucket patterns by suffix hash, then by first word to prune most of a bucket."""
    return suffix_hashes.astype(np.uint64) << 32 | first_symbols


def _find_occurrences(
    symbols: np.ndarray, table: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and pattern index of every match of the table's patterns."""
    length = table["patterns"].shape[1]

    def hash_suffixes(ends):
        return _block_hashes(
            [symbols[ends - offset] for offset in range(table["block"], 0, -1)],
            table["bits"],
        )

    cursors = np.arange(length, len(symbols) + 1, _WORDS_PER_CURSOR)
    limits = np.minimum(cursors + _WORDS_PER_CURSOR, len(symbols) + 1)
    candidate_ends = [cursors[:0]]
    while len(cursors):
        shifts = table["shifts"][hash_suffixes(cursors)]
        candidate_ends.append(cursors[shifts == 0])
        cursors = cursors + np.maximum(shifts, 1)
        cursors, limits = cursors[cursors < limits], limits[cursors < limits]

    starts = np.concatenate(candidate_ends) - length
    keys = _bucket_keys(hash_suffixes(starts + length), symbols[starts])
    pattern_indices, bucket_ends = (
        np.searchsorted(table["bucket_keys"], keys, side) for side in ("left", "right")
    )
    matched_patterns = np.full(len(starts), -1)
    pending = np.flatnonzero(pattern_indices < bucket_ends)
    while len(pending):
        is_match = (
            symbols[starts[pending, None] + np.arange(length)]
            == table["patterns"][pattern_indices[pending]]
        ).all(axis=1)
        matched_patterns[pending[is_match]] = pattern_indices[pending[is_match]]
        pattern_indices[pending] += 1
        pending = pending[~is_match & (pattern_indices[pending] < bucket_ends[pending])]
    return starts[matched_patterns >= 0], matched_patterns[matched_patterns >= 0]


def _search_texts(
    shared: Broadcast, texts: pa.Array
) -> tuple[np.ndarray, pa.Array, list[list[int]]]:
    vocabulary, tables = shared.value
    words = find_words(texts, ASCII_NON_ALPHANUMERIC, lower=True)
    symbols = (
        pc.index_in(extract_word_bytes(words), vocabulary).fill_null(-1).to_numpy() + 1
    ).astype(np.uint32)
    is_hit = np.zeros(len(symbols), bool)
    item_ids = [set() for _ in range(len(texts))]
    for table in tables:
        length = table["patterns"].shape[1]
        starts, pattern_indices = _find_occurrences(symbols, table)
        rows = np.searchsorted(words.offsets, starts, "right") - 1
        within_one_text = starts + length <= words.offsets[rows + 1]
        for offset in range(length):
            is_hit[starts[within_one_text] + offset] = True
        for row, pattern_index in set(
            zip(
                rows[within_one_text].tolist(),
                pattern_indices[within_one_text].tolist(),
            )
        ):
            start, end = table["item_offsets"][pattern_index : pattern_index + 2]
            item_ids[row].update(table["item_ids"][start:end].to_pylist())
    hits = np.flatnonzero(is_hit)
    hit_counts = np.diff(np.searchsorted(hits, words.offsets))
    hit_positions = (hits - np.repeat(words.offsets[:-1], hit_counts)).astype(np.int32)
    return (
        np.diff(words.offsets),
        to_lists(hit_positions, lengths_to_offsets(hit_counts)),
        [sorted(ids - {None}) for ids in item_ids],
    )
