"""Vectorized word splitting and hashing over UTF-8 bytes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quarterbook.llm.arrays import lengths_to_offsets, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words from ``offsets[t]`` to ``offsets[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def find_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> Words:
    """Split texts on ``separators``, which must be ASCII and include the space. ``lower`` only lowercases A-Z."""
    contents = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    # Spaces separate the texts and pad the buffer so an 8-byte read is safe at any position in a word.
    data = b" ".join([b"", *contents, b" " * 8])
    in_word = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    text_starts = lengths_to_offsets(
        np.fromiter(map(len, contents), np.int64, len(contents)) + 1
    )
    return Words(
        data.lower() if lower else data,
        starts,
        ends,
        np.searchsorted(starts, text_starts),
    )


def extract_word_bytes(words: Words) -> pa.Array:
    """Return the words as an Arrow binary array."""
    boundaries = np.append(
        np.column_stack([words.starts, words.ends]).ravel(), len(words.data)
    )
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(words.data)]
    words_and_gaps = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    )
    return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))


def hash_words(words: Words) -> np.ndarray:
    """Compute a 64-bit hash of each full word, processing it in 8-byte chunks."""
    uint64_view = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=(1,))

    def hash_chunks(positions, bytes_left):
        chunks = uint64_view[positions] & _LOW_BYTES.take(bytes_left, mode="clip")
        return mix_bits(chunks + bytes_left.view(np.uint64) * _GAMMA)

    lengths = words.ends - words.starts
    hashes = hash_chunks(words.starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    if len(long_words):
        num_extra = (lengths[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, num_extra)
        offsets = concat_ranges(np.ones_like(num_extra), num_extra) << 3
        extra_hashes = hash_chunks(
            words.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        hashes[long_words] += np.diff(
            extra_hashes.cumsum()[num_extra.cumsum() - 1], prepend=np.uint64(0)
        )
    return hashes


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word n-gram hashes and per-text offsets. A non-empty text under ``size`` words yields one n-gram."""
    counts = np.diff(offsets)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    short_texts = np.flatnonzero((counts > 0) & (counts < size))
    ngrams = hashes.copy()
    short_ngrams = hashes[offsets[short_texts]]
    for position in range(1, size):
        ngrams *= _GAMMA
        ngrams += padded[position : position + len(hashes)]
        short_ngrams = short_ngrams * _GAMMA + padded[
            offsets[short_texts] + position
        ] * (position < counts[short_texts])
    ngrams[offsets[short_texts]] = short_ngrams
    num_ngrams = np.maximum(counts - size + 1, np.minimum(counts, 1))
    return np.delete(
        ngrams, concat_ranges(offsets[:-1] + num_ngrams, counts - num_ngrams)
    ), lengths_to_offsets(num_ngrams)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values so that each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)
