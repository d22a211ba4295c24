"""Tokenize text using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quarterbook.llm.arrays import take_unchecked, lengths_to_offsets, concat_ranges
from quarterbook.llm.batches import iter_slices
from quarterbook.llm.words import Words, find_words, hash_words, extract_word_bytes

ID_TYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Each worker caches words in a hash table with this many slots, and resets it when it is half full.
_WORD_SLOTS = 1 << 22
_MAX_CACHED_IDS = 1 << 23

# The tokenizers library is fastest on texts of about this many words.
_WORDS_PER_CALL = 200

# A tokenizer is assumed to be whitespace- or case-insensitive if it behaves that way on this text.
_PROBE_TEXT = (
    " It's  a Test,\tof 12 WORDS:\r\nÉté \u0301x\v(b)\f... e.g. it's. The end.\n\n"
)

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_PERIOD_OR_COMMA = np.isin(np.arange(256), list(b".,"))


class TokenizedDocuments(NamedTuple):
    """A batch of tokenized documents. The token ids of document ``d`` are ``ids[offsets[d]:offsets[d + 1]]``."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def broadcast_tokenizer(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Broadcast:
    """Broadcast a vocabulary file to the executors. Defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return spark.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )


def tokenize(
    batches: Iterable[pa.RecordBatch],
    broadcast: Broadcast,
    eos_id: int,
    tokens_per_group: int,
) -> Iterator[TokenizedDocuments]:
    """Tokenize each ``text`` in order, append ``eos_id``, and yield groups of about ``tokens_per_group`` tokens."""
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in broadcast.value:
        broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
    group, buffered_tokens = [], 0
    for batch in batches:
        for row_slice in iter_slices(batch["text"], tokens_per_group):
            ids, offsets = broadcast.value["encoder"].encode(batch["text"][row_slice])
            # Copy the document ids, since a slice would keep the batch's text in memory.
            doc_ids = pa.concat_arrays([batch["doc_id"][row_slice]])
            group.append(
                (doc_ids, np.insert(ids, offsets[1:], eos_id), np.diff(offsets) + 1)
            )
            buffered_tokens += len(ids) + len(doc_ids)
            if buffered_tokens >= tokens_per_group:
                yield _flush_group(group)
                buffered_tokens = 0
    if group:
        yield _flush_group(group)


def _flush_group(group: list[tuple]) -> TokenizedDocuments:
    """Concatenate the buffered slices into one batch and clear ``group``."""
    doc_ids, ids, lengths = zip(*group)
    group.clear()
    return TokenizedDocuments(
        pa.concat_arrays(doc_ids),
        np.concatenate(ids),
        lengths_to_offsets(np.concatenate(lengths)),
    )


def _split_words(texts: pa.Array, lower: bool) -> Words:
    """Split texts into words. A trailing period or comma becomes its own word, giving far fewer distinct words."""
    data, starts, ends, offsets = find_words(texts, lower=lower)
    content = np.frombuffer(data, np.uint8)
    punctuated = np.flatnonzero(
        take_unchecked(_IS_PERIOD_OR_COMMA, take_unchecked(content, ends - 1))
    )
    punctuated = punctuated[_IS_LETTER[content[ends[punctuated] - 2]]]
    split_pos = ends[punctuated] - 1
    offsets = offsets + np.searchsorted(punctuated, offsets)
    return Words(
        data,
        np.insert(starts, punctuated + 1, split_pos),
        np.insert(ends, punctuated, split_pos),
        offsets,
    )


class Encoder:
    """Batch encoder that produces the same token ids as the underlying tokenizer, without adding special tokens.

    If the tokenizer ignores whitespace, texts can be encoded word by word. Each distinct word is then tokenized
    once and cached by its 64-bit hash. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str, slots: int = _WORD_SLOTS):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._lower = self._encodes_like_probe([_PROBE_TEXT.encode().lower()])
        self._by_word = self._encodes_like_probe(
            extract_word_bytes(
                _split_words(pa.array([_PROBE_TEXT]), self._lower)
            ).to_pylist()
        )
        self._slots = slots
        self._forget(0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts produce no tokens."""
        if not self._by_word:
            return self._encode_whole(
                texts.cast(pa.binary()).fill_null(b"").to_pylist()
            )
        words = _split_words(texts, self._lower)
        keys = np.maximum(hash_words(words), 1)
        if (
            self._known + len(keys) > len(self._keys) // 2
            or self._used > _MAX_CACHED_IDS
        ):
            self._forget(len(keys))
        slots, misses = self._claim_slots(keys)
        if len(misses):
            bounds = zip(words.starts[misses].tolist(), words.ends[misses].tolist())
            self._learn(
                slots[misses],
                [
                    words.data[start:end].decode(errors="replace")
                    for start, end in bounds
                ],
            )
        entries = take_unchecked(self._entries, slots).astype(np.intp)
        starts = take_unchecked(self._id_offsets, entries)
        lengths = take_unchecked(self._id_offsets[1:], entries) - starts
        return (
            take_unchecked(self._ids, concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _encodes_like_probe(self, parts: list[bytes]) -> bool:
        return np.array_equal(
            self._encode_whole(parts)[0], self._encode_whole([_PROBE_TEXT.encode()])[0]
        )

    def _encode_whole(self, contents: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [content.decode(errors="replace") for content in contents]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        return np.concatenate(ids), lengths_to_offsets(
            np.array([len(part) for part in ids])
        )

    def _forget(self, min_capacity: int) -> None:
        slots = max(self._slots, 2 << min_capacity.bit_length())
        self._keys, self._entries = np.zeros(slots, np.uint64), np.zeros(
            slots, np.int32
        )
        self._id_offsets, self._ids = np.zeros(slots // 2 + 1, np.int32), np.zeros(
            _MAX_CACHED_IDS, ID_TYPE
        )
        self._known = self._used = 0

    def _claim_slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find or insert keys by linear probing. Return their slots and one index into ``keys`` per new key."""
        mask = len(self._keys) - 1
        slots = keys.view(np.int64) & mask
        pending = np.flatnonzero(take_unchecked(self._keys, slots) != keys)
        inserted = [pending[:0]]
        while len(pending):
            probe_slots = slots[pending]
            probe_keys = keys[pending]
            is_empty = self._keys[probe_slots] == 0
            self._keys[probe_slots[is_empty]] = probe_keys[is_empty]
            is_match = self._keys[probe_slots] == probe_keys
            inserted.append(pending[is_empty & is_match])
            pending = pending[~is_match]
            slots[pending] = (slots[pending] + 1) & mask
        inserted = np.concatenate(inserted)
        return slots, inserted[np.unique(slots[inserted], return_index=True)[1]]

    def _learn(self, slots: np.ndarray, words: list[str]) -> None:
        self._entries[slots] = self._known + np.arange(len(words))
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            word_ends = np.cumsum([len(word) + 1 for word in batch]) - 1
            id_ends = self._used + np.searchsorted(
                [start for start, _ in encoding.offsets], word_ends
            )
            if id_ends[-1] > len(self._ids):
                self._ids = np.resize(self._ids, id_ends[-1] * 9 // 8)
            self._ids[self._used : id_ends[-1]] = encoding.ids
            self._id_offsets[self._known + 1 : self._known + len(batch) + 1] = id_ends
            self._known, self._used = self._known + len(batch), int(id_ends[-1])
