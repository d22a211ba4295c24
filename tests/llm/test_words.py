import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterbook.llm import batches
from quarterbook.llm.arrays import sort_and_deduplicate_lists
from quarterbook.llm.tokens import Encoder
from quarterbook.llm.words import (
    find_words,
    hash_ngrams,
    hash_words,
    extract_word_bytes,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    encode_with_reference_tokenizer,
    generate_text,
    get_vocabulary_path,
)

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \n\x00é", max_size=40), min_size=1, max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_word_and_ngram_hashes_match_only_for_equal_values(texts):
    expected = [re.findall(rb"[^ \t-\r]+", (text or "").encode()) for text in texts]
    words = find_words(pa.array(texts, pa.string()))
    assert extract_word_bytes(words).to_pylist() == sum(expected, [])

    ngrams = [
        [
            tuple(doc_words[i : i + 3])
            for i in range(max(len(doc_words) - 2, min(len(doc_words), 1)))
        ]
        for doc_words in expected
    ]
    hashes, offsets = hash_ngrams(hash_words(words), words.offsets, 3)
    pairs = set(zip(sum(ngrams, []), hashes.tolist(), strict=True))
    assert len(pairs) == len(set(sum(ngrams, []))) == len(set(hashes.tolist()))
    assert np.diff(sort_and_deduplicate_lists(hashes, offsets)[1]).tolist() == [
        len(set(doc_ngrams)) for doc_ngrams in ngrams
    ]


def test_slices_cover_all_rows_without_splitting_a_text():
    texts = pa.array(
        [None, "a", "b" * (batches.SLICE_BYTES + 1), *[""] * (batches.SLICE_ROWS + 1)]
    )
    assert [
        row_slice.stop - row_slice.start for row_slice in batches.iter_slices(texts)
    ] == [2, 1, batches.SLICE_ROWS, 1]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_under_cache_eviction(name):
    encoder = Encoder(get_vocabulary_path(name).read_text(encoding="utf-8"), slots=256)

    @given(
        st.lists(
            st.text(max_size=30)
            | st.sampled_from(
                [*EDGE_CASE_TEXTS, generate_text(0, 90), generate_text(1, 900)]
            ),
            min_size=1,
        )
    )
    @settings(deadline=None, max_examples=150)
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            encode_with_reference_tokenizer(text, name) for text in texts
        ]

    assert_matches_reference()
