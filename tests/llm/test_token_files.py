import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from quarterbook.llm.jobs import export_token_ids
from quarterbook.llm.range_coder import decode, encode
from quarterbook.llm.token_files import read_token_files, write_token_files
from tests.helpers import assert_same_rows, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    encode_with_reference_tokenizer,
    generate_text,
    unpack_ids,
)


def bits_per_symbol(symbols, alphabet_size: int) -> float:
    words, word_counts = encode(np.array(symbols), alphabet_size)
    assert decode(words, word_counts, len(symbols), alphabet_size).tolist() == list(
        symbols
    )
    return 32 * len(words) / len(symbols)


@given(st.lists(st.integers(0, 6), min_size=1, max_size=80))
@settings(deadline=None, max_examples=50)
def test_range_coder_round_trip(symbols):
    bits_per_symbol(symbols, max(symbols) + 1)


@pytest.mark.parametrize("alphabet_size", [2, 300, 200_000])
def test_random_symbols_encode_close_to_entropy_bound(alphabet_size):
    symbols = np.random.default_rng(0).integers(alphabet_size, size=300_001)
    assert bits_per_symbol(symbols, alphabet_size) < np.log2(alphabet_size) + 0.7


def test_range_coder_uses_every_context_order():
    rng = np.random.default_rng(1)
    assert bits_per_symbol(np.minimum(rng.geometric(0.5, 100_000), 255), 256) < 2.4
    # Lanes only benefit from shared statistics when out of phase, so use a period that does not divide the lane length.
    assert bits_per_symbol(np.tile(rng.permutation(251), 400), 251) < 0.5
    # The next symbol is predictable from an order-2 context, but not from an order-1 context.
    pairs = [
        symbol
        for low in range(16)
        for high in range(low + 1, 16)
        for symbol in (low, high)
    ]
    assert bits_per_symbol(np.tile(pairs, 400), 16) < 0.8


def test_token_files_store_all_rows_sorted_by_doc_id(spark, tmp_path, many_partitions):
    rows = [
        (-3 * i, text)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(seed, 200) for seed in range(30))]
        )
    ]
    rows += [
        (2**63 - 1, generate_text(99, 110_000)),
        (5, "twice"),
        (5, "twice"),
        (None, "no id"),
    ]
    output_dir = str(tmp_path / "token files")
    index = write_token_files(
        create_df(spark, rows).withColumn("tie", F.lit(0)), output_dir, block_ids=500
    ).collect()
    assert 1 < len({block.file for block in index}) < len(index)

    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = encode_with_reference_tokenizer(text) + [2]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    stored = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert [(*row[:3], unpack_ids(row.ids)) for row in stored] == expected


def test_rejects_corrupt_block_and_refuses_to_overwrite_existing_output(
    spark, tmp_path
):
    docs_df = create_df(spark, [(1, generate_text(0, 100))])
    write_token_files(docs_df, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path))
    [file] = tmp_path.glob("*.tok")
    # Flip one bit to corrupt the block.
    file.write_bytes(file.read_bytes()[:-1] + bytes([file.read_bytes()[-1] ^ 1]))
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(create_df(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_job_reports_offsets_and_checksums(spark, test_data):
    data_dir = str(test_data / "sf0.001")
    expected = []
    start = 0
    for row in sorted(
        read_table_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(encode_with_reference_tokenizer(row["text"]) + [2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(export_token_ids(spark, data_dir), expected)
