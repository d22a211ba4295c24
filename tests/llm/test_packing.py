import zlib
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarterbook.llm.jobs import pack_sequences
from quarterbook.llm.packing import balance, fit_windows, pack_documents
from tests.helpers import get_physical_plan, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    encode_with_reference_tokenizer,
    generate_text,
    unpack_ids,
)


def test_differencing_method_matches_textbook_partitions():
    assert sorted(load for load, _ in balance([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted(load for load, _ in balance([8, 7, 6, 5, 4], 3)) == [8, 11, 11]


@given(st.lists(st.integers(1, 50), max_size=60), st.integers(1, 9))
@settings(deadline=None)
def test_balance_assigns_each_item_once_and_loads_differ_by_at_most_the_longest_item(
    lengths, num_windows
):
    windows = balance(lengths, num_windows)
    assert sorted(item for _, items in windows for item in items) == list(
        range(len(lengths))
    )
    loads = [
        load for load, items in windows if load == sum(lengths[item] for item in items)
    ]
    assert len(loads) == min(num_windows, len(lengths))
    assert not lengths or max(loads) - min(loads) <= max(lengths)


def test_window_count_increases_until_no_window_exceeds_capacity():
    assert len(fit_windows([6, 6, 6], capacity=10, max_padding=0.5)) == 3
    assert fit_windows([6] * 30, capacity=10, max_padding=0.01) is None


def test_edge_case_rows_are_packed_losslessly_without_a_shuffle(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(1, 5000)),
        (21, "same"),
        (21, "same"),
        (None, "no id"),
    ]
    packed_df = pack_documents(
        create_df(spark, rows).withColumns({"ids": F.lit(1), "pieces": F.lit(2)}),
        capacity=64,
    )
    assert "Exchange" not in get_physical_plan(packed_df)
    sequences, actual = packed_df.collect(), []
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        ids, offset = unpack_ids(sequence.ids), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            indexed_tokens = enumerate(ids[offset : offset + piece.length], piece.start)
            actual += [
                (piece.doc_id, piece.doc_tokens, position, token)
                for position, token in indexed_tokens
            ]
            offset += piece.length
        assert offset == len(ids) == sequence.n_tokens <= 64
        assert sequence.padded_length == (offset if offset.bit_count() == 1 else 64)
    documents = [
        (doc_id, encode_with_reference_tokenizer(text) + [1]) for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(ids), position, token)
        for doc_id, ids in documents
        for position, token in enumerate(ids)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_documents_just_over_half_a_window_are_split_rather_than_padded(spark):
    sequences = pack_documents(
        create_df(spark, enumerate(["a " * 32] * 300), partitions=1), capacity=64
    ).collect()
    assert 300 * 33 / (64 * len(sequences)) > 0.98


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(create_df(spark, [])).collect() == []


def test_job_reports_the_checksum_of_every_piece(spark, generated_dir):
    ids_by_doc = {
        row["doc_id"]: encode_with_reference_tokenizer(row["text"]) + [1]
        for row in read_table_rows(generated_dir, "documents")
    }
    sequence_lengths = defaultdict(int)
    for piece in pack_sequences(spark, generated_dir).collect():
        piece_tokens = ids_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(
            b"".join(token.to_bytes(4, "little") for token in piece_tokens)
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 2048
    assert (
        sum(map(len, ids_by_doc.values()))
        == sum(sequence_lengths.values())
        > 0.99 * 2048 * len(sequence_lengths)
    )
