import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarterbook.distributed.workspace import materialize
from quarterbook.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.corpus import create_df, encode_with_reference_tokenizer, generate_text


def write_corpus(spark, folder, **tables) -> str:
    for name, rows in tables.items():
        create_df(spark, rows, SCHEMAS[name], 1).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


@pytest.fixture
def texts():
    footer = "\n".join(generate_text(seed, 12) for seed in (90, 91, 92))
    return {
        **{doc_id: generate_text(doc_id, 80) for doc_id in range(12)},
        **{
            doc_id: generate_text(doc_id, 80).upper().replace(" ", "!! ")
            for doc_id in range(20, 28)
        },
        30: generate_text(30, 60) + "\n" + footer,
        31: generate_text(31, 60) + "\n" + footer,
        32: footer,
        40: generate_text(3, 80) + " more",
        50: generate_text(50, 70) + " " + generate_text(99, 20),
        60: generate_text(60, 120_000),
    }


def test_each_stage_drops_expected_docs_and_preserves_edge_case_rows_and_extra_columns(
    spark, tmp_path, texts
):
    rows = [(doc_id, text, None, "web", len(text)) for doc_id, text in texts.items()]
    rows += [
        rows[0],
        (None, generate_text(70, 80), "en", None, None),
        (71, None, None, None, None),
        (72, "", "en", "web", 0),
    ]
    labels = [(doc_id, int(doc_id < 20), 0) for doc_id in range(22)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=rows,
        labels=labels,
        benchmark=[(1, generate_text(99, 20))],
    )
    conflicting_columns = dict.fromkeys(
        ["score", "rest", "n_removed", "component_id", "contaminated", "a.b"],
        F.lit("mine"),
    )
    docs = read_corpus_table(spark, data_dir, "documents").withColumns(
        conflicting_columns
    )
    expected_dtypes, expected_ids = docs.dtypes, [row[0] for row in rows]

    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [range(20, 28), [32], [40], [50]]
    ):
        docs, expected_ids = materialize(stage(spark, docs, data_dir)), [
            doc_id for doc_id in expected_ids if doc_id not in removed_ids
        ]
        output_rows = docs.collect()
        assert docs.dtypes == expected_dtypes and {
            value for row in output_rows for value in row[5:]
        } == {"mine"}
        assert sorted((row.doc_id for row in output_rows), key=str) == sorted(
            expected_ids, key=str
        )
    assert [(row.text, row.n_chars) for row in output_rows if row.doc_id == 31] == [
        (generate_text(31, 60), len(generate_text(31, 60)))
    ]

    sequences = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert {doc_id for sequence in sequences for doc_id in sequence.doc_ids} == set(
        expected_ids
    )
    assert sum(sequence.n_tokens for sequence in sequences) == sum(
        len(encode_with_reference_tokenizer(row.text)) + 1 for row in output_rows
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, documents=[], labels=[], benchmark=[])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
