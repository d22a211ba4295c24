import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterbook.llm import quality
from quarterbook.llm.jobs import score_document_quality
from quarterbook.llm.quality import fit_quality_model, score_quality, predict_knn_scores
from tests.helpers import get_physical_plan, read_table_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_blockwise_knn_scores_match_brute_force_with_ties(monkeypatch):
    monkeypatch.setattr(quality, "_EXAMPLES_PER_BLOCK", 16)
    rng = np.random.default_rng(0)
    # Components of +/-0.25 give exactly representable cosine similarities with many ties.
    documents, examples = (
        rng.choice([-0.25, 0.25], (count, 16)).astype(np.float32) for count in (40, 100)
    )
    labels = rng.integers(2, size=100)
    similarities = (documents @ examples.T).astype(float)
    weights = np.where(
        similarities >= np.sort(similarities)[:, [-5]], similarities**8, 0
    )
    expected = (weights @ labels + 1e-4 * (labels.sum() + 1) / 102) / (
        weights.sum(axis=1) + 1e-4
    )
    assert predict_knn_scores(documents, examples, labels, 5) == pytest.approx(expected)


def test_job_has_high_per_class_recall_on_held_out_documents(spark, generated_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(generated_dir, "labels")
    }
    scored = score_document_quality(spark, generated_dir).collect()
    assert len(scored) == len(read_table_rows(generated_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_edge_case_rows_are_scored_and_training_uses_only_valid_labels(spark):
    good_text = generate_text(0, 80)
    bad_text = generate_text(1, 80).upper().replace(" ", "!! ")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, good_text),
        (10, good_text),
        (11, bad_text),
        (12, good_text),
        (None, bad_text),
        (13, generate_text(2, 200_000)),
    ]
    labels = [
        (0, 1),
        (1, 0),
        (10, 1),
        (10, 1),
        (11, 0),
        (12, 0),
        (12, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (99, 0),
    ]
    docs_df = create_df(spark, rows).withColumns(
        {"score": F.lit("x"), "label": F.lit(1), "quality": F.lit(1)}
    )
    model = fit_quality_model(docs_df, create_df(spark, labels, LABELS_SCHEMA))
    assert model.labels.tolist() == [1, 0]
    scored_df = score_quality(docs_df, model)
    assert "Exchange" not in get_physical_plan(scored_df)
    scores = [(row.doc_id, row.score) for row in scored_df.collect()]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    scores = dict(scores)
    assert scores[0] == scores[1] == 0.5 and scores[13] > 0.7 > 0.3 > scores[None]


def test_model_respects_max_examples_and_handles_empty_input(spark):
    docs_df = create_df(
        spark, [(doc_id, generate_text(doc_id, 20)) for doc_id in range(30)]
    )
    labels_df = create_df(spark, [(doc_id, 1) for doc_id in range(300)], LABELS_SCHEMA)
    assert len(fit_quality_model(docs_df, labels_df, max_examples=5).labels) == 5
    untrained_model = fit_quality_model(
        create_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert {row.score for row in score_quality(docs_df, untrained_model).collect()} == {
        0.5
    }
    assert score_quality(create_df(spark, []), untrained_model).collect() == []
