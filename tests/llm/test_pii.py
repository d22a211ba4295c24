"""All names, numbers and addresses in this file are synthetic test data."""

import hashlib
import re
import time

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarterbook.llm.boosting import calibrate, fit_trees, sigmoid
from quarterbook.llm.jobs import locate_personal_data
from quarterbook.llm.pii import fit_pii_model, redact_personal_data
from quarterbook.llm.pii_examples import generate_synthetic_examples
from quarterbook.llm.pii_spans import (
    PREFILTER_PATTERN,
    find_candidate_spans,
    find_rule_spans,
)
from tests.helpers import get_physical_plan, read_table_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a@.-+ (é:1",
    "b.c",
    "0255",
    "256",
    "1.2.",
    "4111",
    "1111 1111",
    "+49 ",
    " at ",
    "[at]",
    " dot ",
    "(dot) ",
]


def find_pii_spans_reference(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in reversed(re.findall("[0-9]", match[0]))]
            luhn_sum = sum(digits[::2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or kind == "ip"
                and max(map(int, match[0].split("."))) <= 255
                or kind == "card"
                and 16 <= len(digits) <= 19
                and luhn_sum % 10 == 0
                or kind == "phone"
                and 8 <= len(digits) <= 15
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(
        generate_synthetic_examples(
            create_df(spark, enumerate(generate_text(seed, 50) for seed in range(20)))
        )
    )


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
@settings(deadline=None, max_examples=1500)
def test_rules_match_reference_patterns_and_prefilter_has_no_false_negatives(text):
    assert find_rule_spans(text) == list(find_pii_spans_reference(text))
    if find_rule_spans(text) or any(find_candidate_spans(text)):
        assert pc.match_substring_regex(
            pa.scalar(text.encode()), PREFILTER_PATTERN
        ).as_py()


def test_long_repetitive_inputs_are_scanned_in_linear_time():
    start_time = time.process_time()
    for text in (
        "a" * 300_000 + "@",
        "7" * 300_000,
        "+1" + " " * 300_000,
        "0" * 300_000 + "1.2.3.4",
        "a:" * 150_000,
    ):
        assert len(find_rule_spans(text)) + len(list(find_candidate_spans(text))) <= 1
    assert time.process_time() - start_time < 10


def test_trees_learn_feature_interaction_and_calibration_recovers_coefficients():
    rng = np.random.default_rng(0)
    features = rng.integers(10, size=(4000, 4)).astype(np.uint8)
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 6)
    assert (
        (fit_trees(features[:3000], labels[:3000]).margins(features[3000:]) > 0)
        == labels[3000:]
    ).all()
    margins = rng.normal(0, 4, 50_000)
    assert calibrate(
        margins, rng.random(50_000) < sigmoid(margins / 2 - 1)
    ) == pytest.approx((0.5, -1), abs=0.05)


def test_model_has_high_recall_and_precision_on_held_out_examples(spark, model):
    examples_df = generate_synthetic_examples(
        create_df(spark, [(1, generate_text(77, 500))]), count=1500
    ).withColumnRenamed("spans", "truth")
    rows = redact_personal_data(examples_df, model).collect()
    expected = {(row.text, *span) for row in rows for span in row.truth}
    detected = {
        (row.text, *span[:3]): span.by_rule for row in rows for span in row.spans
    }
    model_spans = {span for span, by_rule in detected.items() if not by_rule}
    assert len(expected & detected.keys()) > 0.9 * len(expected) and len(
        model_spans & expected
    ) > 0.95 * len(model_spans)


def test_model_redacts_pii_missed_by_rules_and_preserves_other_numbers(spark, model):
    expected = {
        "🙂 mail kim@example.com or kim [at] example [dot] org": "🙂 mail <EMAIL> or <EMAIL>",
        "call (212) 555-0147 today": "call <PHONE> today",
        "so +1 (212) 555-0147 4111111111111111 it is": "so <PHONE> <CARD> it is",
        "account DE89 3704 0044 0532 0130 00 please": "account <IBAN> please",
        "on 2024-03-15, order 58213377 came to 1 250 000": "on 2024-03-15, order 58213377 came to 1 250 000",
        generate_text(0, 200_000) + " 10.0.0.1": generate_text(0, 200_000) + " <IP>",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs_df = create_df(
        spark, [(None, text) for text in [*expected, *expected]]
    ).withColumn("spans", F.lit(1))
    redacted_df = redact_personal_data(docs_df, model)
    assert "Exchange" not in get_physical_plan(redacted_df)
    assert [row.redacted for row in redacted_df.collect()] == [*expected.values()] * 2


def test_model_fitted_on_empty_corpus_falls_back_to_rules(spark):
    untrained_model = fit_pii_model(generate_synthetic_examples(create_df(spark, [])))
    assert redact_personal_data(create_df(spark, []), untrained_model).collect() == []
    [row] = redact_personal_data(
        create_df(spark, [(1, "1.2.3.4@b.c (212) 555-0147")]), untrained_model
    ).collect()
    assert [span[:3] for span in row.spans] == [("email", 0, 11), ("ip", 0, 7)]
    assert row.redacted == "<EMAIL> (212) 555-0147"


def test_job_hashes_rule_spans_and_finds_no_pii_in_clean_documents(
    spark, generated_dir
):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(generated_dir, "documents")
    }
    rows = locate_personal_data(spark, generated_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = [
            ":".join(map(str, span))
            for span in find_pii_spans_reference(texts[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert set(spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", texts[row.doc_id])
