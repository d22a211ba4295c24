"""PII detection using high-recall candidates, boosted trees on their format and context, and calibrated thresholds."""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.batches import with_text_columns
from quarterbook.llm.boosting import BoostedTrees, calibrate, fit_trees, sigmoid
from quarterbook.llm.pii_spans import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    find_rule_spans,
    build_feature_matrix,
)

_SPANS_SCHEMA = "spans array<struct<kind: string, start: int, end: int, by_rule: boolean, probability: double>>"
_CANDIDATE_BATCH_SIZE = 4096


class PiiModel(NamedTuple):
    """Boosted trees, their calibration coefficients, and the redaction probability threshold for each PII kind."""

    trees: BoostedTrees | None
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability that each candidate exactly matches one PII entity."""
        return sigmoid(self.slope * self.trees.margins(features) + self.intercept)


def fit_pii_model(
    examples: DataFrame, min_precision: float = 0.98, max_candidates: int = 30_000
) -> PiiModel:
    """Train a candidate classifier on ``text`` labelled with ground-truth ``spans`` (``kind``, ``start``, ``end``).

    Executors generate candidates and extract features. At most ``max_candidates``, sampled by hash, are collected to
    the driver. Candidates from 75% of the texts train the trees. The rest are held out to calibrate them and to select
    each kind's lowest threshold, starting at 0.5, that reaches ``min_precision``. A kind with no such threshold, for
    example when there is no training data, is detected by rules only.
    """

    def featurize_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for example in batch.to_pylist():
                spans = list(find_candidate_spans(example["text"]))
                true_spans = {
                    (span["kind"], span["start"], span["end"])
                    for span in example["spans"] or ()
                    if span
                }
                for span, features in zip(
                    spans, build_feature_matrix(example["text"], spans)
                ):
                    label = span in true_spans
                    rows.append(
                        {
                            "hash": example["hash"],
                            "kind": span.kind,
                            "row": features.tobytes(),
                            "label": label,
                        }
                    )
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    texts = examples.where(F.col("text").isNotNull()).select(
        "text", "spans", F.xxhash64("text").alias("hash")
    )
    featurized = texts.mapInArrow(
        featurize_candidates, "hash bigint, kind string, row binary, label boolean"
    )
    candidates = (
        featurized.orderBy("hash", "row", "label").limit(max_candidates).toArrow()
    )
    if not len(candidates):
        return PiiModel(None, 1.0, 0.0, {})

    feature_matrix = np.frombuffer(
        b"".join(candidates["row"].to_pylist()), np.uint8
    ).reshape(len(candidates), -1)
    labels = candidates["label"].to_numpy()
    kinds = candidates["kind"].to_numpy()
    held_out = candidates["hash"].to_numpy() % 4 == 0
    trees = fit_trees(feature_matrix[~held_out], labels[~held_out])
    model = PiiModel(
        trees, *calibrate(trees.margins(feature_matrix[held_out]), labels[held_out]), {}
    )
    for kind in KINDS:
        kind_mask = held_out & (kinds == kind)
        probabilities = model.probabilities(feature_matrix[kind_mask])
        kind_labels = labels[kind_mask]
        for threshold in np.arange(50, 100) / 100:
            accepted_labels = kind_labels[probabilities >= threshold]
            if len(accepted_labels) and accepted_labels.mean() >= min_precision:
                model.thresholds[kind] = float(threshold)
                break
    return model


def redact_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add the PII ``spans`` found in each full ``text``, and a ``redacted`` copy with each replaced by ``<KIND>``.

    Rules match plain emails, IPv4 addresses, card numbers of 16 to 19 digits and phone numbers with a leading plus;
    these spans are flagged ``by_rule`` and always kept. The model adds candidates that reach their kind's threshold,
    in descending probability, unless they overlap a selected span. Span offsets are in code points with an exclusive
    ``end``. Spans are sorted by kind in ``KINDS`` order, then by ``start``. No shuffle is required.

    Null or empty text has no spans and is left unchanged. Probability ties are broken by the longer span, then the
    earlier one. Rows are processed independently. Existing ``spans`` and ``redacted`` columns are overwritten.
    """

    def annotate(texts: pa.Array) -> tuple[list, list]:
        spans = [[]] * len(texts)
        redacted = [None] * len(texts)
        text_bytes = texts.cast(pa.binary())
        for row in np.flatnonzero(
            pc.match_substring_regex(text_bytes, PREFILTER_PATTERN)
        ).tolist():
            text = text_bytes[row].as_py().decode(errors="replace")
            spans[row] = _find_spans(text, model)
            redacted[row] = _redact(text, spans[row]) if spans[row] else None
        return spans, redacted

    annotated = with_text_columns(docs, f"{_SPANS_SCHEMA}, redacted string", annotate)
    return annotated.withColumn("redacted", F.coalesce("redacted", "text"))


def _find_spans(text: str, model: PiiModel) -> list[tuple[str, int, int, bool, float]]:
    selected, covered = [], bytearray(len(text))

    def add_span(span: Span, by_rule: bool, probability: float) -> None:
        selected.append((*span, by_rule, probability))
        covered[span.start : span.end] = b"\1" * (span.end - span.start)

    def has_no_overlap(span: Span) -> bool:
        return covered.find(1, span.start, span.end) < 0

    for span in find_rule_spans(text):
        add_span(span, True, 1.0)
    candidates = (
        span
        for span in find_candidate_spans(text)
        if span.kind in model.thresholds and has_no_overlap(span)
    )
    detections = []
    for spans in batched(candidates, _CANDIDATE_BATCH_SIZE):
        scored = zip(
            model.probabilities(build_feature_matrix(text, spans)).tolist(), spans
        )
        detections += [
            (probability, span)
            for probability, span in scored
            if probability >= model.thresholds[span.kind]
        ]
    for probability, span in sorted(
        detections,
        key=lambda pair: (-pair[0], pair[1].start - pair[1].end, pair[1].start),
    ):
        if has_no_overlap(span):
            add_span(span, False, probability)
    return sorted(selected, key=lambda span: (KINDS.index(span[0]), span[1]))


def _redact(text: str, spans: list[tuple]) -> str:
    """Replace spans with ``<KIND>``. Overlapping spans from different rules are merged and use the first one's kind."""
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
