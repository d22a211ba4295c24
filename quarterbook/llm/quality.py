"""A k-nearest-neighbours document quality classifier over latent semantic analysis (LSA) vectors."""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.numbering import first_row_per_group
from quarterbook.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    parent_indices,
    sort_and_deduplicate_lists,
    to_lists,
)
from quarterbook.llm.batches import map_batches, iter_slices, with_text_columns
from quarterbook.llm.words import find_words, hash_ngrams, hash_words

# Words, word shapes and shape bigrams are feature-hashed into buckets. Four extra features measure repetition.
_WORD_BITS, _SHAPE_BITS = 10, 9
TERMS = (1 << _WORD_BITS) + (2 << _SHAPE_BITS) + 4

_MULTIPLIER = np.uint32(2654435761)
_EXAMPLES_PER_BLOCK = 2048

# Each neighbour is weighted by its cosine similarity raised to this power, so the closest neighbours dominate.
_SHARPNESS = 8

# A small prior weight, so that a document with no similar examples falls back to the base rate.
_BASE_RATE_WEIGHT = 1e-4


def _byte_class(byte: int) -> int:
    """Map a byte to its class: lowercase, uppercase, digit or non-ASCII. Any other byte maps to itself."""
    groups = ascii_lowercase, ascii_uppercase, digits
    return next(
        (ord(group[0]) for group in groups if chr(byte) in group), min(byte, 128)
    )


_BYTE_CLASSES = np.array([_byte_class(byte) for byte in range(256)], np.uint32)


class QualityModel(NamedTuple):
    """The LSA projection matrix, the training examples as projected unit vectors, and their binary labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8192, dimensions: int = 48
) -> QualityModel:
    """Fit a model on the ``text`` of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    Terms are weighted by inverse document frequency over all ``docs``. Up to ``max_examples`` labelled documents
    are sampled by id hash, and a truncated SVD of their term matrix defines the latent space. The model holds at
    most ``(TERMS + max_examples) * dimensions`` values, regardless of corpus size.

    Null ids, non-binary labels and ids with conflicting labels are excluded from training. Rows sharing an id are
    deduplicated to the text that sorts first, and texts without words are skipped.
    """
    idf = _inverse_document_frequencies(docs)
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
        .where(F.col("label") == F.col("other"))
    )
    matched = lookup_join(
        valid_labels.drop("other"),
        docs.select("doc_id"),
        "doc_id",
        "left_semi",
        even_rows=True,
    )
    sample = matched.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = first_row_per_group(
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"),
        ["doc_id"],
        ["text"],
    )
    features = with_text_columns(
        texts, "terms array<smallint>, weights array<float>", _sparse_terms
    )
    examples = (
        features.where(F.size("terms") > 0).drop("text").toArrow().sort_by("doc_id")
    )

    gram_matrix = np.zeros((TERMS, TERMS), np.float32)
    for terms in _iter_dense_blocks(examples):
        tfidf = _normalize_rows(terms * idf)
        gram_matrix += tfidf.T @ tfidf
    projection = idf[:, None] * _top_eigenspace_basis(gram_matrix, dimensions)
    vectors = [
        _normalize_rows(terms @ projection) for terms in _iter_dense_blocks(examples)
    ]
    return QualityModel(
        projection, np.vstack([projection[:0], *vectors]), examples["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    The model is broadcast, and each full ``text`` is compared with all its examples in blocks, with no shuffle.
    The score is the mean label of the nearest ``neighbours``, weighted by cosine similarity. Examples tied with
    the k-th neighbour are included, so the result does not depend on example order.

    Null or empty texts get the base rate of label 1, which is 0.5 for a model without examples. Rows are scored
    independently. Existing columns with the same names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        projection, vectors, labels = broadcast_model.value
        return [
            predict_knn_scores(
                _normalize_rows(compute_term_weights(texts) @ projection),
                vectors,
                labels,
                neighbours,
            )
        ]

    scored = with_text_columns(docs, "score double", score_batch)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def predict_knn_scores(
    documents: np.ndarray, examples: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the similarity-weighted mean label of each document's nearest examples. Both must be unit vectors."""
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    top_k = np.zeros((len(documents), neighbours), np.float32)
    candidates = []
    for start in range(0, len(examples), _EXAMPLES_PER_BLOCK):
        cosines = documents @ examples[start : start + _EXAMPLES_PER_BLOCK].T
        top_k = np.partition(np.hstack([top_k, cosines]), -neighbours)[:, -neighbours:]
        cutoff = np.maximum(top_k[:, :1], np.finfo(np.float32).tiny)
        rows, columns = np.divmod(np.flatnonzero(cosines >= cutoff), cosines.shape[1])
        candidates.append((rows, cosines[rows, columns], labels[start + columns]))
    total_weight = np.full(len(documents), _BASE_RATE_WEIGHT)
    positive_weight = total_weight * base_rate
    for rows, cosines, candidate_labels in candidates:
        weights = cosines.astype(np.float64) ** _SHARPNESS * (cosines >= top_k[rows, 0])
        total_weight += np.bincount(rows, weights, len(documents))
        positive_weight += np.bincount(rows, weights * candidate_labels, len(documents))
    return positive_weight / total_weight


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return ``TERMS`` features per text: the square root of each term's frequency relative to the word count.

    A word's shape combines the classes of its first, middle and last bytes with its bucketed length. The repetition
    features count words that do and do not repeat the previous word, and duplicate and distinct word trigrams.
    """
    words = find_words(texts)
    hashes = hash_words(words)
    rows = parent_indices(words.offsets)
    word_counts = np.diff(words.offsets)
    data = np.frombuffer(words.data, np.uint8)
    shapes = np.minimum((words.ends - words.starts) >> 2, 4).astype(np.uint32)
    for positions in (
        words.starts,
        (words.starts + words.ends - 1) >> 1,
        words.ends - 1,
    ):
        shapes = shapes << 8 | _BYTE_CLASSES[data[positions]]
    shapes *= _MULTIPLIER

    def lag(values):
        """Return the previous word's value, or 0 at the start of a text."""
        previous = np.roll(values, 1)
        previous[words.offsets[:-1][word_counts > 0]] = 0
        return previous

    def count_buckets(buckets, bits):
        flat_indices = rows << bits | buckets.astype(np.int64)
        return np.bincount(flat_indices, minlength=len(texts) << bits).reshape(
            len(texts), -1
        )

    repeats = np.bincount(rows[hashes == lag(hashes)], minlength=len(texts))
    trigrams, trigram_offsets = hash_ngrams(hashes, words.offsets, 3)
    n_distinct = np.diff(sort_and_deduplicate_lists(trigrams, trigram_offsets)[1])
    term_counts = [
        count_buckets(hashes >> (64 - _WORD_BITS), _WORD_BITS),
        count_buckets(shapes >> (32 - _SHAPE_BITS), _SHAPE_BITS),
        count_buckets(
            (lag(shapes) * _MULTIPLIER + shapes) >> (32 - _SHAPE_BITS), _SHAPE_BITS
        ),
        np.column_stack(
            [
                repeats,
                word_counts - repeats,
                np.diff(trigram_offsets) - n_distinct,
                n_distinct,
            ]
        ),
    ]
    return np.sqrt(
        np.hstack(term_counts, dtype=np.float32)
        / np.maximum(word_counts, 1)[:, None].astype(np.float32)
    )


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        doc_freqs = np.zeros(TERMS + 1, np.int64)
        for batch in batches:
            doc_freqs[TERMS] += len(batch)
            for rows in iter_slices(batch["text"]):
                doc_freqs[:TERMS] += np.count_nonzero(
                    compute_term_weights(batch["text"][rows]), axis=0
                )
        yield pa.record_batch({"term": np.arange(TERMS + 1), "holders": doc_freqs})

    partial_counts = map_batches(
        docs.select("text"), count_doc_freqs, "term bigint, holders bigint"
    )
    doc_freqs = np.zeros(TERMS + 1)
    for term, total in partial_counts.groupBy("term").sum("holders").collect():
        doc_freqs[term] = total
    return (1 + np.log((1 + doc_freqs[TERMS]) / (1 + doc_freqs[:TERMS]))).astype(
        np.float32
    )


def _sparse_terms(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    weights = compute_term_weights(texts)
    rows, terms = np.nonzero(weights)
    offsets = lengths_to_offsets(np.count_nonzero(weights, axis=1))
    return to_lists(terms.astype(np.int16), offsets), to_lists(
        weights[rows, terms], offsets
    )


def _iter_dense_blocks(examples: pa.Table) -> Iterator[np.ndarray]:
    for start in range(0, len(examples), _EXAMPLES_PER_BLOCK):
        block = examples.slice(start, _EXAMPLES_PER_BLOCK)
        (terms, offsets), (weights, _) = from_lists(block["terms"]), from_lists(
            block["weights"]
        )
        dense = np.zeros((len(block), TERMS), np.float32)
        dense[parent_indices(offsets), terms] = weights
        yield dense


def _top_eigenspace_basis(matrix: np.ndarray, count: int) -> np.ndarray:
    """Compute an orthonormal basis for the leading eigenvectors of a symmetric matrix by subspace iteration."""
    basis = np.random.default_rng(0).standard_normal((len(matrix), count), np.float32)
    for _ in range(12):
        basis = np.linalg.qr(matrix @ basis).Q
    return basis


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
