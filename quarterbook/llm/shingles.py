"""Build word shingle sets for documents and assign them to the initial regions of a metric similarity join.

Unrelated documents are all at Jaccard distance 1 from each other, so pivots sampled from the whole corpus would not
partition it. Initial pivots are therefore chosen locally: a rare shingle's pivot is the smallest document id that
contains it, and each document is assigned to the pivot regions of its rarest shingles. Two similar sets always share
one of those shingles (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012), so there are no false negatives.
Candidate pairs are not generated here.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.numbering import first_row_per_group
from quarterbook.distributed.workspace import materialize
from quarterbook.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    sort_and_deduplicate_lists,
    to_binaries,
    to_lists,
)
from quarterbook.llm.batches import map_batches, iter_slices
from quarterbook.llm.words import find_words, hash_ngrams, mix_bits, hash_words

# Shingles that recur within slices of the corpus sort last. They are identified by slot (their low hash bits), and
# the slot list is capped because it is broadcast. This affects only region sizes: any ordering gives exact results.
_SLOTS = 1 << 24
_MAX_COMMON_SLOTS = 250_000

_SIGN_BIT = np.uint64(1 << 63)


class ShingledCorpus:
    """The shingle sets of ``docs``, recomputed on demand because they are several times larger than the stored text.

    ``documents`` holds each ``doc_id`` with ``n_shingles`` and its ``representative``: the smallest id with an
    identical set, or its own id if the set is empty. Only representatives take part in a join.
    """

    def __init__(self, docs: DataFrame, size: int):
        self._docs = docs.selectExpr("cast(doc_id as bigint)", "text").where(
            F.col("doc_id").isNotNull()
        )
        self._size = size
        self._rows = materialize(self._map_sets(self._docs, _find_shared_slots))
        rows = self._rows.drop("shingles")
        documents = materialize(
            first_row_per_group(rows, ["doc_id"], [F.desc("n_shingles"), "fingerprint"])
        )
        groups = documents.where(F.col("n_shingles") > 0).groupBy("fingerprint")
        duplicates = groups.agg(
            F.min("doc_id").alias("representative"), F.count("*").alias("copies")
        ).where("copies > 1")
        documents = lookup_join(
            documents, materialize(duplicates.drop("copies")), "fingerprint", "left"
        )
        documents = materialize(
            documents.withColumn(
                "representative", F.coalesce("representative", "doc_id")
            )
        )
        representatives = documents.where(F.col("doc_id") == F.col("representative"))
        join_keys = ["doc_id", "fingerprint"]
        self._left_out = materialize(
            rows.select(join_keys)
            .distinct()
            .join(representatives, join_keys, "left_anti")
        )
        self.documents = documents.select("doc_id", "n_shingles", "representative")

    def starting_regions(self, threshold_pct: int) -> DataFrame:
        """Return ``region``, ``doc_id`` and ``n_shingles``. Sets meeting the similarity threshold share a region."""
        probes = self._probes(threshold_pct)
        # Drop rare shingles that no other document probes. Common ones are salted to avoid skew and skip this filter.
        is_common = F.col("shingle") >= 0
        salted = probes.withColumn(
            "salt",
            F.when(is_common, F.hash("doc_id", F.spark_partition_id())).otherwise(0),
        )
        counted = salted.withColumn(
            "offers", F.count("*").over(Window.partitionBy("shingle", "salt"))
        )
        shared_probes = materialize(
            counted.where(is_common | (F.col("offers") > 1)).select("doc_id", "shingle")
        )
        shingle_pivots = shared_probes.groupBy("shingle").agg(
            F.count("*").alias("offers"), F.min("doc_id").alias("pivot")
        )
        doc_pivots = (
            lookup_join(
                shared_probes,
                materialize(shingle_pivots.where(F.col("offers") > 1)),
                "shingle",
            )
            .groupBy("doc_id")
            .agg(
                F.sort_array(F.collect_set(F.struct("offers", "shingle", "pivot")))[
                    "pivot"
                ].alias("pivots")
            )
            .join(self.documents, "doc_id")
        )
        # Similar sets share more than n_extra probes, so one remains after dropping the n_extra most frequent.
        n_extra = _extra_probes(
            _min_overlap(F.col("n_shingles"), threshold_pct, F.floor),
            threshold_pct,
            F.floor,
        )
        pivots = F.array_distinct(
            F.slice(
                "pivots",
                1,
                F.greatest(F.size("pivots") - n_extra, F.lit(0)).cast("int"),
            )
        )
        return doc_pivots.select(
            F.explode(pivots).alias("region"), "doc_id", "n_shingles"
        )

    def sets_of(self, doc_ids: DataFrame) -> DataFrame:
        """Return ``doc_id`` and sorted ``shingles`` for the representatives in ``doc_ids``."""
        docs = lookup_join(self._docs, doc_ids, "doc_id", "left_semi")
        sets = self._representatives(self._map_sets(docs, to_lists))
        return first_row_per_group(
            sets.select("doc_id", "shingles"), ["doc_id"], ["doc_id"]
        )

    def _probes(self, threshold_pct: int) -> DataFrame:
        """Return each set's prefix: as many shingles as a similar set could be missing, plus a few extra."""
        slot_counts = (
            self._rows.select(F.explode("shingles").alias("slot"))
            .groupBy("slot")
            .count()
        )
        common = (
            slot_counts.orderBy(F.desc("count"), "slot")
            .limit(_MAX_COMMON_SLOTS)
            .selectExpr("cast(slot as int)")
        )

        def take_prefixes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
            sizes = np.diff(offsets)
            max_missing = sizes - _min_overlap(sizes, threshold_pct, np.floor)
            lengths = np.minimum(
                max_missing + 1 + _extra_probes(sizes, threshold_pct, np.floor), sizes
            ).astype(np.int64)
            return to_lists(
                values[concat_ranges(offsets[:-1], lengths)],
                lengths_to_offsets(lengths),
            )

        probes = self._representatives(
            self._map_sets(
                self._docs, take_prefixes, common.toArrow()["slot"].to_numpy()
            )
        )
        return probes.select("doc_id", F.explode("shingles").alias("shingle"))

    def _representatives(self, rows: DataFrame) -> DataFrame:
        return lookup_join(
            rows, self._left_out, ["doc_id", "fingerprint"], "left_anti", even_rows=True
        )

    def _map_sets(
        self, docs: DataFrame, selector, common_slots: np.ndarray | None = None
    ) -> DataFrame:
        """Compute each row's set size and 128-bit fingerprint, with the output of ``selector`` as ``shingles``."""
        size = self._size
        broadcast_slots = docs.sparkSession.sparkContext.broadcast(common_slots)

        def shingle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            is_common = None
            if broadcast_slots.value is not None:
                is_common = np.zeros(_SLOTS, bool)
                is_common[broadcast_slots.value] = True
            for batch in batches:
                for rows in iter_slices(batch["text"]):
                    values, offsets = build_shingle_sets(
                        batch["text"][rows], size, is_common
                    )
                    columns = (
                        batch["doc_id"][rows],
                        np.diff(offsets),
                        _fingerprints(values, offsets),
                    )
                    names = ["doc_id", "n_shingles", "fingerprint", "shingles"]
                    yield pa.record_batch(
                        [*columns, selector(values, offsets)], names=names
                    )

        schema = "doc_id bigint, n_shingles bigint, fingerprint binary, shingles array<bigint>"
        return map_batches(docs, shingle_batches, schema)


def build_shingle_sets(
    texts: pa.Array, size: int, is_common: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 63-bit shingle hashes. Hashes are negative unless their slot is common."""
    words = find_words(texts, lower=True)
    hashes, offsets = hash_ngrams(hash_words(words), words.offsets, size)
    hashes |= _SIGN_BIT
    if is_common is not None:
        hashes[is_common[hashes.view(np.int64) & (_SLOTS - 1)]] ^= _SIGN_BIT
    return sort_and_deduplicate_lists(hashes.view(np.int64), offsets)


def _min_overlap(sizes, threshold_pct: int, floor):
    """Return the minimum overlap needed to meet the threshold, which is also the minimum size of a similar set."""
    return floor((sizes * threshold_pct + 99) / 100)


def _extra_probes(sizes, threshold_pct: int, floor):
    return floor(_min_overlap(sizes, threshold_pct, floor) / 8)


def _fingerprints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    mixed = mix_bits(values.view(np.uint64) | _SIGN_BIT)
    sums = [
        np.diff(np.append(np.uint64(0), hashes.cumsum())[offsets])
        for hashes in (mixed, mix_bits(mixed))
    ]
    return to_binaries(np.column_stack(sums).ravel(), np.arange(len(offsets)) * 2)


def _find_shared_slots(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the slots of shingles that occur in multiple sets, all in the first row's list."""
    sorted_values = np.sort(values)
    slots = np.unique(
        sorted_values[1:][sorted_values[1:] == sorted_values[:-1]] & (_SLOTS - 1)
    )
    return to_lists(slots, np.minimum(np.arange(len(offsets)), 1) * len(slots))
