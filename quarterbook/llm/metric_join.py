"""Exact Jaccard similarity join using recursive Voronoi partitioning.

Jaccard distance is a metric. Let r be the maximum distance between linked sets. Each set is assigned to the cell of
its nearest pivot. By the triangle inequality, a set can link into another cell only if it is at most 2r further from
that cell's pivot than from its own, so only the sets in that window are replicated there. Each cell plus its window
forms a smaller region that is joined independently (Jacox and Samet, "Metric space similarity joins", 2008).

Members of a region that share a ``label`` are in the same connected component. Unless every link is requested, they
are not compared again, which avoids quadratic cost on large clusters of near-duplicates.
"""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.numbering import top_n_per_group
from quarterbook.distributed.workspace import materialize
from quarterbook.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_lists,
)

PIVOTS = 16

# Target number of shingles per block. Small sets get a minimum weight, which also bounds the number of sets per block.
BLOCK_SHINGLES = 1 << 20
BLOCK_SETS = 1024

# Within a task, regions with at most this many sets are compared by brute force.
LEAF_SETS = 48

# Pivot partitioning counts as progress if it leaves at most this fraction of the candidate pairs.
_PROGRESS = 0.75

_ROUNDING = 1e-9
_COLUMNS_PER_PRODUCT = 2048
_LINK_FIELDS = "doc_id bigint, other_id bigint, similarity double"


def join_regions(
    members: DataFrame, shingle_sets: DataFrame, percent: int, every_link: bool
) -> DataFrame:
    """Find the links (pairs of similar sets) within each region.

    ``members`` has ``region``, ``doc_id`` and ``n_shingles``; ``shingle_sets`` has ``doc_id`` and ``shingles``.
    Each link has ``doc_id``, a larger ``other_id`` and their ``similarity``. If ``every_link`` is false, only enough
    links are returned to produce the same connected components.

    Regions too large for one task are partitioned by Spark jobs; the rest are partitioned the same way within a task.
    When pivots stop reducing the candidate pairs, a region is split into blocks joined pairwise, so no pair is missed.
    """
    weight = F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // BLOCK_SETS)).alias(
        "weight"
    )
    members = materialize(
        members.select(
            "region", "doc_id", weight, F.monotonically_increasing_id().alias("label")
        )
    )
    members = members.withColumn("divisible", F.lit(True))
    links, tiles = [], []
    for level in count(1):
        active_regions = materialize(
            _region_sizes(members, "region").where(F.col("pairs") > 0)
        )
        # Give each region's largest component the smallest label, so that it propagates to everything linked to it.
        label = F.when(F.col("label") == F.col("main_label"), -level).otherwise(
            F.col("label")
        )
        members = materialize(
            lookup_join(members, active_regions, "region").withColumn("label", label)
        )
        is_oversized = F.col("divisible") & (F.col("loose_weight") > BLOCK_SHINGLES)
        tiles.append(
            _assign_tiles(members.where(~is_oversized), F.col("label") == -level)
        )
        if members.where(is_oversized).isEmpty():
            break
        pivot_results = materialize(
            _compare_to_pivots(
                members.where(is_oversized), shingle_sets, level, percent, every_link
            )
        )
        links.append(pivot_results.select(F.inline("links")))
        members = materialize(_split_regions(pivot_results.drop("links"), level))

    grouped_tiles = (
        reduce(DataFrame.union, tiles)
        .join(shingle_sets, "doc_id")
        .groupBy("region", "tile")
    )
    links.append(
        grouped_tiles.applyInArrow(
            lambda tile: _join_tile(tile, percent, every_link), _LINK_FIELDS
        )
    )
    ordered_ids = F.least("doc_id", "other_id").alias("doc_id"), F.greatest(
        "doc_id", "other_id"
    ).alias("other_id")
    return reduce(DataFrame.union, links).select(*ordered_ids, "similarity").distinct()


def _region_sizes(members: DataFrame, *keys: str) -> DataFrame:
    """Compute each region's number of cross-component pairs and the weight inside and outside its largest component."""
    components = members.groupBy(*keys, "label").agg(
        F.count("*").cast("double").alias("n"), F.sum("weight").alias("weight")
    )
    return components.groupBy(*keys).agg(
        ((F.sum("n") ** 2 - F.sum(F.col("n") ** 2)) / 2).alias("pairs"),
        F.max(F.struct("weight", "label"))["label"].alias("main_label"),
        F.max("weight").alias("main_weight"),
        (F.sum("weight") - F.max("weight")).alias("loose_weight"),
    )


def _assign_tiles(members: DataFrame, in_main_component: Column) -> DataFrame:
    """Assign members to tiles (block pairs) so that every cross-component pair shares one. Most regions are one tile."""
    other_blocks, main_blocks = (
        F.ceil(F.col(name) / BLOCK_SHINGLES) for name in ("loose_weight", "main_weight")
    )
    doc_hash = F.xxhash64("doc_id")
    block = F.when(
        in_main_component, other_blocks + F.pmod(doc_hash, main_blocks)
    ).otherwise(F.pmod(doc_hash, other_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_main_component, other_blocks).otherwise(other_blocks + main_blocks)
        - 1,
    )
    tile_ids = F.transform(
        F.array_remove(paired_blocks, block),
        lambda other: F.least(block, other) * (1 << 32) + F.greatest(block, other),
    )
    return members.select(
        "region", F.explode(tile_ids).alias("tile"), "doc_id", "label"
    )


def _compare_to_pivots(
    members: DataFrame,
    shingle_sets: DataFrame,
    level: int,
    percent: int,
    every_link: bool,
) -> DataFrame:
    """Compare each member with its region's pivots, block by block, and return its cells, links and updated label."""
    num_blocks = F.ceil((F.col("loose_weight") + F.col("main_weight")) / BLOCK_SHINGLES)
    doc_hash = F.xxhash64("doc_id", F.lit(level))
    columns = ["region", "doc_id", "weight", "label", "pairs"]
    pivots = top_n_per_group(members, ["region"], [doc_hash, "doc_id"], PIVOTS)
    pivots = pivots.select(
        *columns, "rank", F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block")
    )
    block_assignments = pivots.union(
        members.select(*columns, F.lit(None), F.pmod(doc_hash, num_blocks))
    )

    def compare_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("rank")
        pivot_count = len(block) - block["rank"].null_count
        local_sets = _LocalShingleSets(block["shingles"])
        doc_ids = block["doc_id"].to_numpy()
        labels = block["label"].to_numpy()
        similarity, is_linked = local_sets.compare(
            np.arange(len(block)), np.arange(pivot_count), percent
        )
        for _ in range(0 if every_link else pivot_count):
            labels = np.minimum(
                labels,
                np.where(is_linked, labels[:pivot_count], labels[:, None]).min(axis=1),
            )
        is_linked &= doc_ids[:, None] != doc_ids[:pivot_count]
        row_indices, pivot_indices = np.nonzero(is_linked)
        links = {
            "doc_id": doc_ids[row_indices],
            "other_id": doc_ids[pivot_indices],
            "similarity": similarity[is_linked],
        }
        in_cell = assign_voronoi_cells(1 - similarity, 1 - percent / 100)
        result = {
            **{name: block[name] for name in columns},
            "label": labels,
            "cells": to_lists(
                np.nonzero(in_cell)[1], lengths_to_offsets(in_cell.sum(axis=1))
            ),
            "links": to_lists(
                pa.record_batch(links).to_struct_array(),
                lengths_to_offsets(is_linked.sum(axis=1)),
            ),
        }
        return pa.table(result).slice(pivot_count)

    schema = f"""region bigint, doc_id bigint, weight bigint, label bigint, pairs double, cells array<bigint>,
        links array<struct<{_LINK_FIELDS}>>"""
    return (
        block_assignments.join(shingle_sets, "doc_id")
        .groupBy("region", "block")
        .applyInArrow(compare_block, schema)
    )


def _split_regions(pivot_results: DataFrame, level: int) -> DataFrame:
    """Split each region into its cells, or leave it unsplit (as cell -1) if splitting prunes too few candidate pairs."""
    assignments = pivot_results.withColumn(
        "cell", F.explode(F.array_append("cells", F.lit(-1).cast("bigint")))
    )
    cell_sizes = _region_sizes(
        assignments.withColumnRenamed("pairs", "before"), "region", "before", "cell"
    )
    unsplit_pairs, split_pairs = (
        F.sum(F.when(condition, F.col("pairs")))
        for condition in (F.col("cell") < 0, F.col("cell") >= 0)
    )
    decisions = cell_sizes.groupBy("region").agg(
        (split_pairs < _PROGRESS * unsplit_pairs).alias("is_divided"),
        (F.least(unsplit_pairs, split_pairs) < _PROGRESS * F.max("before")).alias(
            "divisible"
        ),
    )
    selected = lookup_join(assignments, materialize(decisions), "region").where(
        F.col("is_divided") == (F.col("cell") >= 0)
    )
    region = F.xxhash64("region", "cell", F.lit(level)).alias("region")
    return selected.select(region, "doc_id", "weight", "label", "divisible")


def assign_voronoi_cells(distances: np.ndarray, radius: float) -> np.ndarray:
    """Return a cell membership mask from set-to-pivot distances. Sets within ``radius`` of each other share a cell.

    Sets more than twice ``radius`` from every pivot go to a final outlier cell, which has no pivot. A set is
    replicated only to cells with a lower index than its primary cell, since a link need only be found from one side.
    """
    pivot_count = distances.shape[1]
    min_distance = distances.min(axis=1, keepdims=True)
    primary_cell = np.where(
        min_distance <= 2 * radius, distances.argmin(axis=1, keepdims=True), pivot_count
    )
    in_window = (
        distances <= np.minimum(min_distance + 2 * radius, 3 * radius) + _ROUNDING
    )
    cells = np.arange(pivot_count + 1)
    return (cells == primary_cell) | np.pad(in_window, [(0, 0), (0, 1)]) & (
        cells < primary_cell
    )


class _LocalShingleSets:
    """Task-local shingle sets, storing only the shingles that occur in at least two sets."""

    def __init__(self, shingles: pa.ChunkedArray):
        values, offsets = from_lists(shingles)
        _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
        is_shared = (counts > 1)[codes]
        self._sizes = np.diff(offsets)
        self._offsets = lengths_to_offsets(is_shared)[offsets]
        self._codes = codes[is_shared]
        self._code_count = len(counts)

    def compare(
        self, rows: np.ndarray, columns: np.ndarray, percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact ``rows`` by ``columns`` Jaccard similarity matrix and a mask of pairs meeting the threshold."""
        sides = [self._entries(rows), self._entries(columns)]
        on_both_sides = np.logical_and(
            *(np.bincount(codes, minlength=self._code_count) for _, codes in sides)
        )
        code_to_position = np.where(on_both_sides, on_both_sides.cumsum() - 1, -1)
        width = int(on_both_sides.sum())
        sides = [(set_indices, code_to_position[codes]) for set_indices, codes in sides]
        intersection = np.zeros((len(rows), len(columns)), np.int64)
        for start in range(0, width, _COLUMNS_PER_PRODUCT):
            chunk_width = min(_COLUMNS_PER_PRODUCT, width - start)
            left, right = (
                np.zeros((height, chunk_width), np.float32)
                for height in intersection.shape
            )
            for matrix, (set_indices, positions) in zip((left, right), sides):
                in_chunk = (positions >= start) & (positions < start + chunk_width)
                matrix[set_indices[in_chunk], positions[in_chunk] - start] = 1
            intersection += (left @ right.T).astype(np.int64)
        union = self._sizes[rows, None] + self._sizes[columns] - intersection
        return intersection / union, 100 * intersection >= percent * union

    def _entries(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.diff(self._offsets)[members]
        return (
            parent_indices(lengths_to_offsets(lengths)),
            self._codes[concat_ranges(self._offsets[members], lengths)],
        )


def _join_tile(tile: pa.Table, percent: int, every_link: bool) -> pa.Table:
    local_sets = _LocalShingleSets(tile["shingles"])
    doc_ids = tile["doc_id"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    links = [(doc_ids[:0], doc_ids[:0], np.zeros(0))]

    def compare_and_link(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        similarity, is_linked = local_sets.compare(rows, columns, percent)
        is_linked &= labels[rows, None] != labels[columns]
        for row in np.flatnonzero(is_linked.any(axis=1)):
            matches = np.flatnonzero(
                is_linked[row] & (labels[columns] != labels[rows[row]])
            )
            if len(matches) and not every_link:
                merged_labels, first_indices = np.unique(
                    labels[columns[matches]], return_index=True
                )
                matches = matches[first_indices]
                labels[np.isin(labels, merged_labels)] = labels[rows[row]]
            source_ids = np.full(len(matches), doc_ids[rows[row]])
            links.append(
                (source_ids, doc_ids[columns[matches]], similarity[row, matches])
            )
        return similarity

    regions = [np.argsort(doc_ids)]
    while regions:
        members = regions.pop()
        pivots = (
            members[:: -(-len(members) // PIVOTS)]
            if len(members) > LEAF_SETS
            else members[:1]
        )
        in_cell = assign_voronoi_cells(
            1 - compare_and_link(pivots, members).T, 1 - percent / 100
        )
        if (
            len(members) > LEAF_SETS
            and (in_cell.sum(axis=0) ** 2).sum() < _PROGRESS * len(members) ** 2
        ):
            regions.extend(members[cell] for cell in in_cell.T if cell.sum() > 1)
        elif len(members) > len(pivots) + 1:
            components, sizes = np.unique(labels[members], return_counts=True)
            if len(components) > 1:
                compare_and_link(
                    members[labels[members] != components[sizes.argmax()]], members
                )
    return pa.table(
        list(map(np.concatenate, zip(*links))),
        names=["doc_id", "other_id", "similarity"],
    )
