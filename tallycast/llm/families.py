"""Verify exact Jaccard similarity within families (groups) of candidate shingle sets.

Each task compares the full sets in one bounded-size tile and emits only the edges needed to
preserve its connected components. The full list of pairs is never written or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tallycast.llm import arrays
from tallycast.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from tallycast.operators.skew import lookup
from tallycast.workspace import materialize

# A set with more shingles than this occupies multiple slots in a block.
_SHINGLES_PER_SLOT = 1024
_NUM_HUBS = 16
_MATRIX_CELLS = 1 << 22


def with_block_count(members: DataFrame, block_size: int) -> DataFrame:
    """Add a ``blocks`` column with the block count per ``family``, based on ``n_shingles``."""
    return lookup(
        members, _count_blocks(members, block_size, "blocks"), ["family"], salts=1
    )


def find_verified_components(
    members: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Return ``EDGE_SCHEMA`` edges from each id to the minimum id in its connected component.

    Components are formed from similar pairs within a family. ``members`` must be materialized and
    contain ``doc_id``, ``shingles`` and the columns from ``with_block_count``.

    A single-block family is verified in one tile. In larger families, each block is compared with
    the most representative members (hubs), which connects a group of near-duplicates in linear
    time. Only members left outside the largest component are then compared with all blocks.
    """
    single_block_edges = materialize(
        _link_tiles(members.filter("blocks = 1"), threshold, "family")
    )
    large_families = members.filter("blocks > 1")
    if not large_families.count():
        return single_block_edges
    large_families = materialize(_filter_linkable_members(large_families, threshold))
    hub_window = Window.partitionBy("family").orderBy(
        col("n_own") / col("n_shingles"), "doc_id"
    )
    hubs = large_families.withColumn("rank", row_number().over(hub_window)).filter(
        col("rank") <= _NUM_HUBS
    )
    tiles = large_families.withColumn("block", _hash_block_id("blocks")).unionByName(
        hubs.drop("rank").withColumn("block", _explode_block_ids("blocks"))
    )
    components = connected_components(_link_tiles(tiles, threshold, "family", "block"))
    remaining_edges = _link_unmatched_members(
        large_families, components, threshold, block_size
    )
    return single_block_edges.union(
        connected_components(components.union(remaining_edges))
    )


def _link_unmatched_members(
    members: DataFrame, components: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    assignments = members.join(components, "doc_id", "left")
    assignments = assignments.withColumn("part", coalesce("other", "doc_id"))
    component_sizes = assignments.groupBy("family", "part").count()
    largest = component_sizes.groupBy("family").agg(
        F.max(struct("count", "part"))["part"].alias("part")
    )
    unmatched = materialize(
        lookup(assignments, materialize(largest), ["family", "part"], "anti")
    )
    block_counts = materialize(_count_blocks(unmatched, block_size, "stray_blocks"))
    member_tiles = lookup(members, block_counts, ["family"]).select(
        *members.columns,
        _hash_block_id("blocks").alias("block"),
        _explode_block_ids("stray_blocks").alias("visit"),
    )
    unmatched_tiles = lookup(unmatched, block_counts, ["family"]).select(
        *members.columns,
        _explode_block_ids("blocks").alias("block"),
        _hash_block_id("stray_blocks").alias("visit"),
    )
    return _link_tiles(
        member_tiles.union(unmatched_tiles), threshold, "family", "block", "visit"
    )


def _count_blocks(members: DataFrame, block_size: int, output_col: str) -> DataFrame:
    n_slots = F.sum(ceil(col("n_shingles") / _SHINGLES_PER_SLOT))
    return members.groupBy("family").agg(ceil(n_slots / block_size).alias(output_col))


def _hash_block_id(count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(count_col))


def _explode_block_ids(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _filter_linkable_members(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Count shingles unique to each member as ``n_own`` and drop members with too many to match."""
    partial_ranges = members.mapInArrow(
        _shingle_id_ranges, "family long, shingle long, low long, high long"
    )
    id_ranges = partial_ranges.groupBy("family", "shingle").agg(
        F.min("low").alias("doc_id"), F.max("high").alias("high")
    )
    unique_counts = (
        id_ranges.filter("doc_id = high")
        .groupBy("doc_id")
        .agg(count("*").alias("n_own"))
    )
    n_shared = col("n_shingles") - col("n_own")
    n_total = col("n_shingles")
    with_counts = members.join(unique_counts, "doc_id", "left").fillna({"n_own": 0})
    return with_counts.filter(
        n_shared * threshold.denominator >= n_total * threshold.numerator
    )


def _shingle_id_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates of the minimum and maximum ``doc_id`` per family and shingle."""
    for batch in batches:
        for start in range(0, len(batch), 1024):
            chunk = batch.slice(start, 1024)
            row_indices = arrays.parent_indices(
                arrays.sizes_to_offsets(chunk["n_shingles"].to_numpy())
            )
            exploded = pa.table(chunk.select(["family", "doc_id"]).take(row_indices))
            exploded = exploded.append_column("shingle", chunk["shingles"].flatten())
            id_ranges = exploded.group_by(
                ["family", "shingle"], use_threads=False
            ).aggregate([("doc_id", "min"), ("doc_id", "max")])
            yield from id_ranges.rename_columns(
                {"doc_id_min": "low", "doc_id_max": "high"}
            ).to_batches()


def _link_tiles(members: DataFrame, threshold: Fraction, *tile_keys: str) -> DataFrame:
    def build_tile_edges(tile: pa.Table) -> pa.Table:
        sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
        intersections = _count_intersections(
            arrays.flatten_lists(tile["shingles"]), sizes
        )
        unions = sizes[:, None] + sizes - intersections
        left, right = np.nonzero(
            intersections * threshold.denominator >= unions * threshold.numerator
        )
        ids = tile["doc_id"].to_numpy()
        upper_triangle = left < right
        return pa.table(
            build_star_edges(ids[left[upper_triangle]], ids[right[upper_triangle]])
        )

    tiles = members.select(*tile_keys, "doc_id", "shingles").groupBy(*tile_keys)
    return tiles.applyInArrow(build_tile_edges, EDGE_SCHEMA)


def _count_intersections(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count shingles shared by each pair of distinct sets by multiplying incidence matrices."""
    order = np.argsort(shingles)
    doc_freqs = np.diff(arrays.run_starts(shingles[order]), append=len(order))
    rows = arrays.parent_indices(arrays.sizes_to_offsets(sizes))[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    offsets = arrays.sizes_to_offsets(doc_freqs[doc_freqs > 1])
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    chunk_size = _MATRIX_CELLS // len(sizes)
    for start in range(0, len(offsets) - 1, chunk_size):
        chunk_offsets = offsets[start : start + chunk_size + 1]
        incidence = np.zeros((len(sizes), len(chunk_offsets) - 1), np.float32)
        incidence[
            rows[chunk_offsets[0] : chunk_offsets[-1]],
            arrays.parent_indices(chunk_offsets),
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
