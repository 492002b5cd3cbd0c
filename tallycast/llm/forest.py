"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, shiftright

from tallycast.llm import arrays
from tallycast.llm.components import EDGE_SCHEMA, build_star_edges
from tallycast.workspace import materialize

_DIGITS, _DIGIT_BITS = 8, 7
_LABEL_BITS = _DIGITS * _DIGIT_BITS
_TOLERATED_DEVIATIONS = 5


@dataclass(frozen=True)
class LSHForest:
    """An index of ``trees`` sort orders, each keyed by an independent eight-digit MinHash label.

    A set's region in a tree is the shortest label prefix of at least ``min_depth`` digits shared by
    at most ``region_size`` sets, so regions are deeper where the corpus is denser. Its candidates
    are the sets in that region plus its two neighbours in sort order, one of which shares its
    longest common prefix. If more than ``region_size`` sets share a full label, all are candidates.

    With the defaults, two sets with Jaccard similarity 0.8 have a 1 in 20 million chance of not
    sharing ``min_depth`` digits in any tree. They have a 1 in 360 chance of not sharing any full
    label, which would make them candidates at any corpus density.
    """

    trees: int = 32
    min_depth: int = 4
    region_size: int = 8

    def __post_init__(self):
        if not (
            0 < self.trees <= 128
            and 0 < self.min_depth <= _DIGITS
            and self.region_size > 1
        ):
            raise ValueError(
                "a forest has 1 to 128 trees, 1 to 8 digits and regions of 2 or more"
            )

    def sign(self, shingles: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
        """Compute each set's ``labels``, prefixed by tree index, and 1-bit MinHash ``sketch``."""
        n_sets = len(offsets) - 1
        non_empty = np.flatnonzero(np.diff(offsets))
        values = (shingles >> 32).astype(np.uint32) | 1
        starts = offsets[non_empty]
        seeds = np.arange(1, self.trees * _DIGITS + 1, dtype=np.uint64)
        minhashes = np.zeros((n_sets, len(seeds)), np.uint64)
        for column, multiplier in enumerate(arrays.mix64(seeds).astype(np.uint32) | 1):
            minhashes[non_empty, column] = np.minimum.reduceat(
                values * multiplier, starts
            )
        mixed = arrays.mix64(minhashes)
        digits = (
            (mixed >> 64 - _DIGIT_BITS)
            .astype(np.int64)
            .reshape(n_sets, self.trees, _DIGITS)
        )
        labels = (digits << _DIGIT_BITS * np.arange(_DIGITS)).sum(axis=2)
        labels |= np.arange(self.trees) << _LABEL_BITS
        row_offsets = np.arange(n_sets + 1) * self.trees
        sketches = arrays.to_binary_array(
            np.packbits(mixed & 1 == 1), row_offsets, pa.binary()
        )
        return {
            "labels": arrays.to_list_array(labels.ravel(), row_offsets),
            "sketch": sketches,
        }

    def candidates(self, signatures: DataFrame, threshold: float) -> DataFrame:
        """Return ``EDGE_SCHEMA`` edges connecting candidates, given ``doc_id`` and ``sign`` output.

        A pair is pruned if the Hamming distance between its sketches is more than five standard
        deviations above the mean for sets at the similarity ``threshold``. Sets whose shared label
        overflows a region are connected regardless of their sketches, since similar sets may be
        far apart within that group.

        Labels are range-partitioned evenly regardless of prefix skew. A second pass compares the
        few rows at the partition boundaries.
        """
        n_bits = self.trees * _DIGITS
        mismatch_prob = (1 - threshold) / 2
        stddev = math.sqrt(n_bits * mismatch_prob * (1 - mismatch_prob))
        max_distance = n_bits * mismatch_prob + _TOLERATED_DEVIATIONS * stddev
        scan_partition = partial(self._walk, max_distance=max_distance)

        def sort_and_scan(partitioned_df: DataFrame) -> DataFrame:
            sorted_df = partitioned_df.sortWithinPartitions("label", "doc_id")
            return sorted_df.mapInArrow(
                scan_partition, f"{EDGE_SCHEMA}, label long, sketch binary"
            )

        leaves = signatures.select("doc_id", explode("labels").alias("label"), "sketch")
        first_pass = materialize(
            sort_and_scan(leaves.repartitionByRange("label", "doc_id"))
        )
        boundary_rows = first_pass.filter("other IS NULL").drop("other")
        second_pass = sort_and_scan(
            boundary_rows.repartition(shiftright("label", _LABEL_BITS - _DIGIT_BITS))
        )
        return (
            first_pass.union(second_pass)
            .filter("other IS NOT NULL")
            .select("doc_id", "other")
        )

    def _walk(
        self, batches: Iterator[pa.RecordBatch], max_distance: float
    ) -> Iterator[pa.RecordBatch]:
        """Yield the edges in a sorted partition, then its boundary rows with a null ``other``."""
        head = tail = None
        for batch in filter(len, batches):
            batch = batch if tail is None else pa.concat_batches([tail, batch])
            if head is None or len(head) < self.region_size:
                head = batch[: self.region_size]
            tail = batch[-self.region_size :]
            labels = batch["label"].to_numpy()
            left, right = self.neighbours(labels)
            sketches = np.frombuffer(
                b"".join(batch["sketch"].to_numpy(False)), np.uint8
            )
            sketches = sketches.reshape(len(batch), self.trees)
            is_candidate = (
                np.bitwise_count(sketches[left] ^ sketches[right]).sum(axis=1)
                <= max_distance
            )
            overflows = np.flatnonzero(
                _common_prefix_lengths(labels, self.region_size) == _DIGITS
            )
            is_candidate |= (labels[left] == labels[right]) & np.isin(
                labels[left], labels[overflows]
            )
            ids = batch["doc_id"].to_numpy()
            edges = build_star_edges(ids[left[is_candidate]], ids[right[is_candidate]])
            for name in ("label", "sketch"):
                edges = edges.append_column(
                    name, pa.nulls(len(edges), batch[name].type)
                )
            yield edges
        if head is not None:
            boundary_rows = pa.concat_batches([head, tail])
            yield boundary_rows.add_column(
                1, "other", pa.nulls(len(boundary_rows), pa.int64())
            )

    def neighbours(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right indices of candidate pairs in the sorted ``labels``."""
        size = self.region_size
        overflow_depths = np.zeros(len(labels) + size, np.int64)
        overflow_depths[size : len(labels)] = _common_prefix_lengths(labels, size)
        depth = np.maximum(
            sliding_window_view(overflow_depths, size + 1).max(axis=1) + 1,
            self.min_depth,
        )
        pairs = []
        for offset in range(1, size):
            required_depth = self.min_depth if offset == 1 else depth[offset:]
            indices = np.flatnonzero(
                _common_prefix_lengths(labels, offset) >= required_depth
            )
            pairs.append([indices, indices + offset])
        return tuple(np.concatenate(pairs, axis=1))


def _common_prefix_lengths(labels: np.ndarray, offset: int) -> np.ndarray:
    """Count the leading digits shared by labels ``offset`` positions apart; -1 across trees."""
    digit_values = 1 << _DIGIT_BITS * np.arange(_DIGITS + 1)
    return _DIGITS - np.searchsorted(
        digit_values, labels[:-offset] ^ labels[offset:], "right"
    )
