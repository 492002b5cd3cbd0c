"""Bin packing of document pieces into sequences: dominance reduction, then best-fit decreasing.

Pieces of the same length are interchangeable, so the whole corpus is packed as a single problem
over its length histogram. The sizes of the histogram and the packing plan depend only on the
capacity. Spark then ranks the pieces of each length and joins them to their slots in the plan.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallycast.operators.sequences import SequenceOrder, with_preceding_sum
from tallycast.workspace import materialize

# A sequence count and the (length, piece count) pairs that each of those sequences contains.
PackingPattern = tuple[int, tuple[tuple[int, int], ...]]

_RANK_BLOCKS = 1024
_RUN_COLUMNS = (
    "length",
    "first_rank",
    "pieces",
    "each",
    "first_sequence",
    "first_offset",
)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns to rows of ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0, up to ``capacity``. Pieces
    of equal length are assigned by id, so the result is deterministic. Every row gets its own
    slot, including duplicates and rows with a null id. Rows with a null or non-positive length
    get nulls instead, and a length over the capacity raises ``ValueError``. Other columns are
    preserved, but existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    df = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"), "doc_id", "piece", col("length").cast("long")
    )
    df = materialize(df)
    packable = df.filter("length > 0")
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in (
        packable.groupBy(least("length", lit(capacity + 1))).count().collect()
    ):
        if length > capacity:
            raise ValueError(
                f"{count} pieces are longer than the capacity of {capacity}"
            )
        counts[length] = count
    fixed_patterns, remaining_counts = reduce_by_dominance(counts)
    rank_ranges = np.array(
        list(
            _assign_rank_ranges(fixed_patterns + best_fit_decreasing(remaining_counts))
        ),
        np.int64,
    ).reshape(-1, len(_RUN_COLUMNS))
    plan = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(_RUN_COLUMNS, rank_ranges.T)))
    )

    block = pmod(xxhash64("doc_id", "piece"), lit(_RANK_BLOCKS))
    order = SequenceOrder([col("length")], [block], ["doc_id", "piece"])
    ranked = with_preceding_sum(packable.withColumn("one", lit(1)), order, rank="one")
    relative_rank = col("rank") - col("first_rank")
    packed = ranked.join(broadcast(plan), "length").filter(
        (relative_rank >= 0) & (relative_rank < col("pieces"))
    )
    packed = packed.select(
        "row.*",
        (col("first_sequence") + call_function("div", relative_rank, "each")).alias(
            "sequence_id"
        ),
        (col("first_offset") + relative_rank % col("each") * col("length")).alias(
            "offset"
        ),
    )
    unassigned = df.filter("length IS NULL OR length <= 0").select("row.*")
    return packed.unionByName(unassigned, allowMissingColumns=True)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, per-piece ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    grouped = (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    return grouped.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[PackingPattern], np.ndarray]:
    """Fix sequences of up to three pieces that are in an optimal packing (Martello and Toth, 1990).

    ``counts[n]`` is the number of pieces of length n, up to the capacity. Set A dominates set B if
    B's pieces can be grouped to fit into A's pieces. A set that dominates all sets containing a
    given piece stays dominant as pieces are removed, so all its copies are fixed at once.
    Returns the fixed patterns and the remaining counts.
    """
    counts, fixed_patterns, changed = counts.copy(), [], True
    while changed:
        changed = False
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (dominant_lengths := _find_dominant_lengths(length, counts))
                is not None
            ):
                contents = Counter([length, *dominant_lengths])
                n_sequences = min(
                    int(counts[piece_length]) // per_sequence
                    for piece_length, per_sequence in contents.items()
                )
                counts[list(contents)] -= n_sequences * np.array(
                    list(contents.values())
                )
                fixed_patterns.append((n_sequences, tuple(contents.items())))
                changed = True
    return fixed_patterns, counts


def _find_dominant_lengths(length: int, counts: np.ndarray) -> list[int] | None:
    """Return the lengths that are provably optimal to pack with a piece, or None if undecided."""
    free_space = len(counts) - 1 - length
    lengths = np.arange(free_space + 1)
    candidates = np.repeat(
        lengths, np.minimum(counts[: free_space + 1] - (lengths == length), 3)
    )
    if (
        len(candidates) < 2
        or candidates[-1] == free_space
        or candidates[:2].sum() > free_space
    ):
        return candidates[-1:].tolist()
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None
    # At most two more pieces fit. Pair each candidate with the longest earlier one that also fits.
    n_compatible = np.minimum(
        np.searchsorted(candidates, free_space - candidates, "right"),
        np.arange(len(candidates)),
    )
    longer = candidates[n_compatible > 0]
    shorter = candidates[n_compatible[n_compatible > 0] - 1]
    longest = int(candidates[-1])
    undominated_shorter = shorter[longer + shorter > longest]
    if not len(undominated_shorter):
        return [longest]
    if n_compatible[-1] > 0 and shorter[-1] == undominated_shorter.max():
        return [longest, int(shorter[-1])]
    return None


def best_fit_decreasing(counts: np.ndarray) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence that can fit it.

    Identical sequences are filled together, so each length adds at most two patterns.
    """
    capacity = len(counts) - 1
    bins_by_free_space = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            best_index = bisect_left(bins_by_free_space, length, key=itemgetter(0))
            fits_open_bin = best_index < len(bins_by_free_space)
            free_space, n_sequences, contents = (
                bins_by_free_space.pop(best_index)
                if fits_open_bin
                else (capacity, remaining, ())
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            remaining -= n_filled * per_sequence
            updated_bins = (
                free_space - per_sequence * length,
                n_filled,
                (*contents, (length, per_sequence)),
            )
            insort(bins_by_free_space, updated_bins, key=itemgetter(0))
            if fits_open_bin and n_filled < n_sequences:
                insort(
                    bins_by_free_space,
                    (free_space, n_sequences - n_filled, contents),
                    key=itemgetter(0),
                )
    return [(n_sequences, contents) for _, n_sequences, contents in bins_by_free_space]


def _assign_rank_ranges(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield ``_RUN_COLUMNS`` rows that assign each pattern a range of piece ranks per length."""
    next_rank, sequence_id = Counter(), 0
    for n_sequences, contents in patterns:
        offset = 0
        for length, per_sequence in contents:
            yield length, next_rank[
                length
            ], n_sequences * per_sequence, per_sequence, sequence_id, offset
            next_rank[length] += n_sequences * per_sequence
            offset += length * per_sequence
        sequence_id += n_sequences
