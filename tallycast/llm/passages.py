"""Removal of passages that occur in an earlier document, using a count-min sketch as a prefilter.

Distinguishing unique windows from repeated ones takes several counters per window, so the sketch
is distributed like the corpus. Documents are partitioned into buckets by id and the sketch into
shards by window hash, both of bounded size.

1. Each bucket builds a sparse sketch of its windows and sends each shard its part. The shard
   merges the parts and returns to each bucket its entries with an estimated count of two or more.
2. Only those candidate windows are shuffled again, with fingerprint and document id, and grouped
   exactly. A count-min sketch never underestimates (Cormode and Muthukrishnan, 2005), so there
   are no false negatives.
3. Each bucket removes the windows confirmed to occur in an earlier document.

A bucket sends each window for only one of its documents, however many contain it. The texts are
shuffled once, and all three steps reuse that shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod

from tallycast.llm import arrays
from tallycast.llm.rows import select_id_and_text, deduplicate_by_id

_SKETCH_ROWS = 3
_COUNTERS_PER_ENTRY = 6
_ENTRIES = "bucket int, shard int, entries array<int>"
_SUSPECTS = f"{_ENTRIES}, checks array<long>, doc_ids array<long>, places array<int>, beaten array<int>"
_REPEATS = "bucket int, places array<int>"
_RESULT = (
    "doc_id long, n_words long, n_removed long, text string, "
    "removed array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 13, bucket_bytes: int = 8 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, cleaned ``text`` and ``removed`` per document.

    Text is split on ASCII whitespace and words are compared without normalization. A word is
    removed if it is in a window of ``window_words`` words that also occurs in the input text of a
    document with a smaller id. The remaining words are joined with single spaces. ``removed`` lists
    the removed word positions as zero-based, half-open ranges. Windows within a shard are
    identified by 96-bit fingerprints.

    Null or blank texts have no words, and passages repeated only within one document are kept.
    Rows are deduplicated by id, and null ids are dropped. Other columns are ignored.
    ``bucket_bytes`` is the amount of text a task holds at a time, which needs about 20 times as
    much memory; it does not affect the result.
    """
    if window_words < 1:
        raise ValueError("a window needs a word or more")
    docs = deduplicate_by_id(docs)
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    spark = docs.sparkSession
    n_buckets = max(
        total_bytes // bucket_bytes + 1, spark.sparkContext.defaultParallelism
    )
    n_partitions = min(n_buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = select_id_and_text(docs).withColumn(
        "bucket", pmod(F.hash("doc_id"), lit(n_buckets))
    )

    def group_by(id_column: str, df: DataFrame) -> GroupedData:
        # Hash partitioning on so few keys would leave some tasks idle and give others several keys.
        return df.repartitionById(n_partitions, id_column).groupBy(id_column)

    def build_sketch(bucket: pa.Table) -> pa.Table:
        return _BucketWindows(bucket, window_words, n_buckets).sparse_sketch()

    def fingerprint_candidates(
        bucket: pa.Table, candidate_entries: pa.Table
    ) -> pa.Table:
        return _BucketWindows(bucket, window_words, n_buckets).suspects(
            candidate_entries
        )

    def remove_repeats(bucket: pa.Table, repeats: pa.Table) -> pa.Table:
        return _cut(
            bucket, np.sort(arrays.flatten_lists(repeats["places"])), window_words
        )

    sketches = group_by(
        "shard", group_by("bucket", texts).applyInArrow(build_sketch, _ENTRIES)
    )
    candidate_entries = group_by(
        "bucket", sketches.applyInArrow(_find_candidate_repeats, _ENTRIES)
    )
    candidates = group_by(
        "shard",
        group_by("bucket", texts)
        .cogroup(candidate_entries)
        .applyInArrow(fingerprint_candidates, _SUSPECTS),
    )
    repeats = group_by("bucket", candidates.applyInArrow(_verify_repeats, _REPEATS))
    return (
        group_by("bucket", texts).cogroup(repeats).applyInArrow(remove_repeats, _RESULT)
    )


class CountMinSketch:
    """Approximate counts of 32-bit entries. Never underestimates, but counters saturate at two."""

    def __init__(self, width: int, depth: int = _SKETCH_ROWS):
        self._counters = np.zeros((depth, width), np.uint8)

    def add(self, entries: np.ndarray) -> None:
        for row, counters in enumerate(self._counters):
            cells = np.sort(self._cells(entries, row))
            counters[cells] = np.minimum(counters[cells] + 1, 2)
            counters[cells[1:][cells[1:] == cells[:-1]]] = 2

    def estimate(self, entries: np.ndarray) -> np.ndarray:
        rows = enumerate(self._counters)
        return np.minimum.reduce(
            [counters[self._cells(entries, row)] for row, counters in rows]
        )

    def _cells(self, entries: np.ndarray, row: int) -> np.ndarray:
        hashes = arrays.mix64(entries.view(np.uint32).astype(np.uint64) | row + 1 << 32)
        return ((hashes >> 32) * self._counters.shape[1] >> 32).astype(np.uint32)


def _sort_by_doc_id(bucket: pa.Table) -> list[pa.RecordBatch]:
    """Sort a bucket by ascending id. All three steps use this order to number word positions."""
    return list(arrays.split_batches(bucket.sort_by("doc_id").to_batches()))


class _BucketWindows:
    """A bucket's word windows. An address packs a shard id (high bits) and a 32-bit entry."""

    def __init__(self, bucket: pa.Table, width: int, shards: int):
        word_spans = (
            arrays.WordSpans(batch["text"]) for batch in _sort_by_doc_id(bucket)
        )
        hashes, word_counts = zip(
            *((spans.hashes(), np.diff(spans.bounds)) for spans in word_spans)
        )
        self._bucket = bucket["bucket"][0]
        self._width = width
        self._ids = np.sort(bucket["doc_id"].to_numpy())
        self._hashes = np.concatenate(hashes)
        self._owner = arrays.parent_indices(
            arrays.sizes_to_offsets(np.concatenate(word_counts))
        )
        self._places = arrays.window_starts(self._owner, width).astype(np.int32)
        window_hashes = arrays.hash_windows(self._hashes, width)[self._places]
        self._addresses = (window_hashes % (shards << 32)).view(np.int64)

    def sparse_sketch(self) -> pa.Table:
        """Return the entries to count for each shard, with at most two copies of each."""
        addresses = np.sort(self._addresses)
        addresses = np.delete(
            addresses, np.flatnonzero(addresses[2:] == addresses[:-2])
        )
        return pa.table(self._by_shard(addresses))

    def suspects(self, candidate_entries: pa.Table) -> pa.Table:
        """Return each candidate window's occurrences in its earliest document in this bucket.

        The ``beaten`` column lists its positions in the bucket's later documents.
        """
        sizes = pc.list_value_length(candidate_entries["entries"]).to_numpy()
        candidate_addresses = np.repeat(
            candidate_entries["shard"].to_numpy().astype(np.int64) << 32, sizes
        )
        candidate_addresses |= arrays.flatten_lists(candidate_entries["entries"]).view(
            np.uint32
        )
        is_candidate = pc.is_in(
            self._addresses, pa.array(candidate_addresses)
        ).to_numpy(zero_copy_only=False)
        addresses = self._addresses[is_candidate]
        positions = self._places[is_candidate]
        order = np.argsort(addresses >> 32, kind="stable")
        addresses = addresses[order]
        positions = positions[order]
        check_hashes = arrays.hash_windows(self._hashes, self._width, seed=1)[
            positions
        ].view(np.int64)
        doc_ids = self._ids[self._owner[positions]]
        is_duplicate = _occurs_in_earlier_doc(addresses, check_hashes, doc_ids)
        columns = {
            "checks": check_hashes[~is_duplicate],
            "doc_ids": doc_ids[~is_duplicate],
            "places": positions[~is_duplicate],
        }
        shard_columns = self._by_shard(addresses[~is_duplicate], **columns)
        ends = np.searchsorted(
            addresses[is_duplicate] >> 32, shard_columns["shard"], "right"
        )
        return pa.table(
            shard_columns
            | {
                "beaten": arrays.to_list_array(
                    positions[is_duplicate], np.append(0, ends)
                )
            }
        )

    def _by_shard(self, addresses: np.ndarray, **columns: np.ndarray) -> dict:
        starts = arrays.run_starts(addresses >> 32)
        offsets = np.append(starts, len(addresses))
        columns = {"entries": addresses.astype(np.int32)} | columns
        shards = (addresses[starts] >> 32).astype(np.int32)
        key_columns = {"bucket": pa.repeat(self._bucket, len(shards)), "shard": shards}
        return key_columns | {
            name: arrays.to_list_array(values, offsets)
            for name, values in columns.items()
        }


def _find_candidate_repeats(parts: pa.Table) -> pa.Table:
    entries = arrays.flatten_lists(parts["entries"])
    sketch = CountMinSketch(_COUNTERS_PER_ENTRY * len(entries))
    sketch.add(entries)
    candidate_entries = _filter_elements(parts["entries"], sketch.estimate(entries) > 1)
    candidates = parts.select(["bucket", "shard"]).append_column(
        "entries", candidate_entries
    )
    return candidates.filter(pc.greater(pc.list_value_length(candidate_entries), 0))


def _verify_repeats(suspects: pa.Table) -> pa.Table:
    window_columns = (
        arrays.flatten_lists(suspects[name])
        for name in ("entries", "checks", "doc_ids")
    )
    duplicate_positions = _filter_elements(
        suspects["places"], _occurs_in_earlier_doc(*window_columns)
    )
    repeats = pa.concat_tables(
        pa.table({"bucket": suspects["bucket"], "places": positions})
        for positions in (
            duplicate_positions,
            suspects["beaten"].cast(duplicate_positions.type),
        )
    )
    return repeats.filter(pc.greater(pc.list_value_length(repeats["places"]), 0))


def _occurs_in_earlier_doc(
    entries: np.ndarray, checks: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Flag the windows whose entry and check hash also occur in a document with a smaller id."""
    fingerprints = pa.py_buffer(np.column_stack([entries, checks]))
    fingerprints = pa.Array.from_buffers(pa.binary(16), len(ids), [None, fingerprints])
    groups = fingerprints.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, groups, ids)
    return min_doc_ids[groups] < ids


def _filter_elements(column: pa.ChunkedArray, mask: np.ndarray) -> pa.ListArray:
    offsets = arrays.sizes_to_offsets(pc.list_value_length(column).to_numpy())
    return arrays.to_list_array(
        arrays.flatten_lists(column)[mask], arrays.sizes_to_offsets(mask)[offsets]
    )


def _cut(bucket: pa.Table, places: np.ndarray, width: int) -> pa.Table:
    results, word_offset = [], 0
    for batch in _sort_by_doc_id(bucket):
        words = arrays.WordSpans(batch["text"])
        n_words = len(words.starts)
        starts = (
            places[
                slice(*np.searchsorted(places, [word_offset, word_offset + n_words]))
            ]
            - word_offset
        )
        word_offset += n_words
        is_removed = np.zeros(n_words, bool)
        for i in range(width):
            is_removed[starts + i] = True
        columns = {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(words.bounds),
            "n_removed": np.diff(arrays.sizes_to_offsets(is_removed)[words.bounds]),
            "text": words.joined(~is_removed),
            "removed": _mask_to_ranges(is_removed, words.bounds),
        }
        results.append(pa.record_batch(columns))
    return pa.Table.from_batches(results)


def _mask_to_ranges(mask: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Convert a word mask to a list of half-open ranges for each text."""
    doc_indices = arrays.parent_indices(bounds)
    run_bounds = np.append(arrays.run_starts(mask, doc_indices), len(mask))
    selected_runs = np.flatnonzero(mask[run_bounds[:-1]])
    starts = run_bounds[selected_runs]
    ends = run_bounds[selected_runs + 1]
    doc_offsets = bounds[doc_indices[starts]]
    ranges = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    return arrays.to_list_array(ranges, np.searchsorted(starts, bounds))
