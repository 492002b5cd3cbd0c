"""Near-duplicate document detection using an LSH forest, verified on the full shingle sets.

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Cluster the remaining sets into families, the connected components of the LSH candidate pairs.
3. Verify exact similarity within each family, including pairs that the forest connected only
   transitively. Only the texts of family members are read again.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first

from tallycast.llm import arrays, families
from tallycast.llm.components import connected_components
from tallycast.llm.forest import LSHForest
from tallycast.llm.rows import (
    select_id_and_text,
    bitmap_filtered_join,
    deduplicate_by_id,
)
from tallycast.operators.skew import lookup
from tallycast.workspace import materialize

_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, labels array<long>, sketch binary"
_MEMBER_SCHEMA = (
    "doc_id long, family long, n_shingles long, blocks long, shingles array<long>"
)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    forest: LSHForest = LSHForest(),
    block_size: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Text is split on ASCII whitespace, and A to Z are lowercased. A document's shingle set holds the
    64-bit hashes of its distinct n-grams of ``shingle_words`` words; a shorter text is one shingle.
    Two documents share an edge if the Jaccard similarity of their sets is at least ``similarity``.
    Each connected component is identified by its smallest id, and that document is kept.

    Null or blank texts have no shingles and no edges. Rows are deduplicated by id, and null ids
    are dropped. Other columns are ignored. ``block_size`` limits the number of sets a task holds
    and does not affect the result.
    """
    return _group(
        deduplicate_by_id(docs), shingle_words, similarity, forest, block_size
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    forest: LSHForest = LSHForest(),
    block_size: int = 512,
) -> DataFrame:
    """Return one row, with all input columns, per document that ``group_near_duplicates`` keeps."""
    docs = deduplicate_by_id(docs)
    groups = _group(docs, shingle_words, similarity, forest, block_size)
    return bitmap_filtered_join(
        docs, materialize(groups.filter("NOT kept").select("doc_id")), "anti"
    )


def _group(
    docs: DataFrame, width: int, similarity: float, forest: LSHForest, block_size: int
) -> DataFrame:
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingles need a word or more, and the similarity must lie in (0, 1]"
        )
    texts = select_id_and_text(docs)
    signatures = materialize(
        texts.mapInArrow(
            partial(_compute_signatures, width=width, forest=forest), _SIGNATURE_SCHEMA
        )
    )
    by_fingerprint = signatures.filter("n_shingles > 0").groupBy(
        "fingerprint", "n_shingles"
    )
    signature_aggs = [first(name).alias(name) for name in ("labels", "sketch")]
    distinct_sets = materialize(
        by_fingerprint.agg(F.min("doc_id").alias("doc_id"), *signature_aggs)
    )

    membership = connected_components(
        forest.candidates(distinct_sets, similarity)
    ).toDF("doc_id", "family")
    membership = membership.union(membership.select("family", "family").distinct())
    membership = materialize(
        membership.join(distinct_sets.select("doc_id", "n_shingles"), "doc_id")
    )
    members = bitmap_filtered_join(
        texts, materialize(families.with_block_count(membership, block_size)), "inner"
    )
    members = materialize(
        members.mapInArrow(partial(_with_shingles, width=width), _MEMBER_SCHEMA)
    )
    exact_threshold = Fraction(similarity).limit_denominator()
    roots = families.find_verified_components(members, exact_threshold, block_size)

    fingerprint_roots = distinct_sets.join(roots, "doc_id", "left")
    fingerprint_roots = fingerprint_roots.select(
        "fingerprint", coalesce("other", "doc_id").alias("root")
    )
    doc_fingerprints = signatures.select("doc_id", "n_shingles", "fingerprint")
    component_id = coalesce("root", "doc_id")
    return lookup(
        doc_fingerprints, fingerprint_roots, ["fingerprint"], "left", salts=1
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = arrays.WordSpans(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that one shorter than the shingle width still yields one shingle.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    window_hashes = arrays.hash_windows(padded, width)
    starts = words.bounds[:-1] + np.arange(len(texts)) * (width - 1)
    stops = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        arrays.distinct(window_hashes[start:stop]) for start, stop in zip(starts, stops)
    ]


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], width: int, forest: LSHForest
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        shingle_sets = _shingle_sets(batch["text"], width)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        fingerprints = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "fingerprint": fingerprints,
            }
            | forest.sign(np.concatenate(shingle_sets), arrays.sizes_to_offsets(sizes))
        )


def _with_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        shingles = np.concatenate(_shingle_sets(batch["text"], width)).view(np.int64)
        shingle_sets = arrays.to_list_array(
            shingles, arrays.sizes_to_offsets(batch["n_shingles"].to_numpy())
        )
        metadata = batch.select(["doc_id", "family", "n_shingles", "blocks"])
        yield metadata.append_column("shingles", shingle_sets)
