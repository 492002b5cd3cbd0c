"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tallycast.operators.skew import lookup
from tallycast.workspace import materialize

EDGE_SCHEMA = "doc_id long, other long"


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return materialized edges from each id to its root, the smallest id in its component.

    Input and output use ``EDGE_SCHEMA``; roots get no row of their own. Local contraction of
    bounded edge chunks alternates with the small-star and large-star steps of Kiveris et al.
    (2014), which merge the chunks in a number of rounds logarithmic in the component size.
    """
    contract = partial(_contract_edge_chunks, share=links_per_task)
    while True:
        edges = materialize(edges)
        num_partitions = edges.count() // links_per_task + 1
        edges = materialize(
            edges.coalesce(num_partitions).mapInArrow(contract, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        edges = _large_star(materialize(_small_star(edges)))


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce id pairs to ``EDGE_SCHEMA`` edges from each non-root id to its component's minimum."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parents != np.arange(len(ids))
    return pa.record_batch({"doc_id": ids[is_leaf], "other": ids[parents[is_leaf]]})


def _contract_edge_chunks(
    batches: Iterator[pa.RecordBatch], share: int
) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        chunk = [first_batch]
        while (
            sum(map(len, chunk)) < share and (batch := next(batches, None)) is not None
        ):
            chunk.append(batch)
        yield build_star_edges(
            *(column.to_numpy() for column in pa.Table.from_batches(chunk).columns)
        )


def _is_star_forest(edges: DataFrame) -> bool:
    leaves = edges.select("doc_id", lit(1).alias("as_leaf"), lit(0).alias("as_centre"))
    endpoints = leaves.union(edges.select("other", lit(0), lit(1)))
    roles = endpoints.groupBy("doc_id").agg(
        (F.sum("as_leaf") + F.max("as_centre")).alias("roles")
    )
    return not roles.filter("roles > 1").count()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("doc_id").agg(F.min("other").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges)
    joined = lookup(edges, min_neighbours, ["doc_id"], salts=1).filter("other != least")
    return (
        min_neighbours.union(joined.select("other", "least"))
        .toDF("doc_id", "other")
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).toDF("other", "least")
    joined = lookup(edges, min_neighbours, ["other"], "left", salts=1)
    return joined.select("doc_id", coalesce("least", "other").alias("other")).distinct()
