import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tallycast.llm.components import EDGE_SCHEMA, connected_components
from tallycast.llm.forest import LSHForest
from tallycast.llm.near_duplicates import group_near_duplicates
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, perturb_text, prose
from tests.rows import table, collect_sorted_tuples


def with_random_ids(texts):
    return dict(zip(random.Random(1).sample(range(-(2**61), 2**61), len(texts)), texts))


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_all_pairs_reference(spark, width):
    long_text = prose("long", 30_000)
    words = [f"w{n}" for n in range(400)]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    perturbed = [perturb_text(prose(n % 12), n, n % 11) for n in range(150)]
    variants = [
        prose(50),
        prose(50).title(),
        prose(50).replace(" ", "\r\n"),
        "É É",
        "é é",
    ]
    texts = with_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *chain,
            *perturbed,
            *variants,
            long_text,
            perturb_text(long_text, 0, 200),
        ]
    )
    groups_df = group_near_duplicates(documents(spark, texts), width)
    assert collect_sorted_tuples(groups_df) == plain.near_duplicate_groups(texts, width)


def test_similarity_threshold_is_inclusive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sizes = [("a", 100), ("a", 80), ("b", 100), ("b", 79)]
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size + 1)) for prefix, size in sizes
    ]
    groups_df = group_near_duplicates(documents(spark, texts), shingle_words=2)
    assert collect_sorted_tuples(groups_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_cluster_spanning_many_blocks_loses_no_edges(spark):
    base_text = prose("hot")
    variant_text = perturb_text(base_text, "relative", 14)
    perturbed = [
        perturb_text(base_text if n % 3 else variant_text, n, n % 13)
        for n in range(400)
    ]
    texts = with_random_ids([*perturbed, *[base_text] * 300, *map(prose, range(50))])
    groups_df = group_near_duplicates(
        documents(spark, texts), shingle_words=2, block_size=24
    )
    assert collect_sorted_tuples(groups_df) == plain.near_duplicate_groups(texts, 2)


def test_finds_near_duplicates_among_thousands_of_documents_sharing_a_passage(spark):
    suffixes = [
        *(prose(n, 20) for n in range(5000)),
        *(prose(f"copy {n}", 4) for n in range(3)),
    ]
    texts = with_random_ids([f"{prose('passage', 40)} {suffix}" for suffix in suffixes])
    shingle_sets = {doc_id: plain.shingles(text, 5) for doc_id, text in texts.items()}
    doc_freq = Counter(
        shingle for shingles in shingle_sets.values() for shingle in shingles
    )
    # A document sharing under 80% of its shingles with the rest of the corpus has no near-duplicate.
    singletons = {
        n
        for n, shingles in shingle_sets.items()
        if 5 * sum(doc_freq[s] > 1 for s in shingles) < 4 * len(shingles)
    }
    expected = plain.near_duplicate_groups(
        {n: texts[n] for n in texts.keys() - singletons}, 5
    )
    assert [kept for *_, kept in expected] == [True, False, False]
    expected += [(n, len(shingle_sets[n]), n, True) for n in singletons]
    assert collect_sorted_tuples(
        group_near_duplicates(documents(spark, texts))
    ) == sorted(expected)


@pytest.mark.parametrize("holders", [9, 200])
def test_oversized_lsh_bucket_stays_connected_across_partitions_and_batches(
    spark, settings, holders
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    rng = random.Random(3)
    labels = [*[1] * holders, 0, 2]
    rows = [(n, [label], rng.randbytes(32)) for n, label in enumerate(labels)]
    signatures_df = table(spark, "doc_id long, labels array<long>, sketch binary", rows)
    components_df = connected_components(LSHForest().candidates(signatures_df, 0.8))
    assert collect_sorted_tuples(components_df) == [(n, 0) for n in range(1, holders)]


def test_dense_regions_use_longer_label_prefixes():
    def encode_label(digits):
        return sum(
            int(digit) << 7 * position
            for position, digit in enumerate(reversed(digits))
        )

    sparse = ["11111000", "11112000", "11113000"]
    dense = ["22221000", "22222100", "22222200", "22222300", "22223000"]
    pairs = LSHForest(region_size=3).neighbours(
        np.array([*map(encode_label, sparse + dense)])
    )
    assert set(zip(*pairs)) == {
        (0, 1),
        (1, 2),
        (0, 2),
        (3, 4),
        (4, 5),
        (5, 6),
        (4, 6),
        (6, 7),
    }


def test_finds_connected_components_spanning_multiple_tasks(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    rng = random.Random(2)
    path, hub = rng.sample(range(120), 120), 400
    edges = [
        *pairwise(path),
        *((hub, leaf) for leaf in range(300, 400)),
        (7, 7),
        (999, 999),
    ]
    components_df = connected_components(
        table(spark, EDGE_SCHEMA, rng.sample(edges, len(edges))), links_per_task=30
    )
    assert collect_sorted_tuples(components_df) == [(n, 0) for n in range(1, 120)] + [
        (n, 300) for n in range(301, 401)
    ]
