import random

import numpy as np
import pytest

from tallycast.llm import passages
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, perturb_text, prose
from tests.rows import get_executed_plan, collect_sorted_tuples


@pytest.mark.parametrize(
    "width, bucket_bytes", [(13, 8 << 20), (13, 9000), (2, 30_000)]
)
def test_passage_removal_matches_reference_implementation(
    spark, monkeypatch, width, bucket_bytes
):
    if bucket_bytes < 10_000:
        monkeypatch.setattr(passages, "_COUNTERS_PER_ENTRY", 1)
    rng = random.Random(1)
    shared_passage = prose("shared", 60)
    long_text = prose("long", 20_000)
    overlapping = [
        f"{prose(n, n)}\n{shared_passage}\t{prose(-n, 5)}" for n in range(40)
    ]
    boundary_cases = [" ".join(shared_passage.split()[:size]) for size in (12, 13)]
    small_vocab = [" ".join(rng.choices("ab", k=40)) for _ in range(30)]
    near_duplicates = [perturb_text(prose("copied"), n, n % 4) for n in range(60)]
    repetitive = [
        f"{prose('inner', 20)} " * 3,
        shared_passage.upper(),
        long_text,
        long_text[500:900] * 2,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping,
        *boundary_cases,
        *small_vocab,
        *near_duplicates,
        *repetitive,
    ]
    texts = dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))

    docs_df = documents(spark, texts)
    cleaned_rows = collect_sorted_tuples(
        passages.remove_repeated_passages(docs_df, width, bucket_bytes)
    )
    assert [row[:4] for row in cleaned_rows] == plain.remove_repeated_passages(
        texts, width
    )
    for doc_id, _, _, cleaned_text, removed_spans in cleaned_rows:
        words = plain.words(texts[doc_id])
        for start, end in reversed(removed_spans):
            del words[start:end]
        assert " ".join(words) == cleaned_text


def test_count_min_sketch_has_no_false_negatives_and_few_false_positives():
    entries = np.unique(
        np.random.default_rng(1).integers(-(2**31), 2**31, 50_000, np.int32)
    )
    sketch = passages.CountMinSketch(6 * len(entries))
    for batch in (entries, entries[:500], np.repeat(entries[500:1000], 256)):
        sketch.add(batch)
    estimates = sketch.estimate(entries)
    assert (estimates[:1000] == 2).all() and estimates.min() == 1
    assert np.mean(estimates[1000:] == 2) < 0.01


def test_all_three_steps_share_one_scan_and_text_shuffle(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = get_executed_plan(passages.remove_repeated_passages(docs_df))
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 2
