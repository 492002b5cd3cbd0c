"""Tests for every document operator and pipeline stage on edge-case input tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tallycast.llm import (
    decontamination,
    jobs,
    near_duplicates,
    passages,
    pii,
    quality,
    sharding,
    toxicity,
)
from tests.llm.corpus import prose
from tests.rows import table

SCHEMA = "lang string, doc_id long, text string, n_chars long"
# The email address is fictional.
PII_TEXT = f"{prose(5)} someone@example.org Mary Quill"
ROWS = [
    ("en", None, prose(0), 1),
    *[("en", 1, prose(1), 1)] * 2,
    (None, 2, None, None),
    ("en", 3, "", 0),
    ("en", 4, prose(1), 1),
    ("en", 5, PII_TEXT, len(PII_TEXT)),
    ("de", 6, f"a {prose(6)}", 1),
    ("fr", 6, f"b {prose(7)}", 1),
    ("en", 7, prose(8, 200_000), 1),
]
INTERNAL_COLUMN_NAMES = (
    """row document count index value other family blocks shingles n_shingles words
    tokens lines triples ratios mean bucket entries arc rank edits new kind start end length piece
    ids fold toxic hash place item_id n_items odd.name""".split()
)
OUTPUT_COLUMN_NAMES = (
    "n_words kept log_ratio shard slot score predicted surrogates offset".split()
)
EACH_ROW = [None, 1, 1, 2, 3, 4, 5, 6, 6, 7]
EACH_ID = [1, 2, 3, 4, 5, 6, 7]


def toxicity_scores(spark, docs, data_dir):
    labels_df = docs.select("doc_id", (col("doc_id") % 2).alias("toxic"))
    return toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels_df))


def leaks(spark, docs, data_dir):
    return decontamination.find_contamination(
        docs, jobs.read(spark, data_dir, "benchmark")
    )


# Maps each step name to (function, expected output doc_ids).
OPERATORS = {
    "groups": (
        lambda _, docs, __: near_duplicates.group_near_duplicates(docs),
        EACH_ID,
    ),
    "quality": (lambda _, docs, __: quality.assess_quality(docs, docs), EACH_ROW),
    "leaks": (leaks, EACH_ID),
    "passages": (lambda _, docs, __: passages.remove_repeated_passages(docs), EACH_ID),
    "shards": (lambda _, docs, __: sharding.assign_shards(docs, 3), EACH_ID),
    "toxicity": (toxicity_scores, EACH_ROW),
    "surrogates": (lambda _, docs, __: pii.pseudonymise(docs, b"made-up key"), EACH_ID),
    "pack": (lambda *args: corpus_pipeline.pack(*args).filter("piece = 0"), EACH_ID),
}
STAGES = {
    "filter_quality": (corpus_pipeline.filter_quality, [None, 1, 1, 4, 5, 6, 6, 7]),
    "deduplicate": (corpus_pipeline.deduplicate, [1, 2, 3, 5, 6, 7]),
    "decontaminate": (corpus_pipeline.decontaminate, EACH_ID),
    "pseudonymise": (corpus_pipeline.pseudonymise, EACH_ID),
}
STEPS = OPERATORS | STAGES


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    extra_columns = (
        lit("extra").alias(name) for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
    )
    table(spark, SCHEMA, ROWS).select("*", *extra_columns).coalesce(2).write.parquet(
        path
    )
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def results(spark, odd):
    """Run all steps concurrently, since each spends most of its time waiting on small Spark tasks."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")

    def run_step(step, docs):
        return (
            step(spark, docs, data_dir)
            .toArrow()
            .sort_by("doc_id", null_placement="at_start")
        )

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: [
                pool.submit(run_step, step, docs)
                for docs in (odd, odd.filter("doc_id < 0"))
            ]
            for name, (step, _) in STEPS.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STEPS)
def test_handles_null_and_duplicate_ids_as_documented(results, name):
    assert results[name][0].result()["doc_id"].to_pylist() == STEPS[name][1]


@pytest.mark.parametrize("name", STEPS)
def test_empty_input_returns_no_rows_and_same_unique_columns(results, name):
    full_output, empty_output = (future.result() for future in results[name])
    assert (
        len(empty_output) == 0 and empty_output.column_names == full_output.column_names
    )
    assert len(set(full_output.column_names)) == full_output.num_columns


@pytest.mark.parametrize("name", ["quality", "shards", "toxicity", "surrogates"])
def test_operators_that_add_columns_preserve_passthrough_columns(results, name):
    passthrough = results[name][0].result().select(INTERNAL_COLUMN_NAMES)
    assert {value for row in passthrough.to_pylist() for value in row.values()} == {
        "extra"
    }


@pytest.mark.parametrize("name", STAGES)
def test_stages_preserve_input_columns_and_values_except_pii(results, odd, name):
    output = results[name][0].result()
    input_rows = odd.toArrow().to_pylist()
    assert output.column_names == odd.columns
    changed_rows = [row for row in output.to_pylist() if row not in input_rows]
    assert [row["doc_id"] for row in changed_rows] == [5] * (name == "pseudonymise")
    assert all(
        "Quill" not in row["text"] and row["n_chars"] == len(row["text"])
        for row in changed_rows
    )
