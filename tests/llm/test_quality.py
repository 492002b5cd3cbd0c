import math
import random
import re
from collections import Counter

import pytest

from tallycast.llm import quality
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    perturb_text,
    prose,
)
from tests.rows import get_executed_plan, table, collect_sorted_tuples

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_metrics_match_reference_and_only_base_rules_apply_without_trusted_docs(spark):
    rng = random.Random(1)
    repeated_span = " ".join(map(str, range(15)))
    random_texts = [
        "".join(rng.choices("ab#<😀  \n\n\r", k=rng.randrange(200))) for _ in range(100)
    ]
    boundary_cases = [
        prose(0, 49),
        prose(0, 50),
        *(f"{repeated_span} {prose(1, n)} {repeated_span}" for n in (29, 30)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *boundary_cases,
        "a a a a",
        " \n \nx\nx\nx ",
        prose(2, 60_000),
    ]
    docs_df = documents(spark, texts)
    actual = collect_sorted_tuples(
        quality.assess_quality(docs_df, docs_df.limit(0)),
        "doc_id",
        *METRIC_COLUMNS,
        "kept",
    )
    expected = map(plain.quality_counts, texts)
    assert actual == [(n, *counts, not counts[-1]) for n, counts in enumerate(expected)]


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    def extract_features(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return [*tokens, *zip(tokens, [*tokens[1:], None])]

    texts = ["a b, a b c.", "b c a", "a!! b!! c!!", "d", ""]
    raw_counts, trusted_counts = (
        Counter(sum(map(extract_features, subset), [])) for subset in (texts, texts[:2])
    )
    trusted_fraction = trusted_counts.total() / raw_counts.total()
    docs_df = documents(spark, texts)
    actual = collect_by_id(
        quality.assess_quality(docs_df, docs_df.where("doc_id < 2")), "log_ratio"
    )
    for doc_id, text in enumerate(texts):
        ratios = [
            math.log((trusted_counts[f] + 5) / (raw_counts[f] * trusted_fraction + 5))
            for f in extract_features(text)
        ]
        assert actual[doc_id] == pytest.approx(sum(ratios) / max(len(ratios), 1))


def test_drops_unlabelled_junk_and_keeps_prose_without_python_udfs_or_shuffle(spark):
    junk_texts = [
        prose(-n).replace(" ", separator)
        for n, separator in enumerate([" | ", "$$$ ", "!! "] * 5)
    ]
    docs_df = documents(
        spark, [*map(prose, range(100)), prose("long", 20_000), *junk_texts]
    )
    labels = [*((n, 1) for n in range(40)), (0, 1), (101, 0), (102, None), (None, 1)]
    trusted_df = quality.sample_trusted_docs(
        docs_df, table(spark, "doc_id long, quality int", labels), 30
    )
    assert trusted_df.count() == 30
    filtered_df = quality.drop_low_quality(docs_df, trusted_df)
    assert sorted(collect_by_id(filtered_df, "text")) == list(range(101))
    assert not re.search(
        "Python|Arrow|Pandas|Exchange|Join", get_executed_plan(filtered_df)
    )
    assert "_ratios#" not in get_executed_plan(
        filtered_df
    ), "the table of ratios is copied into every row"


@pytest.mark.parametrize(
    "trusted_ids", ["doc_id < 150", "doc_id < 150 OR doc_id >= 430"]
)
def test_large_near_duplicate_cluster_does_not_bias_filtering(spark, trusted_ids):
    def make_article(seed):
        return " ".join(f"{prose(f'{seed}/{n}', 10)}." for n in range(15))

    junk_texts = [make_article(-n).replace(" ", "$$$ ") for n in range(1, 31)]
    near_duplicates = [
        perturb_text(make_article("copied"), n, n % 4) for n in range(300)
    ]
    docs_df = documents(
        spark, [*map(make_article, range(400)), *junk_texts, *near_duplicates]
    )
    rejected_df = quality.assess_quality(docs_df, docs_df.where(trusted_ids)).where(
        "NOT kept"
    )
    assert sorted(collect_by_id(rejected_df, "kept")) == list(range(400, 430))


def test_duplicates_are_downweighted_regardless_of_corpus_sentence_count(spark):
    def make_article(seed):
        return " ".join(f"{prose(f'{seed}/{n}', 10)}." for n in range(15))

    def compute_log_ratios(texts):
        docs_df = documents(spark, texts)
        scored_df = quality.assess_quality(
            docs_df, docs_df.where("doc_id < 20"), bucket_bits=6
        )
        return collect_by_id(scored_df.where("doc_id < 100"), "log_ratio")

    articles = [*map(make_article, range(100))]
    assert compute_log_ratios([*articles, *[articles[-1]] * 15]) == pytest.approx(
        compute_log_ratios(articles)
    )
