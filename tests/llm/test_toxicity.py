import random

import pytest

from tallycast.llm import toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose
from tests.rows import table

# Made-up insults.
INSULTS = ["zog", "blarg", "snivelwart", "grubmuncher", "дрымза"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = prose(seed).split()
    for index in rng.sample(range(len(words)), 3):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


def corpus(doc_ids):
    return {n: prose(n) if n % 8 else make_toxic_text(n) for n in doc_ids}


@pytest.fixture(scope="module")
def training(spark):
    labels = [(n, int(n % 8 == 0)) for n in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (-5, 1),
    ]
    return documents(spark, corpus(range(600))), table(spark, LABELS_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(training):
    return toxicity.train_toxicity(*training, max_per_class=300)


def test_classifies_held_out_documents(spark, model):
    scored_df = toxicity.score_toxicity(
        documents(spark, corpus(range(1000, 1400))), model
    )
    misclassified = [
        n
        for n, predicted in collect_by_id(scored_df, "predicted").items()
        if predicted != (n % 8 == 0)
    ]
    assert len(misclassified) <= 2


def test_detects_toxicity_at_end_of_long_text_and_scores_empty_texts_as_non_toxic(
    spark, model
):
    long_text = prose("long", 50_000)
    texts = [f"{long_text} {' '.join(INSULTS).upper()}!", long_text, *EDGE_CASE_TEXTS]
    toxic_row, *non_toxic_rows = toxicity.score_toxicity(
        documents(spark, texts), model
    ).collect()
    assert toxic_row.predicted == 1 and 0.5 <= toxic_row.score <= 1
    assert all(row.predicted == 0 and 0 <= row.score < 0.5 for row in non_toxic_rows)


def test_training_is_independent_of_partitioning(training, model):
    docs_df, labels_df = (df.repartition(3) for df in training)
    assert toxicity.train_toxicity(docs_df, labels_df, max_per_class=300) == model


@pytest.mark.parametrize("label", [None, 0, 1])
def test_scores_are_constant_when_training_data_lacks_a_class(spark, label):
    docs_df = documents(spark, corpus(range(24)))
    model = toxicity.train_toxicity(
        docs_df, table(spark, LABELS_SCHEMA, [(n, label) for n in range(24)])
    )
    scores_df = (
        toxicity.score_toxicity(docs_df, model).select("score", "predicted").distinct()
    )
    assert [row.predicted for row in scores_df.collect()] == [label or 0]


def test_toxic_near_duplicates_do_not_bias_model_against_benign_words(spark, training):
    docs_df, labels_df = training
    near_duplicates = {n: f"{prose('copied')} zog {n}" for n in range(2000, 2200)}
    all_labels_df = labels_df.union(
        table(spark, LABELS_SCHEMA, [(n, 1) for n in near_duplicates])
    )
    model = toxicity.train_toxicity(
        docs_df.union(documents(spark, near_duplicates)), all_labels_df
    )
    scored_df = toxicity.score_toxicity(
        documents(spark, [prose("copied"), make_toxic_text(-1)]), model
    )
    assert collect_by_id(scored_df, "predicted") == {0: 0, 1: 1}
