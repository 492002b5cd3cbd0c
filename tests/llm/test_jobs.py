"""Integration tests for the built-in corpus jobs and the pipeline, run on the sample tables."""

import os
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallycast.llm import jobs, jobs_sql
from tests.llm import plain
from tests.llm.corpus import collect_by_id
from tests.rows import collect_sorted_tuples


def read_as_dict(path, key="doc_id", value="text"):
    return dict(zip(*pq.read_table(path, columns=[key, value]).to_pydict().values()))


@pytest.fixture(scope="module")
def data_dir(larger_sample_dir):
    return larger_sample_dir


@pytest.fixture(scope="module")
def texts(data_dir):
    return read_as_dict(f"{data_dir}/documents.parquet")


def find_contaminated_ids(texts, data_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = list(
        map(
            normalize, read_as_dict(f"{data_dir}/benchmark.parquet", "item_id").values()
        )
    )
    return {
        doc_id
        for doc_id, text in zip(texts, map(normalize, texts.values()))
        if any(item in text for item in items)
    }


def run_reference_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return sorted(conn.sql(sql).fetchall())


def assert_packed(pieces, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )
    encodings = tokenizer.encode_batch([*texts.values()], add_special_tokens=False)
    expected = []
    for doc_id, encoding in zip(texts, encodings):
        token_ids = np.array([*encoding.ids, 1], "<u4")
        for index, chunk in enumerate(
            np.split(token_ids, range(4096, len(token_ids), 4096))
        ):
            expected.append(
                (doc_id, index, 4096 * index, len(chunk), zlib.crc32(chunk))
            )
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    token_counts = plain.count_sequence_tokens(pieces).values()
    assert (
        max(token_counts) <= 4096 and len(token_counts) < sum(token_counts) / 4096 + 3
    )


def test_classify_page_urls(spark, data_dir):
    urls = read_as_dict(f"{data_dir}/pages.parquet", "page_id", "url")
    rules = (jobs.ALLOWED_URLS, jobs.BLOCKED_URLS)
    expected = sorted(
        (page_id, *plain.classify_url(url, *rules)) for page_id, url in urls.items()
    )
    actual = collect_sorted_tuples(jobs.classify_page_urls(spark, data_dir))
    assert actual == expected == run_reference_sql(jobs_sql.URL_VERDICTS, data_dir)


def test_find_near_duplicate_groups(spark, data_dir, texts):
    actual = collect_sorted_tuples(jobs.find_near_duplicate_groups(spark, data_dir))
    assert actual == run_reference_sql(jobs_sql.NEAR_DUPLICATE_GROUPS, data_dir)


def test_pack_training_sequences(spark, data_dir, texts):
    assert_packed(jobs.pack_training_sequences(spark, data_dir).collect(), texts)


def test_assess_document_quality(spark, data_dir, texts):
    labels = read_as_dict(f"{data_dir}/labels.parquet", value="quality")
    rows = jobs.assess_document_quality(spark, data_dir).sort("doc_id").collect()
    expected = [
        (doc_id, *plain.quality_counts(texts[doc_id])) for doc_id in sorted(texts)
    ]
    assert [row[:7] for row in rows] == expected
    labelled_rows = [
        row for row in rows if row.doc_id in labels and not row.base_failed
    ]
    assert all(row.kept == labels[row.doc_id] for row in labelled_rows)


def test_detect_benchmark_leaks(spark, data_dir, texts):
    expected = find_contaminated_ids(texts, data_dir)
    actual = collect_by_id(jobs.detect_benchmark_leaks(spark, data_dir), "contaminated")
    assert expected and actual == {doc_id: doc_id in expected for doc_id in texts}


def test_deduplicate_passages(spark, data_dir, texts):
    actual = collect_sorted_tuples(jobs.deduplicate_passages(spark, data_dir))
    assert actual == run_reference_sql(jobs_sql.PASSAGE_REMOVALS, data_dir)


def test_build_shard_manifest(spark, data_dir, texts):
    manifest = jobs.build_shard_manifest(spark, data_dir).sort("doc_id").collect()
    records = sorted((doc_id, text.encode()) for doc_id, text in texts.items())
    assert [row[:3] for row in manifest] == [
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in records
    ]
    assert Counter(row.shard for row in manifest) == dict.fromkeys(
        range(40), len(texts) / 40
    )


def test_render_training_chats(spark, data_dir):
    chats = jobs.render_training_chats(spark, data_dir).collect()
    rendered_text = "".join(chat.text for chat in chats)
    for turn in pq.read_table(f"{data_dir}/conversations.parquet").to_pylist():
        assert f"<|im_start|>{turn['role']}\n{turn['text']}<|im_end|>" in rendered_text


def test_toxicity_scores_are_accurate_on_holdout_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels = read_as_dict(f"{data_dir}/labels.parquet", value="toxic")
    scores = jobs.score_document_toxicity(spark, data_dir).sort("doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    holdout_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in holdout_rows]) > 0.93

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flip_holdout_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    flipped_labels_df = jobs.read(spark, data_dir, "labels").selectExpr(
        "doc_id", flip_holdout_expr
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert (
        jobs.score_document_toxicity(spark, str(tmp_path)).sort("doc_id").collect()
        == scores
    )


def test_pseudonymise_texts(spark, data_dir, texts):
    pii_pattern = re.compile(
        r"(?i)\S+@\S+\.com|\d{16}|\d+(?:\.\d+){3}|555-\d{4}|[0-9a-f]{40}"
    )
    pseudonymised = collect_by_id(jobs.pseudonymise_texts(spark, data_dir), "text")
    for doc_id, text in texts.items():
        pii_values = pii_pattern.findall(text)
        assert (pseudonymised[doc_id] != text) == bool(pii_values)
        assert not any(value in pseudonymised[doc_id] for value in pii_values)


def test_each_pipeline_stage_processes_full_output_of_previous_stage(
    spark, data_dir, texts, folder
):
    pieces = corpus_pipeline.run(spark, data_dir, folder).collect()
    stage_outputs = (
        read_as_dict(f"{folder}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    )
    filtered, deduplicated, decontaminated, pseudonymised = stage_outputs
    passed_quality = collect_by_id(
        jobs.assess_document_quality(spark, data_dir), "kept"
    )
    assert filtered == {n: text for n, text in texts.items() if passed_quality[n]}
    assert deduplicated == {
        n: filtered[n]
        for n, *_, kept in plain.near_duplicate_groups(filtered, 5)
        if kept
    }
    assert decontaminated == {
        n: deduplicated[n]
        for n in deduplicated.keys() - find_contaminated_ids(deduplicated, data_dir)
    }
    assert (
        pseudonymised.keys() == decontaminated.keys()
        and pseudonymised != decontaminated
    )
    assert len(texts) > len(filtered) > len(deduplicated) > len(decontaminated)
    assert_packed(pieces, pseudonymised)
