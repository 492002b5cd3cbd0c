"""Predefined corpus jobs over a directory of Parquet tables named ``<name>.parquet``.

Input tables: ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2

from tallycast.llm import (
    chat,
    decontamination,
    near_duplicates,
    packing,
    passages,
    pii,
    quality,
    sharding,
    tokens,
    toxicity,
    urls,
)
from tallycast.llm.rows import sanitize_text
from tallycast.operators.skew import repartition_small_scan
from tallycast.sources.tables import table_path

ALLOWED_URLS = ("example.net/en/", "org/fr/")
BLOCKED_URLS = ("net/", "example.com/de/")
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 4096
NUM_SHARDS = 40
SURROGATE_KEY_SETTING = "spark.tallycast.surrogate.secret"
_INSECURE_FALLBACK_KEY = "public key for trial runs"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read(spark, data_dir, "documents")).select(
        "doc_id", "text"
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest matching URL rule. Unmatched pages are allowed."""
    classified = urls.apply_url_rules(
        read(spark, data_dir, "pages"), ALLOWED_URLS, BLOCKED_URLS
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with word-bigram Jaccard similarity >= 0.8 and mark one per group as kept."""
    return near_duplicates.group_near_duplicates(
        _read_texts(spark, data_dir), shingle_words=2
    )


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return build_sequence_layout(_read_texts(spark, data_dir))


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed position of each document chunk, with a checksum instead of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokens.tokenize_and_chunk(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def assess_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each document using heuristics and similarity to documents labelled high quality."""
    docs = _read_texts(spark, data_dir)
    trusted = quality.sample_trusted_docs(docs, read(spark, data_dir, "labels"))
    return quality.assess_quality(docs, trusted).drop("text")


def detect_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with substituted values."""
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.find_contamination(_read_texts(spark, data_dir), benchmark)


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13+ words found in an earlier document, and hash the remaining text."""
    cleaned = passages.remove_repeated_passages(read(spark, data_dir, "documents"))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def build_shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 40 shards whose row counts differ by at most one.

    ``size`` includes a 16-byte record header. ``grown_shard`` is null because assignment depends on
    shard load, so a document's shard after adding another can't be derived from its id alone.
    """
    size = octet_length(sanitize_text()).cast("long") + 16
    checksum = crc32(sanitize_text())
    docs = read(spark, data_dir, "documents")
    records = docs.select("doc_id", size.alias("size"), checksum.alias("text_crc32"))
    return sharding.assign_shards(records, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )


def render_training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render logged conversations for training, excluding any that are a prefix of a longer one."""
    return chat.format_chats(read(spark, data_dir, "conversations"))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the labels for evaluation."""
    docs = _read_texts(spark, data_dir)
    labels = read(spark, data_dir, "labels")
    model = toxicity.train_toxicity(docs, labels.filter(~_is_holdout()))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def pseudonymise_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in each document's text with surrogate values."""
    pseudonymised = pii.pseudonymise(
        _read_texts(spark, data_dir), get_surrogate_key(spark)
    )
    return pseudonymised.withColumn("n_replaced", F.size("surrogates"))


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymisation secret. If unset, warn and use an insecure default."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can test guesses against surrogates",
            SURROGATE_KEY_SETTING,
        )
    return (key or _INSECURE_FALLBACK_KEY).encode()
