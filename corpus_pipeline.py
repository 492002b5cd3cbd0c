"""Five-stage pipeline that turns raw documents into a layout of packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input data directory.
All stages except the last preserve their input columns, regardless of name. Every stage accepts
an empty table, and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from tallycast.llm import decontamination, jobs, near_duplicates, pii, quality
from tallycast.operators.skew import repartition_small_scan
from tallycast.workspace import output_folder, store


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or dissimilar to those labelled as good.

    Rows are evaluated independently, including those with null or duplicate ids.
    """
    trusted_docs = quality.sample_trusted_docs(
        docs, jobs.read(spark, data_dir, "labels")
    )
    return quality.drop_low_quality(docs, trusted_docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, 80% similarity).

    Null and blank texts are kept without clustering. Null and duplicate ids are dropped.
    """
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with substituted values.

    Null and blank texts are kept. Null and duplicate ids are dropped.
    """
    return decontamination.drop_contaminated(
        docs, jobs.read(spark, data_dir, "benchmark")
    )


def pseudonymise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` for modified texts.

    Null and blank texts are left unchanged. Null and duplicate ids are dropped.
    """
    nested_docs = docs.select("doc_id", "text", struct("*").alias("document"))
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(size("surrogates") > 0, length).otherwise(
            col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    pseudonymised = pii.pseudonymise(nested_docs, jobs.get_surrogate_key(spark))
    return pseudonymised.select(document.alias("document")).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 4096 tokens.

    A null or empty text counts as one token. Null and duplicate ids are dropped.
    """
    return jobs.build_sequence_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``. Each writes a table named after it, which the next reads.

    Tables are written to ``out_dir``, where they must not exist yet, or to a new shared folder.
    """
    folder = output_folder(spark, out_dir, "corpus")
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(
            stage(spark, repartition_small_scan(docs), sf_dir), f"{folder}/{name}"
        )
    return docs
