"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    getbit,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from tallycast.workspace import materialize

# 8 MB. A denser bitmap sends more false positives to the exact join, but has no false negatives.
_MAX_ID_BITMAP_WORDS = 1 << 20


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``.

    Among duplicates, the row with the smallest text is kept, with nulls ordered last. The remaining
    columns break ties. Only rows whose id may be duplicated are shuffled.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1")
    if not duplicate_ids.count():
        return docs
    may_be_duplicate = _might_contain(materialize(duplicate_ids))
    text_sort_keys = [isnull("text"), col("text")] if "text" in docs.columns else []
    first_row = min_by(
        struct("*"), struct(*text_sort_keys, xxhash64(to_json(struct("*"))))
    )
    deduplicated = (
        docs.filter(may_be_duplicate)
        .groupBy("doc_id")
        .agg(first_row.alias("row"))
        .select("row.*")
    )
    return docs.filter(~may_be_duplicate).union(deduplicated)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def sample_ids(df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic pseudorandom sample of up to ``limit`` distinct ``doc_id`` values."""
    ids = df.select(col("doc_id").cast("long")).dropna().distinct()
    id_hash = xxhash64("doc_id")
    # Without this prefilter, every partition would send its own top rows to a single final task.
    candidates = ids.filter(
        id_hash / 2.0**64 + 0.5 <= (2 * limit + 100) / max(ids.count(), 1)
    )
    return candidates.orderBy(id_hash, "doc_id").limit(limit)


def bitmap_filtered_join(docs: DataFrame, subset_df: DataFrame, how: str) -> DataFrame:
    """Inner, left or anti join on ``doc_id`` to a materialized table holding a subset of the ids.

    A bitmap of those ids lets most unmatched documents, including their texts, skip the shuffle.
    """
    may_match = _might_contain(subset_df)
    joined = docs.filter(may_match).join(subset_df, "doc_id", how)
    if how == "inner":
        return joined
    return docs.filter(~may_match).unionByName(joined, allowMissingColumns=True)


def build_bitmap(df: DataFrame, hash_column: Column, n_words: int) -> DataFrame:
    """Return the non-zero 64-bit words of a bitmap in which each hash sets one bit.

    A hash sets bit ``hash % 64`` of the ``value`` whose ``index`` is ``(hash >>> 6) % n_words``.
    """
    index, bit = _bit_address(hash_column, n_words)
    mask = call_function("shiftleft", lit(1).cast("long"), bit)
    return df.groupBy(index.alias("index")).agg(bit_or(mask).alias("value"))


def _bit_address(hash_column: Column, n_words: int) -> tuple[Column, Column]:
    index = shiftrightunsigned(hash_column, 6) % n_words
    return index.cast("int"), hash_column.bitwiseAND(63).cast("int")


def _might_contain(df: DataFrame) -> Column:
    id_hash = xxhash64(col("doc_id").cast("long"))
    n_words = min(df.count() + 1, _MAX_ID_BITMAP_WORDS)
    index, bit = _bit_address(id_hash, n_words)
    return (
        getbit(
            build_lookup_array(build_bitmap(df, id_hash, n_words), n_words)[index], bit
        )
        == 1
    )


def build_lookup_array(entries: DataFrame, size: int) -> Column:
    """Collect rows of ``index`` and ``value`` into a fixed-size array that every task can index.

    Missing entries default to 0. The array is a scalar subquery, so it is not stored in any row.
    """
    all_indices = entries.sparkSession.range(size).toDF("index")
    entry = struct("index", zeroifnull("value").alias("value"))
    dense_entries = all_indices.join(entries, "index", "left")
    return materialize(
        dense_entries.agg(sort_array(collect_list(entry))["value"].alias("v"))
    ).scalar()


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated only once per row.

    The optimizer inlines a plain projection into the filters and lambdas that reference it, where
    it would be re-evaluated for every array element. It never inlines a generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))
