"""Heuristic quality filters and a hashed n-gram likelihood ratio, using only built-in expressions.

The ratio follows Moore and Lewis (2010) and Xie et al. (2023): a document is high quality if it is
about as likely, or more, under a multinomial n-gram model of trusted text as under one of the raw
corpus.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from operator import add
from string import punctuation, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_remove,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallycast.llm.rows import (
    bitmap_filtered_join,
    sample_ids,
    build_lookup_array,
    sanitize_text,
    with_columns_once,
)
from tallycast.operators.skew import lookup
from tallycast.workspace import materialize

_SPACE = f"[{whitespace}]"
_NOT_SPACE = f"[^{whitespace}]"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_PUNCTUATION_PATTERN = f"[{re.escape(punctuation)}{whitespace.strip(' ')}]+"
_SENTENCE_PATTERN = r"[^.\n]{20,}"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RESULT_COLUMNS = (*_COUNT_COLUMNS, "base_failed", "kept", "log_ratio")
# Use integer weights so that their sums do not depend on row order.
_FULL_WEIGHT = 1 << 16


def sample_trusted_docs(
    docs: DataFrame, labels: DataFrame, max_documents: int = 50_000
) -> DataFrame:
    """Return the documents for up to ``max_documents`` ids labelled with a ``quality`` of 1."""
    ids = sample_ids(labels.filter(col("quality") == 1), max_documents)
    return docs.join(broadcast(ids), "doc_id", "semi")


def assess_quality(
    docs: DataFrame,
    trusted: DataFrame,
    min_log_ratio: float = -0.35,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    bucket_bits: int = 17,
    prior_count: float = 5.0,
) -> DataFrame:
    """Add count columns, ``base_failed``, ``kept`` and ``log_ratio`` to each row.

    Text is split on ASCII whitespace. The counts are ``n_words``; ``word_chars``, the code points
    in words; ``n_symbols``, the characters in ``#*$%&|<>``; ``n_dup_lines``, the non-blank lines
    that duplicate an earlier line; and ``n_repeat_words``, the words in trigrams that occur more
    than once. A text fails the base rules if it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of them are repeated.

    Token unigrams and bigrams are hashed to ``bucket_bits`` bits and counted over all of ``docs``
    and all of ``trusted``. ``log_ratio`` is a text's mean log ratio of trusted to raw relative
    frequency, in nats. A text is kept if it passes the base rules and that mean is at least
    ``min_log_ratio``. Numerator and denominator are smoothed with ``prior_count`` trusted
    occurrences, so rare buckets stay neutral, and only the base rules apply if there is no trusted
    text. In both corpora, texts that share most of their sentences are downweighted so that a text
    is not rejected for being duplicated often. Few other texts are shuffled, and texts are
    shuffled only to join those weights.

    Null or blank texts have counts and a ratio of 0. Each row is scored separately, including
    duplicates and rows without an id. Input columns with the same names as outputs are replaced.
    """
    ratios = build_lookup_array(
        _log_ratios(docs, trusted, bucket_bits, prior_count), 1 << bucket_bits
    )
    df = docs.drop(*_RESULT_COLUMNS).select(
        struct("*").alias("row"), sanitize_text().alias("text")
    )
    scored = _with_log_ratio(_with_counts(df), ratios, bucket_bits)
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    fails_base_rules = (col("n_words") < min_words) | is_repetitive
    is_kept = ~fails_base_rules & (col("log_ratio") >= min_log_ratio)
    return scored.select(
        "row.*",
        *_COUNT_COLUMNS,
        fails_base_rules.alias("base_failed"),
        is_kept.alias("kept"),
        "log_ratio",
    )


def drop_low_quality(docs: DataFrame, trusted: DataFrame, **settings) -> DataFrame:
    """Return the rows that ``assess_quality`` keeps with these settings, with columns unchanged."""
    wrapped = docs.select(struct("*").alias("document"), "text")
    return (
        assess_quality(wrapped, trusted, **settings).filter("kept").select("document.*")
    )


def _log_ratios(
    raw: DataFrame, trusted: DataFrame, bits: int, prior: float
) -> DataFrame:
    def count_features(docs: DataFrame, count_column: str) -> DataFrame:
        texts = _with_weight(docs.select(sanitize_text().alias("text")))
        tokens = texts.select("weight", _tokenize().alias("token"))
        bigrams = inline(arrays_zip("token", _array_tail("token").alias("next")))
        token_bucket = _bucket("token", bits)
        next_bucket = _bucket("next", bits)
        feature_index = explode(
            array(token_bucket, _bigram_bucket(token_bucket, next_bucket))
        ).alias("index")
        features = tokens.select("weight", bigrams).select("weight", feature_index)
        return features.groupBy("index").agg(
            (F.sum("weight") / _FULL_WEIGHT).alias(count_column)
        )

    counts = count_features(raw, "raw").join(
        count_features(trusted, "trusted"), "index", "full"
    )
    counts = materialize(counts.fillna(0))
    raw_total, trusted_total = counts.agg(F.sum("raw"), F.sum("trusted")).first()
    expected = col("raw") * ((trusted_total or 0) / (raw_total or 1))
    ratio = (col("trusted") + prior) / (expected + prior)
    return counts.select("index", log(ratio).alias("value"))


def _with_weight(texts: DataFrame) -> DataFrame:
    """Add a ``weight`` that is divided by the median document frequency of a text's sentences.

    Sentences are counted by 64-bit hash. Texts may lack an id, so the hash of all of a text's
    sentences is used as the join key.
    """
    sentences = regexp_extract_all("text", lit(_SENTENCE_PATTERN), 0)
    hashes = array_distinct(transform(sentences, lambda sentence: xxhash64(sentence)))
    df = with_columns_once(
        with_columns_once(texts, hashes=hashes), doc_id=xxhash64("hashes")
    )
    doc_sentences = df.select(
        "doc_id", size("hashes").alias("n"), explode("hashes").alias("sentence")
    )
    doc_sentences = materialize(
        doc_sentences.groupBy("doc_id", "n", "sentence").count()
    )
    shared_sentences = (
        doc_sentences.groupBy("sentence")
        .agg(F.sum("count").alias("holders"))
        .filter("holders > 1")
    )
    frequencies = lookup(
        doc_sentences, materialize(shared_sentences), ["sentence"], salts=1
    )
    # Sentences unique to a text are omitted but would sort last, so a median among them is null.
    sorted_frequencies = sort_array(collect_list("holders"), asc=False)
    median = get(sorted_frequencies, shiftright(col("n") - 1, 1))
    copy_counts = (
        frequencies.groupBy("doc_id", "n")
        .agg(median.alias("copies"))
        .drop("n")
        .dropna()
    )
    joined = bitmap_filtered_join(
        df.select("doc_id", "text"), materialize(copy_counts), "left"
    )
    return with_columns_once(
        joined, weight=ceil(_FULL_WEIGHT / coalesce("copies", lit(1)))
    )


def _tokenize() -> Column:
    """Split ``text`` into words and runs of ASCII punctuation and line breaks."""
    return array_remove(
        split(regexp_replace("text", _PUNCTUATION_PATTERN, " $0 "), " "), ""
    )


def _array_tail(column: str) -> Column:
    return F.slice(column, 2, size(column))


def _bucket(token: Column | str, bits: int) -> Column:
    return shiftrightunsigned(F.hash(token), 32 - bits)


def _bigram_bucket(first_bucket: Column, second_bucket: Column) -> Column:
    return shiftright(first_bucket, 1).bitwiseXOR(second_bucket)


def _with_log_ratio(df: DataFrame, ratios: Column, bits: int) -> DataFrame:
    """Add the mean ``log_ratio`` over unigrams and bigrams. The last token is paired with null."""

    def score_token(token_bucket: Column, next_bucket: Column) -> Column:
        return (
            col("token_ratios")[token_bucket]
            + col("pair_ratios")[_bigram_bucket(token_bucket, next_bucket)]
        )

    df = with_columns_once(df, tokens=_tokenize())
    df = with_columns_once(
        df, buckets=transform("tokens", lambda token: _bucket(token, bits))
    )
    padded_buckets = array_append("buckets", _bucket(lit(None), bits))
    df = with_columns_once(df, following=F.slice(padded_buckets, 2, size("buckets")))
    total = aggregate(zip_with("buckets", "following", score_token), lit(0.0), add)
    # An alias referenced once is inlined. A second reference would copy the array into every row.
    with_ratios = df.withColumns({"token_ratios": ratios, "pair_ratios": ratios})
    with_total = with_ratios.select(*df.columns, total.alias("total"))
    n_features = greatest(2 * size("buckets"), lit(1))
    return with_columns_once(with_total, log_ratio=col("total") / n_features)


def _with_counts(df: DataFrame) -> DataFrame:
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(_NOT_SPACE))
    df = with_columns_once(df, pieces=split("text", _SPACE))
    df = with_columns_once(
        df, words=array_remove("pieces", ""), spaces=size("pieces") - 1
    )
    df = with_columns_once(_with_repeats(df), lines=lines)
    repeated_positions = flatten(
        transform("repeats", lambda start: array(start, start + 1, start + 2))
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length("text") - col("spaces"),
        "n_symbols": regexp_count("text", lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size(array_distinct(repeated_positions)),
    }
    return with_columns_once(
        df, **{name: count.cast("long") for name, count in counts.items()}
    )


def _with_repeats(df: DataFrame) -> DataFrame:
    """Add ``repeats``, the start positions of the trigrams in ``words`` that occur more than once.

    Sorting packed (hash, position) integers finds the candidates. Only those are sorted as strings.
    """

    def trigram_at(position: Column) -> list[Column]:
        return [get("words", position + i) for i in range(3)]

    def pack_hash_and_position(word: Column, position: Column) -> Column:
        return (
            xxhash64(word, *trigram_at(position)[1:])
            .bitwiseAND(-1 << 32)
            .bitwiseOR(position)
        )

    def resolve_trigram(candidate: Column) -> Column:
        position = candidate.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *trigram_at(position)).alias("run"), position.alias("place")
        )

    first_words = F.slice("words", 1, greatest(size("words") - 2, lit(0)))
    df = with_columns_once(df, unsorted=transform(first_words, pack_hash_and_position))
    df = with_columns_once(df, numbers=sort_array("unsorted"))
    candidates = _adjacent_matches(
        "numbers", lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0
    )
    df = with_columns_once(
        df, runs=sort_array(transform(array_distinct(candidates), resolve_trigram))
    )
    return df.withColumn(
        "repeats", _adjacent_matches("runs", lambda a, b: a["run"] == b["run"])["place"]
    )


def _adjacent_matches(
    sorted_column: str, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return both elements of each adjacent pair in an array that satisfies ``predicate``."""

    def pair_if_match(left: Column, right: Column) -> Column:
        return when(predicate(left, right), array(left, right)).otherwise(array())

    return flatten(zip_with(sorted_column, _array_tail(sorted_column), pair_if_match))
