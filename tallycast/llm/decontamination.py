"""Detect benchmark contamination in a corpus, including items with changed numbers, names or units.

Documents and items are tokenized into templates, in which numbers, names and units are typed
placeholders, and their sliding windows are joined by hash. Matches with the same offset between
item and document form an alignment. An alignment is valid if its slots map consistently: each item
value maps to a single document value, and distinct names stay distinct. It must also contain a
minimum number of literal words, which may appear anywhere between its placeholders.

Name detection relies on capitalization, and a template made up mostly of placeholders would match
anything. Texts are therefore also tokenized without placeholders, to detect quotations with
different casing and items that consist mostly of numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    flatten,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallycast.llm import arrays
from tallycast.llm.rows import (
    build_bitmap,
    select_id_and_text,
    bitmap_filtered_join,
    deduplicate_by_id,
    sanitize_text,
)
from tallycast.operators.skew import lookup
from tallycast.workspace import materialize

# English number words, unit names, and common sentence openers excluded from name detection.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen"""
UNITS = """mm cm km meter meters metre metres kilometer kilometers kilometre kilometres inch inches
    foot feet yard yards mile miles mg kg gram grams kilogram kilograms ounce ounces pound pounds
    ton tons ml liter liters litre litres cup cups gallon gallons second seconds minute minutes
    hour hours day days week weeks month months year years mph degree degrees percent cent cents
    dollar dollars euro euros yen"""
OPENERS = """after an and at before but does each every find for given he her his how if in is it
    on she suppose the then there they this what when where which while who why"""

_WORD, _NUMBER, _NAME, _UNIT = range(4)
_WINDOWS = (
    "id long, template boolean, n_terms long, width long, place long, hash long, "
    "slots array<long>, names array<long>, words array<long>"
)
_KEY = ["hash", "template", "width"]
# Cap the prefilter at 32 MB. A denser bitmap gives more false positives but no false negatives.
_BITMAP_WORDS_PER_WINDOW = 32
_MAX_BITMAP_WORDS = 1 << 22


@dataclass(frozen=True)
class OverlapThresholds:
    """Minimum overlap with a benchmark item for a document to be flagged as contaminated.

    Consistent windows of ``window_terms`` terms must cover at least ``min_terms`` of the item's
    terms, or a fraction ``min_share`` of them. Items shorter than a window form a single window,
    and those with fewer than ``shortest_item`` terms are skipped as too generic. An alignment needs
    enough literal words to fill half a window, or half of ``shortest_item`` if it covers the
    entire item.

    A window is boilerplate, such as a shared instruction, if it occurs in more than ``stock_ratio``
    times as many items as its item's rarest window. It counts normally if the document also matches
    a distinctive window of that item. Boilerplate alone must cover ``passage_terms`` terms, as a
    shared reading passage would, and then it matches every item that contains it.
    """

    window_terms: int = 8
    min_terms: int = 13
    min_share: float = 0.6
    shortest_item: int = 5
    stock_ratio: int = 16
    passage_terms: int = 50


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag and matched item count ``n_items``.

    ``benchmark`` must have ``item_id`` and ``text``. The result also includes the ``item_id`` with
    the highest ``coverage`` (ties go to the smallest id) and whether that match is
    ``reparameterised``. These three columns are null for clean documents. Matching ignores case,
    punctuation and whitespace.

    Null or blank text never matches, on either side. Documents are deduplicated by id, and those
    with a null id are dropped. Duplicate items count once, and all items with a null id count as
    a single item. Other columns are ignored.
    """
    docs = deduplicate_by_id(docs)
    leaks = _find_leaks(docs, benchmark, thresholds)
    return (
        docs.select("doc_id")
        .join(leaks, "doc_id", "left")
        .select(
            "doc_id",
            isnotnull("n_items").alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            "item_id",
            "coverage",
            "reparameterised",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Deduplicate documents and drop those flagged by ``find_contamination``. Keeps all columns."""
    docs = deduplicate_by_id(docs)
    return bitmap_filtered_join(
        docs,
        materialize(_find_leaks(docs, benchmark, thresholds).select("doc_id")),
        "anti",
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, thresholds: OverlapThresholds
) -> DataFrame:
    index = _build_benchmark_index(benchmark, thresholds)
    windows = materialize(_candidate_document_windows(docs, index))
    matches = _count_covered_terms(windows, index, thresholds)
    if index.filter("stock").count():
        matches = matches.unionByName(
            _find_boilerplate_passages(windows, index, thresholds)
        )
    matches = matches.withColumn("coverage", col("n") / col("item_n_terms"))
    is_leak = (col("n") >= thresholds.min_terms) | (
        col("coverage") >= thresholds.min_share
    )
    match_details = struct("item_id", "coverage", "reparameterised")
    best_match = min_by(
        match_details, struct(-col("coverage"), "item_id", "reparameterised")
    )
    n_items = count_distinct(struct("item_id"))
    leaks = (
        matches.filter(is_leak)
        .groupBy("doc_id")
        .agg(n_items.alias("n_items"), best_match.alias("best"))
    )
    return leaks.select("doc_id", "n_items", "best.*")


def _count_covered_terms(
    windows: DataFrame, index: DataFrame, thresholds: OverlapThresholds
) -> DataFrame:
    """Count terms covered by consistent alignments (``n``) per document, item and tokenization."""
    group_keys = ["doc_id", "item_id", "template", "item_n_terms"]
    slots_consistent = _count_distinct_elements(
        arrays_zip("item_slots", "slots")
    ) == _count_distinct_elements("item_slots")
    is_consistent = slots_consistent & (
        _count_distinct_elements("names") == _count_distinct_elements("item_names")
    )
    word_positions = transform("item_words", lambda offset: col("item_place") + offset)
    alignments = (
        _join_windows(windows, index)
        .withColumn("words", word_positions)
        .groupBy(*group_keys, col("place") - col("item_place"))
        .agg(
            sort_array(_collect_distinct_elements(_covered("item_place"))).alias(
                "covered"
            ),
            is_consistent.alias("consistent"),
            bool_or(col("item_slots") != col("slots")).alias("reparameterised"),
            _count_distinct_elements("words").alias("n_words"),
            F.max("width").alias("width"),
            bool_or("item_telling").alias("telling"),
        )
    )
    is_full_match = size("covered") == col("item_n_terms")
    has_enough_words = 2 * col("n_words") >= least(
        "width", when(is_full_match, thresholds.shortest_item)
    )
    return (
        alignments.filter(has_enough_words)
        .withColumn(
            "suspect", bool_or("telling").over(Window.partitionBy("doc_id", "item_id"))
        )
        .filter("consistent AND suspect")
        .groupBy(*group_keys)
        .agg(
            _count_distinct_elements("covered").alias("n"),
            F.max("reparameterised").alias("reparameterised"),
        )
    )


def _find_boilerplate_passages(
    windows: DataFrame, index: DataFrame, thresholds: OverlapThresholds
) -> DataFrame:
    """Return ``_count_covered_terms`` rows where boilerplate alone covers ``passage_terms`` terms.

    Items with the same boilerplate windows, at any start offset, are aligned once per document.
    """
    item_keys = ["id", "template", "n_terms"]
    is_passage = col("n") >= thresholds.passage_terms
    start = F.min("place").over(Window.partitionBy(*item_keys))
    boilerplate = (
        index.filter("stock").drop("stock").withColumn("place", col("place") - start)
    )
    passage_windows = sort_array(
        collect_set(struct(*boilerplate.drop(*item_keys).columns))
    ).alias("parts")
    passages = boilerplate.groupBy(*item_keys).agg(
        passage_windows, _count_distinct_elements(_covered("place")).alias("n")
    )
    passages = passages.filter(is_passage).withColumn(
        "wording", xxhash64("template", "parts")
    )
    passages = materialize(passages)
    passage_index = passages.dropDuplicates(["wording"]).select(
        col("wording").alias("id"),
        "template",
        col("n").alias("n_terms"),
        inline("parts"),
        lit(False).alias("stock"),
    )
    matches = _count_covered_terms(
        windows, materialize(passage_index), thresholds
    ).filter(is_passage)
    matches = matches.withColumnRenamed("item_id", "wording").drop("item_n_terms")
    items = passages.select("wording", "id", "n_terms").toDF(
        "wording", "item_id", "item_n_terms"
    )
    return lookup(matches, items, ["wording"]).drop("wording")


def _join_windows(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Join document windows to benchmark item windows.

    Boilerplate and placeholder-only windows are joined only for candidate document-item pairs, to
    avoid a cross product of all the documents and items that contain them.
    """
    index = index.withColumn("telling", ~col("stock") & (size("words") > 0))
    index = index.toDF(
        *(name if name in _KEY else f"item_{name}" for name in index.columns)
    )
    distinctive_matches = lookup(windows, index.filter("item_telling"), _KEY, salts=1)
    generic_windows = index.filter("NOT item_telling")
    if not generic_windows.count():
        return distinctive_matches
    candidate_pairs = distinctive_matches.select("doc_id", "item_id").distinct()
    candidate_windows = lookup(candidate_pairs, generic_windows, ["item_id"])
    return distinctive_matches.unionByName(
        candidate_windows.join(windows, ["doc_id", *_KEY])
    )


def _covered(place: str) -> Column:
    return sequence(place, col(place) + col("width") - 1)


def _collect_distinct_elements(array_col: Column | str) -> Column:
    return array_distinct(flatten(collect_set(array_col)))


def _count_distinct_elements(array_col: Column | str) -> Column:
    return size(_collect_distinct_elements(array_col))


def _build_benchmark_index(
    benchmark: DataFrame, thresholds: OverlapThresholds
) -> DataFrame:
    def extract_item_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tokens in _tokenize_batches(batches):
            widths = np.minimum(np.diff(tokens.bounds), thresholds.window_terms)
            for width in set(
                widths[np.diff(tokens.bounds) >= thresholds.shortest_item].tolist()
            ):
                starts = arrays.window_starts(tokens.owner, width)
                yield tokens.windows(
                    width, starts[widths[tokens.owner[starts]] == width]
                )

    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    return _with_boilerplate_flag(
        materialize(items.mapInArrow(extract_item_windows, _WINDOWS)),
        thresholds.stock_ratio,
    )


def _candidate_document_windows(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Return candidate windows, using a bitmap of item hashes to drop nearly all non-matches."""
    n_windows, widths = index.agg(count("*"), collect_set("width")).first()
    n_words = min(_BITMAP_WORDS_PER_WINDOW << n_windows.bit_length(), _MAX_BITMAP_WORDS)
    sparse_bitmap = build_bitmap(index, col("hash"), n_words).toArrow()
    bitmap = np.zeros(n_words, np.int64)
    bitmap[sparse_bitmap["index"].to_numpy()] = sparse_bitmap["value"].to_numpy()
    prefilter = docs.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))

    def extract_document_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tokens in _tokenize_batches(batches):
            for width in widths:
                hashes = arrays.hash_windows(tokens.symbols, width)
                bits = prefilter.value[(hashes >> 6 & n_words - 1).view(np.int64)] >> (
                    hashes & 63
                )
                yield tokens.windows(width, np.flatnonzero(bits & 1))

    windows = select_id_and_text(docs).mapInArrow(extract_document_windows, _WINDOWS)
    return windows.withColumnRenamed("id", "doc_id")


def _with_boilerplate_flag(index: DataFrame, ratio: int) -> DataFrame:
    """Materialize the item windows with a ``stock`` column that flags boilerplate."""
    item_counts = index.groupBy(*_KEY).agg(
        count_distinct(struct("id")).alias("holders")
    )
    count_if_has_words = when(size("words") > 0, col("holders"))
    min_count = F.min(count_if_has_words).over(
        Window.partitionBy("id", "template", "n_terms")
    )
    with_counts = lookup(index, item_counts, _KEY, salts=1)
    is_boilerplate = col("holders") > ratio * coalesce(min_count, "holders")
    return materialize(
        with_counts.select(*index.columns, is_boilerplate.alias("stock"))
    )


class _Tokenization:
    """A tokenized batch of texts, with the type and value hash of each term."""

    def __init__(
        self, ids: pa.Array, bounds: np.ndarray, values: np.ndarray, kinds=None
    ):
        self._ids = ids
        self._values = values
        self._is_template = kinds is not None
        self._kinds = kinds if self._is_template else np.zeros(len(values), np.uint8)
        self.bounds = bounds
        self.owner = arrays.parent_indices(bounds)
        self.symbols = np.where(self._kinds == _WORD, values, self._kinds)

    def windows(self, width: int, places: np.ndarray) -> pa.RecordBatch:
        """Return a row per window starting at ``places``, unless it crosses a text boundary."""
        term_indices = places[:, None] + np.arange(width)
        term_indices = term_indices[
            self.owner[term_indices[:, 0]] == self.owner[term_indices[:, -1]]
        ]
        kinds = self._kinds[term_indices]
        text_indices = self.owner[term_indices[:, 0]]
        is_word = kinds == _WORD
        word_offsets = np.flatnonzero(is_word) % width

        def select_values(mask: np.ndarray) -> pa.ListArray:
            values = self._values[term_indices[mask]].view(np.int64)
            return arrays.to_list_array(
                values, arrays.sizes_to_offsets(mask.sum(axis=1))
            )

        hashes = arrays.hash_windows(self.symbols[term_indices.ravel()], width)[::width]
        return pa.record_batch(
            {
                "id": self._ids.take(text_indices),
                "template": np.full(len(term_indices), self._is_template),
                "n_terms": np.diff(self.bounds)[text_indices],
                "width": np.full(len(term_indices), width),
                "place": term_indices[:, 0] - self.bounds[text_indices],
                "hash": hashes.view(np.int64),
                "slots": select_values(kinds != _WORD),
                "names": select_values(kinds == _NAME),
                "words": arrays.to_list_array(
                    word_offsets, arrays.sizes_to_offsets(is_word.sum(axis=1))
                ),
            }
        )


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_Tokenization]:
    """Yield the literal and template tokenizations for batches of (id, text) rows."""
    char_table = arrays.CodePointTable()
    number_words, units, openers = (
        pa.array(arrays.NormalizedTerms([vocabulary], char_table).hashes())
        for vocabulary in (NUMBER_WORDS, UNITS, OPENERS)
    )
    for batch in arrays.split_batches(batches):
        terms = arrays.NormalizedTerms(batch["text"].to_pylist(), char_table)
        hashes = terms.hashes()
        yield _Tokenization(batch[0], terms.bounds, hashes)

        first_chars = terms.points[terms.starts]
        second_chars = terms.points[terms.starts + 1]
        is_capitalised = (
            char_table.is_upper[first_chars] & ~char_table.is_upper[second_chars]
        )
        kinds = np.zeros(len(hashes), np.uint8)
        name_indices = np.flatnonzero(is_capitalised & (terms.ends - terms.starts > 1))
        kinds[name_indices[~np.asarray(pc.is_in(hashes[name_indices], openers))]] = (
            _NAME
        )
        kinds[np.asarray(pc.is_in(hashes, units))] = _UNIT
        kinds[np.asarray(pc.is_in(hashes, number_words))] = _NUMBER
        kinds[char_table.classes[first_chars] == char_table.DIGIT] = _NUMBER
        # Merge multi-term values such as "Mary Ann" and "twenty-one" into one slot each.
        is_start = kinds == _WORD
        is_start[1:] |= (kinds[1:] != kinds[:-1]) | (
            terms.starts[1:] - terms.ends[:-1] > 1
        )
        is_start |= ~np.isin(terms.points[terms.starts - 1], list(b" -"))
        merged_hashes = np.add.reduceat(hashes, np.flatnonzero(is_start))
        yield _Tokenization(
            batch[0],
            arrays.sizes_to_offsets(is_start)[terms.bounds],
            merged_hashes,
            kinds[is_start],
        )
