"""Classify toxicity by compressing text windows with a toxic and a non-toxic dictionary.

Each word is encoded as two 8-byte hash codes, one for its stem and one for the full word, so a
short insult saves as many bytes as a long one and word fragments save nothing. Both zstandard
dictionaries are built from the codes that best discriminate their class. The default trainer picks
the most frequent strings instead, which would fill both with nearly the same common words, and the
noise in their differences would outweigh the few informative ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    get,
    inline,
    lit,
    log,
    min_by,
    pmod,
    row_number,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallycast.llm import arrays
from tallycast.llm.rows import (
    select_id_and_text,
    deduplicate_by_id,
    sample_ids,
    sanitize_text,
    with_columns_once,
)
from tallycast.workspace import materialize

_CODE_BYTES = 8
_STEM_LETTERS = 5
_WINDOW_CODES = 128
_LEVEL = 6
# Leading zeros keep zstandard from storing a window uncompressed, which would hide small savings.
_LEADING_ZERO_CODES = 12
_NUM_FOLDS = 4
# Maximum codes per dictionary, and minimum ratio of a code's in-class to out-of-class frequency.
_DICTIONARY_CODES, _MIN_RATIO = 4096, 8
# Cross-validation grid for the minimum log-likelihood gain per code and the minimum number of
# bytes saved per window.
_MIN_GAINS = (3, 6, 12, 24, 48)
_WINDOW_THRESHOLDS = (2, 6, 12)


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, minimum bytes saved per window, and logistic regression weights."""

    ordinary: bytes
    toxic: bytes
    window_threshold: int
    weights: tuple[float, ...]


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_per_class: int = 5000
) -> ToxicityModel:
    """Train on a deterministic sample of at most ``max_per_class`` documents per class.

    ``labels`` has columns ``doc_id`` and ``toxic``. Dictionary size, the window threshold and score
    calibration are tuned by cross-validation on documents held out from the dictionaries, with the
    classes reweighted to match the full label distribution.

    Null labels and labels with no matching document are ignored. Labels are deduplicated by id, and
    an id is toxic if any of its labels is. If either class has no examples, the score is constant.
    """
    doc_labels = labels.filter(col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    doc_labels = materialize(
        doc_labels.agg(F.max(col("toxic").cast("int")).alias("toxic"))
    )
    non_toxic, toxic = (
        sample_ids(doc_labels.filter(col("toxic") == label), max_per_class).withColumns(
            {"toxic": lit(label), "fold": pmod(F.hash("doc_id"), lit(_NUM_FOLDS))}
        )
        for label in (0, 1)
    )
    sampled = broadcast(non_toxic.union(toxic))
    examples = materialize(
        _deduplicate_examples(
            select_id_and_text(deduplicate_by_id(docs)).join(sampled, "doc_id")
        )
    )
    ranked = _rank_discriminative_codes(examples)

    def extract_holdout_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        char_table = arrays.CodePointTable()
        for full_batch, fold in (
            (b, fold)
            for b in arrays.split_batches(batches)
            for fold in range(_NUM_FOLDS)
        ):
            batch = full_batch.filter(pc.equal(full_batch["fold"], fold))
            windows = _EncodedWindows(batch["text"], char_table)
            savings = (
                windows.savings(*_build_dictionaries(ranked, fold, n))
                for n in _MIN_GAINS
            )
            matrix = np.hstack(
                [windows.evidence(*x) for x in product(savings, _WINDOW_THRESHOLDS)]
            )
            features = arrays.to_list_array(
                matrix.ravel(), np.arange(len(batch) + 1) * matrix.shape[1]
            )
            yield batch.select(["doc_id", "toxic"]).append_column("evidence", features)

    holdout = examples.mapInArrow(
        extract_holdout_features, "doc_id long, toxic int, evidence array<double>"
    )
    holdout = holdout.toArrow().sort_by("doc_id")
    targets = holdout["toxic"].to_numpy()
    class_counts = np.array(
        doc_labels.agg(*(count_if(col("toxic") == n) for n in (0, 1))).first()
    )
    sample_weights = class_counts[targets] / np.bincount(targets, minlength=2)[targets]
    param_grid = list(product(_MIN_GAINS, _WINDOW_THRESHOLDS))
    features = arrays.flatten_lists(holdout["evidence"]).reshape(
        -1, len(param_grid), _EncodedWindows.FEATURES
    )
    fits = [
        _fit_logistic(features[:, n], targets, sample_weights)
        for n in range(len(param_grid))
    ]
    (_, weights), (min_gain, threshold) = min(zip(fits, param_grid))
    return ToxicityModel(
        *_build_dictionaries(ranked, _NUM_FOLDS, min_gain), threshold, weights
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each text's toxicity probability as ``score`` and its 0/1 class as ``predicted``.

    The score depends only on the text and uses all of its windows. A null or empty text scores the
    same as one with no toxic windows. Rows are scored independently without a shuffle, including
    those with null or duplicate ids. Existing columns named like the outputs are replaced.
    """

    @arrow_udf("double")
    def score(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        char_table = arrays.CodePointTable()
        for batch in arrays.split_batches(
            pa.record_batch({"text": texts}) for texts in text_batches
        ):
            windows = _EncodedWindows(batch["text"], char_table)
            savings = windows.savings(model.ordinary, model.toxic)
            features = windows.evidence(savings, model.window_threshold)
            yield pa.array(_sigmoid((features * model.weights).sum(axis=1)))

    scored = docs.withColumn("score", score(sanitize_text()))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate by class and MinHash so rare words in copied texts do not look discriminative."""

    def hash_trigram(word: Column, index: Column) -> Column:
        return xxhash64(word, *(get("words", index + offset) for offset in (1, 2)))

    tokenized = with_columns_once(examples, words=split("text", " "))
    minhash = array_min(transform("words", hash_trigram))
    first_example = min_by(struct(*examples.columns), "doc_id").alias("example")
    return tokenized.groupBy("toxic", minhash).agg(first_example).select("example.*")


def _encode_texts(
    texts: pa.Array, char_table: arrays.CodePointTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated hash codes and the offsets that delimit each text."""
    terms = arrays.NormalizedTerms(texts.to_pylist(), char_table)
    stems = arrays.mix64(terms.hashes(_STEM_LETTERS))
    return (
        np.column_stack([stems, terms.hashes()]).ravel().view(np.int64),
        2 * terms.bounds,
    )


class _EncodedWindows:
    """A batch of texts encoded as hash codes and split into windows."""

    FEATURES = 4

    def __init__(self, texts: pa.Array, char_table: arrays.CodePointTable):
        codes, offsets = _encode_texts(texts, char_table)
        self._sizes = np.diff(offsets)
        window_offsets = arrays.sizes_to_offsets(-(-self._sizes // _WINDOW_CODES))
        self._text = arrays.parent_indices(window_offsets)
        window_index = np.arange(len(self._text))
        starts = (
            offsets[self._text]
            + (window_index - window_offsets[self._text]) * _WINDOW_CODES
        )
        padded = np.insert(codes, np.repeat(starts, _LEADING_ZERO_CODES), 0).astype(
            "<i8"
        )
        byte_offsets = (
            np.append(starts + window_index * _LEADING_ZERO_CODES, len(padded))
            * _CODE_BYTES
        )
        self._windows = arrays.to_binary_array(
            padded, byte_offsets, pa.binary()
        ).to_numpy(False)

    def savings(self, non_toxic: bytes, toxic: bytes) -> np.ndarray:
        """Return the bytes saved per window by the toxic dictionary over the non-toxic one."""
        return self._lengths(non_toxic) - self._lengths(toxic)

    def evidence(self, savings: np.ndarray, threshold: int) -> np.ndarray:
        """Return per-text features: bias and log1p total, density and peak of thresholded savings."""
        thresholded = np.where(savings >= threshold, savings, 0)
        total = np.bincount(self._text, thresholded, len(self._sizes))
        peak = np.zeros(len(self._sizes), np.int64)
        np.maximum.at(peak, self._text, thresholded)
        density = total / np.maximum(self._sizes / _WINDOW_CODES, 1)
        return np.column_stack([np.ones(len(total)), *np.log1p([total, density, peak])])

    def _lengths(self, content: bytes) -> np.ndarray:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        compress = zstandard.ZstdCompressor(_LEVEL, dictionary).compress
        return np.fromiter(
            map(len, map(compress, self._windows)), np.int64, len(self._windows)
        )


def _build_dictionaries(
    ranked: pa.Table, holdout_fold: int, min_gain: float
) -> tuple[bytes, bytes]:
    """Build the non-toxic and toxic dictionaries with the top codes last, closest to the text."""
    selected = ranked.filter(
        (pc.field("left_out") == holdout_fold) & (pc.field("gain") >= min_gain)
    )
    padding = b"\xff" * _CODE_BYTES

    def build_dictionary(label: int) -> bytes:
        codes = selected.filter(pc.field("label") == label).sort_by(
            [("rank", "descending")]
        )["code"]
        return padding + codes.to_numpy().astype("<i8").tobytes() + padding

    return build_dictionary(0), build_dictionary(1)


def _rank_discriminative_codes(examples: DataFrame) -> pa.Table:
    """Rank each class's overrepresented codes by G-test, per held-out fold and on all data."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        char_table = arrays.CodePointTable()
        for batch in arrays.split_batches(batches, 4 << 20):
            codes, offsets = _encode_texts(batch["text"], char_table)
            code_sets = [
                arrays.distinct(doc_codes)
                for doc_codes in np.split(codes, offsets[1:-1])
            ]
            group_index = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
            codes, code_index = np.unique(
                np.concatenate(code_sets), return_inverse=True
            )
            counts = np.zeros((len(count_cols), len(codes)), np.int64)
            np.add.at(
                counts,
                (np.repeat(group_index, list(map(len, code_sets))), code_index),
                1,
            )
            yield pa.record_batch(
                {"code": codes} | dict(zip(count_cols.values(), counts))
            )

    count_cols = {
        (fold, label): f"n_{fold}_{label}"
        for fold in range(_NUM_FOLDS)
        for label in (0, 1)
    }
    group_sizes = {
        row[:2]: row[2] for row in examples.groupBy("fold", "toxic").count().collect()
    }
    schema = ", ".join(f"{name} long" for name in ("code", *count_cols.values()))
    doc_freqs = examples.mapInArrow(count_doc_frequencies, schema).groupBy("code")
    doc_freqs = doc_freqs.agg(
        *(F.sum(name).alias(name) for name in count_cols.values())
    )

    def compute_gain(holdout_fold: int) -> Column:
        class_groups = [
            [(fold, n) for fold in range(_NUM_FOLDS) if fold != holdout_fold]
            for n in (0, 1)
        ]
        hits = [
            sum(col(count_cols[group]) for group in groups) + 0.1
            for groups in class_groups
        ]
        trials = [
            sum(group_sizes.get(group, 0) for group in groups) + 0.2
            for groups in class_groups
        ]
        gain = sum(map(_log_likelihood, hits, trials)) - _log_likelihood(
            sum(hits), sum(trials)
        )
        ratio = hits[1] / trials[1] / (hits[0] / trials[0])
        label = when(ratio >= _MIN_RATIO, 1).when(ratio <= 1 / _MIN_RATIO, 0)
        return struct(
            lit(holdout_fold).alias("left_out"),
            label.alias("label"),
            gain.alias("gain"),
        )

    recurring = doc_freqs.filter(sum(map(col, count_cols.values())) > 1)
    gains = recurring.select(
        "code", inline(array(*map(compute_gain, range(_NUM_FOLDS + 1))))
    )
    by_gain = Window.partitionBy("left_out", "label").orderBy(desc("gain"), "code")
    discriminative = gains.dropna().filter(col("gain") >= min(_MIN_GAINS))
    ranked = discriminative.withColumn("rank", row_number().over(by_gain))
    return ranked.filter(col("rank") <= _DICTIONARY_CODES).toArrow()


def _log_likelihood(hits: Column, trials: float) -> Column:
    return hits * log(hits / trials) + (trials - hits) * log(1 - hits / trials)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float = 0.5,
) -> tuple[float, tuple[float, ...]]:
    """Fit a logistic regression with Newton's method and return its loss and weights.

    An extra intercept-only negative example biases the model toward non-toxic if there is no data.
    """
    pseudo_example = np.eye(1, features.shape[1])
    features = np.vstack([features, pseudo_example])
    targets = np.append(targets, 0)
    sample_weights = np.append(sample_weights, 1)
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probs - targets)) + l2_penalty * weights
        )
        hessian = features.T * (sample_weights * probs * (1 - probs)) @ features
        weights -= np.linalg.solve(
            hessian + l2_penalty * np.eye(len(weights)), gradient
        )
    loss = sample_weights @ np.logaddexp(0, (1 - 2 * targets) * (features @ weights))
    return float(loss), tuple(weights.tolist())
