"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallycast.llm import arrays
from tallycast.llm.rows import select_id_and_text, deduplicate_by_id

_PIECES = "doc_id long, piece int, start long, length long, ids binary"
_SLICE_BYTES = 4 << 20
_REMEMBERED_WORDS = 1 << 19
_BYTES_PER_CALL, _WORDS_PER_LINE = 16 << 10, 128
_PROBE = " It's  a\ttest,\r\n\n12 3.5 so... -- ́a ÄΣ σ\x0b漢 字\x0c(end) x.y,z "


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, eos_id: int, max_tokens: int = 4096
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each text is encoded without special tokens, then ``eos_id`` is appended. Only documents longer
    than ``max_tokens`` are split, into full chunks and a remainder. ``start`` is the chunk's token
    offset in the document, and ``ids`` holds its token ids as little-endian uint32 values. The
    tokenizer is loaded from a ``tokenizers`` file and broadcast, so executors do not need the file.

    A null or empty text yields one chunk containing only ``eos_id``. Rows are deduplicated by id
    and null ids are dropped. Other columns are ignored.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs a task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = _CachingEncoder(broadcast_tokenizer.value)
        for batch in arrays.split_batches(batches, _SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            token_counts = np.diff(offsets) + 1
            chunk_offsets = arrays.sizes_to_offsets(-(-token_counts // max_tokens))
            doc_index = arrays.parent_indices(chunk_offsets)
            chunk_index = np.arange(len(doc_index)) - chunk_offsets[doc_index]
            length = np.minimum(
                token_counts[doc_index] - chunk_index * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": chunk_index.astype(np.int32),
                    "start": chunk_index * max_tokens,
                    "length": length,
                    "ids": arrays.to_binary_array(
                        ids, 4 * arrays.sizes_to_offsets(length), pa.binary()
                    ),
                }
            )

    return select_id_and_text(deduplicate_by_id(docs)).mapInArrow(
        tokenize_batches, _PIECES
    )


def _words(texts: pa.Array) -> pa.ListArray:
    """Split texts on ASCII whitespace and between a lowercase letter and a period or comma."""
    data, offsets = arrays.concat_text_bytes(texts)
    split_points = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    split_points = split_points[
        (data[split_points - 1] >= ord("a")) & (data[split_points - 1] <= ord("z"))
    ]
    new_offsets = offsets + np.searchsorted(split_points, offsets)
    spaced = arrays.to_binary_array(
        np.insert(data, split_points, ord(" ")), new_offsets, pa.string()
    )
    return pc.ascii_split_whitespace(spaced)


class _CachingEncoder:
    """Caches ids per word if the tokenizer has an end-of-word suffix and matching word splits."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocab = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [vocab[token] for token in vocab if suffix and token.endswith(suffix)]
        ] = True
        probe = pa.array([_PROBE])
        text_ids = self._encode_each(probe)
        word_ids = self._encode_each(_words(probe).flatten())
        self._by_word = suffix and text_ids.flatten() == word_ids.flatten()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        if not self._by_word:
            encoded = self._encode_each(texts)
            return arrays.flatten_lists(encoded), encoded.offsets.to_numpy().astype(
                np.int64
            )
        words = _words(texts)
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, words.flatten()]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode_words(dict_encoded.dictionary[num_cached:])]
        )
        self._words, self._ids = (
            dict_encoded.dictionary[:_REMEMBERED_WORDS],
            ids[:_REMEMBERED_WORDS],
        )
        encoded = ids.take(dict_encoded.indices[num_cached:])
        return arrays.flatten_lists(encoded), encoded.offsets.take(
            words.offsets
        ).to_numpy().astype(np.int64)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, joining alphabetic ones for speed and splitting at end-of-word tokens."""
        is_alpha = np.asarray(pc.utf8_is_alpha(words))
        alpha_words = words.filter(is_alpha)
        offsets = np.append(
            np.arange(0, len(alpha_words), _WORDS_PER_LINE), len(alpha_words)
        )
        ids = arrays.flatten_lists(
            self._encode_each(
                pc.binary_join(arrays.to_list_array(alpha_words, offsets), " ")
            )
        )
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(alpha_words):
            return self._encode_each(words)
        parts = [
            arrays.to_list_array(ids, np.append(0, word_ends)),
            self._encode_each(words.filter(~is_alpha)),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(~is_alpha, kind="stable"))
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        parts = [self._ids[:0]]
        for batch in arrays.split_batches(
            [pa.record_batch({"text": texts})], _BYTES_PER_CALL
        ):
            batch_texts = batch["text"].to_numpy(zero_copy_only=False).tolist()
            ids = [
                e.ids
                for e in self._tokenizer.encode_batch_fast(
                    batch_texts, add_special_tokens=False
                )
            ]
            values = np.fromiter(chain.from_iterable(ids), np.uint32)
            parts.append(
                arrays.to_list_array(
                    values, arrays.sizes_to_offsets(list(map(len, ids)))
                )
            )
        return pa.concat_arrays(parts)
