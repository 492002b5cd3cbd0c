"""Vectorized tokenization and hashing of text batches with NumPy, for use inside tasks."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SLICE_BYTES = 1 << 20
_SHORT_SPAN_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# The constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``size`` bytes of ``text`` each."""
    for batch in filter(len, batches):
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        for start, stop in pairwise([*run_starts(ends // size), len(batch)]):
            yield batch.slice(start, stop - start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MIXER
    values = (values ^ (values >> 27)) * _SECOND_MIXER
    return values ^ (values >> 31)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(column).to_numpy()


def to_binary_array(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from a buffer and byte offsets."""
    offset_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        dtype, len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts, each followed by a space, and return the bytes and text offsets."""
    empty, space = pa.array([b"", b" "], pa.large_binary())
    delimited = pc.binary_join_element_wise(texts.cast(pa.large_binary()), empty, space)
    offsets = sizes_to_offsets(pc.binary_length(delimited).to_numpy())
    return np.frombuffer(delimited.buffers()[2], np.uint8, offsets[-1]), offsets


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each array span. Short spans are vectorized, 8 bytes at a time."""
    starts, lengths = starts * data.itemsize, (ends - starts) * data.itemsize
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = lengths.astype(np.uint64) * _GOLDEN
    pending, offset = np.arange(len(starts)), 0
    while len(pending) and offset < _SHORT_SPAN_BYTES:
        remaining = lengths[pending] - offset
        chunks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[remaining > 8]
        offset = offset + 8
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(padded[starts[span] :][: lengths[span]])
    return hashes


def hash_windows(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes. ``seed`` selects the hash function."""
    multiplier = mix64(np.array([seed + 1], np.uint64)) << 3 | 5
    windows = np.full(max(len(hashes) - width + 1, 0), width, np.uint64)
    for offset in range(width):
        windows *= multiplier
        windows += hashes[offset : offset + len(windows)]
    return mix64(windows)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def window_starts(parents: np.ndarray, width: int) -> np.ndarray:
    """Return the start indices of windows of ``width`` elements that lie within one segment."""
    end_parents = parents[width - 1 :]
    return np.flatnonzero(parents[: len(end_parents)] == end_parents)


class WordSpans:
    """Byte spans of words split on ASCII whitespace. ``bounds[i:i + 2]`` is text i's word range."""

    def __init__(self, texts: pa.Array):
        self.data, offsets = concat_text_bytes(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join the words selected by ``mask`` with single spaces, giving one string per text."""
        starts = self.starts[mask]
        lengths = (self.ends - self.starts)[mask] + 1
        bounds = sizes_to_offsets(mask)[self.bounds]
        lengths[bounds[1:][np.diff(bounds) > 0] - 1] -= 1
        delimited = self.data.copy()
        delimited[self.ends] = 0x20
        out_offsets = sizes_to_offsets(lengths)
        source_indices = np.repeat(starts - out_offsets[:-1], lengths) + np.arange(
            out_offsets[-1]
        )
        return to_binary_array(
            delimited[source_indices], out_offsets[bounds], pa.string()
        )


class CodePointTable:
    """Unicode property lookup tables. They take several megabytes, so each task builds its own."""

    GAP, LETTER, DIGIT, IDEOGRAPH = range(4)

    def __init__(self):
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        characters = code_points.view("U1")
        self.classes = np.strings.isalpha(characters).astype(np.uint8)
        # Kana and Chinese characters are written without spaces.
        self.classes[0x3040:0xA000] *= self.IDEOGRAPH
        self.classes[np.strings.isdecimal(characters)] = self.DIGIT
        self.is_upper = np.strings.isupper(characters)
        code_points[self.is_upper] = [
            ord(char.lower()[0]) for char in characters[self.is_upper]
        ]
        self.folded = (code_points ^ (code_points >> 16 << 11)).astype(np.uint16)


class NormalizedTerms:
    """Case-folded tokens (letter runs, numbers and single ideographs), ignoring punctuation."""

    def __init__(self, texts: list[str], char_table: CodePointTable):
        texts = [
            unicodedata.normalize("NFKC", text).replace("ß", "ss") + "\n"
            for text in texts
        ]
        self.points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        classes = char_table.classes[self.points]
        digit_indices = np.flatnonzero(classes == char_table.DIGIT)
        infix_indices = digit_indices[:-1][np.diff(digit_indices) == 2] + 1
        classes[infix_indices[np.isin(self.points[infix_indices], list(b".,:/"))]] = (
            char_table.DIGIT
        )
        class_changed = np.diff(classes, prepend=np.uint8(char_table.GAP)) != 0
        boundaries = np.flatnonzero(class_changed | (classes == char_table.IDEOGRAPH))
        start_indices = np.flatnonzero(classes[boundaries])
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        self.bounds = np.searchsorted(
            self.starts, sizes_to_offsets([len(text) for text in texts])
        )
        self._folded = char_table.folded[self.points]

    def hashes(self, stem_length: int | None = None) -> np.ndarray:
        """Hash each term, or only its first ``stem_length`` characters if given."""
        ends = (
            self.ends
            if stem_length is None
            else np.minimum(self.ends, self.starts + stem_length)
        )
        return hash_spans(self._folded, self.starts, ends)
