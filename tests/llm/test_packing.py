import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallycast.llm import packing, tokens
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.rows import table, collect_sorted_tuples

CAPACITY = 30
LENGTHS = st.integers(1, CAPACITY)
PIECES_SCHEMA = "doc_id long, piece int, length long"


def histogram(lengths):
    return np.bincount(np.array(lengths, int), minlength=CAPACITY + 1)


def expand_patterns(patterns):
    return [
        [length for length, count in length_counts for _ in range(count)]
        for repeats, length_counts in patterns
        for _ in range(repeats)
    ]


@given(st.lists(st.integers(5, 18) | LENGTHS, max_size=9))
@settings(max_examples=500, deadline=None)
def test_dominance_reduction_preserves_optimal_sequence_count(lengths):
    patterns, counts = packing.reduce_by_dominance(histogram(lengths))
    fixed = expand_patterns(patterns)
    remaining = np.repeat(np.arange(CAPACITY + 1), counts).tolist()
    assert sorted(sum(fixed, remaining)) == sorted(lengths)
    assert all(sum(sequence) <= CAPACITY for sequence in fixed)
    optimum = plain.optimal_sequence_count(lengths, CAPACITY)
    assert len(fixed) + plain.optimal_sequence_count(remaining, CAPACITY) == optimum


def test_dominance_reduction_packs_singles_pairs_and_triples_and_skips_undecided_cases():
    patterns, _ = packing.reduce_by_dominance(histogram([29, 20, 10, 13, 9, 8, 8, 8]))
    assert expand_patterns(patterns) == [[29], [20, 10], [13, 9, 8], [8, 8]]
    patterns, counts = packing.reduce_by_dominance(histogram([2, 3, 4, 5, 6]))
    assert patterns == [] and counts.sum() == 5


@given(st.lists(st.integers(1, 6) | LENGTHS, max_size=80))
@settings(deadline=None)
def test_histogram_best_fit_matches_reference_implementation(lengths):
    packed = expand_patterns(packing.best_fit_decreasing(histogram(lengths * 3)))
    assert sorted(sum(packed, [])) == sorted(lengths * 3)
    assert all(sum(sequence) <= CAPACITY for sequence in packed)
    assert len(packed) == plain.best_fit_count(lengths * 3, CAPACITY)


def test_packing_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    counts = (1e8 * np.exp(-np.arange(4097) / 900)).astype(np.int64) * (
        np.arange(4097) > 0
    )
    fixed, remaining = packing.reduce_by_dominance(counts)
    patterns = fixed + packing.best_fit_decreasing(remaining)
    assert len(patterns) < 3 * 4096
    assert (
        sum(repeats for repeats, _ in patterns)
        < 1.001 * (counts @ np.arange(4097)) / 4096
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_document_tokens_round_trip_through_packed_sequences(spark, name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 2000)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(3)
    fragments = [*" \t\n\x0b\x1c\x85\xa0'sẻΣİ1.😀", "<|endoftext|>", "ll"]
    random_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a " * 63,
        "a " * 64,
        prose(0, 9000),
        *[prose(1, 9)] * 40,
    ]
    packed_df = packing.pack(
        tokens.tokenize_and_chunk(documents(spark, texts), tokenizer_path, 1, 64), 64
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }

    ids_by_doc = [[] for _ in texts]
    pieces = packed_df.sort("doc_id", "piece").collect()
    for piece in pieces:
        assert piece.start == len(ids_by_doc[piece.doc_id]) == 64 * piece.piece
        ids = np.frombuffer(sequences[piece.sequence_id], "<u4")[piece.offset :][
            : piece.length
        ]
        ids_by_doc[piece.doc_id] += ids.tolist()
    encode = Tokenizer.from_file(tokenizer_path).encode
    assert ids_by_doc == [
        [*encode(text or "", add_special_tokens=False).ids, 1] for text in texts
    ]
    assert max(plain.count_sequence_tokens(pieces).values()) == 64


def test_pack_handles_duplicate_null_empty_and_oversized_pieces(spark):
    input_rows = [(1, 0, 5), (1, 0, 5), (None, None, 5), (2, 0, None), (3, 0, 0)]
    pieces_df = table(spark, PIECES_SCHEMA, input_rows).selectExpr(
        "*", "'x' AS offset", "7 AS rank", "8 AS row"
    )
    packed_df = packing.pack(pieces_df, 10)
    assert Counter(
        collect_sorted_tuples(packed_df, "doc_id", "piece", "length")
    ) == Counter(input_rows)
    assert collect_sorted_tuples(packed_df, "offset", "rank", "row") == [
        (n, 7, 8) for n in (None, None, 0, 0, 5)
    ]
    with pytest.raises(ValueError, match="3 pieces are longer"):
        packing.pack(pieces_df, 4)
