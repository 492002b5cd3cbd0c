import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallycast.llm import arrays
from tests.llm import plain

TEXT_FRAGMENTS = [*"ab \t\n\x0b\x0c\r\x00\x1c\x85\xa0é😀", "x" * 7, "x" * 60]
TEXTS = st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1)


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = arrays.WordSpans(pa.array(["cut off", *texts])[1:])
    expected = [plain.words(text) for text in texts]
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(words.hashes()))


@given(TEXTS)
@settings(deadline=None)
def test_joins_selected_words_with_single_space(texts):
    words = arrays.WordSpans(pa.array(texts))
    joined = words.joined((words.ends - words.starts) % 2 == 1)
    odd_length_words = [
        [word for word in plain.words(text) if len(word.encode()) % 2] for text in texts
    ]
    assert joined.to_pylist() == list(map(" ".join, odd_length_words))


def test_window_hashes_do_not_collide_for_two_word_vocabulary():
    bits = np.arange(1 << 13)[:, None] >> np.arange(13) & 1
    hashes = arrays.hash_windows(arrays.mix64(bits.ravel().astype(np.uint64) + 1), 13)[
        ::13
    ]
    assert len(set(hashes)) == 1 << 13


def test_terms_ignore_case_punctuation_and_unicode_forms():
    texts = ["Straße: café, 3.5km… 漢字", "STRASSE «CAFÉ» 3.5 ｋｍ 漢 字", ""]
    terms = arrays.NormalizedTerms(texts, arrays.CodePointTable())
    assert terms.bounds.tolist() == [0, 6, 12, 12]
    assert terms.hashes()[:6].tolist() == terms.hashes()[6:].tolist()


def test_split_batches_preserves_rows_and_order():
    batch = pa.record_batch({"text": ["", "abc", "d" * 50, "", "ef", "ghijkl"]})
    slices = list(arrays.split_batches([batch, batch[:0]], size=8))
    assert len(slices) == 3 and pa.concat_batches(slices) == batch
