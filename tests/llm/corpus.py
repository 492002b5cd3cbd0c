"""Helpers for building small test corpora. All text is synthetic."""

import random

from tests.rows import table

DOCUMENTS_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu ñe ßo".split()
COMMON_WORDS = "the of and to in a is that".split()
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "two words",
    "a\xa0b c \x00 😀",
]


def prose(seed, words=120):
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(COMMON_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(words))


def perturb_text(text, seed, n_edits):
    """Return the text with `n_edits` random words replaced or deleted."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(["", "other", f"new{rng.random()}"])
    return " ".join(words)


def documents(spark, texts):
    """Build a documents DataFrame from a dict of texts by id, or a sequence numbered from 0."""
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        texts.items() if isinstance(texts, dict) else enumerate(texts),
    )


def collect_by_id(df, column):
    """Collect a column into a dict keyed by doc_id, asserting that the ids are unique."""
    pairs = df.select("doc_id", column).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)
