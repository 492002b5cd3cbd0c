"""Message decoding, tokenization and the ``(word,count)`` line format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, make_valid_utf8, rtrim, split, when

# Matches a full line of word count output. The word is unescaped and may contain any character.
COUNT_LINE_PATTERN = r"(?s)\A\((.*),([0-9]{1,9})\)\z"


def decode_text(body: Column) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    return make_valid_utf8(body.cast("string"))


def split_words(message: Column) -> Column:
    """Split a message on single spaces without normalizing the tokens.

    Leading and inner empty tokens are kept; trailing ones are dropped. An empty message yields
    one empty token, and a message containing only spaces yields null.
    """
    trimmed = rtrim(message)
    return when((message == "") | (trimmed != ""), split(trimmed, " "))


def format_count_line(word: Column, count: Column) -> Column:
    return concat(lit("("), word, lit(","), count.cast("string"), lit(")"))
