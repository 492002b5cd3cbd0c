"""Deduplicate chat snapshots and render them as training text, using only built-in expressions.

A service that logs every request stores a new snapshot of the chat after each turn. Training on
all of those snapshots would overrepresent the opening turns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    element_at,
    lit,
    md5,
    replace,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tallycast.llm.rows import sanitize_text, with_columns_once
from tallycast.operators.sequences import SequenceOrder, with_preceding_sum
from tallycast.workspace import materialize

_HASH_LANES = ("a", "b")
_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, the role, a newline, the text, ``closing`` and a newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defuse(self, content: Column) -> Column:
        """Escape markers in the content by inserting a space, to prevent turn injection."""
        for marker in filter(None, (self.opening, self.closing)):
            content = replace(content, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return content


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render the conversations that are not a prefix of a longer conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Conversations are compared by their
    roles and texts; ``turn`` only determines the order. Among duplicates, the one with the
    smallest id is kept, and ``n_copies`` counts them all.

    The result has ``conv_id``, ``n_turns``, ``n_copies``, ``first_turn``, the rendered ``text``,
    and ``trained_spans``: zero-based code point ranges of the trained role's texts, including
    closing markers. Each row covers a range of ``turns_per_part`` turn numbers, so no task has to
    hold all of a huge conversation; ``first_turn`` counts the turns in its preceding rows.

    Rows with a null ``conv_id`` and duplicate rows are dropped. A null role becomes ``unknown``,
    a null text becomes empty, and a null turn sorts last in the range starting at 0. Distinct rows
    with the same turn are all kept, ordered by digest. Other columns are ignored.
    """
    turn_number = col("turn").cast("long")
    role = coalesce(col("role").cast("string"), lit("unknown"))
    turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        zeroifnull(call_function("div", turn_number, lit(turns_per_part))).alias(
            "part"
        ),
        coalesce(turn_number, lit(_MAX_TURN)).alias("turn"),
        unhex(md5(concat_ws(":", F.length(role), role, sanitize_text()))).alias(
            "digest"
        ),
        role.alias("role"),
        sanitize_text().alias("text"),
    )
    hashed = materialize(_with_prefix_hashes(turns.drop("role", "text").distinct()))
    parts = hashed.groupBy("conv_id", "part").agg(F.min("place").alias("first_turn"))
    deduped = turns.join(
        parts.join(_drop_prefix_chats(hashed), "conv_id"), ["conv_id", "part"]
    )
    return _render(deduped, template)


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add each turn's position (``place``), plus its hash and prefix hash in two 64-bit lanes.

    The prefix hash sums (position, content) hashes of earlier turns, so block sums can be combined.
    """
    order = SequenceOrder([col("conv_id")], [col("part")], ["turn", "digest"])
    indexed = with_preceding_sum(turns.withColumn("one", lit(1)), order, place="one")
    hash_cols = [
        xxhash64(lit(n), "place", "digest").cast("decimal(19)").alias(n)
        for n in _HASH_LANES
    ]
    indexed = materialize(indexed.select("conv_id", "part", "place", *hash_cols))
    by_position = SequenceOrder(order.keys, order.blocks, ["place"])
    return with_preceding_sum(
        indexed, by_position, **{f"{lane}_before": lane for lane in _HASH_LANES}
    )


def _drop_prefix_chats(hashed: DataFrame) -> DataFrame:
    """Drop duplicate and prefix chats. Both sides of the anti-join are distinct to avoid skew."""
    join_keys = ["n_turns", *_HASH_LANES]
    chats = (
        hashed.groupBy("conv_id")
        .agg(count("*"), *map(F.sum, _HASH_LANES))
        .toDF("conv_id", *join_keys)
    )
    unique_chats = chats.groupBy(*join_keys).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    prefixes = hashed.filter("place > 0").select(
        "place", *(f"{lane}_before" for lane in _HASH_LANES)
    )
    return unique_chats.join(
        prefixes.toDF(*join_keys).distinct(), join_keys, "anti"
    ).drop(*_HASH_LANES)


def _render(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    head = concat(lit(template.opening), template.defuse(col("role")), lit("\n"))
    body = concat(template.defuse(col("text")), lit(template.closing + "\n"))
    is_target = col("role") == template.trained_role
    turn = struct(
        "turn", "digest", head.alias("head"), body.alias("body"), is_target.alias("on")
    )
    meta_cols = ["conv_id", "n_turns", "n_copies", "first_turn"]
    parts = turns.groupBy("part", *meta_cols).agg(
        sort_array(collect_set(turn)).alias("turns")
    )

    def append_end_offset(offsets: Column, turn: Column) -> Column:
        length = F.length(turn["head"]) + F.length(turn["body"])
        return array_append(offsets, element_at(offsets, -1) + length)

    def get_trained_span(turn: Column, index: Column) -> Column:
        start = col("bounds")[index] + F.length(turn["head"])
        end = col("bounds")[index + 1] - 1
        return when(turn["on"], struct(start.alias("start"), end.alias("end")))

    texts = transform("turns", lambda turn: concat(turn["head"], turn["body"]))
    return with_columns_once(
        parts, bounds=aggregate("turns", array(lit(0)), append_end_offset)
    ).select(
        *meta_cols,
        array_join(texts, "").alias("text"),
        array_compact(transform("turns", get_trained_span)).alias("trained_spans"),
    )
