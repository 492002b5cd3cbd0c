"""PII pseudonymisation using surrogates that are consistent across the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    isnotnull,
    sort_array,
    struct,
    when,
)

from tallycast.llm import arrays, entities, surrogates
from tallycast.llm.rows import (
    select_id_and_text,
    bitmap_filtered_join,
    deduplicate_by_id,
    sanitize_text,
)
from tallycast.operators.skew import lookup
from tallycast.workspace import materialize

_MENTION_SCHEMA = "doc_id long, start long, end long, kind string, value string"
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
_ENTITY_KEY = ["kind", "value"]


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII entities in ``text`` and list their spans in the new text as ``surrogates``.

    Entities are email, street and IP addresses; phone, card, bank account and social security
    numbers; secrets; numeric dates labelled as dates of birth; and the names of people who
    introduce themselves or have a title or a common given name. A surrogate preserves its entity's
    type, format, script and gender and has valid check digits. It is derived from the secret
    ``key`` and cannot be traced back without it. Across ``docs``, all spellings of an entity map
    to the same surrogate, distinct entities get distinct surrogates, and no surrogate collides with
    a detected entity. The scratch tables hold the entities in plaintext until the session ends.

    Texts without entities, including null or empty ones, are unchanged and rarely shuffled. Rows
    are deduplicated by id, and null ids are dropped. Other columns are preserved, but an existing
    ``surrogates`` column is replaced.
    """
    if not key:
        raise ValueError("surrogates need a key")
    docs = deduplicate_by_id(docs).drop("surrogates")
    mentions = materialize(
        select_id_and_text(docs).mapInArrow(_find_mentions, _MENTION_SCHEMA)
    )
    entities_df = materialize(_with_genders(mentions.select(*_ENTITY_KEY).distinct()))
    mapping = entities_df.join(
        assign_surrogates(entities_df.select(*_ENTITY_KEY).distinct(), key), _ENTITY_KEY
    )
    mapping = mapping.select(col("found_as").alias("kind"), "value", "surrogate")
    edits = sort_array(collect_list(struct("start", "end", "kind", "surrogate")))
    replacements = lookup(mentions, mapping, _ENTITY_KEY, salts=1)
    edits_by_doc = replacements.groupBy("doc_id").agg(edits.alias("edits"))
    joined = bitmap_filtered_join(
        docs.select("doc_id", struct("*").alias("row")),
        materialize(edits_by_doc),
        "left",
    )

    text_to_rewrite = when(isnotnull("edits"), sanitize_text("row.text"))
    rewrite_udf = arrow_udf(_rewrite_texts, f"text string, spans {_SPANS_TYPE}")
    rewritten = joined.withColumn("new", rewrite_udf(text_to_rewrite, "edits"))
    return rewritten.select(
        col("row").withField("text", coalesce("new.text", "row.text")).alias("row"),
        col("new.spans").alias("surrogates"),
    ).select("row.*", "surrogates")


def assign_surrogates(entities_df: DataFrame, key: bytes) -> DataFrame:
    """Add a unique ``surrogate`` to distinct rows of ``kind`` and ``value``.

    Each attempt generates one candidate per entity. A candidate is rejected if it equals any
    entity's value or is already assigned, and collisions between candidates are resolved in favour
    of the smallest entity. Unassigned entities are retried with a new candidate.
    """
    pending = materialize(entities_df)
    reserved = pending.select(col("value").alias("surrogate"))
    assignments = []
    for attempt in count():
        candidates = pending.withColumn("surrogate", _surrogate_candidate(key, attempt))
        deduplicated = candidates.groupBy("surrogate").agg(
            F.min(struct(*_ENTITY_KEY)).alias("entity")
        )
        accepted = materialize(
            deduplicated.join(reserved, "surrogate", "anti").select(
                "entity.*", "surrogate"
            )
        )
        assignments.append(accepted)
        if accepted.count() == pending.count():
            return reduce(DataFrame.union, assignments)
        reserved = reserved.union(accepted.select("surrogate"))
        pending = materialize(pending.join(accepted, _ENTITY_KEY, "anti"))


def _with_genders(entities_df: DataFrame) -> DataFrame:
    """Copy ``kind`` to ``found_as``; a surname also seen as a given name takes that name's gender."""
    kind = col("kind")
    given_name_kind = F.min(when(kind.isin(*entities.GIVEN_NAMES), kind)).over(
        Window.partitionBy("value")
    )
    resolved_kind = coalesce(when(kind == "surname", given_name_kind), kind)
    return entities_df.select(
        kind.alias("found_as"), resolved_kind.alias("kind"), "value"
    )


def _surrogate_candidate(key: bytes, attempt: int) -> Column:
    @arrow_udf("string")
    def generate_candidates(kinds: pa.Array, values: pa.Array) -> pa.Array:
        entity_keys = zip(kinds.to_pylist(), values.to_pylist())
        return pa.array(
            [
                surrogates.generate_surrogate(key, *entity_key, attempt)
                for entity_key in entity_keys
            ],
            pa.string(),
        )

    return generate_candidates(*_ENTITY_KEY)


def _find_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, 8 << 20):
        prefiltered = batch.filter(
            pc.match_substring_regex(batch["text"], entities.PREFILTER_PATTERN)
        )
        mentions = [
            {"doc_id": doc["doc_id"], **mention._asdict()}
            for doc in prefiltered.to_pylist()
            for mention in entities.find_mentions(doc["text"])
        ]
        if mentions:
            yield pa.RecordBatch.from_pylist(mentions)


def _rewrite_texts(texts: pa.Array, edits: pa.Array) -> pa.Array:
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    results = [
        _apply_edits(text, doc_edits)
        for text, doc_edits in zip(texts.to_pylist(), edits.to_pylist())
    ]
    return pa.array(
        results, pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})
    )


def _apply_edits(
    text: str | None, edits: list[dict] | None
) -> tuple[str | None, list[tuple]]:
    if edits is None:
        return None, []
    parts, spans, cursor, shift = [], [], 0, 0
    for start, end, kind, surrogate in (edit.values() for edit in edits):
        replacement = surrogates.match_mention_format(text[start:end], kind, surrogate)
        parts += [text[cursor:start], replacement]
        spans.append((kind, start + shift, start + shift + len(replacement)))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join([*parts, text[cursor:]]), spans
