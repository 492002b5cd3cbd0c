"""URL allowlists and blocklists, matched using a trie of reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, regexp_extract, translate

from tallycast.llm.rows import sanitize_text

# Every task holds the whole trie in memory. This limit allows about half a million typical rules.
MAX_RULE_CHARACTERS = 10_000_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Labels and segments never contain a slash, so these sentinels cannot collide with child keys.
_PATHS, _ENTRIES = "/paths", "/entries"
_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


def apply_url_rules(
    pages: DataFrame, allow: Iterable[str], block: Iterable[str], default: str = "allow"
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, matching ``rule`` and ``verdict``, without a shuffle.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path extends to the next ``?`` or ``#``. A rule such as ``example.net/en/``
    matches its host and all subdomains by path prefix; a rule without a slash matches every path.

    The longest matching rule wins. Ties go to the longer host, then to the blocklist. If no rule
    matches, ``rule`` is null and ``verdict`` is ``default``. This includes null URLs and URLs
    without ``://``, whose host and path are empty. Rows are evaluated independently, including
    duplicates, and existing columns named like the four outputs are replaced.
    """
    if default not in ("allow", "block"):
        raise ValueError("the default verdict must be 'allow' or 'block'")
    entries = [(rule, "allow") for rule in allow] + [(rule, "block") for rule in block]
    if sum(len(rule) for rule, _ in entries) > MAX_RULE_CHARACTERS:
        raise ValueError(
            f"rules of over {MAX_RULE_CHARACTERS} characters cannot be broadcast"
        )
    trie = pages.sparkSession.sparkContext.broadcast(_build_trie(entries))

    @arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        matches = [
            _longest_match(trie.value, host, path) or (None, default)
            for host, path in urls
        ]
        return pa.array(
            matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    host, path = (
        regexp_extract(sanitize_text("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    host = translate(host, ascii_uppercase, ascii_lowercase)
    parsed = pages.withColumns({"host": host, "path": path})
    evaluated = parsed.withColumn("rule", match_rules("host", "path"))
    return evaluated.withColumns(
        {"rule": col("rule.rule"), "verdict": col("rule.verdict")}
    )


def _build_trie(entries: list[tuple[str, str]]) -> dict:
    """Build the rule trie.

    A rule may end mid-segment, so its final segment is indexed by length for direct prefix lookup.
    """
    root = {}
    for rule, verdict in entries:
        host, slash, path = rule.partition("/")
        if not host:
            raise ValueError(f"the rule {rule!r} names no host")
        labels = host.translate(_LOWER_CASE).split(".")
        *segments, prefix = (slash + path).split("/")
        node = root
        for key in (*reversed(labels), _PATHS, *segments, _ENTRIES, len(prefix)):
            node = node.setdefault(key, {})
        node[prefix] = (len(rule), len(host), rule, verdict)
    return root


def _longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    matches = []
    for label in reversed(host.split(".")):
        if (trie := trie.get(label)) is None:
            break
        node = trie.get(_PATHS)
        for segment in path.split("/") if node else ():
            by_length = node.get(_ENTRIES, {}).items()
            matches += filter(
                None, (prefixes.get(segment[:length]) for length, prefixes in by_length)
            )
            if (node := node.get(segment)) is None:
                break
    return max(matches)[2:] if matches else None
