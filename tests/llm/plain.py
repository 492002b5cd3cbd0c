"""Pure-Python reference implementations of the corpus operators, over a dict of texts by id."""

import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def shingles(text, width):
    tokens = words((text or "").translate(LOWER_CASE))
    return frozenset(windows(tokens, min(width, len(tokens))) if tokens else [])


def near_duplicate_groups(texts, width, threshold_pct=80):
    """Return (doc_id, n_shingles, component_id, kept) rows using all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}

    def is_similar(a, b):
        if 100 * min(len(a), len(b)) < max(threshold_pct * max(len(a), len(b)), 1):
            return False
        overlap = len(a & b)
        return 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)

    unvisited, rows = set(shingle_sets), []
    while unvisited:
        component = [root := min(unvisited)]
        unvisited.remove(root)
        for doc_id in component:
            neighbours = {
                other
                for other in unvisited
                if is_similar(shingle_sets[doc_id], shingle_sets[other])
            }
            unvisited -= neighbours
            component += neighbours
            rows.append((doc_id, len(shingle_sets[doc_id]), root, doc_id == root))
    return sorted(rows)


def quality_counts(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = windows(tokens, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def remove_repeated_passages(texts, width=13):
    """Drop n-grams seen in earlier documents and return (doc_id, n_words, n_removed, text) rows."""
    seen, rows = set(), []
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        ngrams = windows(tokens, width)
        removed_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(width)
        }
        seen.update(ngrams)
        remaining_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed_positions
        )
        rows.append((doc_id, len(tokens), len(removed_positions), remaining_text))
    return rows


def classify_url(url, allowlist, blocklist):
    """Return (host, path, rule, verdict) for the longest matching rule, allowing by default."""
    without_scheme = (url or "").partition("://")[2]
    host, slash, path = (
        without_scheme.partition("#")[0].partition("?")[0].partition("/")
    )
    host = host.translate(LOWER_CASE)
    path = slash + path
    matches = [(0, 0, None, "allow")]
    for verdict, rules in (("allow", allowlist), ("block", blocklist)):
        for rule in rules:
            domain = rule.partition("/")[0]
            if f".{host}".endswith(f".{domain}") and path.startswith(
                rule[len(domain) :]
            ):
                matches.append((len(rule), len(domain), rule, verdict))
    return host, path, *max(matches)[2:]


def best_fit_count(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (free for free in remaining_capacities if free >= length), default=None
        )
        if best_fit is None:
            remaining_capacities.append(capacity - length)
        else:
            remaining_capacities[remaining_capacities.index(best_fit)] -= length
    return len(remaining_capacities)


def optimal_sequence_count(lengths, capacity):
    """Return the minimum number of sequences, found by brute-force bin packing."""
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted([*loads[:i], load + length, *loads[i + 1 :]]))
            for loads in packings
            for i, load in enumerate([*loads, 0])
            if load + length <= capacity
        }
    return min(map(len, packings))


def count_sequence_tokens(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == token_counts[piece["sequence_id"]]
        token_counts[piece["sequence_id"]] += piece["length"]
    return token_counts
