"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

from tests.llm.corpus import Doc, sort_rows

WORD = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str | None, pattern: str = WORD) -> list[str]:
    return re.findall(pattern, text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def windows(items: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def shingles(items: list[str], size: int) -> list[tuple[str, ...]]:
    return windows(items, min(size, len(items))) if items else []


def smallest_reachable(edges) -> dict:
    """Map each node that has an edge to the smallest node in its connected component."""
    neighbors, roots = defaultdict(set), {}
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    for root in sorted(neighbors):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbors[node]
    return roots


def near_duplicate_groups(docs: list[Doc], size: int, percent: int) -> list[tuple]:
    shingle_sets = [
        (doc_id, set(shingles(words(ascii_lower(text)), size))) for doc_id, text in docs
    ]
    candidates = [
        (doc_id, doc_shingles)
        for doc_id, doc_shingles in shingle_sets
        if doc_shingles and doc_id is not None
    ]
    roots = smallest_reachable(
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(candidates, 2)
        if 100 * min(len(left), len(right)) >= percent * max(len(left), len(right))
        and 100 * (overlap := len(left & right))
        >= percent * (len(left) + len(right) - overlap)
    )
    return sort_rows(
        (
            doc_id,
            len(doc_shingles),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, doc_shingles in shingle_sets
    )


def remove_repeated_windows(docs: list[Doc], size: int) -> list[tuple]:
    """Remove repeated word windows and return (doc_id, n_words, n_removed, remaining words)."""
    seen, results = set(), []
    for doc_id, text in sorted(
        docs, key=lambda doc: (doc[0] or 0, (doc[1] or "").encode())
    ):
        doc_words, removed_positions = words(text), set()
        for start, window in enumerate(
            windows(doc_words, size) if doc_id is not None else []
        ):
            if window in seen:
                removed_positions.update(range(start, start + size))
            seen.add(window)
        remaining_words = [
            word
            for position, word in enumerate(doc_words)
            if position not in removed_positions
        ]
        results.append(
            (doc_id, len(doc_words), len(removed_positions), remaining_words)
        )
    return sort_rows(results)


def contamination(docs: list[Doc], items: list[Doc], size: int = 10) -> list[tuple]:
    """Return (doc_id, n_words, n_hit, item IDs) for exact matches of the items' word windows."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        for window in shingles(words(ascii_lower(text), ALPHANUMERIC_WORD), size):
            item_ids_by_window[window].add(item_id)
    results = []
    for doc_id, text in docs:
        doc_words = words(ascii_lower(text), ALPHANUMERIC_WORD)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_window)):
            for start, window in enumerate(windows(doc_words, length)):
                if window in item_ids_by_window:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_window[window]
        results.append(
            (doc_id, len(doc_words), len(hit_positions), sorted(matched_ids - {None}))
        )
    return sort_rows(results)


def unigram_scores(docs: list[Doc], held_out: set[int]) -> list[tuple]:
    """Return (doc_id, n_tokens, n_known, train_tokens, base_score) for each document."""
    tokenized_docs = [
        (doc_id, [*words(ascii_lower(text)), None]) for doc_id, text in docs
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if doc_id not in held_out
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    return sort_rows(
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
        )
        for doc_id, tokens in tokenized_docs
    )


def text_metrics(text: str | None) -> tuple[int, ...]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(doc_words, 8))
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows(doc_words, 8))
        if counts[window] > 1
        for offset in range(8)
    }
    n_symbols = len(words(text, "[#*$%&|<>]"))
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def match_url_rule(url: str | None, rules: list[tuple[str, str, str]]) -> tuple:
    """Return the host, the path, and the longest matching rule with its verdict."""
    without_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", without_scheme)[0]
    host, path = ascii_lower(host), re.split("[?#]", without_scheme[len(host) :])[0]
    matching_rules = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def min_bin_count(sizes: list[int], capacity: int, loads: tuple[int, ...] = ()) -> int:
    """Return the minimum number of bins, found by trying every bin for every item."""
    if not sizes:
        return len(loads)
    size, *remaining_sizes = sizes
    candidates = {
        tuple(sorted((*loads[:i], load + size, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
        if load + size <= capacity
    }
    return min(
        min_bin_count(remaining_sizes, capacity, candidate) for candidate in candidates
    )
