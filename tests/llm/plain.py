"""Naive reference implementations used to verify the corpus operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(1, len(words) - shingle_size + 1)) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def find_connected_components(ids, edges) -> dict[int, int]:
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in ids}


def near_duplicates(
    texts: dict[int, str | None], shingle_size: int
) -> dict[int, tuple[int, int]]:
    """Map each ID to its shingle count and component, comparing all pairs that share a shingle."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    inverted_index, edges = defaultdict(list), []
    for doc_id, doc_shingles in shingle_sets.items():
        overlaps = Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        )
        for other_id, count in overlaps.items():
            if 100 * count >= 80 * (
                len(doc_shingles) + len(shingle_sets[other_id]) - count
            ):
                edges.append((doc_id, other_id))
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    components = find_connected_components(shingle_sets, edges)
    return {
        doc_id: (len(doc_shingles), components[doc_id])
        for doc_id, doc_shingles in shingle_sets.items()
    }


def _extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: all(int(octet) <= 255 for octet in match[0].split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(_extract_digits(match[0])) <= 19
        and _passes_luhn(_extract_digits(match[0])),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(_extract_digits(match[0])) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def spans(text: str | None, rules: dict) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]


def max_window_entropy(text: str, window: int) -> float:
    window_counts = (
        Counter(text[start : start + window]) for start in range(len(text) - window + 1)
    )
    return max(
        sum(n / window * math.log2(window / n) for n in counts.values())
        for counts in window_counts
    )


def brute_force_top_k(ids, vectors, query_ids, k: int) -> list[tuple]:
    """Return (query_id, rank, id, score) for each query's exact top k, excluding self-matches."""
    ids, vectors, results = np.asarray(ids), np.asarray(vectors), []
    for query_id in sorted(query_ids):
        scores = (vectors * vectors[ids == query_id]).cumsum(axis=1)[:, -1]
        order = np.lexsort((ids, -scores))
        top_indices = order[ids[order] != query_id][:k]
        results += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_indices, 1)
        ]
    return results
