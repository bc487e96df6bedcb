"""Brute-force reference implementations of the operators, written for clarity over speed."""

import math
import re
import string
from collections import Counter
from collections.abc import Callable
from itertools import combinations

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII))


def shingles(text: str | None, width: int = 5) -> set[str]:
    tokens = words(text)
    return {
        " ".join(tokens[i : i + width])
        for i in range(max(len(tokens) - width, 0) + 1)
        if tokens
    }


def connected_components(
    items: dict[int, object], has_edge: Callable
) -> dict[int, tuple[int, int]]:
    """Compare all pairs and map each ID to (smallest ID in its component, degree)."""
    neighbors = {key: [] for key in items}
    for left, right in combinations(items, 2):
        if has_edge(items[left], items[right]):
            neighbors[left].append(right)
            neighbors[right].append(left)
    component = {}
    for root in sorted(items):
        stack = [root]
        while stack:
            if (key := stack.pop()) not in component:
                component[key] = root
                stack += neighbors[key]
    return {key: (component[key], len(neighbors[key])) for key in items}


def jaccard_groups(
    texts: dict[int, str | None], threshold_pct: int = 75, width: int = 5
) -> list[tuple]:
    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    shingle_sets = {key: shingles(text, width) for key, text in texts.items()}
    return [
        (key, len(shingle_sets[key]), *result)
        for key, result in connected_components(shingle_sets, is_similar).items()
    ]


def cosine_groups(rows: list[tuple], threshold: float = 0.98) -> list[tuple]:
    def is_valid(vector: list | None, label: object) -> bool:
        all_finite = all(
            value is not None and math.isfinite(value) for value in vector or []
        )
        return label is not None and all_finite and any(vector or [])

    def is_similar(left: tuple | None, right: tuple | None) -> bool:
        if (
            not left
            or not right
            or left[1] != right[1]
            or len(left[0]) != len(right[0])
        ):
            return False
        norm_product = math.hypot(*left[0]) * math.hypot(*right[0])
        return math.sumprod(left[0], right[0]) / norm_product >= threshold

    items = {key: tuple(item) if is_valid(*item) else None for key, *item in rows}
    components = connected_components(items, is_similar)
    return [
        (key, degree, root, key == root) for key, (root, degree) in components.items()
    ]


def unigram_scores(
    training_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Return each text's total, known and training token counts and add-one-smoothed log10 score."""
    counts = Counter(token for text in training_texts for token in [*words(text), None])
    total = counts.total()
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for tokens in ([*words(text), None] for text in texts)
    ]
