"""Synthetic text generators and reference implementations for near-duplicate detection."""

import random
from itertools import combinations

_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa", "vé", "dor", "ni", "pe", "ßu", "ol")


def random_words(
    count: int, seed: int, syllables: tuple[str, ...] = _SYLLABLES
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(count)]


def random_text(count: int, seed: int, syllables: tuple[str, ...] = _SYLLABLES) -> str:
    return " ".join(random_words(count, seed, syllables))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply `num_edits` random word substitutions, insertions or deletions to the text."""
    rng, words = random.Random(seed), text.split()
    for edit in range(num_edits):
        pos, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + num_removed] = [f"new{seed}x{edit}"] * num_added
    return " ".join(words)


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def reference_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(texts: dict[int, str | None]) -> dict[int, int]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    pairs = combinations(shingle_sets.items(), 2)
    return reference_connected_components(
        list(shingle_sets),
        [(i, j) for (i, a), (j, b) in pairs if a and 4 * len(a & b) >= 3 * len(a | b)],
    )
