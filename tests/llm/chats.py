"""Synthetic conversations and a brute-force reference implementation of their prefix trie."""

import hashlib
import random
from collections import defaultdict

Turns = tuple[tuple[str, str], ...]

_TURNS = [
    ("user", "hi"),
    ("assistant", "hi"),
    ("user", ""),
    ("", "é€😀"),
    ("use", "rhi"),
    ("user", "more " * 40),
]


def make_conversations(count: int, seed: int) -> dict[int, Turns]:
    """Generate conversations from a small pool of turns so they share prefixes; about a third are identical."""
    rng = random.Random(seed)
    return {
        conv_id: tuple(
            _TURNS[:3]
            if rng.random() < 1 / 3
            else rng.choices(_TURNS, k=rng.randrange(6))
        )
        for conv_id in rng.sample(range(-50, 10 * count), count)
    }


def build_reference_trie(conversations: dict[int, Turns]) -> list[tuple]:
    conv_ids = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids[turns[:depth]].append(conv_id)
    parents = {node[:-1] for node in conv_ids if node}

    def build_row(node: Turns) -> tuple:
        subtree = [prefix for prefix in conv_ids if prefix[: len(node)] == node]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in conv_ids[node] if conversations[conv_id] == node
        )
        return (
            *(
                conv_ids[node][0],
                len(node),
                conv_ids[node[:-1]][0] if node else None,
                len(conv_ids[node]),
            ),
            sum(len(prefix) == len(node) + 1 for prefix in subtree),
            sum(prefix not in parents for prefix in subtree),
            sum(
                (len(conv_ids[prefix]) - 1) * len(prefix[-1][1].encode())
                for prefix in subtree
                if prefix
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return sorted(map(build_row, list(conv_ids)))
