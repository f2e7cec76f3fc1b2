"""Locality-sensitive hashing for edit distance, using the Chakraborty-Goldenberg-Koucky (CGK) embedding.

A random walk scans a sequence of symbols. At each step it emits the current symbol, then advances or stays
based on a random bit for that step and symbol. An edit misaligns the walks over two sequences, but they
soon realign and emit the same output from then on, so a small edit distance maps to a small Hamming
distance. Sampling a few output coordinates therefore often gives similar sequences the same key.
"""

import numpy as np

from marketloom.llm.text import mix64

KEYS_PER_WALK = 8
# A key samples one coordinate from each of this many consecutive segments of steps. Walks agree and
# disagree in long runs, so nearby coordinates match together far more often than scattered ones.
_COORDINATES_PER_KEY = 4
_STRETCH = 4
# Fewer walks still meet the recall target on average, but some items then have a word that all their keys sample.
_MIN_WALKS = 12
_NUM_TRIALS = 2000
# Real texts repeat words and simulated ones don't, so the simulation gets only this fraction of the allowed miss rate.
_SAFETY_FACTOR = 0.25
_MAX_CELLS = 1 << 21


class WalkHasher:
    """Computes LSH keys for windows of `width` symbols from `walks` independent embeddings."""

    def __init__(self, width: int, walks: int) -> None:
        self.width, self.walks = width, walks
        # A walk advances every other step on average, so about half of all walks leave the window within this many steps.
        self.steps = 2 * width
        rng = np.random.default_rng([width, walks])
        self._coins = (
            rng.integers(1 << 32, size=(self.steps, walks, 1), dtype=np.uint32) | 1
        )
        segment_size = min(_STRETCH, width // _COORDINATES_PER_KEY)
        offsets = rng.integers(
            self.steps - _COORDINATES_PER_KEY * segment_size,
            size=(KEYS_PER_WALK, walks, 1),
        )
        offsets[0] = 0
        jitter = rng.integers(
            max(segment_size, 1), size=(KEYS_PER_WALK, walks, _COORDINATES_PER_KEY)
        )
        self._coordinates = (
            offsets + segment_size * np.arange(_COORDINATES_PER_KEY) + jitter
        )
        self._weights = (
            rng.integers(1 << 64, size=(*self._coordinates.shape, 1), dtype=np.uint64)
            | 1
        )

    @classmethod
    def reaching(cls, recall: float, width: int, num_edits: int) -> "WalkHasher":
        """Build a hasher with enough walks to reach `recall` on windows that are `num_edits` random edits apart."""
        original, edited = _generate_edited_pairs(width, num_edits)
        starts = width * np.arange(_NUM_TRIALS)
        hasher = cls(width, _MIN_WALKS)
        while True:
            keys = hasher.keys(original, starts)
            has_collision = ((keys == hasher.keys(edited, starts)) & (keys != 0)).any(
                axis=1
            )
            if 1 - has_collision.mean() <= _SAFETY_FACTOR * (1 - recall):
                return hasher
            hasher = cls(width, hasher.walks * 3 // 2)

    def embed(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Embed the window at each start, with shape [step, walk, window]. A walk emits 0 after leaving its window."""
        windows = np.zeros((len(starts), self.width + 1), np.uint32)
        windows[:, :-1] = symbols.take(
            starts[:, None] + np.arange(self.width), mode="clip"
        )
        cursors = np.tile((self.width + 1) * np.arange(len(starts)), (self.walks, 1))
        embedding = np.empty((self.steps, *cursors.shape), np.uint32)
        for step, multipliers in enumerate(self._coins):
            embedding[step] = windows.take(cursors)
            cursors += (embedding[step] * multipliers) >> 31
        return embedding

    def keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash the window at each start, with shape [window, key]. A key is 0 if it samples past the end of the window."""
        keys = np.empty((len(starts), KEYS_PER_WALK * self.walks), np.uint64)
        batch_size = max(
            _MAX_CELLS
            // (max(self.steps, KEYS_PER_WALK * _COORDINATES_PER_KEY) * self.walks),
            1,
        )
        for offset in range(0, len(starts), batch_size):
            sampled = self.embed(symbols, starts[offset : offset + batch_size])[
                self._coordinates, np.arange(self.walks)[:, None]
            ]
            hashed = mix64((sampled * self._weights).sum(axis=2)) * (
                sampled[:, :, -1] != 0
            )
            keys[offset : offset + batch_size] = hashed.reshape(keys.shape[1], -1).T
        return keys


def _generate_edited_pairs(width: int, num_edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated random windows, and a copy with random substitutions, insertions and deletions."""
    rng = np.random.default_rng([width, num_edits])
    original = rng.integers(
        1, 1 << 32, size=(_NUM_TRIALS, width + num_edits), dtype=np.uint32
    )
    edited = original
    columns = np.arange(width + num_edits)
    for _ in range(num_edits):
        position = rng.integers(width, size=(_NUM_TRIALS, 1))
        shift = rng.integers(-1, 2, size=(_NUM_TRIALS, 1))
        edited = np.take_along_axis(
            edited,
            np.clip(columns + shift * (columns >= position), 0, columns[-1]),
            axis=1,
        )
        new_symbols = rng.integers(1, 1 << 32, size=(_NUM_TRIALS, 1), dtype=np.uint32)
        edited = np.where((columns == position) & (shift <= 0), new_symbols, edited)
    return original[:, :width].ravel(), edited[:, :width].ravel()
