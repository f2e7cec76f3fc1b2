"""Top-k retrieval for one query over one index segment, term-at-a-time and then document-at-a-time.

The query's short posting lists are summed into accumulators, which form a single merged list. Its
score upper bound is the largest accumulator, far tighter than the sum of the per-term bounds (Fontoura
et al., 2011). The merged list and the long lists are then traversed in document order. Lists whose
combined upper bound is below the current top-k threshold are non-essential and are only probed for
candidates from other lists (MaxScore; Turtle and Flood, 1995).
"""

from dataclasses import dataclass

import numpy as np

from marketloom.llm.text import counts_to_offsets, ranges

# A posting list is short if it contains at most this fraction of the segment's documents.
_SHORT_LIST_RATIO = 0.1
# Number of consecutive documents scored as a batch between threshold updates.
WINDOW_SIZE = 2048


class TopKDocuments:
    """Collector for the top k documents, ordered by descending score and then ascending id."""

    def __init__(self, k: int) -> None:
        self.k = k
        self.doc_ids = self.scores = np.empty(0, np.int64)

    @property
    def threshold(self) -> int:
        """The minimum score that can still enter the top k."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        doc_ids = np.concatenate([self.doc_ids, doc_ids])
        scores = np.concatenate([self.scores, scores])
        top_indices = np.lexsort((doc_ids, -scores))[: self.k]
        self.doc_ids, self.scores = doc_ids[top_indices], scores[top_indices]


@dataclass
class PostingCursor:
    """Cursor over a non-empty posting list in ascending document order. Each posting scores `weight` times its impact."""

    docs: np.ndarray
    impacts: np.ndarray
    weight: int
    bound: int

    def advance(self, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Consume the documents before `stop` and return them with their scores."""
        count = self.docs.searchsorted(stop)
        consumed = self.docs[:count], self.impacts[:count] * self.weight
        self.docs, self.impacts = self.docs[count:], self.impacts[count:]
        return consumed

    def skip_to(self, candidates: np.ndarray) -> np.ndarray | int:
        """Look up the scores of `candidates` by binary search, skipping the postings between them."""
        if not len(self.docs):
            return 0
        positions = self.docs[:-1].searchsorted(candidates)
        return (
            self.impacts[positions] * (self.docs[positions] == candidates) * self.weight
        )


class Segment:
    """Posting lists stored contiguously by term id. Term t has `counts[t]` postings, possibly zero."""

    def __init__(
        self,
        doc_ids: np.ndarray,
        counts: np.ndarray,
        docs: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        self._doc_ids = doc_ids
        self._counts = counts
        self._docs = docs
        self._impacts = impacts
        self._starts = counts_to_offsets(counts)[:-1]
        self._peaks = np.zeros(len(counts), np.int64)
        self._peaks[counts > 0] = np.maximum.reduceat(impacts, self._starts[counts > 0])

    def search(
        self, terms: np.ndarray, weights: np.ndarray, top_k: TopKDocuments
    ) -> None:
        """Update `top_k` with every document that could qualify. Terms must be distinct and weights positive."""
        is_long = self._counts[terms] > _SHORT_LIST_RATIO * len(self._doc_ids)
        cursors = [
            self._cursor(*term)
            for term in zip(terms[is_long].tolist(), weights[is_long].tolist())
        ]
        docs, partial_scores = self._accumulate(terms[~is_long], weights[~is_long])
        if len(docs):
            cursors.append(
                PostingCursor(docs, partial_scores, 1, int(partial_scores.max()))
            )
        cursors.sort(key=lambda cursor: cursor.bound)
        cumulative_bounds = np.cumsum(
            [cursor.bound for cursor in cursors], dtype=np.int64
        )
        # Scores only increase, so the k-th largest partial score is a safe initial threshold.
        threshold = (
            int(np.partition(partial_scores, -top_k.k)[-top_k.k])
            if len(partial_scores) >= top_k.k
            else 1
        )
        for window_start in range(0, len(self._doc_ids), WINDOW_SIZE):
            threshold = max(threshold, top_k.threshold)
            docs, scores = _score_window(
                cursors, cumulative_bounds, window_start, threshold
            )
            if len(docs):
                top_k.offer(self._doc_ids[docs], scores)

    def _cursor(self, term: int, weight: int) -> PostingCursor:
        postings = slice(self._starts[term], self._starts[term] + self._counts[term])
        return PostingCursor(
            self._docs[postings],
            self._impacts[postings],
            weight,
            weight * int(self._peaks[term]),
        )

    def _accumulate(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents containing any of `terms` and their scores summed over those terms."""
        postings = ranges(self._starts[terms], self._counts[terms])
        scores = np.zeros(len(self._doc_ids), np.int64)
        np.add.at(
            scores,
            self._docs[postings],
            self._impacts[postings] * weights.repeat(self._counts[terms]),
        )
        docs = np.flatnonzero(scores > 0)
        return docs, scores[docs]


def _score_window(
    cursors: list[PostingCursor],
    cumulative_bounds: np.ndarray,
    window_start: int,
    threshold: int,
) -> tuple[np.ndarray, ...]:
    """Return the documents in one window that score at least `threshold`, with their scores.

    `cumulative_bounds` is the prefix sum of the cursors' upper bounds in ascending order. Cursors whose
    cumulative bound is below the threshold are non-essential and generate no candidates.
    """
    first_essential = int(cumulative_bounds.searchsorted(threshold))
    scores = np.zeros(WINDOW_SIZE, np.int64)
    for cursor in cursors[first_essential:]:
        docs, contributions = cursor.advance(window_start + WINDOW_SIZE)
        scores[docs - window_start] += contributions
    docs = np.flatnonzero(scores > 0)
    docs, scores = docs + window_start, scores[docs]
    for i in reversed(range(first_essential)):
        is_competitive = scores >= threshold - cumulative_bounds[i]
        docs = docs[is_competitive]
        scores = scores[is_competitive]
        if not len(docs):
            break
        scores += cursors[i].skip_to(docs)
    return docs[scores >= threshold], scores[scores >= threshold]
