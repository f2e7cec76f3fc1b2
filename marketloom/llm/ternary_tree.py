"""A ternary search tree (Bentley and Sedgewick, 1997) over the sorted sequences of one shard."""

from collections.abc import Iterator, Sequence

ROOT = 0


class TernaryTree:
    """A tree with one node per distinct prefix, where nodes that extend the same prefix form a binary search tree.

    Node ids start at `ROOT`, the empty prefix, which also serves as the null link. To keep the tree balanced,
    the median sequence is inserted first, then the median of each half, and so on. A lookup among n
    sequences therefore takes O(length + log n), regardless of the branching factor.
    """

    def __init__(self, sorted_sequences: Sequence[Sequence[int]]) -> None:
        self.symbol = [-1]
        self.lower = [ROOT]
        self.higher = [ROOT]
        self.onward = [ROOT]
        # The node at which each sequence ends.
        self.ends = [ROOT] * len(sorted_sequences)
        stack = [(0, len(sorted_sequences))]
        while stack:
            low, high = stack.pop()
            if low < high:
                mid = (low + high) // 2
                self.ends[mid] = self._insert(sorted_sequences[mid])
                stack += [(mid + 1, high), (low, mid)]

    def __len__(self) -> int:
        return len(self.symbol)

    def walk(self) -> Iterator[tuple[int, int]]:
        """Yield (node, parent) for each non-root node, parents first. The parent is the prefix one symbol shorter."""
        stack = [(self.onward[ROOT], ROOT)]
        while stack:
            node, parent = stack.pop()
            if node != ROOT:
                yield node, parent
                stack += [
                    (self.higher[node], parent),
                    (self.onward[node], node),
                    (self.lower[node], parent),
                ]

    def _insert(self, sequence: Sequence[int]) -> int:
        node = ROOT
        for symbol in sequence:
            links, prev_node = self.onward, node
            while (node := links[prev_node]) != ROOT and symbol != self.symbol[node]:
                links = self.lower if symbol < self.symbol[node] else self.higher
                prev_node = node
            if node == ROOT:
                node = links[prev_node] = len(self.symbol)
                self.symbol.append(symbol)
                self.lower.append(ROOT)
                self.higher.append(ROOT)
                self.onward.append(ROOT)
        return node
