"""Ordered decision diagrams whose leaves hold document counts per bitmask of failed filters."""

from collections.abc import Hashable, Iterable, Mapping, Sequence

import numpy as np

PASSED, FAILED = 0, 1


class DecisionDiagram:
    """A decision diagram with one level per filter, in ``order``. Filter ``i`` is mask bit ``i``.

    Each node has a pass child and a fail child on the next level, and identical nodes are
    deduplicated (Bryant, 1986). A node's weight is the sum of the leaves over all its paths. Each
    leaf is a vector of counts, so one diagram can track several document categories.
    """

    def __init__(self, counts: Mapping[int, Sequence[int]], n_filters: int):
        """Build the diagram from non-empty ``counts`` by mask. Missing masks count as zero."""
        self.order = list(range(n_filters))
        zero_counts = (0,) * len(next(iter(counts.values())))
        leaves, (zero_node, *node_ids) = _deduplicate_nodes(
            [zero_counts, *map(tuple, counts.values())]
        )
        self._children: list[np.ndarray] = []
        self._weights = [leaves]

        node_by_mask = dict(zip(counts, node_ids))
        for bit in (1 << level for level in reversed(self.order)):
            paths = list(dict.fromkeys(mask % bit for mask in node_by_mask))
            child_pairs = [
                (
                    node_by_mask.get(path, zero_node),
                    node_by_mask.get(path + bit, zero_node),
                )
                for path in paths
            ]
            children, (zero_node, *node_ids) = _deduplicate_nodes(
                [(zero_node, zero_node), *child_pairs]
            )
            node_by_mask = dict(zip(paths, node_ids))
            self._children.insert(0, children)
            self._weights.insert(0, self._weights[0][children].sum(axis=1))
        self._root = node_by_mask[0]

    def swap(self, level: int) -> None:
        """Swap the filter at ``level`` with the next one. No other level changes (Rudell, 1993)."""
        next_level = level + 1
        grandchildren = self._children[next_level][self._children[level]].swapaxes(1, 2)
        self._children[next_level], node_ids = _deduplicate_nodes(
            map(tuple, grandchildren.reshape(-1, 2))
        )
        self._children[level] = np.reshape(node_ids, (-1, 2))
        self._weights[next_level] = self._weights[next_level + 1][
            self._children[next_level]
        ].sum(axis=1)
        self.order[level], self.order[next_level] = (
            self.order[next_level],
            self.order[level],
        )

    def reorder(self, order: Sequence[int]) -> None:
        """Rearrange the filters into ``order`` using the minimum number of adjacent swaps."""
        for target_level, filter_index in enumerate(order):
            for level in reversed(range(target_level, self.order.index(filter_index))):
                self.swap(level)

    def steps(self) -> np.ndarray:
        """Count documents that passed all earlier filters, by level, outcome and category."""
        path = enumerate(self._passing_path(0, self._root)[:-1])
        return np.array(
            [
                self._weights[level + 1][self._children[level][node]]
                for level, node in path
            ]
        )

    def failures(self) -> np.ndarray:
        """Count documents that fail each filter regardless of the others, by level and category."""
        n_paths = np.bincount([self._root], minlength=len(self._weights[0]))
        failures = []
        for children, weights in zip(self._children, self._weights[1:]):
            failures.append(n_paths @ weights[children[:, FAILED]])
            n_parent_paths = n_paths
            n_paths = np.zeros(len(weights), np.int64)
            np.add.at(n_paths, children, n_parent_paths[:, None])
        return np.array(failures)

    def sole_failures(self) -> np.ndarray:
        """Count documents that fail exactly one filter, by level and category."""
        path = enumerate(self._passing_path(0, self._root)[:-1])
        failure_paths = [
            self._passing_path(level + 1, self._children[level][node, FAILED])
            for level, node in path
        ]
        return self._weights[-1][[nodes[-1] for nodes in failure_paths]]

    def _passing_path(self, level: int, node: int) -> list[int]:
        """Return the path from ``node`` at ``level`` to a leaf, following only pass edges."""
        nodes = [node]
        for children in self._children[level:]:
            nodes.append(children[nodes[-1], PASSED])
        return nodes


def _deduplicate_nodes(nodes: Iterable[Hashable]) -> tuple[np.ndarray, list[int]]:
    """Return the distinct nodes and the index of each input node among them."""
    id_by_node: dict[Hashable, int] = {}
    node_ids = [id_by_node.setdefault(node, len(id_by_node)) for node in nodes]
    return np.array(list(id_by_node), np.int64), node_ids
