"""The best-scored rows of many numbered groups, kept while scores stream past."""

from __future__ import annotations

import numpy as np

#: Rows that may wait before the best of each group are picked out again.
WAITING = 1 << 20


class Best:
    """Keeps the ``k`` highest scores of each group, of equal scores those of smaller ids.

    A row that repeats group, score and id counts once.

    ``floor[g]`` is the score a further row of group ``g`` must reach to count.
    Memory holds k rows a group and the rows that wait.
    """

    def __init__(self, groups: int, k: int, kind: type = np.float64):
        self.k = k
        self.floor = np.full(groups, np.iinfo(np.int64).min if kind is np.int64 else -np.inf, kind)
        self._rows = [(np.zeros(0, np.int64), np.zeros(0, kind), np.zeros(0, np.int64))]

    def add(self, groups: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        self._rows.append((groups, scores, ids))
        if sum(len(r[0]) for r in self._rows[1:]) > WAITING:
            self.rows()

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Groups, scores and ids of the best rows so far, best first within each group."""
        groups, scores, ids = (np.concatenate(parts) for parts in zip(*self._rows, strict=True))
        order = np.lexsort((ids, -scores, groups))
        groups, scores, ids = groups[order], scores[order], ids[order]
        new = np.append(True, (groups[1:] != groups[:-1]) | (scores[1:] != scores[:-1]) | (ids[1:] != ids[:-1]))[: len(ids)]
        groups, scores, ids = groups[new], scores[new], ids[new]
        rank = np.arange(len(groups)) - np.searchsorted(groups, groups)
        last = rank == self.k - 1
        self.floor[groups[last]] = scores[last]
        self._rows = [(groups[rank < self.k], scores[rank < self.k], ids[rank < self.k])]
        return self._rows[0]
