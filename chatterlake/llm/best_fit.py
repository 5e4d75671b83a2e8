"""Best-fit decreasing bin packing of pieces into gaps, one run of equal sizes at a time.

Pieces and gaps are ranked by descending size, so each side is run-length encoded with at most one
run per size. This is enough for a task to determine which gaps earlier-ranked pieces occupy.
"""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# (size, count) pairs of pieces or gaps, in descending order of size.
Runs = Sequence[tuple[int, int]]


class Matching(NamedTuple):
    """The result of :func:`sweep`, as two lookup tables sorted by their first column.

    Each row of ``claims`` is (first piece rank, first gap rank, pieces per gap, gap width before
    assignment). Each row of ``leftovers`` is (first gap rank, final remaining width). A row applies
    to all ranks up to the start of the next row.
    """

    claims: np.ndarray
    leftovers: np.ndarray

    def places(
        self, ranks: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank of each piece's assigned gap and its width just before placement."""
        first_piece, first_gap, per_gap, width = _lookup_rows_by_rank(
            self.claims, ranks
        ).T
        gap_offset, n_before = np.divmod(ranks - first_piece, per_gap)
        return first_gap + gap_offset, width - n_before * sizes

    def widths(self, gap_ranks: np.ndarray) -> np.ndarray:
        """Return the remaining width of each given gap."""
        return _lookup_rows_by_rank(self.leftovers, gap_ranks)[:, 1]


def sweep(pieces: Runs, gaps: Runs, capacity: int) -> Matching:
    """Assign each piece to the narrowest gap that fits it.

    Pieces are placed in rank order, so later pieces use the space that remains. A new sequence is
    opened only when no gap fits a piece; new sequences rank after all the input gaps.
    """
    widths: list[int] = []
    ranks_by_width: dict[int, deque[range]] = {}

    def add_gaps(width: int, gap_ranks: range) -> None:
        if not ranks_by_width.setdefault(width, deque()):
            insort(widths, width)
        ranks_by_width[width].append(gap_ranks)

    n_gaps = 0
    for width, count in [*gaps, (capacity, sum(count for _, count in pieces))]:
        add_gaps(width, range(n_gaps, n_gaps + count))
        n_gaps += count

    piece_rank, assignments = 0, []
    for size, n_left in pieces:
        while n_left:
            best_fit_index = bisect_left(widths, size)
            width = widths[best_fit_index]
            available = ranks_by_width[width].popleft()
            per_gap = min(width // size, n_left)
            used = available[: n_left // per_gap]
            if unused := available[len(used) :]:
                ranks_by_width[width].appendleft(unused)
            elif not ranks_by_width[width]:
                del widths[best_fit_index]
            assignments.append((piece_rank, used.start, per_gap, width))
            add_gaps(width - per_gap * size, used)
            piece_rank = piece_rank + per_gap * len(used)
            n_left = n_left - per_gap * len(used)
    remaining = sorted(
        (run.start, width) for width in widths for run in ranks_by_width[width]
    )
    return Matching(np.array(assignments), np.array(remaining))


def _lookup_rows_by_rank(table: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    return table[np.searchsorted(table[:, 0], ranks, "right") - 1]
