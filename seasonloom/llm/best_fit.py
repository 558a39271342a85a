"""Best-fit decreasing bin packing over a length histogram, so cost scales with window size, not corpus size."""

from collections import deque
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Window assignment for the chunks of one length with ranks in ``[first_rank, end_rank)``.

    The chunks fill consecutive windows, ``per_window`` chunks each, starting at ``first_offset`` in every window.
    """

    length: int
    first_rank: int
    end_rank: int
    per_window: int
    first_window: int
    first_offset: int


class OpenWindows:
    """Ranges of partially filled windows, indexed by a segment tree with one leaf per remaining capacity.

    Each node records whether any capacity in its subtree has an open window.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.occupied = [False] * (2 * self.leaves)
        self.runs = [deque() for _ in range(capacity + 1)]

    def _refresh(self, free_space: int) -> None:
        node = self.leaves + free_space
        self.occupied[node] = bool(self.runs[free_space])
        while node := node // 2:
            self.occupied[node] = self.occupied[2 * node] or self.occupied[2 * node + 1]

    def add(self, free_space: int, windows: range) -> None:
        if free_space and windows:
            self.runs[free_space].append(windows)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a window range with the least free space >= ``length``. Return ``(free_space, windows)`` or None."""
        node = self.leaves + length
        while not self.occupied[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.occupied[2 * node] else 2 * node + 1
        free_space = node - self.leaves
        windows = self.runs[free_space].popleft()
        self._refresh(free_space)
        return free_space, windows


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign ``histogram[length]`` chunks of each length, longest first, each to its best-fitting window.

    A window remains the best fit until the length no longer fits, and windows with equal free space fill
    identically. A whole range can therefore be filled in one step, with the same result as placing chunks one by one.
    """
    open_windows = OpenWindows(capacity)
    placements = []
    n_windows = 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while n_remaining := count - rank:
            best_fit = open_windows.take_tightest(length)
            free_space, windows = best_fit or (
                capacity,
                range(n_windows, n_windows + n_remaining),
            )
            per_window = min(free_space // length, n_remaining)
            used_windows = windows[: n_remaining // per_window]
            end_rank = rank + per_window * len(used_windows)
            placements.append(
                Placement(
                    length,
                    rank,
                    end_rank,
                    per_window,
                    used_windows.start,
                    capacity - free_space,
                )
            )
            open_windows.add(free_space - per_window * length, used_windows)
            if best_fit:
                open_windows.add(free_space, windows[len(used_windows) :])
            rank = end_rank
            n_windows = max(n_windows, used_windows.stop)
    return placements
