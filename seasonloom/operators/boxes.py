"""K-d tree partitioning and nearest-neighbour search, run inside the tasks of ``operators.neighbours``."""

import copy
from collections.abc import Iterator

import numpy as np

# Approximate leaf size below which brute-force comparison is cheaper than another split.
POINTS_PER_BOX = 192
# In high dimensions a query may visit every leaf, so search memory is bounded by queries x leaves.
_QUERY_BATCH_SIZE = 2**16


class KDTree:
    """K-d tree with ``depth`` levels that splits each node at the median of its highest-variance axis."""

    def __init__(self, points: np.ndarray, depth: int) -> None:
        self.depth = depth
        self.axis = np.zeros(2**depth, int)
        self.cut = np.zeros(2**depth)
        groups = {1: points}
        for node in range(1, 2**depth):
            group = groups.pop(node)
            if len(group):
                self.axis[node] = group.var(axis=0).argmax()
                self.cut[node] = np.median(group[:, self.axis[node]])
            is_right = group[:, self.axis[node]] > self.cut[node]
            groups[2 * node], groups[2 * node + 1] = group[~is_right], group[is_right]

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the leaf that contains each point."""
        node = np.ones(len(points), int)
        for _ in range(self.depth):
            node = 2 * node + (
                points[np.arange(len(points)), self.axis[node]] > self.cut[node]
            )
        return node

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, leaf id) pairs for the leaves within each point's radius."""
        point_idx = np.arange(len(points))
        node = np.ones(len(points), int)
        sq_dists = np.zeros_like(points)
        sq_radius = (radius * (1 + 1e-9)) ** 2
        for _ in range(self.depth):
            split_offset = points[point_idx, self.axis[node]] - self.cut[node]
            far_sq_dists = sq_dists.copy()
            far_sq_dists[np.arange(len(point_idx)), self.axis[node]] = split_offset**2
            visit_far = far_sq_dists.sum(axis=1) <= sq_radius[point_idx]
            near_child = 2 * node + (split_offset > 0)
            point_idx = np.append(point_idx, point_idx[visit_far])
            node = np.append(near_child, near_child[visit_far] ^ 1)
            sq_dists = np.vstack([sq_dists, far_sq_dists[visit_far]])
        return point_idx, node


class Regions:
    """A ``KDTree`` on the principal axes of a sample. The rotation preserves distances and suits correlated features."""

    def __init__(self, sample: np.ndarray, depth: int) -> None:
        centred = sample - sample.mean(axis=0)
        self.axes = np.linalg.eigh(centred.T @ centred)[1]
        self.tree = KDTree(self.turn(sample), depth)
        self.lows = self.highs = None

    def turn(self, points: np.ndarray) -> np.ndarray:
        """Rotate points onto the principal axes, summing axis by axis so results are identical in every batch."""
        return sum(points[:, [axis]] * row for axis, row in enumerate(self.axes))

    def enclosing(
        self, region_ids: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> "Regions":
        """Return a copy with each region shrunk to the bounding box of its points. Unlisted regions are empty."""
        bounded = copy.copy(self)
        shape = (2**self.tree.depth, len(self.axes))
        bounded.lows, bounded.highs = np.full(shape, np.nan), np.full(shape, np.nan)
        bounded.lows[region_ids - shape[0]], bounded.highs[region_ids - shape[0]] = (
            lows,
            highs,
        )
        return bounded

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, region id) pairs for bounding boxes within each point's radius. Requires ``enclosing``."""
        rotated = self.turn(points)
        radius = radius * (1 + 1e-9) + 1e-12 * np.abs(points).sum(axis=1)
        point_idx, region_ids = self.tree.within(rotated, radius)
        box_idx = region_ids - len(self.lows)
        axis_dists = np.maximum(
            np.maximum(
                self.lows[box_idx] - rotated[point_idx],
                rotated[point_idx] - self.highs[box_idx],
            ),
            0,
        )
        in_radius = (axis_dists**2).sum(axis=1) <= radius[point_idx] ** 2
        return point_idx[in_radius], region_ids[in_radius]


def _indices_by_label(labels: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return dict(zip(unique_labels.tolist(), np.split(order, starts[1:])))


def _compute_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances, summing axis by axis so results and ties are identical in every task."""
    return np.sqrt(
        sum((left[:, [axis]] - right[:, axis]) ** 2 for axis in range(left.shape[1]))
    )


class BoxIndex:
    """K-nearest-neighbour index over the points of one region. Distance ties go to the lower point index."""

    def __init__(self, points: np.ndarray, count: int) -> None:
        self.points, self.count = points, count
        self.tree = KDTree(
            points, (len(points) // max(POINTS_PER_BOX, 4 * count)).bit_length()
        )
        self.boxes = _indices_by_label(self.tree.home(points))

    def _compare(
        self, queries: np.ndarray, query_idx: np.ndarray, leaf_ids: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the query indices, point indices and pairwise distances for each visited leaf."""
        for leaf_id, pair_idx in _indices_by_label(leaf_ids).items():
            if leaf_id in self.boxes:
                leaf_queries = query_idx[pair_idx]
                leaf_points = self.boxes[leaf_id]
                yield leaf_queries, leaf_points, _compute_distances(
                    queries[leaf_queries], self.points[leaf_points]
                )

    def _search(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        radius = radius.copy()

        def shrink_radius(query_idx: np.ndarray, distance: np.ndarray) -> None:
            if distance.shape[1] >= self.count:
                kth_distance = np.partition(distance, self.count - 1, axis=1)[
                    :, self.count - 1
                ]
                radius[query_idx] = np.minimum(radius[query_idx], kth_distance)

        for query_idx, _, distance in self._compare(
            queries, np.arange(len(queries)), self.tree.home(queries)
        ):
            shrink_radius(query_idx, distance)
        candidates = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        for query_idx, point_idx, distance in self._compare(
            queries, *self.tree.within(queries, radius)
        ):
            shrink_radius(query_idx, distance)
            row, column = np.nonzero(distance <= radius[query_idx, None])
            candidates.append(
                (query_idx[row], point_idx[column], distance[row, column])
            )
        query_idx, point_idx, distance = map(np.concatenate, zip(*candidates))
        in_radius = np.flatnonzero(distance <= radius[query_idx])
        order = in_radius[
            np.lexsort(
                (point_idx[in_radius], distance[in_radius], query_idx[in_radius])
            )
        ]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < self.count
        ]
        return query_idx[top_k], point_idx[top_k], distance[top_k]

    def nearest(self, queries: np.ndarray, radius: np.ndarray) -> list[np.ndarray]:
        """Return query indices, point indices and distances for up to ``count`` neighbours within each query's radius."""
        results = []
        batch_size = max(_QUERY_BATCH_SIZE >> max(self.tree.depth, 4), 1)
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            query_idx, point_idx, distance = self._search(queries[batch], radius[batch])
            results.append((query_idx + start, point_idx, distance))
        return [np.concatenate(column) for column in zip(*results)]
