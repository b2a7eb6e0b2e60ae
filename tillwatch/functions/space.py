"""K-d tree spatial partitioning and k-nearest-neighbour search over the points within a single task."""

from collections.abc import Iterator

import numpy as np

from tillwatch.session import register_pickle_by_value

_LEAF_SIZE = 96
# Prevents rounding error from pruning a node that contains a point at exactly the search radius.
_TOLERANCE_FACTOR = 1 + 1e-9


class Boxes:
    """A k-d tree that partitions space into numbered, axis-aligned boxes.

    ``splits`` maps each internal node ID to its split axis, threshold and left child ID; the right child has the
    next ID. Distances are Euclidean after dividing each coordinate difference by its ``scale``.
    """

    def __init__(
        self, splits: dict[int, tuple[int, float, int]], scale: np.ndarray
    ) -> None:
        self.splits = splits
        self.scale = scale

    @classmethod
    def around(cls, points: np.ndarray, scale: np.ndarray, leaf_size: int) -> "Boxes":
        """Build a tree by splitting on the widest axis until each leaf has at most ``leaf_size`` distinct points."""
        splits, stack, n_nodes = {}, [(0, points)], 1
        while stack:
            node, node_points = stack.pop()
            if len(node_points) <= leaf_size or not np.ptp(node_points, axis=0).any():
                continue
            spread = np.where(
                np.ptp(node_points, axis=0) > 0, node_points.std(axis=0) / scale, -1.0
            )
            axis = int(spread.argmax())
            values = np.sort(node_points[:, axis])
            split_candidates = np.flatnonzero(values[1:] > values[:-1]) + 1
            threshold = values[
                split_candidates[np.abs(split_candidates - len(values) / 2).argmin()]
            ]
            splits[node] = (axis, float(threshold), n_nodes)
            is_left = node_points[:, axis] < threshold
            stack += [
                (n_nodes, node_points[is_left]),
                (n_nodes + 1, node_points[~is_left]),
            ]
            n_nodes += 2
        return cls(splits, scale)

    def homes(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each non-empty leaf's ID and the indices of the points it contains."""
        return self.reached(points, np.full(len(points), -1.0))

    def reached(
        self, points: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield leaf IDs with the indices of the points that are inside the leaf or within their radius of it."""
        stack = [(0, np.arange(len(points)), np.zeros(points.shape))]
        while stack:
            node, indices, sq_distances = stack.pop()
            if not len(indices):
                continue
            if node not in self.splits:
                yield node, indices
                continue
            axis, threshold, left_child = self.splits[node]
            offset = points[indices, axis] - threshold
            far_sq_distances = sq_distances.copy()
            far_sq_distances[:, axis] = (offset / self.scale[axis]) ** 2
            can_cross = (
                np.sqrt(far_sq_distances.sum(axis=1))
                <= radius[indices] * _TOLERANCE_FACTOR
            )
            for child, is_inside in (
                (left_child, offset < 0),
                (left_child + 1, offset >= 0),
            ):
                mask = is_inside | can_cross
                stack.append(
                    (
                        child,
                        indices[mask],
                        np.where(is_inside[:, None], sq_distances, far_sq_distances)[
                            mask
                        ],
                    )
                )


def find_k_nearest(
    ids: np.ndarray,
    points: np.ndarray,
    queries: np.ndarray,
    radius: np.ndarray,
    scale: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's ``k`` nearest points within its radius, breaking ties by lowest ID.

    Returns query indices, point IDs and distances, sorted by query and then by distance.
    """
    tree = Boxes.around(points, scale, _LEAF_SIZE)
    indices_by_leaf = dict(tree.homes(points))
    radius = radius.copy()

    def scan_leaf(leaf: int, query_indices: np.ndarray) -> np.ndarray:
        """Return distances to the leaf's points, and tighten each query's radius to its k-th nearest, if any."""
        sq_distances = np.zeros((len(query_indices), len(indices_by_leaf[leaf])))
        for query_coords, point_coords, axis_scale in zip(
            queries[query_indices].T, points[indices_by_leaf[leaf]].T, scale
        ):
            sq_distances += (
                np.subtract.outer(query_coords, point_coords) / axis_scale
            ) ** 2
        distances = np.sqrt(sq_distances)
        if len(indices_by_leaf[leaf]) >= k:
            radius[query_indices] = np.minimum(
                radius[query_indices], np.partition(distances, k - 1, axis=1)[:, k - 1]
            )
        return distances

    for leaf, query_indices in tree.homes(queries):
        scan_leaf(leaf, query_indices)
    candidates = []
    for leaf, query_indices in tree.reached(queries, radius):
        distances = scan_leaf(leaf, query_indices)
        row, column = np.nonzero(distances <= radius[query_indices, None])
        candidates.append(
            (
                query_indices[row],
                ids[indices_by_leaf[leaf][column]],
                distances[row, column],
            )
        )

    query, neighbour, distance = map(np.concatenate, zip(*candidates))
    order = np.lexsort((neighbour, distance, query))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k
    ]
    return query[top_k], neighbour[top_k], distance[top_k]


register_pickle_by_value(__name__)
