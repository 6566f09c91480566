"""Build the k-nearest-neighbour graph of a bounded vector sample and split it into balanced partitions."""

from __future__ import annotations

import numpy as np

_SMOOTHING_STEPS = 40
_SWAP_PASSES = 20


def neighbour_graph(unit_vectors: np.ndarray, degree: int) -> np.ndarray:
    """Return the row indices of each vector (or a duplicate of it) and its ``degree`` nearest neighbours."""
    k, unit_vectors = min(degree + 1, len(unit_vectors)), unit_vectors.astype(
        np.float32
    )
    blocks = np.array_split(unit_vectors, len(unit_vectors) // 256 + 1)
    return np.concatenate(
        [
            np.argpartition(-block @ unit_vectors.T, k - 1)[:, :k].copy()
            for block in blocks
        ]
    )


def balanced_partition(neighbours: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign nodes to equal-sized partitions with a small edge cut.

    Uses recursive bisection. Each step splits the graph along its Fiedler vector, then refines the
    split with Kernighan-Lin style swaps of nodes whose neighbours are mostly on the other side.
    """
    nodes = np.arange(len(neighbours))
    edges = np.stack([nodes.repeat(neighbours.shape[1]), neighbours.ravel()])
    edges = edges[:, edges[0] != edges[1]]
    return _partition_recursively(
        len(nodes),
        np.hstack([edges, edges[::-1]]),
        num_partitions,
        np.random.default_rng(0),
    )


def _partition_recursively(
    size: int, edges: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    partition_ids = np.zeros(size, np.int64)
    if num_partitions == 1 or not size:
        return partition_ids
    left_partitions = num_partitions // 2
    is_left = _bisect_graph(size, edges, size * left_partitions // num_partitions, rng)
    for mask, count, base in (
        (is_left, left_partitions, 0),
        (~is_left, num_partitions - left_partitions, left_partitions),
    ):
        subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
        partition_ids[mask] = base + _partition_recursively(
            int(mask.sum()), subgraph_edges, count, rng
        )
    return partition_ids


def _bisect_graph(
    size: int, edges: np.ndarray, left_size: int, rng: np.random.Generator
) -> np.ndarray:
    def sum_neighbours(values: np.ndarray) -> np.ndarray:
        return np.bincount(edges[0], values[edges[1]], size)

    weights = sum_neighbours(np.ones(size)) + 1
    fiedler = rng.standard_normal(size)
    for _ in range(_SMOOTHING_STEPS):
        fiedler = (sum_neighbours(fiedler) + fiedler) / weights
        fiedler -= np.average(fiedler, weights=weights)
        fiedler /= np.abs(fiedler).max() or 1
    side = np.ones(size)
    side[np.argsort(fiedler, kind="stable")[:left_size]] = -1

    for _ in range(_SWAP_PASSES):
        # Only a random half of the nodes may move per pass, otherwise neighbours would oscillate.
        gain, is_movable = -side * sum_neighbours(side), rng.random(size) < 0.5
        gain_order = np.argsort(-gain, kind="stable")
        left, right = (
            gain_order[(is_movable & (side == sign))[gain_order]] for sign in (-1, 1)
        )
        pairs = np.stack([left[: len(right)], right[: len(left)]])
        side[pairs[:, gain[pairs].sum(axis=0) > 0]] *= -1
    return side < 0
