"""Exact nearest-neighbour search by cosine similarity between a query block and a candidate block."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewmart.llm.arrays import concat_ranges, find_runs

_DOT_PRODUCTS_PER_BATCH = 2**21
# Rounding error in matrix products varies between rows, but stays well below this tolerance.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Vectors:
    """Vector ids and a float64 matrix with one row per id."""

    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, batch: pa.Table | pa.RecordBatch) -> Vectors:
        """Build from the ``vec_id`` and ``embedding`` columns. All embeddings must have the same dimension."""
        values = np.asarray(pc.list_flatten(batch["embedding"]), np.float64)
        values = values.reshape(len(batch), len(values) // max(len(batch), 1))
        # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
        _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True, initial=0))
        return cls(batch["vec_id"].to_numpy(), np.ldexp(values, -exponents))

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: np.ndarray | slice) -> Vectors:
        return Vectors(self.ids[rows], self.values[rows])

    @property
    def norms(self) -> np.ndarray:
        """The L2 norm of each vector."""
        return np.linalg.norm(self.values, axis=1)

    @property
    def units(self) -> np.ndarray:
        """The vectors normalized to unit length."""
        return self.values / self.norms[:, None]


def top_k_by_cosine(
    queries: Vectors, candidates: Vectors, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and cosine similarities for each query's ``k`` nearest neighbours.

    Candidates with the query's id are excluded, and ties go to the smaller id. Matrix multiplication
    produces a shortlist, which is rescored pairwise so that a pair's score does not depend on its block.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if not len(candidates):
        return results[0]
    eligible_rows = _limit_duplicate_vectors(candidates, k + 1)
    unit_vectors = candidates[eligible_rows].units
    block_size = max(_DOT_PRODUCTS_PER_BATCH // len(eligible_rows), 1)
    for start in range(0, len(queries), block_size):
        block = queries[start : start + block_size]
        approx_scores = block.units @ unit_vectors.T
        ids_differ = block.ids[:, None] != candidates.ids[eligible_rows]
        approx_scores[~ids_differ] = -np.inf
        kth_index = max(len(eligible_rows) - k, 0)
        thresholds = (
            np.partition(approx_scores, kth_index)[:, kth_index, None]
            - _ROUNDING_TOLERANCE
        )
        rows, columns = np.nonzero((approx_scores >= thresholds) & ids_differ)
        left = block[rows]
        right = candidates[eligible_rows[columns]]
        scores = (left.values * right.values).sum(axis=1) / (left.norms * right.norms)
        top_k = _first_n_per_group(rows, np.lexsort([right.ids, -scores, rows]), k)
        results.append(
            (start + rows[top_k], eligible_rows[columns[top_k]], scores[top_k])
        )
    return tuple(map(np.concatenate, zip(*results)))


def _limit_duplicate_vectors(vectors: Vectors, max_copies: int) -> np.ndarray:
    """Return the row indices of possible neighbours: the ``max_copies`` smallest ids per distinct vector."""
    rows = np.ascontiguousarray(vectors.values)
    _, group_ids = np.unique(
        rows.view(f"V{rows[0].nbytes}").ravel(), return_inverse=True
    )
    return _first_n_per_group(
        group_ids, np.lexsort([vectors.ids, group_ids]), max_copies
    )


def _first_n_per_group(group_ids: np.ndarray, order: np.ndarray, n: int) -> np.ndarray:
    starts, sizes = find_runs(group_ids[order])
    return order[concat_ranges(starts, np.minimum(sizes, n))]
