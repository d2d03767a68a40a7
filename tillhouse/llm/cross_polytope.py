"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for angular distance.

Based on Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and optimal LSH for angular
distance". Three passes of random sign flips and a Hadamard transform approximate a random rotation.
A unit vector's hash is the nearest signed axis after rotation.
"""

import math
from collections.abc import Iterator

import numpy as np

_NUM_PASSES = 3
_MIN_DIMENSION = 16


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform to each column (length must be a power of two)."""
    width, stride = len(columns), 1
    while stride < width:
        halves = columns.reshape(width // (2 * stride), 2, -1)
        upper, lower = halves[:, 0], halves[:, 1]
        columns = np.stack([upper + lower, upper - lower], axis=1).reshape(width, -1)
        stride *= 2
    return columns / math.sqrt(width)


class CrossPolytopeLSH:
    """LSH tables, each with at least ``min_cells`` cells (buckets) and one full cross-polytope.

    Each table concatenates enough hashes to reach ``min_cells``; the last may use a subset of the
    axes. Cell IDs are unique across tables. Vectors are zero-padded to ``width``.
    """

    def __init__(
        self, dimensions: int, n_tables: int, min_cells: int, seed: int
    ) -> None:
        self.width = max(_MIN_DIMENSION, 1 << (dimensions - 1).bit_length())
        self.n_tables = n_tables
        self._axes, self.cells_per_table = [self.width], 2 * self.width
        while self.cells_per_table < min_cells:
            self._axes.append(
                min(self.width, math.ceil(min_cells / self.cells_per_table / 2))
            )
            self.cells_per_table *= 2 * self._axes[-1]
        shape = n_tables, len(self._axes), _NUM_PASSES, self.width, 1
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell ID in each table, with shape ``(n_vectors, n_tables)``."""
        unit_vectors = self._units(vectors)
        row_ids = np.arange(len(vectors))
        cells = np.tile(np.arange(self.n_tables), (len(vectors), 1))
        for table in range(self.n_tables):
            for rotated in self._rotations(unit_vectors, table):
                axis = np.abs(rotated).argmax(axis=1)
                vertex = axis + rotated.shape[1] * (rotated[row_ids, axis] < 0)
                cells[:, table] = cells[:, table] * 2 * rotated.shape[1] + vertex
        return cells

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the cells to probe per vector and table, most likely to contain neighbours first.

        A signed axis costs the squared difference between its projection and the largest one, and
        a cell's cost is the sum over its hashes. Low-cost cells have low-cost prefixes, so a beam
        search keeps only the best ``n_probes`` prefixes at each step.
        """
        unit_vectors = self._units(vectors)
        n = len(vectors)
        probes_by_table = []
        for table in range(self.n_tables):
            cells = np.full((n, 1), table)
            costs = np.zeros((n, 1), np.float32)
            for rotated in self._rotations(unit_vectors, table):
                projections = np.hstack([rotated, -rotated])
                vertex_costs = (
                    projections.max(axis=1, keepdims=True) - projections
                ) ** 2
                costs = (costs[:, :, None] + vertex_costs[:, None, :]).reshape(n, -1)
                best_indices = np.argsort(costs, axis=1, kind="stable")[:, :n_probes]
                prefix, vertex = np.divmod(best_indices, projections.shape[1])
                cells = (
                    np.take_along_axis(cells, prefix, axis=1) * projections.shape[1]
                    + vertex
                )
                costs = np.take_along_axis(costs, best_indices, axis=1)
            probes_by_table.append(cells)
        return np.stack(probes_by_table, axis=1)

    def _units(self, vectors: np.ndarray) -> np.ndarray:
        """Return zero-padded unit vectors as columns. Max-abs scaling first avoids overflow."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        padded = np.zeros((self.width, len(vectors)), np.float32)
        padded[: vectors.shape[1]] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        return padded

    def _rotations(self, unit_vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        for n_axes, signs_by_pass in zip(self._axes, self._signs[table]):
            rotated = unit_vectors
            for signs in signs_by_pass:
                rotated = hadamard_transform(rotated * signs)
            yield rotated[:n_axes].T
