"""Sparse normal equations over many products, few of which are ever produced together.

A *core* of common products co-occurs with nearly all others. Without it, the rest split into small
independent blocks, such as the products of one mod. Block elimination gives the exact solution and
leaves only the core to be solved as a dense matrix.
"""

from itertools import pairwise

import numpy as np

from cogledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MIN_CORE_SIZE = 128
_BLOCK_SIZE = 64


def sum_by_cell(
    cells: list[np.ndarray], values: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Add sparse matrices, returning the distinct cell indices and the sum for each."""
    unique_cells, inverse = np.unique(np.concatenate(cells), return_inverse=True)
    return unique_cells, np.bincount(inverse, np.concatenate(values)).astype(float)


class SparseGram:
    """A sparse symmetric matrix, built from the row-major indices (``cells``) of its upper triangle.

    A tiny ridge term keeps it invertible when products are collinear (made in a fixed ratio).
    """

    def __init__(self, size: int, cells: np.ndarray, values: np.ndarray):
        rows, columns = np.divmod(cells, size)
        off_diagonal = rows < columns
        indices = np.arange(size)
        diagonal = np.bincount(rows[~off_diagonal], values[~off_diagonal], size)
        ridge = 1e-9 * diagonal + 1e-300
        self.size = size
        self.rows = np.concatenate([indices, rows[off_diagonal], columns[off_diagonal]])
        self.columns = np.concatenate(
            [indices, columns[off_diagonal], rows[off_diagonal]]
        )
        self.values = np.concatenate(
            [diagonal + ridge, values[off_diagonal], values[off_diagonal]]
        )

        block_ids = self._blocks()
        self.core = np.flatnonzero(block_ids == 0)
        order = np.argsort(block_ids[self.rows], kind="stable")
        offsets = np.searchsorted(
            block_ids[self.rows[order]], np.arange(block_ids.max() + 2)
        )
        self.core_matrix = self._dense(order[: offsets[1]], self.core, self.core)
        self.blocks = []
        for start, end in pairwise(offsets[1:]):
            entries = order[start:end]
            members = np.unique(self.rows[entries])
            neighbours = np.intersect1d(self.columns[entries], self.core)
            block, border = (
                self._dense(entries, members, targets)
                for targets in (members, neighbours)
            )
            self.blocks.append((members, neighbours, block, border))

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.size)

    def solve(self, mask: np.ndarray, moments: np.ndarray) -> np.ndarray:
        """Solve the subsystem selected by ``mask``. Unselected variables are 0."""
        core, schur, eliminated = self._reduced(mask)
        solution = np.zeros(self.size)
        rhs = moments.copy()
        for members, neighbours, _, coupling in eliminated:
            rhs[neighbours] -= moments[members] @ coupling
        solution[core] = np.linalg.solve(schur, rhs[core])
        for members, neighbours, block, coupling in eliminated:
            solution[members] = (
                np.linalg.solve(block, moments[members])
                - coupling @ solution[neighbours]
            )
        return solution

    def inverse_diagonal(self, mask: np.ndarray) -> np.ndarray:
        """Return the diagonal of the inverse of the submatrix selected by ``mask``; 0 elsewhere."""
        core, schur, eliminated = self._reduced(mask)
        diagonal = np.zeros(self.size)
        inverse = np.linalg.inv(schur)
        diagonal[core] = inverse.diagonal()
        for members, neighbours, block, coupling in eliminated:
            indices = np.searchsorted(core, neighbours)
            core_correction = (
                coupling @ inverse[np.ix_(indices, indices)] * coupling
            ).sum(axis=1)
            diagonal[members] = np.linalg.inv(block).diagonal() + core_correction
        return diagonal

    def _reduced(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
        """Return the selected core indices, the Schur complement and each block's coupling."""
        selected = mask[self.core]
        core = self.core[selected]
        schur = self.core_matrix[np.ix_(selected, selected)]
        eliminated = []
        for members, neighbours, block, border in self.blocks:
            selected = mask[members]
            if selected.any():
                block = block[selected][:, selected]
                border = border[selected][:, mask[neighbours]]
                neighbours = neighbours[mask[neighbours]]
                coupling = np.linalg.solve(block, border)
                indices = np.searchsorted(core, neighbours)
                schur[np.ix_(indices, indices)] -= border.T @ coupling
                eliminated.append((members[selected], neighbours, block, coupling))
        return core, schur, eliminated

    def _blocks(self) -> np.ndarray:
        """Assign each product a block id, growing the core (id 0) until no component is larger."""
        by_degree = np.argsort(-np.bincount(self.rows), kind="stable")
        n_core = _MIN_CORE_SIZE
        while n_core < self.size:
            non_core = np.ones(self.size, bool)
            non_core[by_degree[:n_core]] = False
            labels = self._components(non_core)
            sizes = np.bincount(labels[non_core], minlength=self.size)
            if sizes.max() <= n_core:
                starts = (np.cumsum(sizes) - sizes)[labels[non_core]]
                block_ids = np.zeros_like(labels)
                block_ids[non_core] = (
                    1 + np.unique(starts // _BLOCK_SIZE, return_inverse=True)[1]
                )
                return block_ids
            n_core += n_core // 2
        return np.zeros(self.size, int)

    def _components(self, mask: np.ndarray) -> np.ndarray:
        """Label each connected component of the ``mask`` subgraph with its smallest index."""
        edge_mask = mask[self.rows] & mask[self.columns]
        rows = self.rows[edge_mask]
        columns = self.columns[edge_mask]
        labels = np.arange(self.size)
        while (labels[rows] != labels[columns]).any():
            np.minimum.at(labels, rows, labels[columns])
            labels = labels[labels]
        return labels

    def _dense(
        self, entries: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        entries = entries[np.isin(self.columns[entries], columns)]
        matrix = np.zeros((len(rows), len(columns)))
        indices = rows.searchsorted(self.rows[entries]), columns.searchsorted(
            self.columns[entries]
        )
        matrix[indices] = self.values[entries]
        return matrix
