"""A fitted tree ensemble, evaluated on Arrow batches inside Spark tasks.

Hundreds of trees are too large for JVM code generation, and a join against the node table would shuffle every row once
per tree level. Instead, each leaf is represented by its feature bounds, and one bitmask lookup per feature finds the
leaves that match a row, for all trees at once (based on Lucchese et al., "QuickScorer", SIGIR 2015).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

# Node table schema. The root is node 1, node n has children 2n and 2n + 1, and leaves have a null feature.
NODE_TYPES = {
    "tree_no": "int",
    "node_no": "int",
    "feature": "string",
    "node_value": "double",
    "missing_left": "boolean",
    "gain": "double",
}

# Each leaf is one bit of a 32-bit word. Words and rows are chunked so lookup tables and working data fit in CPU cache.
_WORD_BITS = 32
_WORDS_PER_INDEX = 256
_BLOCK_ROWS = 512


class _NodeBounds(NamedTuple):
    """Bounds per node and feature: values in ``[low, high)`` reach the node, as do missing values if allowed."""

    low: np.ndarray
    high: np.ndarray
    allows_missing: np.ndarray


class _LeafIndex:
    """Bitmasks of the matching leaves for each feature and threshold interval. Each word belongs to a single tree."""

    def __init__(self, bounds: _NodeBounds, slot: np.ndarray, leaf_values: np.ndarray):
        word, bit = np.divmod(slot, _WORD_BITS)
        mask = (1 << bit).astype(np.uint32)
        # The extra last column handles words with no bits set.
        self._output = np.zeros((word[-1] + 1, _WORD_BITS + 1))
        self._output[word, bit] = leaf_values
        self._all_leaves = np.bincount(word, mask).astype(np.uint32)
        self._tables = []
        for column, (low, high, allows_missing) in enumerate(
            zip(*(array.T for array in bounds), strict=True)
        ):
            edges = np.union1d([-np.inf, np.inf], np.concatenate([low, high]))
            if len(edges) > 2:
                toggles = np.zeros((len(edges), len(self._output)), np.uint32)
                for bound in (low, high):
                    np.bitwise_xor.at(
                        toggles,
                        (np.searchsorted(edges, bound), word),
                        mask * (low < high),
                    )
                table = np.bitwise_xor.accumulate(toggles)
                table[-1] = np.bincount(word, mask * allows_missing)
                # NaN sorts after every number, so missing values map to the table's last row.
                self._tables.append((column, np.append(edges[1:-1], np.nan), table))

    def outputs(self, block: np.ndarray) -> np.ndarray:
        """Return the matching leaf's value for each row and word, or 0 if no leaf in the word matches."""
        leaf_masks = np.tile(self._all_leaves, (len(block), 1))
        for column, thresholds, table in self._tables:
            leaf_masks &= table.take(
                np.searchsorted(thresholds, block[:, column], "right"), axis=0
            )
        return self._output.take(
            np.bitwise_count(leaf_masks - 1)
            + np.arange(0, self._output.size, _WORD_BITS + 1)
        )


def _get_reachable_nodes(nodes: Mapping[str, Sequence]) -> dict[str, np.ndarray]:
    """Return the reachable nodes, sorted by tree and node number. A pruned tree may still list nodes below a leaf."""
    columns = {
        name: np.asarray(nodes[name], object if name == "feature" else None)
        for name in NODE_TYPES
    }
    node_no = columns["node_no"].astype(np.int64)
    tree_key = columns["tree_no"].astype(np.int64) << 32
    is_split = np.not_equal(columns["feature"], None)
    is_reachable = node_no == 1
    for _ in range(int(node_no.max(initial=1)).bit_length() - 1):
        is_reachable |= np.isin(
            tree_key + node_no // 2, (tree_key + node_no)[is_reachable & is_split]
        )
    sorted_indices = np.flatnonzero(is_reachable)[
        np.argsort((tree_key + node_no)[is_reachable])
    ]
    return {name: values[sorted_indices] for name, values in columns.items()}


class TreeEnsemble:
    """A model that predicts ``base_score`` plus the value of the leaf reached in each tree.

    A row goes left if its feature value is below the threshold, or is missing (NaN) and ``missing_left`` is set.
    """

    def __init__(
        self, features: Sequence[str], base_score: float, nodes: Mapping[str, Sequence]
    ):
        self.features = list(features)
        self.base_score = base_score
        self.nodes = _get_reachable_nodes(nodes)
        feature_index = {None: -1} | {
            name: index for index, name in enumerate(self.features)
        }
        self._column = np.array(
            [feature_index[name] for name in self.nodes["feature"]], np.intp
        )
        self.tree_numbers, self._n_leaves = np.unique(
            self.nodes["tree_no"][self._column < 0], return_counts=True
        )
        self._words_through_tree = np.cumsum(-(-self._n_leaves // _WORD_BITS))
        self._indexes: list[_LeafIndex] = []

    def __getstate__(self) -> dict:
        """Exclude the leaf indexes from pickling; rebuilding them in each task is faster than transferring them."""
        return {**vars(self), "_indexes": []}

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return one prediction per row of ``matrix``, whose columns must match ``features``."""
        predictions = np.full(len(matrix), float(self.base_score))
        for row_slice, outputs in self._word_outputs(matrix):
            predictions[row_slice] += outputs.sum(axis=1)
        return predictions

    def staged_predictions(
        self, matrix: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each block's row slice and its cumulative predictions after each tree."""
        for row_slice, outputs in self._word_outputs(matrix):
            yield row_slice, self.base_score + outputs.cumsum(axis=1)[
                :, self._words_through_tree - 1
            ]

    def forecast(
        self,
        matrix: np.ndarray,
        steps: int,
        feedback_lags: Mapping[str, int],
        exogenous: Mapping[str, np.ndarray] | None = None,
    ) -> np.ndarray:
        """Return a recursive forecast of ``steps`` predictions per row.

        ``exogenous`` supplies feature values per row and step. ``feedback_lags`` maps a feature to a lag: the feature
        takes the prediction from that many steps earlier, once available. All other features stay constant.
        Rows whose features did not change in a step reuse their previous prediction.
        """
        state = matrix.copy()
        predictions = np.empty((len(matrix), steps))
        for step in range(steps):
            changed = np.full(len(matrix), step == 0)
            for column, name in enumerate(self.features):
                if step >= feedback_lags.get(name, steps):
                    values = predictions[:, step - feedback_lags[name]]
                elif exogenous and name in exogenous:
                    values = exogenous[name][:, step]
                else:
                    continue
                changed |= state[:, column] != values
                state[:, column] = values
            predictions[~changed, step] = predictions[~changed, step - 1]
            predictions[changed, step] = self.predict(state[changed])
        return predictions

    def _word_outputs(self, matrix: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        if len(self.tree_numbers) == 0:
            return
        self._indexes = self._indexes or self._index_leaves()
        for start in range(0, len(matrix), _BLOCK_ROWS):
            row_slice = slice(start, start + _BLOCK_ROWS)
            yield row_slice, np.hstack(
                [index.outputs(matrix[row_slice]) for index in self._indexes]
            )

    def _index_leaves(self) -> list[_LeafIndex]:
        leaves = np.flatnonzero(self._column < 0)
        padding = self._words_through_tree * _WORD_BITS - self._n_leaves.cumsum()
        chunk, slot = np.divmod(
            np.arange(len(leaves)) + padding.repeat(self._n_leaves),
            _WORD_BITS * _WORDS_PER_INDEX,
        )
        bounds = self._boxes()
        values = self.nodes["node_value"]
        return [
            _LeafIndex(
                _NodeBounds(*(array[leaves[mask]] for array in bounds)),
                slot[mask],
                values[leaves[mask]],
            )
            for mask in (chunk == chunk_no for chunk_no in range(chunk[-1] + 1))
        ]

    def _boxes(self) -> _NodeBounds:
        """Compute each node's feature bounds by narrowing its parent's bounds at the parent's split."""
        node_no = self.nodes["node_no"].astype(np.int64)
        tree_key = self.nodes["tree_no"].astype(np.int64) << 32
        shape = len(node_no), len(self.features)
        bounds = _NodeBounds(
            np.full(shape, -np.inf), np.full(shape, np.inf), np.ones(shape, bool)
        )
        for level in range(int(node_no.max()).bit_length() - 1):
            parent = np.flatnonzero((node_no >> level == 1) & (self._column >= 0))
            left = np.searchsorted(
                tree_key + node_no, tree_key[parent] + 2 * node_no[parent]
            )
            right = left + 1
            column = self._column[parent]
            threshold = self.nodes["node_value"][parent]
            for array in bounds:
                array[left] = array[right] = array[parent]
            bounds.high[left, column] = np.minimum(bounds.high[left, column], threshold)
            bounds.low[right, column] = np.maximum(bounds.low[right, column], threshold)
            bounds.allows_missing[
                np.where(self.nodes["missing_left"][parent], right, left), column
            ] = False
        return bounds
