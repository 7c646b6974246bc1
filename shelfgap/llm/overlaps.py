"""Compute one tile of the product of a sparse document-by-shingle matrix with its transpose."""

import numpy as np

from shelfgap.llm.arrays import Ragged, segment_positions, concat_ranges, slice_by_size

# Enumerating one pair costs about as much as computing this many cells of a dense product.
_CELLS_PER_PAIR = 500
_PAIR_BATCH_SIZE = 1 << 19
_PANEL_COLUMNS = 1024


def count_overlaps(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the intersection size of each `left` row with each `right` row. Values must be unique within a row.

    Counts are accumulated by column. Sparse columns have their pairs enumerated directly, while columns
    present in many rows are multiplied as dense panels.
    """
    columns, column_indices = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    left_postings = _transpose(left, column_indices[: len(left.values)], len(columns))
    right_postings = _transpose(right, column_indices[len(left.values) :], len(columns))
    counts = np.zeros((len(left), len(right)), np.int64)
    pair_counts = left_postings.sizes * right_postings.sizes
    is_dense = pair_counts * _CELLS_PER_PAIR > counts.size

    dense_columns = np.flatnonzero(is_dense)
    for start in range(0, len(dense_columns), _PANEL_COLUMNS):
        panel = dense_columns[start : start + _PANEL_COLUMNS]
        counts += (
            _build_dense_panel(left_postings, panel, len(left)).T
            @ _build_dense_panel(right_postings, panel, len(right))
        ).astype(np.int64)

    sparse_columns = np.flatnonzero(~is_dense & (pair_counts > 0))
    for batch in slice_by_size(pair_counts[sparse_columns], _PAIR_BATCH_SIZE):
        column = np.repeat(sparse_columns[batch], pair_counts[sparse_columns[batch]])
        left_pos, right_pos = np.divmod(
            segment_positions(pair_counts[sparse_columns[batch]]),
            right_postings.sizes[column],
        )
        cells = (
            left_postings.values[left_postings.offsets[column] + left_pos] * len(right)
            + right_postings.values[right_postings.offsets[column] + right_pos]
        )
        counts += np.bincount(cells, minlength=counts.size).reshape(counts.shape)
    return counts


def label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each zero-based node with the lowest node in its component, given undirected edges (`src`, `dst`)."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


def _transpose(rows: Ragged, column_indices: np.ndarray, num_columns: int) -> Ragged:
    return Ragged.of_sizes(
        rows.owners[np.argsort(column_indices)],
        np.bincount(column_indices, minlength=num_columns),
    )


def _build_dense_panel(
    postings: Ragged, columns: np.ndarray, num_rows: int
) -> np.ndarray:
    starts = postings.offsets[columns]
    sizes = postings.offsets[columns + 1] - starts
    panel = np.zeros((len(columns), num_rows), np.float32)
    panel[
        np.repeat(np.arange(len(columns)), sizes),
        postings.values[concat_ranges(starts, sizes)],
    ] = 1
    return panel
