"""Reading columns of vectors as matrices inside Arrow-batched tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def finite_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length that occurs, the row numbers and the matrix of its vectors, as doubles.

    Null vectors and those with a null or non-finite entry are left out.
    """
    lengths = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    ends = np.cumsum(np.maximum(lengths, 0))
    for length in np.unique(lengths[lengths >= 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        matrix = values[(ends[rows] - length)[:, None] + np.arange(length)]
        finite = np.isfinite(matrix).all(axis=1)
        yield rows[finite], matrix[finite]
