"""Convert batches of fixed-length vectors between Arrow and NumPy."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray,
    width: int | None = None,
    dtype: type = np.float64,
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-filling null vectors. Raise ValueError on a length mismatch."""
    widths = set(pc.list_value_length(vectors).drop_null().unique().to_pylist())
    if width is None:
        width = max(widths, default=0)
    if widths - {width}:
        raise ValueError(
            f"expected vectors of {width} numbers but found lengths {sorted(widths)}"
        )
    is_valid = pc.is_valid(vectors).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[is_valid] = (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(is_valid.sum(), width)
    )
    return matrix


def as_lists(matrix: np.ndarray, missing: np.ndarray | None = None) -> pa.ListArray:
    """Convert matrix rows to Arrow lists, mapping NaN to null. Rows flagged in the `missing` mask become null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    values = pa.array(matrix.ravel(), from_pandas=True)
    return pa.ListArray.from_arrays(
        offsets, values, mask=None if missing is None else pa.array(missing)
    )
