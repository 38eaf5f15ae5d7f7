"""Arrow-to-NumPy helpers for the few per-row computations with no native Spark expression, such as tree traversal."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def to_matrix(
    columns: Sequence[pa.Array | pa.ChunkedArray], dtype: type = np.float64
) -> np.ndarray:
    """Stack numeric Arrow columns into a matrix, converting nulls to NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    ).astype(dtype, copy=False)


def map_matrix_batches(
    func: Callable[[np.ndarray], np.ndarray],
    columns: Sequence[str],
    return_type: str = "double",
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes each batch of ``columns`` as a matrix and returns one value per row."""

    def compute(*batch: pa.Array) -> pa.Array:
        return pa.array(func(to_matrix(batch)))

    return arrow_udf(compute, return_type)(*columns)
