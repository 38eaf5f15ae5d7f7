"""Arrow UDF helpers for processing whole texts in Python workers with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hearthmark.session import set_defaults

Data = TypeVar("Data")
Tool = TypeVar("Tool")

BATCH_BYTES = 8 << 20

# Small enough that arrays with one entry per byte of a slice fit in the CPU cache.
SLICE_BYTES = 256 << 10


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of the Arrow batches sent to Python workers, unless the session already sets a limit.

    The setting is not restored, because DataFrames are evaluated lazily and read it at execution time.
    """
    set_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def apply_per_batch(
    func: Callable[..., pa.Array | list], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF that maps arrays of ``columns`` to an array or list of ``return_type`` values."""
    limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def compute(*batch: pa.Array) -> pa.Array:
        return pa.array(func(*batch), arrow_type)

    return arrow_udf(compute, return_type)(*columns)


def apply_per_row(func: Callable, return_type: str, *columns: Column | str) -> Column:
    """Like :func:`apply_per_batch`, but call ``func`` on each row's values. Intended for expensive per-row work."""
    return apply_per_batch(
        lambda *batch: list(map(func, *(arr.to_pylist() for arr in batch))),
        return_type,
        *columns
    )


def cache_per_worker(
    spark: SparkSession, build: Callable[[Data], Tool], data: Data
) -> Callable[[], Tool]:
    """Return a getter that lazily calls ``build(data)`` once per Python worker and caches the result across tasks."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_resource() -> Tool:
        if "tool" not in broadcast.value:
            broadcast.value["tool"] = build(broadcast.value["data"])
        return broadcast.value["tool"]

    return get_resource


def slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``SLICE_BYTES``. Texts are never split, so a long text gives a larger slice."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        sizes = pc.binary_length(chunk).to_numpy()
        slice_starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
        )
        for start, end in pairwise([*slice_starts, len(chunk)]):
            yield chunk[start:end]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, and their ``len(values) + 1`` offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from concatenated bytes and offsets. The inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
