"""Conversions between Arrow feature columns and NumPy arrays inside Spark tasks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 100_000


def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Coalesce a task's record batches into tables large enough to aggregate efficiently."""
    buffered, n_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        n_rows += batch.num_rows
        if n_rows >= ROWS_PER_BLOCK:
            yield pa.Table.from_batches(buffered)
            buffered, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffered)


def as_matrix(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert columns to a float matrix with one row per column, so each feature is contiguous."""
    return np.array(
        [table[name].to_numpy(zero_copy_only=False) for name in columns], np.float64
    )


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per column."""
    length, n_lists = matrix.shape
    offsets = np.arange(n_lists + 1, dtype=np.int32) * length
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel())


def as_binary(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack each column of a byte matrix into one binary value."""
    length, n_values = matrix.shape
    buffers = [None, pa.py_buffer(matrix.T.ravel())]
    return pa.Array.from_buffers(pa.binary(length), n_values, buffers).cast(pa.binary())


def from_binary(values: pa.ChunkedArray, length: int) -> np.ndarray:
    """Unpack fixed-length binary values into a byte matrix with one column per value."""
    combined = values.cast(pa.binary(length)).combine_chunks()
    flat = np.frombuffer(
        combined.buffers()[1], "u1", len(combined) * length, combined.offset * length
    )
    return flat.reshape(-1, length).T.copy()


def apply_feature_udf(
    compute: Callable[[np.ndarray], np.ndarray | pa.Array],
    features: Sequence[str],
    result_type: str = "double",
) -> Column:
    """Return a ``withColumn`` expression applying ``compute`` to each batch's feature matrix."""

    @F.arrow_udf(result_type)
    def apply(rows: pa.Array) -> pa.Array:
        return pa.array(
            compute(as_matrix(pa.RecordBatch.from_struct_array(rows), features))
        )

    # Exploding a one-element array changes no rows, but stops the optimizer from inlining the UDF
    # into every expression that uses it, which multiplies a recursive forecast's plan size per step.
    return F.explode(F.array(apply(F.struct(*features))))
