"""Helpers for running Python functions on Arrow batches in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from dealprism.session import add_library_to_worker_path

_UDF_SLICE_BYTES = 3 << 20


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function that takes Arrow arrays as a Spark UDF.

    The function receives a few megabytes at a time, regardless of Spark's batch size. Workers are
    reused across tasks, so unused Arrow memory is released after the last batch.
    """

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            n_rows = len(arrays[0])
            slice_rows = 1 + n_rows * _UDF_SLICE_BYTES // (
                1 + sum(array.nbytes for array in arrays)
            )
            for start in range(0, n_rows, slice_rows):
                yield func(*(array[start : start + slice_rows] for array in arrays))
        pa.default_memory_pool().release_unused()

    add_library_to_worker_path(spark)
    return arrow_udf(apply_in_slices, return_type)


def slice_by_bytes(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    """Yield contiguous slices that exceed `slice_bytes` by less than their last text's size."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // slice_bytes, return_index=True)
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def binary_to_matrix(
    values: pa.Array | pa.ChunkedArray, dtype: type[np.integer]
) -> np.ndarray:
    """Stack equal-length binary values as the rows of a matrix."""
    return np.frombuffer(b"".join(values.to_pylist()), dtype).reshape(len(values), -1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
