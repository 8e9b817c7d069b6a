"""Helpers for running vectorized Arrow UDFs over whole texts in size-limited batches."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

# Intermediate arrays use about 30 times as much memory as the input text.
# Spark reuses Python workers, so their peak memory usage also affects later jobs.
SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, which can reach 64 MiB by default. The
    setting is not restored because Spark reads it at execution time. Texts larger than the limit
    are not split.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _MAX_BATCH_BYTES)


def release_memory() -> None:
    """Release freed memory to the OS so that idle workers do not retain it."""
    pa.default_memory_pool().release_unused()
    # NumPy and native extensions allocate through libc. Only glibc provides malloc_trim.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def sanitize_text() -> Column:
    """Sanitize ``text`` for Arrow: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``slice_bytes`` each, without splitting any text."""
    # Add a fixed per-row overhead, since even empty texts have a cost.
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 256
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the sanitized ``text`` column as an Arrow UDF. It never receives nulls."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        chunks = [
            func(texts[rows]).cast(return_type)
            for rows in iter_slices(texts, slice_bytes)
        ]
        return pa.chunked_array(chunks, return_type).combine_chunks()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return arrow_udf(
        apply_in_slices, from_arrow_type(return_type)
    ).asNondeterministic()(sanitize_text())


def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    """Convert one or more NumPy arrays to an Arrow list array with one row per input array."""
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, arrays)]), np.concatenate(arrays)
    )
