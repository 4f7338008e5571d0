"""Cut what a task is handed into parts of bounded size."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Rows are handed to a Python worker until they exceed this size together.
BATCH_BYTES = 8 << 20


def row_slices(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive rows whose sizes add up to about ``most``, one row at least."""
    group = np.cumsum(sizes) // most
    starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    return (slice(a, b) for a, b in itertools.pairwise(starts) if b > a)


def text_slices(texts: pa.StringArray, most: int) -> Iterator[slice]:
    """Consecutive texts of about ``most`` bytes together, one text at least."""
    return row_slices(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), most)


def small_batches(spark: SparkSession) -> None:
    """Let the session hand rows to Python workers in batches of about ``BATCH_BYTES``.
    Spark's own limit suits short values: with whole texts, the buffers on both sides
    would take hundreds of megabytes of an executor."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
