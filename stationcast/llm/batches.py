"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from stationcast.llm.columns import text_or_empty
from stationcast.session import add_package_to_worker_path

# Working arrays use tens of bytes per byte of text, so Spark's batches are split into slices of about this size.
SLICE_BYTES = 2 << 20
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` with nulls replaced by empty strings."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def apply_text_udf(func: Callable[[pa.Array], Iterable], return_type: str) -> Column:
    """Apply ``func`` to slices of ``text`` as an Arrow UDF. It returns one value of DDL ``return_type`` per text."""
    _configure_workers(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [
                pa.array(func(texts[row_slice]), arrow_type)
                for row_slice in iter_slices(texts)
            ]
        )
        pa.default_memory_pool().release_unused()
        return values

    return F.arrow_udf(apply_to_slices, return_type)(text_or_empty())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to the batches of each partition. It must yield dicts of columns that match ``schema_ddl``."""
    _configure_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema_ddl))

    def map_partition(batches: Batches) -> Batches:
        yield from (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )
        # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, schema_ddl)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema_ddl: str
) -> DataFrame:
    """Like ``map_batches``, but call ``func`` once per slice. ``df`` must have a ``text`` column."""
    return map_batches(
        df, lambda batches: map(func, slice_batches(batches)), schema_ddl
    )


def slice_batches(batches: Batches) -> Batches:
    """Split batches into slices based on the byte size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    )


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices, each holding at most ``max_bytes`` bytes excluding its last text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return (
        slice(start, end)
        for start, end in pairwise(run_offsets(starts // max_bytes).tolist())
    )


def rebatch_whole_groups(
    batches: Batches,
    key: str,
    shrink: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
) -> Batches:
    """Rebatch rows sorted by ``key`` into slices that never split a group. Requires a ``text`` column.

    ``shrink`` pre-aggregates the buffered rows of a group that may continue in the next batch.
    """
    pending = []
    for batch in slice_batches(batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = run_offsets(combined[key].to_numpy())[-2]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [shrink(combined[last_group_start:])]
    yield from pending


def iter_sorted_groups(batches: Batches, key: str) -> Batches:
    """Rebatch rows sorted by an integer ``key`` into one batch per group. Groups must be of bounded size."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_offsets(batch[key].to_numpy()))
    )
    return (
        pa.concat_batches(list(group_runs))
        for _, group_runs in groupby(runs, lambda run: run[key][0].as_py())
    )


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to a UTF-8 ``bytes`` object."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of all texts, and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and byte ``offsets``. This is the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous item, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values, followed by ``len(values)``."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _configure_workers(spark: SparkSession) -> None:
    """Configure the session for Python workers.

    Add this package's location to the worker path so that a source checkout runs without installation. Also lower the
    Arrow batch size limit unless the session already sets one, since several copies of each batch are held off-heap.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 8 * SLICE_BYTES)
    add_package_to_worker_path(spark)
