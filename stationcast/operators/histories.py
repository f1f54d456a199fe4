"""Collect each station's readings into one array of counts.

Snapshots are stored in arrival order, so on a large network a task sees many stations, but only a few slots of each.
Map-side aggregation by station would barely reduce the data. Instead, stations are hashed into buckets, and a task's
readings for each bucket are shuffled as one compressed Arrow payload (the ``parcel`` column).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.schemas import BIKE_COUNT_COLUMN
from stationcast.session import add_package_to_worker_path

# Approximate number of readings a task holds in memory at once, on either side of the shuffle.
_MAX_BUFFERED_READINGS = 1_000_000
# Dense arrays also use memory for missing values, so histories are emitted in batches of this size.
_STATIONS_PER_BATCH = 10_000

_BUCKET_KEY = ["horizon", "length", "bucket"]
_PAYLOAD_COLUMNS = ["station_id", "position", "id", BIKE_COUNT_COLUMN]


def collect_histories(readings: DataFrame) -> DataFrame:
    """Return a ``counts`` array per ``horizon`` and ``station_id``, using the lowest ``id`` at each ``position``.

    Every reading must also carry its horizon's array ``length`` and ``total`` number of readings.
    A count is null where no reading has an id.
    """
    add_package_to_worker_path(readings.sparkSession)
    bucket = F.pmod(
        F.xxhash64("station_id"), F.ceil(F.col("total") / _MAX_BUFFERED_READINGS)
    )
    bucketed = readings.withColumn("bucket", bucket).select(
        *_BUCKET_KEY, *_PAYLOAD_COLUMNS
    )
    payloads = bucketed.mapInArrow(
        _pack_readings, "horizon string, length int, bucket long, parcel binary"
    )
    return payloads.groupBy(*_BUCKET_KEY).applyInArrow(
        _unpack_histories, "horizon string, station_id string, counts array<int>"
    )


def _pack_readings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize readings into per-bucket payloads, deduplicating first so that a hot station does not skew its bucket."""
    for chunk in _buffer_batches(batches):
        for horizon in chunk["horizon"].unique():
            deduplicated, _ = _deduplicate_readings(
                chunk.filter(pc.equal(chunk["horizon"], horizon))
            )
            deduplicated = deduplicated.sort_by("bucket")
            bucket_starts = np.flatnonzero(np.diff(deduplicated["bucket"], prepend=-1))
            payload_table = deduplicated.select(_PAYLOAD_COLUMNS)
            payloads = [
                _serialize_compressed(payload_table[start:end])
                for start, end in pairwise([*bucket_starts, len(payload_table)])
            ]
            yield from deduplicated.select(_BUCKET_KEY).take(
                bucket_starts
            ).append_column("parcel", pa.array(payloads)).to_batches()


def _unpack_histories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize all payloads of a bucket and build its station histories."""
    payloads = pa.Table.from_batches(batches)
    horizon = payloads["horizon"][0]
    length = payloads["length"][0].as_py()
    tables = (
        pa.ipc.open_stream(payload.as_py()).read_all() for payload in payloads["parcel"]
    )
    deduplicated, station_ids = _deduplicate_readings(pa.concat_tables(tables))
    deduplicated = deduplicated.filter(deduplicated["id"].is_valid())
    cell_keys = np.asarray(deduplicated["cell"])
    counts = deduplicated[BIKE_COUNT_COLUMN].combine_chunks()
    for start in range(0, len(station_ids), _STATIONS_PER_BATCH):
        batch_ids = station_ids[start : start + _STATIONS_PER_BATCH]
        row_indices = np.arange(
            *np.searchsorted(cell_keys, [start << 32, (start + len(batch_ids)) << 32])
        )
        take_indices = np.full((len(batch_ids), length), -1)
        take_indices[
            (cell_keys[row_indices] >> 32) - start, cell_keys[row_indices] % 2**32
        ] = row_indices
        values = counts.take(
            pa.array(take_indices.ravel(), mask=take_indices.ravel() < 0)
        )
        histories = pa.ListArray.from_arrays(
            np.arange(len(batch_ids) + 1) * length, values
        )
        yield pa.record_batch(
            {
                "horizon": pa.repeat(horizon, len(batch_ids)),
                "station_id": batch_ids,
                "counts": histories,
            }
        )


def _deduplicate_readings(readings: pa.Table) -> tuple[pa.Table, pa.Array]:
    """Return the lowest-id reading per ``cell``, sorted by ``cell``, and the dictionary of station ids.

    ``cell`` is a composite key: the station's dictionary index in the upper 32 bits and the position in the lower 32.
    """
    encoded_stations = (
        readings["station_id"].combine_chunks().dictionary_encode("encode")
    )
    ids = readings["id"]
    cell_keys = np.asarray(encoded_stations.indices, np.int64) << 32 | np.asarray(
        readings["position"]
    )
    sort_order = np.lexsort(
        [np.asarray(ids.fill_null(0)), np.asarray(ids.is_null()), cell_keys]
    )
    first_indices = sort_order[np.diff(cell_keys[sort_order], prepend=-1) > 0]
    return (
        readings.take(first_indices).append_column(
            "cell", pa.array(cell_keys[first_indices])
        ),
        encoded_stations.dictionary,
    )


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _MAX_BUFFERED_READINGS:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _serialize_compressed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()
