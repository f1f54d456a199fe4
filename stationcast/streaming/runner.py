"""Stream landed files or warehouse table appends, and pass each micro-batch to a job's handler."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from stationcast.schemas import LANDING_SCHEMAS, TEXT, columns, conform_to_schema
from stationcast.session import create_empty_df
from stationcast.sources.files import escape_glob, iter_matching_paths
from stationcast.sources.named_tables import parse_catalog_name, source_exists
from stationcast.sources.table import Table
from stationcast.sources.warehouse import Warehouse

WAREHOUSE_SOURCE = "warehouse"

StreamTransform = Callable[[DataFrame], DataFrame]
BatchHandler = Callable[[DataFrame, str], object]


def as_landed(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. This is the identity transform for inputs that need no preprocessing."""
    return rows


@dataclass(frozen=True)
class StreamConfig:
    """Trigger and source configuration for a streaming job.

    Without ``every``, the job processes all available data and returns. With a trigger interval such as
    ``"10 minutes"``, it runs until its query, which is named after the job, is stopped. ``sources`` overrides input
    tables of the data directory by name. Each value is a path or glob pattern, ``catalog:`` followed by a table name,
    or ``"warehouse"`` to stream committed appends to the corresponding managed table.
    """

    every: str | None = None
    files_per_batch: int | None = None
    sources: Mapping[str, str] = field(default_factory=dict)

    def follows_warehouse(self, name: str) -> bool:
        """Return whether the input ``name`` is streamed from appends to a warehouse table."""
        return self.sources.get(name) == WAREHOUSE_SOURCE

    def run(
        self,
        warehouse: Warehouse,
        job: str,
        handler: BatchHandler,
        *,
        traced: bool = False,
        joined: Callable[..., DataFrame] | None = None,
        **inputs: StreamTransform,
    ) -> None:
        """Call ``handler(batch_df, batch_key)`` for each micro-batch, resuming from the checkpoint of ``job``.

        A batch is the union of the new rows of all ``inputs``, each with its transform applied, so it fixes the offsets
        of all inputs together. An interrupted batch is replayed with the same key, making its table writes idempotent.

        If ``traced`` is set, rows include a ``source`` column whose values can be passed to ``reread``. ``joined``
        derives an additional stream from the file streams, and its rows are delivered in the same batches.
        """
        upstream_tables = {
            name: warehouse.continuing(name)
            for name in inputs
            if self.follows_warehouse(name)
        }

        def apply_transform(name: str, rows: DataFrame) -> DataFrame:
            return inputs[name](rows if traced else rows.drop("source"))

        file_streams = [
            apply_transform(name, self._files(warehouse, name, traced))
            for name in inputs
            if name not in upstream_tables
        ]
        if joined:
            file_streams.append(joined(*file_streams))
        commit_streams = [
            self._receipts(table).toDF(name) for name, table in upstream_tables.items()
        ]

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            input_dfs = [
                apply_transform(name, _read_appended_rows(table, batch_df.select(name)))
                for name, table in upstream_tables.items()
            ]
            if file_streams:
                input_dfs.append(
                    batch_df.filter(F.coalesce(*upstream_tables).isNull()).drop(
                        *upstream_tables
                    )
                    if upstream_tables
                    else batch_df
                )
            query_id = warehouse.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(_union_by_name(input_dfs), f"{query_id}-{batch_id}")

        writer = _union_by_name(file_streams + commit_streams).writeStream.foreachBatch(
            handle_batch
        )
        if self.every:
            writer = writer.trigger(processingTime=self.every).queryName(job)
        else:
            writer = writer.trigger(availableNow=True)
        writer.option(
            "checkpointLocation", f"{warehouse.location}/_streams/{job}"
        ).start().awaitTermination()

    def reread(
        self, warehouse: Warehouse, name: str, sources: Sequence[str] | None = None
    ) -> DataFrame:
        """Batch-read the given ``sources`` of an input, skipping deleted ones, or all of its landed data if omitted."""
        if self.follows_warehouse(name):
            table = warehouse.continuing(name)
            return conform_to_schema(
                table.read_written() if sources is None else table.read_batch(*sources),
                table.schema,
            )
        pattern = self._pattern(warehouse, name)
        if sources == [] or not (
            parse_catalog_name(pattern)
            or any(iter_matching_paths(warehouse.spark, pattern))
        ):
            return create_empty_df(warehouse.spark, LANDING_SCHEMAS[name])
        df = _read(warehouse.spark.read, pattern, name, traced=True)
        return (df.filter(F.col("source").isin(sources)) if sources else df).drop(
            "source"
        )

    def _files(self, warehouse: Warehouse, name: str, traced: bool) -> DataFrame:
        if (
            not self.every
            and name not in self.sources
            and not source_exists(warehouse.spark, warehouse.input_path(name))
        ):
            raise FileNotFoundError(
                f"The input table {warehouse.input_path(name)} does not exist."
            )
        return _read(
            self._configured(warehouse.spark.readStream),
            self._pattern(warehouse, name),
            name,
            traced,
        )

    def _pattern(self, warehouse: Warehouse, name: str) -> str:
        if parse_catalog_name(warehouse.data_dir) and name not in self.sources:
            return warehouse.input_path(name)
        # A file stream requires a directory or a glob. Writing the path as a glob also supports a single file.
        pattern = (
            self.sources.get(name)
            or f"{escape_glob(warehouse.data_dir)}/{{{name}.parquet}}"
        )
        if any(
            f"{pattern}/".startswith(f"{table.path}/") for table in warehouse.tables
        ):
            raise ValueError(
                f"{pattern} would also match unfinished writes. Give the source {WAREHOUSE_SOURCE!r} instead."
            )
        return pattern

    def _receipts(self, table: Table) -> DataFrame:
        table.journal.issue_receipts(table.journal.recent())
        return self._configured(table.spark.readStream).text(table.journal.receipts)

    def _configured(self, reader: DataStreamReader) -> DataStreamReader:
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # By default Spark ignores files over a week older than the newest one, but late files must be processed.
        return reader.option("maxFileAge", "36500d")


DEFAULT_STREAM_CONFIG = StreamConfig()


def _read(
    reader: DataFrameReader | DataStreamReader, pattern: str, name: str, traced: bool
) -> DataFrame:
    """Read an input with its landing schema, adding each row's file path as ``source`` if ``traced`` is set."""
    if table_name := parse_catalog_name(pattern):
        df = reader.table(table_name)
    else:
        df = (
            reader.schema(LANDING_SCHEMAS[name])
            .option("recursiveFileLookup", "true")
            .parquet(pattern)
        )
    if not traced:
        return conform_to_schema(df, LANDING_SCHEMAS[name])
    return conform_to_schema(
        df.withColumn("source", F.col("_metadata.file_path")),
        columns(LANDING_SCHEMAS[name], source=TEXT),
    )


def _read_appended_rows(table: Table, commit_markers: DataFrame) -> DataFrame:
    """Read the appends referenced by ``commit_markers`` (one per write), adding each batch key as ``source``."""
    committed_batches = table.journal.confirmed(
        folder for (folder,) in commit_markers.dropna().collect()
    )
    df = table.read_batch(
        *(batch.key for batch in committed_batches if batch.mode == "append")
    ).select(*table.schema.names)
    return df.withColumn(
        "source",
        F.regexp_extract(F.input_file_name(), r".*/batch=\d+-append-([^/]+)", 1),
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
