"""A Parquet table with atomic, idempotent writes.

Each write goes to its own batch directory, tracked by the commit log (``journal``). The current table state is the
last full overwrite plus all later writes. Data is never renamed or deleted, so concurrent readers are unaffected and
object stores are supported.

Appends and compaction may run concurrently. Any other write that depends on the stored data requires exclusive
access to the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, time
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationcast.operators.skew import estimate_size_bytes
from stationcast.operators.spans import TimeSpan, compute_time_span
from stationcast.schemas import DATE, TEXT, columns
from stationcast.session import create_empty_df
from stationcast.sources.files import escape_glob, path_exists
from stationcast.sources.journal import (
    Batch,
    CommitLog,
    format_replace_days_mode,
    get_active_batches,
)
from stationcast.sources.named_tables import read_source, source_exists

_CLUSTERING_THRESHOLD_BYTES = 2**30


def make_run_key(name: str, run_time: datetime) -> str:
    """Return the batch key for forecast output ``name``. Row timestamps have minute precision, so a minute is one run."""
    return f"{name}-{run_time:%Y%m%dT%H%M}"


def make_timestamp_key(name: str, run_time: datetime) -> str:
    """Return the batch key for an output that depends on the exact ``run_time``."""
    return f"{name}-{run_time:%Y%m%dT%H%M%S.%f}"


@dataclass(frozen=True)
class Table:
    """A Parquet table backed by a commit log.

    ``history`` is the source of the table's initial data; it is read in place and never modified.
    ``time_column`` partitions the batches by day. ``extras`` are optional columns that a writer may store in
    addition to the declared schema, such as the response that a row came from.
    """

    spark: SparkSession
    path: str
    schema: StructType
    time_column: str | None = None
    history: str | None = None
    extras: StructType = field(default_factory=StructType)

    @property
    def name(self) -> str:
        """The table name, taken from the last path component."""
        return self.path.rpartition("/")[2]

    @property
    def journal(self) -> CommitLog:
        """The table's commit log."""
        return CommitLog(self.spark, self.path)

    def day(self) -> Column:
        """Return each row's partition date. Null timestamps map to ``date.min``."""
        return F.coalesce(F.to_date(self.time_column), _date_literal(date.min))

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.journal.recent())

    def holds(self, key: str) -> bool:
        """Return whether a write with this key has been committed."""
        return self.journal.find(key) is not None

    def read(self, span: TimeSpan | None = None, *, extras: bool = False) -> DataFrame:
        """Read the current rows, optionally filtered to the time range ``span``."""
        batches = get_active_batches(self.journal.recent())
        df = self._scan(batches, span, among=batches)
        if (history_df := self._history(batches)) is not None:
            history_df = (
                history_df.filter(span.contains(self.time_column))
                if span
                else history_df
            )
            if replaced_days := {
                date.fromordinal(day) for batch in batches for day in batch.days
            }:
                history_df = history_df.filter(
                    ~self.day().isin(*map(_date_literal, sorted(replaced_days)))
                )
            df = df.unionByName(history_df, allowMissingColumns=True)
        return df if extras else df.select(*self.schema.names)

    def read_written(
        self, span: TimeSpan | None = None, *, before: str | None = None
    ) -> DataFrame:
        """Read committed rows with their extras, excluding ``history``, optionally as of just before a recent write.

        ``before`` is the key of that write.
        """
        batches = get_active_batches(
            takewhile(lambda batch: batch.key != before, self.journal.recent())
        )
        return self._scan(batches, span, among=batches)

    def read_batch(self, *keys: str) -> DataFrame:
        """Read the rows written under any of ``keys``, with their extras, skipping removed batch directories."""
        committed = filter(None, map(self.journal.find, keys))
        return self._scan(
            [
                batch
                for batch in committed
                if path_exists(self.spark, f"{self.path}/{batch.folder}")
            ]
        )

    def create(self) -> None:
        """Create the table from ``history`` if absent. An empty file in ``_schema`` exposes the schema to other tools."""
        if not self.exists():
            create_empty_df(self.spark, self.schema).write.mode("append").parquet(
                f"{self.path}/_schema"
            )
            self.replace(self.read())

    def append(self, rows: DataFrame, key: str | None = None) -> DataFrame:
        """Append ``rows`` by column name, unless ``key`` is already committed, and return the stored rows."""
        return self._write(rows, "append", key)

    def replace(self, rows: DataFrame, key: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows``, unless ``key`` is already committed, and return the stored rows."""
        return self._write(rows, "replace", key)

    def replace_days(self, rows: DataFrame, span: TimeSpan) -> None:
        """Overwrite the day partitions overlapping ``span`` with ``rows``, in one write per contiguous date range."""
        for first_day, last_day in span.stretches_of_days():
            self._write(
                rows.filter(
                    self.day().between(
                        _date_literal(first_day), _date_literal(last_day)
                    )
                ),
                format_replace_days_mode(first_day, last_day),
                None,
            )

    def update_days(
        self, span: TimeSpan, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the day partitions overlapping ``span`` using ``transform``, which must preserve each row's day."""
        for first_day, last_day in span.stretches_of_days():
            day_span = TimeSpan(
                datetime.combine(first_day, time.min),
                datetime.combine(last_day, time.max),
            )
            # A span never matches null timestamps, so read unfiltered when their partition is included.
            self.replace_days(
                transform(
                    self.read(day_span if first_day > date.min else None, extras=True)
                ),
                day_span,
            )

    def unseen(self, rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Anti-join ``rows`` against the stored batches on ``key_columns``, reading only the days that ``rows`` cover."""
        if not self.exists():
            return rows
        span = compute_time_span(rows, self.time_column) if self.time_column else None
        # If the new keys fit the broadcast threshold, the stored partitions are scanned without a shuffle.
        existing_df = self.read_written(span).join(
            rows.select(*key_columns), list(key_columns), "left_semi"
        )
        # Force a sort-merge join: stored keys compress so well that Spark would broadcast far too many rows.
        return rows.join(existing_df.hint("merge"), list(key_columns), "left_anti")

    def highest(self, column: str) -> int:
        """Return the maximum of a ``column`` that increases with each write, such as an id, or 0 if there is none.

        The latest write with a non-null value holds the maximum, unless a file has since been added to ``history``.
        The history is filtered to greater values, so file statistics let Spark skip the older files.
        """
        batches = get_active_batches(self.journal.recent())
        batch_maxima = (
            self._scan([batch]).agg(F.max(column)).first()[0]
            for batch in reversed(batches)
            if not batch.days
        )
        max_written = next((value for value in batch_maxima if value is not None), 0)
        if (
            column not in self.schema.names
            or (history_df := self._history(batches)) is None
        ):
            return max_written
        return (
            history_df.filter(F.col(column) > max_written)
            .agg(F.coalesce(F.max(column), F.lit(max_written)))
            .first()[0]
        )

    def compact(self) -> int:
        """Merge the appends since the last compaction into one batch of well-sized files; return how many were merged."""
        batches = get_active_batches(self.journal.recent())
        appends = [batch for batch in batches if batch.mode == "append"]
        if len(appends) < 2:
            return 0
        self.journal.issue_receipts(appends)
        compacted_df = self._rebalanced(self._scan(appends, among=batches))
        self._write(compacted_df, "compact", f"{appends[-1].number}-{len(appends)}")
        return len(appends)

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance shuffled ``rows`` by day before writing, if they exceed the size threshold.

        Otherwise every task writes one file per day. For a large history, the extra shuffle is worth the cost.
        """
        return (
            self._rebalanced(rows)
            if estimate_size_bytes(rows) > _CLUSTERING_THRESHOLD_BYTES
            else rows
        )

    def superseded(self) -> list[str]:
        """Return the obsolete batch directories in deletion order. Their keys remain committed after deletion."""
        obsolete_batches = {*self.journal.everything()} - {
            *get_active_batches(self.journal.recent())
        }
        return [
            f"{self.path}/{batch.folder}"
            for batch in sorted(obsolete_batches, reverse=True)
        ]

    def _rebalanced(self, rows: DataFrame) -> DataFrame:
        if not self.time_column:
            return rows.hint("rebalance")
        return (
            rows.withColumn("day", F.to_date(self.time_column))
            .hint("rebalance", "day")
            .drop("day")
        )

    def _history(self, batches: list[Batch]) -> DataFrame | None:
        is_overwritten = any(batch.mode == "replace" for batch in batches)
        if (
            self.history is None
            or is_overwritten
            or not source_exists(self.spark, self.history)
        ):
            return None
        return read_source(self.spark, self.history, self.schema)

    def _scan(
        self,
        batches: list[Batch],
        span: TimeSpan | None = None,
        among: Sequence[Batch] = (),
    ) -> DataFrame:
        """Read ``batches``, excluding day partitions overwritten by a later batch in ``among``."""
        stored_schema = columns(self.schema, self.extras)
        if not batches:
            return create_empty_df(self.spark, stored_schema)
        reader = self.spark.read.schema(
            columns(stored_schema, batch=TEXT, day=DATE)
        ).option("basePath", self.path)
        df = reader.parquet(
            *(f"{escape_glob(self.path)}/{batch.folder}" for batch in batches)
        )
        if span:
            df = df.filter(span.touches_day("day") & span.contains(self.time_column))
        if overwrite_batch_by_day := {
            day: batch.number for batch in among for day in batch.days
        }:
            map_entries = ", ".join(
                f"DATE '{date.fromordinal(day)}', '{number:010d}'"
                for day, number in overwrite_batch_by_day.items()
            )
            df = df.filter(
                f"batch >= coalesce(try_element_at(map({map_entries}), coalesce(day, DATE '{date.min}')), '')"
            )
        return df.select(*stored_schema.names)

    def _write(self, rows: DataFrame, mode: str, key: str | None) -> DataFrame:
        if key and (committed_batch := self.journal.find(key)):
            self.journal.issue_receipts([committed_batch])
            return self.read_batch(key)

        batch = self.journal.next_batch(mode, key or uuid.uuid4().hex)
        extra_fields = [column for column in self.extras if column.name in rows.columns]
        rows = rows.select(
            *(
                F.col(column.name).cast(column.dataType)
                for column in [*self.schema, *extra_fields]
            )
        )
        if self.time_column:
            writer = rows.withColumn(
                "day", F.to_date(self.time_column)
            ).write.partitionBy("day")
        else:
            writer = rows.write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(f"{self.path}/{batch.folder}")
        self.journal.record(batch)
        return self._scan([batch])


def _date_literal(day: date) -> Column:
    """Build a SQL date literal, since ``lit`` does not support dates before the year 1000."""
    return F.expr(f"DATE '{day}'")
