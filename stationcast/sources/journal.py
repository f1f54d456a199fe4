"""A commit log that finds a table's committed batches in time independent of the length of its history.

Each batch is written to its own directory within a log segment, ``shelf=<n>/batch=<number>-<mode>-<key>``, and is
committed once Spark writes its ``_SUCCESS`` marker. Two kinds of metadata file let readers avoid listing old batches:
a *receipt* maps a batch key to its directory, and a segment's *summary* lists the batches that were active at the
start of that segment.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import SparkSession

from stationcast.sources.files import (
    escape_glob,
    iter_matching_paths,
    path_exists,
    read_text_file,
    write_text_if_absent,
)

BATCHES_PER_SEGMENT = 50
_BATCH_KEY_PATTERN = r"[\w.-]+"
_BATCH_DIR_REGEX = re.compile(
    rf"batch=(\d+)-(append|replace|compact|\d{{8}}to\d{{8}})-({_BATCH_KEY_PATTERN})(?:/_SUCCESS)?$",
    re.ASCII,
)


class Batch(NamedTuple):
    """A single write to a table. ``mode`` is append, replace, compact, or the inclusive date range it overwrites."""

    number: int
    mode: str
    key: str

    @property
    def folder(self) -> str:
        """The batch directory, relative to the table root."""
        return f"{_format_segment_dir(self.number // BATCHES_PER_SEGMENT)}/batch={self.number:010d}-{self.mode}-{self.key}"

    @property
    def days(self) -> range:
        """The ordinals of the dates this batch overwrites; empty unless ``mode`` is a date range."""
        if not self.mode[0].isdigit():
            return range(0)
        first, last = (
            date(int(day[:4]), int(day[4:6]), int(day[6:])).toordinal()
            for day in self.mode.split("to")
        )
        return range(first, last + 1)


def format_replace_days_mode(start_date: date, end_date: date) -> str:
    """Return the mode string for a batch that overwrites ``start_date`` through ``end_date``, inclusive."""
    return f"{start_date}to{end_date}".replace("-", "")


@dataclass(frozen=True)
class CommitLog:
    """The commit log of the table at ``path``."""

    spark: SparkSession
    path: str

    @property
    def receipts(self) -> str:
        """The glob pattern for all receipts. Each is a text file containing the directory of one committed batch."""
        return f"{escape_glob(self.path)}/_receipts/key-*"

    def recent(self) -> list[Batch]:
        """Return the batches listed in the latest summary, followed by the committed batches of the open segments."""
        batch_paths: list[str] = []
        for segment_dir in iter_matching_paths(
            self.spark, f"{escape_glob(self.path)}/shelf=*"
        ):
            batch_paths[:0] = sorted(
                iter_matching_paths(
                    self.spark, f"{escape_glob(segment_dir)}/*/_SUCCESS"
                )
            )
            if (
                summary := read_text_file(self.spark, f"{segment_dir}/_summary")
            ) is not None:
                return _parse_batches([*summary.split(), *batch_paths])
        return _parse_batches(batch_paths)

    def everything(self) -> list[Batch]:
        """Return all committed batches that are still on disk. This lists every segment."""
        return _parse_batches(
            iter_matching_paths(
                self.spark, f"{escape_glob(self.path)}/shelf=*/*/_SUCCESS"
            )
        )

    def find(self, key: str) -> Batch | None:
        """Return the committed batch with this key, regardless of age, or None if there is none."""
        receipt = read_text_file(self.spark, self._receipt(key))
        batches = (self.confirmed([receipt]) if receipt else []) or self.recent()
        return next((batch for batch in batches if batch.key == key), None)

    def confirmed(self, receipts: Iterable[str]) -> list[Batch]:
        """Return the batches named by ``receipts``, excluding any whose directory exists but lacks ``_SUCCESS``."""

        def exists(relative_path: str) -> bool:
            return path_exists(self.spark, f"{self.path}/{relative_path}")

        return [
            batch
            for batch in _parse_batches(receipts)
            if exists(f"{batch.folder}/_SUCCESS") or not exists(batch.folder)
        ]

    def next_batch(self, mode: str, key: str) -> Batch:
        """Return a new batch numbered after all committed batches."""
        batch = Batch(
            max((batch.number for batch in self.recent()), default=0) + 1, mode, key
        )
        # Skip directories left behind by failed attempts.
        while path_exists(self.spark, f"{self.path}/{batch.folder}"):
            batch = batch._replace(number=batch.number + 1)
        return batch

    def record(self, batch: Batch) -> None:
        """Write the receipt for a committed batch, and backfill any missing for the batches just before it.

        All but the last two segments are then closed, so an in-flight write can tolerate a full segment of
        concurrent commits.
        """
        batches = self.recent()
        first_open_segment = batch.number // BATCHES_PER_SEGMENT - 1
        if batch not in batches:
            raise RuntimeError(
                f"So many writes overtook {self.path}/{batch.folder} that it is void. Run it again."
            )
        other_batches = (other for other in reversed(batches) if other != batch)
        self.issue_receipts(
            [
                *takewhile(
                    lambda other: not path_exists(self.spark, self._receipt(other.key)),
                    other_batches,
                )
            ]
        )
        self.issue_receipts([batch])
        summary_path = f"{self.path}/{_format_segment_dir(first_open_segment)}/_summary"
        if first_open_segment > 0 and not path_exists(self.spark, summary_path):
            closed_batches = [
                other
                for other in batches
                if other.number < first_open_segment * BATCHES_PER_SEGMENT
            ]
            self.issue_receipts(closed_batches)
            write_text_if_absent(
                self.spark,
                summary_path,
                "\n".join(other.folder for other in get_active_batches(closed_batches)),
            )

    def issue_receipts(self, batches: Sequence[Batch]) -> None:
        """Write any missing receipts for these committed batches."""
        for batch in batches:
            write_text_if_absent(self.spark, self._receipt(batch.key), batch.folder)

    def _receipt(self, key: str) -> str:
        if not re.fullmatch(_BATCH_KEY_PATTERN, key, re.ASCII):
            raise ValueError(
                f"A batch key may hold only letters, digits, '_', '.' and '-', got {key!r}."
            )
        return f"{self.path}/_receipts/key-{key}"


def get_active_batches(batches: Iterable[Batch]) -> list[Batch]:
    """Return the batches that make up the current table state, oldest data first."""
    active: list[Batch] = []
    for batch in batches:
        if batch.mode == "replace":
            active = [batch]
        elif batch.mode == "compact":
            last_compacted_number, expected_appends = map(int, batch.key.split("-"))
            base_batches = [other for other in active if other.mode != "append"]
            later_appends = [
                other
                for other in active
                if other.mode == "append" and other.number > last_compacted_number
            ]
            # Ignore a compaction if an append in its range was committed after the compaction started.
            if len(active) - len(base_batches) - len(later_appends) <= expected_appends:
                active = [*base_batches, batch, *later_appends]
        elif batch.mode == "append":
            active.append(batch)
        else:
            active = [
                *(
                    other
                    for other in active
                    if not other.days or {*other.days} - {*batch.days}
                ),
                batch,
            ]
    return active


def _format_segment_dir(segment_number: int) -> str:
    return f"shelf={segment_number:08d}"


def _parse_batches(paths: Iterable[str]) -> list[Batch]:
    return [
        Batch(int(match[1]), match[2], match[3])
        for match in map(_BATCH_DIR_REGEX.search, paths)
        if match
    ]
