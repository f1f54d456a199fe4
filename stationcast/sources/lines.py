"""Readers that split text files with a header row into numbered lines."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcast.operators.skew import join_dimension, repartition_across_cluster
from stationcast.session import checkpoint_dataframe

# Upper estimate of the broadcast size of one split's metadata row, including its file name and layout.
_SPLIT_BYTES = 2000

Layout = Callable[[Column], Column]


class TextFiles(Protocol):
    """A collection of text files, each with a ``file_id`` and a ``file_name``."""

    def data_lines(
        self, layout: Layout | None = None, *, crlf: bool = False
    ) -> DataFrame:
        """Return the non-empty lines after each header, as ``line`` and ``line_no``; the header is line 1.

        ``layout`` is evaluated once on each file's header and added as a column to that file's lines. Lines are
        split on line feeds; with ``crlf``, a preceding carriage return is also stripped.
        """


@dataclass(frozen=True)
class InlineFiles(TextFiles):
    """Files stored one per DataFrame row, with their text in the ``content`` column."""

    files: DataFrame

    def data_lines(
        self, layout: Layout | None = None, *, crlf: bool = False
    ) -> DataFrame:
        """Explode the files into lines and repartition them, so that a large file is not parsed by a single task."""
        line_sep = r"\r?\n" if crlf else "\n"
        files_df = self.files
        if layout:
            files_df = files_df.withColumn(
                "layout", layout(F.split("content", line_sep, 2)[0])
            )
        lines_df = files_df.select(
            "*", F.posexplode(F.split("content", line_sep)).alias("index", "line")
        )
        records_df = lines_df.filter(
            (F.col("index") > 0) & (F.col("line") != "")
        ).withColumn("line_no", F.col("index") + 1)
        return repartition_across_cluster(
            records_df.drop("content", "index"), ["file_id", "line_no"]
        )


@dataclass(frozen=True)
class StoredFiles(TextFiles):
    """UTF-8 files of any size at ``path``, which may be a glob pattern. Newer files have higher ids."""

    spark: SparkSession
    path: str

    def data_lines(
        self, layout: Layout | None = None, *, crlf: bool = False
    ) -> DataFrame:
        """Read the files in splits, numbering each line by its position in its split plus the earlier splits' lines."""
        lines_df = self.split_lines(crlf)
        header = F.min_by("line", F.when(F.col("split") == 0, F.col("place"))).alias(
            "header"
        )
        splits_df = lines_df.groupBy("file", "split").agg(
            F.count("*").alias("lines"), F.min("place").alias("first"), header
        )
        cumulative_window = Window.partitionBy("file").orderBy("split")
        offset = (
            F.sum("lines").over(cumulative_window) - F.col("lines") - F.col("first") + 1
        )
        splits_df = splits_df.withColumns(
            {"offset": offset, "header": F.first("header").over(cumulative_window)}
        )
        if layout:
            splits_df = splits_df.withColumn("layout", layout(F.col("header")))
        splits_df = checkpoint_dataframe(
            splits_df.drop("lines", "first", "header").join(self._ids(), "file")
        )

        estimated_bytes = splits_df.count() * _SPLIT_BYTES
        joined_df = join_dimension(
            lines_df,
            splits_df,
            ["file", "split"],
            "inner",
            ["place"],
            dimension_bytes=estimated_bytes,
        )
        numbered_df = joined_df.withColumn(
            "line_no", (F.col("place") + F.col("offset")).cast("int")
        )
        return numbered_df.filter("line_no > 1 AND line != ''").drop(
            "file", "split", "place", "offset"
        )

    def split_lines(self, crlf: bool) -> DataFrame:
        """Return each ``line`` with its ``file`` hash, ``split`` byte offset and ``place``, consecutive within a split."""
        line = F.regexp_replace("value", r"\r\z", "") if crlf else F.col("value")
        split_key_cols = _file_path_hash(), F.col("_metadata.file_block_start").alias(
            "split"
        )
        raw_df = self.spark.read.text(self.path, lineSep="\n")
        return checkpoint_dataframe(
            raw_df.select(
                *split_key_cols,
                F.monotonically_increasing_id().alias("place"),
                line.alias("line"),
            )
        )

    def _ids(self) -> DataFrame:
        files_df = (
            self.spark.read.format("binaryFile")
            .load(self.path)
            .select(_file_path_hash(), "path", "modificationTime")
        )
        # An id depends only on files modified in the same millisecond, so it is stable when others are added or removed.
        rank_within_mtime = F.row_number().over(
            Window.partitionBy("modificationTime").orderBy("path")
        )
        file_id = F.shiftleft(F.unix_millis("modificationTime"), 20) + rank_within_mtime
        return files_df.select(
            "file", file_id.alias("file_id"), F.col("path").alias("file_name")
        )


def _file_path_hash() -> Column:
    return F.xxhash64("_metadata.file_path").alias("file")
