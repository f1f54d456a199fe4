"""Deterministic train/test split of stations."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TrainTestSplit:
    """Assigns approximately ``test_share`` of all keys to the test set, based on a hash of ``seed`` and the key.

    A station's assignment is therefore independent of the other stations and of row order.
    """

    test_share: float = 0.3
    seed: int = 42

    def __post_init__(self):
        if not 0 < self.test_share < 1:
            raise ValueError(
                f"test_share must lie between 0 and 1, got {self.test_share}."
            )

    def mark(self, df: DataFrame, key: str = "station_id") -> DataFrame:
        """Add a boolean ``is_test`` column."""
        threshold = min(math.ceil(self.test_share * 2**32), 2**32 - 1)
        digest = F.md5(F.concat(F.lit(f"{self.seed}:"), F.col(key).cast("string")))
        return df.withColumn("is_test", digest < f"{threshold:08x}")


DEFAULT_SPLIT = TrainTestSplit()


def summarize_split(split_df: DataFrame) -> DataFrame:
    """Return the number of ``stations`` and their ``share`` per horizon and non-empty ``side`` (train or test)."""
    totals = split_df.groupBy("horizon").agg(
        F.count_if(~F.col("is_test")).alias("train"),
        F.count_if("is_test").alias("test"),
        F.count("*").alias("all"),
    )
    split_counts = totals.unpivot(
        ["horizon", "all"], ["train", "test"], "side", "stations"
    ).filter(F.col("stations") > 0)
    return split_counts.select(
        "horizon", "side", "stations", (F.col("stations") / F.col("all")).alias("share")
    )
