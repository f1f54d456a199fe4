"""Helpers for validated input, whose ``reason`` column is null for valid rows and otherwise explains the rejection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.sources.table import Table


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated_df.filter(F.col("reason").isNull())


def refused(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated_df.filter(F.col("reason").isNotNull())


def quarantine_rejected_rows(
    validated_df: DataFrame, table: Table, key_columns: Sequence[str]
) -> None:
    """Append rejected rows to ``table`` for inspection, skipping keys already there so that reruns are idempotent."""
    table.append(table.unseen(refused(validated_df), key_columns))
