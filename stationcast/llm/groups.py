"""Join group aggregates back to their rows under heavy skew, where one group may hold a third of all rows.

A window function would move such a group into a single task. Instead, groups are aggregated before the shuffle and the
join back is salted. Each group records which salts its rows use and is replicated only for those, so small groups add
no overhead and hot keys need not be detected up front. Adaptive query execution can split the join further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column holding a bitmask of the salts used by a group's rows.
SALT_COUNT_COLUMN = "_salts"
_SALT_COUNT = 64


def with_group_totals(
    df: DataFrame,
    key: str,
    *aggregates: Column,
    spread_by: str,
    having: str = "true",
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` with the ``aggregates`` of its groups that satisfy ``having``. Reads ``df`` twice."""
    aggregated_df = df.groupBy(key).agg(*aggregates, salts(spread_by)).filter(having)
    return join_group_aggregates(df, aggregated_df, key, spread_by=spread_by, how=how)


def salts(spread_by: str) -> Column:
    """Return the salt bitmask aggregate for ``join_group_aggregates``. ``spread_by`` should vary within a group."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), _salt(spread_by))
    ).alias(SALT_COUNT_COLUMN)


def join_group_aggregates(
    df: DataFrame,
    aggregated_df: DataFrame,
    key: str,
    *,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` on ``key`` with ``aggregated_df``, which must include the ``salts`` aggregate."""
    all_salts = F.sequence(F.lit(0), F.lit(_SALT_COUNT - 1))
    replicated_df = aggregated_df.withColumn(
        "_salt",
        F.explode(
            F.filter(all_salts, lambda salt: F.bit_get(SALT_COUNT_COLUMN, salt) == 1)
        ),
    )
    return (
        df.withColumn("_salt", _salt(spread_by))
        .join(replicated_df, [key, "_salt"], how)
        .drop("_salt", SALT_COUNT_COLUMN)
    )


def join_salted(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    *,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted join on ``key``. Reads ``left_df`` twice; ``right_df`` may have multiple rows per key."""
    right_with_salts = right_df.join(left_df.groupBy(key).agg(salts(spread_by)), key)
    return join_group_aggregates(
        left_df, right_with_salts, key, spread_by=spread_by, how=how
    )


def _salt(spread_by: str) -> Column:
    return F.pmod(F.xxhash64(spread_by), F.lit(_SALT_COUNT)).cast("int")
