"""Skew-resistant joins and row expansion for data with hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.session import checkpoint_dataframe

# A key is hot if it exceeds this fraction of the rows, so there are at most 100 hot keys.
_HOT_SHARE = 0.01
_COPIES_PER_CHUNK = 10_000
# Conservative estimate of the broadcast size of one key (an id plus one or two timestamps).
_KEY_BYTES = 100
# A task can group or sort a million narrow rows in a few hundred MB; much smaller tasks are not worth the overhead.
_MOST_TASK_ROWS = 1_000_000
_LEAST_TASK_ROWS = 50_000


def get_cluster_parallelism(rows: DataFrame) -> int:
    """Return the number of tasks needed to fully utilize the cluster.

    With dynamic allocation, few cores may be allocated yet, so the shuffle partition count is used as a lower bound.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return cores


def repartition_across_cluster(
    rows: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Repartition to full cluster parallelism, for work that is much more expensive than its input size suggests."""
    return rows.repartition(get_cluster_parallelism(rows), *partition_cols)


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate the partition count needed for each partition of ``rows`` to fit in memory. Triggers a count."""
    row_count = rows.count()
    return max(
        1,
        math.ceil(row_count / _MOST_TASK_ROWS),
        min(get_cluster_parallelism(rows), row_count // _LEAST_TASK_ROWS),
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and tends to be too high after a join."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    *,
    dimension_bytes: int | None = None,
    costly_facts: bool = False,
) -> DataFrame:
    """Join potentially skewed ``facts`` to a ``dimension`` that has few rows per join key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The dimension is broadcast if its size
    (``dimension_bytes``, or an estimate if omitted) is within the session's broadcast threshold. Otherwise, an extra
    pass over the facts detects hot keys; only those keys are salted and have their dimension rows replicated.
    The salt is a hash of the ``spread_by`` columns, which should distinguish rows with the same key. Unlike a random
    salt, it is deterministic across task retries. Set ``costly_facts`` to checkpoint the facts before the extra pass.
    """
    keys = list(keys)
    if (
        estimate_size_bytes(dimension) if dimension_bytes is None else dimension_bytes
    ) <= _get_broadcast_threshold(facts):
        return facts.join(F.broadcast(dimension), keys, how)

    facts = checkpoint_dataframe(facts) if costly_facts else facts
    key_hash = F.xxhash64(*keys)
    num_salts = get_cluster_parallelism(facts)
    hot_key_hashes = (
        facts.select(key_hash.alias("key"))
        .stat.freqItems(["key"], _HOT_SHARE)
        .first()[0]
    )
    is_hot = key_hash.isin(hot_key_hashes)
    salted_facts = facts.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.hash(*spread_by), num_salts)).otherwise(0)
    )
    replicated_dimension = dimension.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted_facts.join(replicated_dimension, [*keys, "_salt"], how).drop("_salt")


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join ``rows`` to ``keys`` on all columns of ``keys``.

    ``keys`` is counted first and should be checkpointed. If it fits within the session's broadcast threshold, it is
    broadcast and ``rows`` is scanned without a shuffle.
    """
    can_broadcast = keys.count() * _KEY_BYTES <= _get_broadcast_threshold(rows)
    return rows.join(
        keys.hint("broadcast" if can_broadcast else "merge"), keys.columns, "left_semi"
    )


def collapse_duplicates(rows: DataFrame) -> DataFrame:
    """Collapse identical rows into one, with their count in ``copies``. Most of the aggregation happens map-side."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))


def expand_duplicates(
    rows: DataFrame, spread_by: Sequence[str] | None = None
) -> DataFrame:
    """Reverse ``collapse_duplicates``. Rows with many copies are split into chunks that are expanded in parallel.

    ``spread_by`` lists the columns to repartition on, which should distinguish rows. It defaults to all columns.
    """
    copies = F.col("copies")
    chunk_start = F.col("_first")
    chunks = rows.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), copies, F.lit(_COPIES_PER_CHUNK)))
    )
    copy_index = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + _COPIES_PER_CHUNK - 1, copies))
    )
    expanded_df = repartition_across_cluster(
        chunks, [*(spread_by or rows.columns), "_first"]
    ).withColumn("_copy", copy_index)
    return expanded_df.drop("copies", "_first", "_copy")


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
