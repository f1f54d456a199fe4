"""Tests for the DataFrame helpers used by the corpus operators."""

from pathlib import Path

from pyspark.sql import functions as F

from stationcast.llm.groups import with_group_totals
from stationcast.llm.tables import stored


def test_materialized_table_does_not_need_upstream_shuffle_files(spark):
    def list_shuffle_files():
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    materialized_df = stored(spark.range(1000).repartition(4, "id"), "numbers")
    assert sorted(row.id for row in materialized_df.collect()) == list(range(1000))
    assert list_shuffle_files() <= files_before
    assert all(
        value == "false"
        for key, value in spark.conf.getAll.items()
        if key not in conf_before
    )


def test_group_totals_spread_skewed_key_across_partitions(spark, no_broadcast):
    skewed_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        hot_key_df = with_group_totals(
            skewed_df,
            "key",
            F.count("*").alias("size"),
            spread_by="id",
            having="size > 1",
        )
        partition_counts = (
            hot_key_df.groupBy(F.spark_partition_id(), "size").count().collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        {row["size"] for row in partition_counts}
        == {sum(row["count"] for row in partition_counts)}
        == {10_000}
    )
    assert max(row["count"] for row in partition_counts) < 2500
