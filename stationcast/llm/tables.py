"""DataFrame and scratch table utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.session import shared_folder
from stationcast.sources.files import escape_glob, temporary_folder

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RUN_FOLDER: ContextVar[str | None] = ContextVar("run_folder", default=None)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` under ``data_dir``."""
    return spark.read.parquet(
        escape_glob(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    )


@contextmanager
def scratch_run(spark: SparkSession) -> Iterator[None]:
    """Write this thread's intermediate tables to a temporary directory that is deleted on exit.

    Results read lazily from those tables, so they must be written out before the context exits.
    """
    with temporary_folder(spark, shared_folder(spark)) as folder:
        reset_token = _RUN_FOLDER.set(folder)
        try:
            yield
        finally:
            _RUN_FOLDER.reset(reset_token)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the active ``scratch_run`` directory, or else the directory shared by executors."""
    return f"{_RUN_FOLDER.get() or shared_folder(spark)}/{purpose}-{uuid4().hex}"


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage, where it survives executor loss, and read it back.

    Unlike a checkpoint, the table is compressed, gives the optimizer size statistics and supports column pruning.
    Upstream shuffle files are cleaned up immediately rather than at a later garbage collection.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    previous_setting = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        rows.write.option("parquet.block.size", 32 << 20).parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_setting)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def quoted_columns(rows: DataFrame) -> list[Column]:
    """Return all columns, quoted so that names containing dots or backticks resolve correctly."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in rows.columns]


def apply_preserving_columns(
    docs: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``step`` that filters or rewrites texts, and return only the original columns of ``docs``."""
    aliases = [
        name if name.lower() in ("doc_id", "text") else f"other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return step(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``content`` for each key.

    The keys are checked for duplicates first, so the content is only shuffled when there are any.
    """
    keyed_df = rows.filter(F.col(key).isNotNull())
    if keyed_df.groupBy(key).count().filter("count > 1").isEmpty():
        return keyed_df
    row = F.struct(*quoted_columns(rows))
    return (
        keyed_df.groupBy(key)
        .agg(F.max_by(row, F.struct(content, F.to_json(row))).alias("row"))
        .select("row.*")
    )
