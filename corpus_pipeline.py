"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

``DATA`` contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage consumes the full output of
the previous one, and all but the last preserve their input columns. Null and empty texts pass every filter and are
packed as a single EOS token. The second stage drops rows with a null id and deduplicates ids, keeping the maximum text.
Empty input produces empty output. Texts are never truncated; their length is limited only by task memory, at tens of
bytes of memory per byte of text.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm.decontamination import find_leaks
from stationcast.llm.line_dedup import drop_common_lines
from stationcast.llm.near_dedup import drop_near_copies
from stationcast.llm.packing import tokenize_and_chunk, pack_chunks
from stationcast.llm.tables import (
    apply_preserving_columns,
    read_table,
    scratch_run,
    stored,
)
from stationcast.llm.toxicity import is_held_out, score_toxicity, train_toxicity
from stationcast.session import build_session

EOS_TOKEN_ID = 1


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents in ``sf_dir`` and drop the documents it predicts to be toxic."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    model = train_toxicity(read_table(spark, sf_dir, "documents"), labels)
    return apply_preserving_columns(
        docs, lambda df: score_toxicity(df, model).filter("predicted = 0")
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping them in only one, and recompute ``n_chars``."""
    cleaned_df = apply_preserving_columns(docs, drop_common_lines)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked by 80% overlap of five-word shingles."""
    return apply_preserving_columns(docs, drop_near_copies)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with text from a benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs, lambda df: find_leaks(df, benchmark).filter("NOT contaminated")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning each chunk's token ids, checksum and position in its sequence."""
    return pack_chunks(tokenize_and_chunk(docs, end_id=EOS_TOKEN_ID)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def write(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Write the result of ``run`` to the new directory ``output_dir`` and clean up the intermediate data."""
    with scratch_run(spark):
        run(spark, sf_dir).write.parquet(output_dir)


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder of the input tables, which is only read"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    write(build_session(), arguments.data_dir, arguments.output)
