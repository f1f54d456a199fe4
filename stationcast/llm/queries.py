"""Report queries that each run one operator over a full table, replacing large outputs with hashes.

The data directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding, label), each as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm.clustering import cluster_vectors
from stationcast.llm.columns import text_or_empty
from stationcast.llm.decontamination import find_leaks
from stationcast.llm.embedding_dedup import group_near_duplicate_vectors
from stationcast.llm.filter_audit import audit_filters, flag_duplicates
from stationcast.llm.line_dedup import drop_common_lines
from stationcast.llm.near_dedup import group_near_duplicates
from stationcast.llm.packing import tokenize_and_chunk, pack_chunks
from stationcast.llm.quality import evaluate_quality
from stationcast.llm.shingles import MinHashConfig
from stationcast.llm.substring_dedup import remove_repeated_substrings
from stationcast.llm.tables import read_table, new_scratch_path, stored
from stationcast.llm.token_files import read_token_files, write_token_files
from stationcast.llm.toxicity import is_held_out, score_toxicity, train_toxicity
from stationcast.llm.url_examples import labelled_urls
from stationcast.llm.url_filter import UrlRule, UrlModel, filter_urls

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, with a hash of the deduplicated text."""
    deduped_df = drop_common_lines(_read_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, training_df: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked using the URL rules, falling back to a model.

    The model is trained on the ``url`` and ``verdict`` columns of ``training_df``. This defaults to the table in
    ``url_examples``, which is unrelated to the pages.
    """
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts_df = filter_urls(
        pages_df,
        URL_RULES,
        UrlModel(labelled_urls(spark) if training_df is None else training_df),
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% Jaccard similarity of three-word shingles."""
    return group_near_duplicates(
        _read_documents(spark, data_dir), MinHashConfig(shingle_words=3, min_percent=85)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 2048-token sequences."""
    packed_df = pack_chunks(
        tokenize_and_chunk(_read_documents(spark, data_dir), end_id=1)
    ).withColumn("ids_crc32", F.crc32("ids"))
    return packed_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark items it matches."""
    leaks_df = find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks_df.select("doc_id", "contaminated", F.to_json("leaks").alias("leaks"))


def quoted_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and matched benchmark item, with the match's closeness and position."""
    leaks_df = find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks_df.select("doc_id", F.inline("leaks"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out third of the labels."""
    docs_df = _read_documents(spark, data_dir)
    model = train_toxicity(
        docs_df, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs_df, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication counts (100-byte window), with a hash of the remaining bytes."""
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, its verdict and the underlying compression metrics."""
    quality_df = evaluate_quality(_read_documents(spark, data_dir))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return quality_df.select(
        *leading_cols, *quality_df.drop("text", *leading_cols).columns
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files to a scratch directory, then read them back and return checksums."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(_read_documents(spark, data_dir), output_dir, end_id=2)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-language removal counts at each step of every ordering of five filters, with Shapley values.

    A document fails A if it has fewer than 200 words, B if fewer than half of them are distinct, C if over 3% of its
    characters are uppercase, D if it contains any of ``#$%&*|``, and E if a document with a smaller id has the same
    text. Null text is treated as empty. A document counts as good or toxic if any of its labels marks it as such.
    """
    text, words = text_or_empty(), F.col("words")
    words_df = read_table(spark, data_dir, "documents").withColumn(
        "words", F.array_remove(F.split(text, r"\s"), "")
    )
    text_filters = {
        "A": F.size(words) < 200,
        "B": 2 * F.size(F.array_distinct(words)).cast("long") < F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long")
        > 3 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }
    flags_df = words_df.withColumns(text_filters).select(
        "doc_id", "lang", *text_filters, F.unhex(F.sha2(text, 256)).alias("digest")
    )
    label_aggs = F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(
        F.col("toxic") == 1
    ).alias("toxic")
    labels_df = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(*label_aggs)
    joined_df = flag_duplicates(stored(flags_df, "failures"), "digest", "E").join(
        labels_df, "doc_id", "left"
    )
    losses = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    return audit_filters(
        joined_df,
        {name: F.col(name) for name in "ABCDE"},
        part=F.col("lang"),
        losses=losses,
    ).steps()


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster (k=16) and distance, the cluster and total inertia, and a centroid hash."""
    clustering = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    (total_inertia,) = clustering.assignments.agg(F.try_sum("distance")).first()
    cluster_stats_df = clustering.clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(total_inertia).cast("long").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    joined_df = clustering.assignments.join(F.broadcast(cluster_stats_df), "cluster")
    return joined_df.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and near-duplicate group, at cosine similarity 0.98 within its label."""
    return group_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), within="label"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
