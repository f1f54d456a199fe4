"""Tests for idempotency when tasks fail after producing all their output, as on executor loss, and are retried."""

import numpy as np
import pytest
from pyspark import TaskContext

from stationcast.llm.clustering import KMeansConfig, cluster_vectors
from stationcast.llm.embedding_dedup import (
    RangeJoinConfig,
    group_near_duplicate_vectors,
)
from stationcast.llm.token_files import read_token_files, write_token_files
from stationcast.llm.toxicity import train_toxicity
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    embeddings,
    decode_token_ids,
    reference_token_ids,
    make_random_text,
)

TEXTS = [f"{make_random_text(30, seed)} {'grobnik' * (seed % 2)}" for seed in range(60)]


@pytest.fixture
def lose_first_attempts(spark, monkeypatch):
    """Return a callable that makes the first attempt of every mapInArrow task fail after yielding all its rows."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise InterruptedError("lost on purpose")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    return lambda: monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)


def test_token_files_from_failed_attempts_are_ignored(
    spark, tmp_path, lose_first_attempts
):
    output_dir = tmp_path / "tokens"
    lose_first_attempts()
    manifest_df = write_token_files(
        make_corpus(spark, TEXTS), str(output_dir), end_id=2
    )
    assert len(list(output_dir.glob("*.tokens"))) == 2 * manifest_df.count()
    rows_by_id = collect_by_id(read_token_files(spark, str(output_dir)), "start", "ids")
    expected_start = 0
    for doc_id, text in enumerate(TEXTS):
        start, ids = rows_by_id.pop(doc_id)
        assert (start, decode_token_ids(ids)) == (
            expected_start,
            reference_token_ids(text, 2),
        )
        expected_start += len(decode_token_ids(ids))
    assert not rows_by_id


def test_retries_do_not_change_toxicity_model(spark, lose_first_attempts):
    docs_df = make_corpus(spark, TEXTS)
    labels_df = spark.range(60).selectExpr("id AS doc_id", "id % 2 AS toxic")
    baseline = train_toxicity(docs_df, labels_df)
    lose_first_attempts()
    retried = train_toxicity(docs_df, labels_df)
    assert retried.bias == baseline.bias
    assert (
        dict(zip(retried.slots, retried.weights))
        == dict(zip(baseline.slots, baseline.weights))
        != {}
    )


def test_retries_do_not_double_count_vectors_or_edges(spark, lose_first_attempts):
    def collect_results():
        clusters_df = cluster_vectors(
            vectors_df, KMeansConfig(dimensions=3, rounds=1)
        ).clusters
        return sorted(clusters_df.collect()), sorted(
            group_near_duplicate_vectors(
                vectors_df, RangeJoinConfig(cell_vectors=10)
            ).collect()
        )

    points = np.random.default_rng(0).normal(size=(60, 3)).tolist()
    vectors_df = spark.createDataFrame(embeddings(list(enumerate(points)))).repartition(
        2
    )
    baseline = collect_results()
    lose_first_attempts()
    assert collect_results() == baseline
