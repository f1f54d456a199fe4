"""Tests for the toxicity model's accuracy on held-out texts. The "toxic" terms are made-up words."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stationcast.llm import queries
from stationcast.llm.toxicity import FtrlConfig, score_toxicity, train_toxicity
from tests.llm.support import collect_by_id, make_corpus, make_random_text

# The last two phrases use the same keywords in both classes, so word order is what separates them.
TOXIC_PHRASES = ["grobnik", "Snarflex!", "you wug", "go {} blick"]
CLEAN_PHRASES = ["flower", "Sunshine!", "wug {} {} you", "blick {} go"]


def sentence(seed):
    phrase = (TOXIC_PHRASES if seed % 2 else CLEAN_PHRASES)[seed // 2 % 4].format(
        make_random_text(1, 3 * seed), make_random_text(1, 3 * seed + 1)
    )
    return f"{make_random_text(8, seed)} {phrase} {make_random_text(8, -seed - 10**6)}"


def make_labels(spark, count):
    return spark.range(count).selectExpr("id AS doc_id", "CAST(id % 2 AS int) AS toxic")


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity(
        make_corpus(spark, [*map(sentence, range(3000))]), make_labels(spark, 3000)
    )


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    held_out_texts = {seed: sentence(seed) for seed in range(5000, 5400)}
    predicted = collect_by_id(
        score_toxicity(make_corpus(spark, held_out_texts), model), "predicted"
    )
    assert np.mean([predicted[seed] == seed % 2 for seed in held_out_texts]) > 0.97
    assert len(model.slots) < 500


def test_padding_does_not_reduce_score_and_empty_text_scores_low(model):
    empty_score, short_score, padded_score = model.scores(
        pa.array(["", "“GROBNIK”", f"{make_random_text(200_000, 0)},grobnik"])
    )
    assert empty_score < 0.1 and 0.7 < short_score <= padded_score


def test_duplicates_partitioning_and_invalid_labels_do_not_change_model(spark, model):
    docs_df = make_corpus(
        spark, [*map(sentence, range(3000)), *[sentence(0), sentence(1)] * 500]
    )
    dirty_labels_df = spark.createDataFrame(
        [(None, 1), (0, None), (2, 7), (10**9, 1), (1, 1)], "doc_id long, toxic int"
    )
    retrained_model = train_toxicity(
        docs_df.union(docs_df).repartition(7),
        make_labels(spark, 4000).union(dirty_labels_df),
    )
    assert retrained_model.bias == model.bias and np.array_equal(
        retrained_model.weights, model.weights
    )


def test_training_sample_is_bounded_and_may_be_empty(spark):
    docs_df = make_corpus(spark, [*map(sentence, range(400))])
    assert (
        len(
            train_toxicity(
                docs_df, make_labels(spark, 400), FtrlConfig(max_per_class=1)
            ).slots
        )
        == 0
    )
    assert train_toxicity(docs_df, make_labels(spark, 0)).scores(
        pa.array(["grobnik"])
    ) == pytest.approx([0.5])


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_always_predicts_that_class(spark, label):
    labels_df = make_labels(spark, 60).where(f"toxic = {label}")
    single_class_model = train_toxicity(
        make_corpus(spark, [None, "", *map(sentence, range(2, 60))]), labels_df
    )
    assert len(single_class_model.slots) == 0
    assert single_class_model.scores(pa.array(["", "grobnik"])) == pytest.approx(
        [label, label], abs=0.05
    )


def test_learns_rare_toxic_term_from_long_texts_with_many_rare_words(spark):
    def make_long_text(seed):
        return f"{make_random_text(400, seed)} {'xyzw'[seed // 10 % 4] * 6 if seed % 10 == 0 else ''}"

    labels_df = spark.range(400).selectExpr(
        "id AS doc_id", "CAST(id % 10 = 0 AS int) AS toxic"
    )
    trained_model = train_toxicity(
        make_corpus(spark, [*map(make_long_text, range(400))]), labels_df
    )
    flagged = (
        trained_model.scores(pa.array(map(make_long_text, range(1000, 1400)))) >= 0.7
    )
    assert flagged[::10].mean() > 0.9 and flagged.sum() - flagged[::10].sum() <= 3


def test_distinguishes_unseen_toxic_inflections_from_clean_words_with_shared_prefix(
    spark,
):
    def make_inflected_text(seed):
        return f"{make_random_text(20, seed)} snarf{'lex' if seed % 2 else 'oom'}{seed}"

    trained_model = train_toxicity(
        make_corpus(spark, [*map(make_inflected_text, range(300))]),
        make_labels(spark, 300),
    )
    flagged = (
        trained_model.scores(pa.array(map(make_inflected_text, range(1000, 1100))))
        >= 0.7
    )
    assert flagged[1::2].all() and not flagged[::2].any()


def test_report_is_accurate_on_held_out_split(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    scores_pdf = (
        queries.toxicity_scores(spark, large_dir)
        .join(labels_df, "doc_id", "left")
        .toPandas()
    )
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores_pdf.doc_id
    ]
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= 0.7)).all()
    )
    flag_rate_by_label = (
        scores_pdf[scores_pdf.held_out].groupby("toxic").predicted.mean()
    )
    assert flag_rate_by_label[1] > 0.8 and flag_rate_by_label[0] < 0.02


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    flipped_label_expr = (
        "IF(crc32(CAST(doc_id AS string)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    )
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    original_scores, scores_after_flip = (
        collect_by_id(queries.toxicity_scores(spark, path), "score")
        for path in (small_dir, str(tmp_path))
    )
    assert original_scores == scores_after_flip


def reference_features(text):
    words = text.lower().replace("!", "").split()
    stems = {
        ("stem", length, word[:length])
        for word in words
        for length in (*range(3, 9), None)
    }
    return stems | {
        ("pair", gap, pair) for gap in (1, 2) for pair in zip(words, words[gap:])
    }


def reference_ftrl(examples, training_steps, settings):
    """Train with the published per-coordinate FTRL updates on unhashed features and return the scoring function."""
    doc_freq = Counter(
        feature for text, _ in examples for feature in reference_features(text)
    )
    toxic_doc_freq = Counter(
        feature
        for text, label in examples
        if label
        for feature in reference_features(text)
    )
    toxic_rate = sum(label for _, label in examples) / len(examples)
    feature_values = {"bias": 1.0}
    for feature, count in doc_freq.items():
        excess = (
            toxic_doc_freq[feature]
            - toxic_rate * count
            - settings.standard_errors
            * math.sqrt(toxic_rate * (1 - toxic_rate) * count)
        )
        if excess > 0 and toxic_doc_freq[feature] > 1:
            feature_values[feature] = excess / (
                (1 - toxic_rate) * (count + settings.prior_texts)
            )
    z, n = Counter(), Counter()

    def compute_weight(feature):
        numerator = (
            -z[feature] if feature == "bias" else max(-z[feature] - settings.l1, 0)
        )
        return numerator / (
            (settings.beta + math.sqrt(n[feature])) / settings.alpha + settings.l2
        )

    def get_active_features(text):
        return {"bias", *reference_features(text)} & feature_values.keys()

    def score(text):
        return 1 / (
            1
            + math.exp(
                -sum(
                    compute_weight(feature) * feature_values[feature]
                    for feature in get_active_features(text)
                )
            )
        )

    for text, label in training_steps:
        error = score(text) - label
        for feature in get_active_features(text):
            gradient = error * feature_values[feature]
            sigma = (
                math.sqrt(n[feature] + gradient**2) - math.sqrt(n[feature])
            ) / settings.alpha
            z[feature] += gradient - sigma * compute_weight(feature)
            n[feature] += gradient**2
    return score


def test_scores_match_reference_ftrl(spark):
    settings = FtrlConfig(hash_bits=26)
    texts = [*map(sentence, range(200))]
    docs_df = make_corpus(spark, texts[:160])
    epochs_df = docs_df.selectExpr(
        "text",
        "doc_id % 2 AS toxic",
        f"explode(sequence(1, {settings.epochs})) AS epoch",
    )
    ordered_rows = sorted(
        epochs_df.selectExpr(
            "epoch", "xxhash64(xxhash64(text), epoch)", "text", "toxic"
        ).collect()
    )
    training_steps = [row[2:] for row in ordered_rows]
    reference_score = reference_ftrl({*training_steps}, training_steps, settings)
    trained_model = train_toxicity(docs_df, make_labels(spark, 160), settings)
    assert trained_model.scores(pa.array(texts)) == pytest.approx(
        [*map(reference_score, texts)]
    )
