"""Tests for URL rules on hand-computed cases and for the URL model on unseen URLs. All sites are fictional."""

import math
import re
import string
from collections import Counter
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from stationcast.llm import queries
from stationcast.llm.queries import URL_RULES
from stationcast.llm.url_examples import labelled_urls
from stationcast.llm.url_filter import UrlRule, UrlModel, apply_rules, filter_urls
from tests.llm.support import make_random_text

URL_CASES = {
    "https://WWW.Example.COM/en/A?x=/y#z": (
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.example.com/en/#top": (
        "m.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, None),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, None),
    "x://net/fr/y://z": ("net", "/fr/y://z", "net/fr/", "block"),
    "http://É.example.net/es/\n1": ("É.example.net", "/es/\n1", "net/es/", "block"),
    "example.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_labelled_urls(spark, seeds):
    url_patterns = [
        ("casino-", "/", "block"),
        ("", "/cheap-pills/", "block"),
        ("", "/wiki/", "allow"),
        ("", "/", "allow"),
    ]
    rows = [
        (
            f"https://{prefix}{make_random_text(1, seed)}.example.org{path}{seed}",
            verdict,
        )
        for seed in seeds
        for prefix, path, verdict in url_patterns
    ]
    return spark.createDataFrame(rows, "url string, verdict string")


def split_host_and_path(url):
    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    return host.encode().lower().decode(), slash + path


def fit_reference_model(examples, l2=0.001):
    """Fit the same logistic regression by Newton's method, with one coefficient per example, and return its scoring function."""
    hash_feature = cache(HashingTF(numFeatures=1 << 16).indexOf)

    def extract_features(url):
        normalized_url = (
            ".{}{}.".format(*split_host_and_path(url)).encode().lower().decode()
        )
        normalized_url = re.sub(
            f"[{re.escape(string.punctuation)}]+",
            ".",
            re.sub("[0-9]+", "0", normalized_url),
        )
        return {
            hash_feature(normalized_url[i : i + size])
            for size in (3, 4, 5)
            for i in range(len(normalized_url) - size + 1)
        }

    train_features = [extract_features(row.url) for row in examples]
    labels = np.array([row.verdict == "block" for row in examples])

    def compute_kernel_row(features):
        return [*(len(features & other) for other in train_features), 1]

    kernel = np.array([*map(compute_kernel_row, train_features)], float)
    num_examples = len(train_features)
    coefficients = np.zeros(num_examples + 1)
    for _ in range(25):
        scores = 1 / (1 + np.exp(-kernel @ coefficients))
        residuals = [
            *(scores - labels + num_examples * l2 * coefficients[:-1]),
            coefficients[:-1].sum(),
        ]
        jacobian = (scores * (1 - scores))[
            :, None
        ] * kernel + num_examples * l2 * np.eye(num_examples, num_examples + 1)
        coefficients -= np.linalg.solve(
            np.vstack([jacobian, [1] * num_examples + [0]]), residuals
        )
    return lambda url: 1 / (
        1 + math.exp(-coefficients @ compute_kernel_row(extract_features(url)))
    )


def test_longest_matching_rule_takes_precedence(spark):
    verdicts_df = apply_rules(
        spark.createDataFrame([(url,) for url in URL_CASES], "url string"), URL_RULES
    )
    assert {url: tuple(rest) for url, *rest in verdicts_df.collect()} == URL_CASES


def test_model_classifies_unseen_urls_and_rules_override_it(spark):
    model = UrlModel(make_labelled_urls(spark, range(25)))
    unseen_df = make_labelled_urls(spark, range(100, 150)).withColumnRenamed(
        "verdict", "truth"
    )
    assert filter_urls(unseen_df, [], model).filter("verdict != truth").count() == 0
    assert (
        filter_urls(unseen_df, [UrlRule("allow", "org")], model)
        .filter("verdict != 'allow'")
        .count()
        == 0
    )


@pytest.mark.parametrize(
    ("known", "verdict"), [("neither", "allow"), ("allow", "allow"), ("block", "block")]
)
def test_edge_case_rows_get_verdict_with_single_class_or_empty_training_set(
    spark, known, verdict
):
    rows = [
        (None, None, 1, 2),
        (1, "", 1, 2),
        (1, "", 1, 2),
        (2, "http://example.org/" + "é" * 100_000, 1, 2),
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, features int, Host int"
    )
    model = UrlModel(make_labelled_urls(spark, range(3)).filter(f"verdict = '{known}'"))
    verdicts_df = filter_urls(pages_df, URL_RULES, model).select(
        "features", "rule", "verdict"
    )
    assert [tuple(row) for row in verdicts_df.collect()] == [(1, None, verdict)] * 4
    assert filter_urls(pages_df.limit(0), URL_RULES, model).collect() == []


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="allow or block"):
        UrlRule("deny", "com")


def test_invalid_labels_are_ignored_and_conflicting_labels_cancel_out(spark):
    conflicting_rows = [
        ("http://a.example/", verdict)
        for verdict in ("allow", "block", "block", "unsure", None)
    ]
    examples_df = spark.createDataFrame(
        [*conflicting_rows, ("http://a.example/x", "deny")],
        "url string, verdict string",
    )
    scores = [
        row.block_score
        for row in filter_urls(examples_df, [], UrlModel(examples_df)).collect()
    ]
    assert scores == pytest.approx([0.5] * 6, abs=0.001)


def test_model_trained_on_bundled_examples_generalizes_to_unseen_hosts(spark):
    examples_df = apply_rules(
        labelled_urls(spark).withColumnRenamed("verdict", "truth"), []
    )
    confusion_matrix = Counter()
    for fold in range(5):
        is_held_out = F.crc32("host") % 5 == fold
        model = UrlModel(
            examples_df.filter(~is_held_out).withColumn("verdict", F.col("truth"))
        )
        confusion_matrix.update(
            (row.truth, row.verdict)
            for row in filter_urls(examples_df.filter(is_held_out), [], model).collect()
        )
    true_positives = confusion_matrix["block", "block"]
    assert true_positives >= 0.8 * (
        true_positives + confusion_matrix["block", "allow"]
    ), confusion_matrix
    assert true_positives >= 0.9 * (
        true_positives + confusion_matrix["allow", "block"]
    ), confusion_matrix


def test_report_matches_reference_host_path_rule_and_score(spark, medium_dir):
    pages = pq.read_table(f"{medium_dir}/pages.parquet")
    reference_score = fit_reference_model(labelled_urls(spark).collect())
    urls = dict(zip(pages["page_id"].to_pylist(), pages["url"].to_pylist()))
    rows = queries.url_verdicts(spark, medium_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(urls)
    for row in rows:
        host, path = split_host_and_path(urls[row.page_id])
        assert (row.host, row.path) == (host, path)
        assert row.block_score == pytest.approx(
            reference_score(urls[row.page_id]), abs=0.01
        )
        matching_rules = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        if rule := max(matching_rules, key=lambda rule: len(rule.name), default=None):
            assert (row.rule, row.verdict) == (rule.name, rule.verdict)
        else:
            assert (row.rule, row.verdict) == (
                None,
                "block" if row.block_score >= 0.5 else "allow",
            )
