"""Tests for the filter audit, checked against applying every permutation of the filters."""

import math
import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stationcast.llm import queries
from stationcast.llm.filter_audit import audit_filters, build_lattice_edges
from stationcast.llm.queries_sql import FILTER_INTERACTIONS_SQL
from tests.duck import assert_matches_sql
from tests.llm.support import EDGE_CASE_TEXTS, write_data_folder, make_random_text

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "words": "int32",
        "a": "int32",
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})


def write_audit_inputs(path, docs, labels):
    def make_table(rows, schema):
        return pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )

    return write_data_folder(
        path,
        documents=make_table(docs, DOCUMENTS_SCHEMA),
        labels=make_table(labels, LABELS_SCHEMA),
    )


def failures(doc_id, text, docs):
    words = re.findall(r"[^ \t-\r]+", text)
    fails_by_filter = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": set(text) & set("#$%&*|"),
        "E": any(
            None not in (doc_id, other_id)
            and other_id < doc_id
            and (other_text or "") == text
            for other_id, other_text, _ in docs
        ),
    }
    return {name for name, fails in fails_by_filter.items() if fails}


def reference_filter_audit(docs, labels):
    quality_ids, toxic_ids = (
        {row[0] for row in labels if row[label_index] == 1} - {None}
        for label_index in (1, 2)
    )
    rows, shapley = [], Counter()
    for partition in {lang or "" for _, _, lang in docs}:
        doc_failures = [
            (doc_id, failures(doc_id, text or "", docs))
            for doc_id, text, lang in docs
            if (lang or "") == partition
        ]
        for order in permutations("ABCDE"):
            remaining = doc_failures
            for step, name in enumerate(order, 1):
                removed_ids = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[1]]
                num_redundant = sum(name in failed for _, failed in doc_failures) - len(
                    removed_ids
                )
                num_unique = sum(failed == {name} for _, failed in doc_failures)
                removed_per_label = [
                    sum(doc_id in labeled_ids for doc_id in removed_ids)
                    for labeled_ids in (quality_ids, toxic_ids)
                ]
                rows.append(
                    (
                        partition,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed_ids),
                        num_redundant,
                        num_unique,
                        *removed_per_label,
                    )
                )
                shapley[partition, name] += len(removed_ids)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows)


def test_report_matches_brute_force_including_edge_cases(spark, tmp_path, no_broadcast):
    rng = random.Random(0)
    distinct_words = [f"w{i}" for i in range(200)]
    boundary_texts = [
        *map(
            " ".join,
            (
                distinct_words,
                distinct_words[1:],
                distinct_words[:100] * 2,
                distinct_words[:100] * 2 + ["w0"],
            ),
        )
    ]
    boundary_texts += [
        "ABC" + "🙂" * 97,
        "ABC" + "🙂" * 96,
        "\x0b".join(distinct_words),
        "\x85".join(distinct_words),
        "a A a A a",
    ]
    random_texts = [
        " ".join(
            [make_random_text(rng.choice([20, 150, 250]), seed)] * rng.choice([1, 3])
        )
        + rng.choice(["", " #", " X" * 90])
        for seed in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *random_texts,
        *random_texts[:20],
        *[random_texts[0]] * 50,
        make_random_text(300_000, 1) + "|",
    ]
    doc_ids = rng.sample(range(-50, 500), len(texts))
    docs = [
        (doc_id, text, rng.choice(["en", "fr", "", None]))
        for doc_id, text in zip(doc_ids, texts)
    ]
    docs += [
        docs[20],
        (None, random_texts[0], "en"),
        (999, make_random_text(250, 999), "clean"),
    ]
    labels = [
        (
            rng.choice([*doc_ids, None]),
            rng.choice([0, 1, None]),
            rng.choice([0, 1, None]),
        )
        for _ in range(200)
    ]
    report = queries.filter_interactions(
        spark, write_audit_inputs(tmp_path, docs, labels)
    )
    assert sorted(map(tuple, report.collect())) == reference_filter_audit(docs, labels)


def test_report_is_empty_for_empty_input(spark, tmp_path):
    assert (
        queries.filter_interactions(
            spark, write_audit_inputs(tmp_path, [], [])
        ).collect()
        == []
    )


@pytest.mark.parametrize("count", [1, 2, 7])
def test_lattice_path_counts_equal_permutation_counts(count):
    for edge in build_lattice_edges(list("abcdefg"[:count])).to_pylist():
        num_applied = edge["applied"].bit_count()
        assert edge["orders"] == math.factorial(num_applied) * math.factorial(
            count - num_applied - 1
        )


def test_shapley_values_split_removals_equally_when_permutations_are_too_many_to_enumerate(
    spark,
):
    df = spark.range(1, 500).selectExpr("id", "0 AS part", "0 AS failed", "0 AS counts")
    divisors = range(2, 12)
    audit = audit_filters(
        df, {f"by {n}": F.when(F.col("id") % n == 0, True) for n in divisors}
    )
    shapley_values = {
        row["filter"]: row.shapley / row.orders for row in audit.shares().collect()
    }
    failure_counts = {
        row_id: sum(row_id % n == 0 for n in divisors) for row_id in range(1, 500)
    }
    assert shapley_values == pytest.approx(
        {
            f"by {n}": sum(1 / failure_counts[k] for k in range(n, 500, n))
            for n in divisors
        }
    )
    with pytest.raises(ValueError, match="too many orders"):
        audit.steps()


def test_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="from 1 to"):
        audit_filters(spark.range(1), {})
    with pytest.raises(ValueError, match="cannot be called"):
        audit_filters(spark.range(1), {"A": F.lit(True)}, losses={"Kept": F.lit(True)})


def test_report_matches_sql(spark, medium_dir):
    assert (
        assert_matches_sql(
            queries.filter_interactions(spark, medium_dir),
            medium_dir,
            FILTER_INTERACTIONS_SQL,
        )
        > 0
    )
