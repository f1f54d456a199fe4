"""Tests for benchmark decontamination, checked against a full dynamic-programming edit distance."""

import json
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationcast.llm import passage_index, queries, tables
from stationcast.llm.decontamination import (
    DecontaminationConfig,
    build_benchmark_passages,
    find_leaks,
)
from stationcast.llm.edit_search import closest_match
from stationcast.llm.passage_index import (
    PassageIndex,
    CandidateFilter,
    HashedTexts,
    passage_ngrams,
)
from stationcast.llm.words import HashFilter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_random_text,
    read_sample_texts,
)

SHARDED_RULES = DecontaminationConfig(index_words=80)
BENCHMARK_ITEMS = [
    make_random_text(num_words, 1000 + num_words)
    for num_words in (8, 12, 15, 20, 33, 60, 150)
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return make_corpus(spark, items).withColumnRenamed("doc_id", "item_id")


def reference_alignment(passage, words):
    column = list(range(len(passage) + 1))
    best = (column[-1], 0)
    for end, word in enumerate(words, 1):
        previous, column = column, [0]
        for row, passage_word in enumerate(passage):
            column.append(
                min(
                    previous[row] + (word != passage_word),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def collect_leaks(result_df, *fields):
    leaks_by_doc = collect_by_id(result_df.filter("contaminated"), "leaks")
    return {
        doc_id: [tuple(map(leak.get, fields)) for leak in leaks]
        for doc_id, leaks in leaks_by_doc.items()
    }


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], ["other"], ["extra", words[pos]]])
    return " ".join(words)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=100),
)
def test_closest_match_returns_exact_edit_distance(passage, words):
    assert closest_match(passage, words) == reference_alignment(passage, words)


def test_meets_recall_target_without_exceeding_edit_limit(spark):
    rng, texts, expected = random.Random(0), [], {}
    for doc_id in range(1400):
        item_id = doc_id % 7
        words = BENCHMARK_ITEMS[doc_id % 7].split()
        edited_item = apply_random_edits(
            BENCHMARK_ITEMS[item_id], len(words) // (5 if doc_id % 2 else 3), rng
        )
        texts.append(
            f"{make_random_text(doc_id % 3 * 5, doc_id)} {edited_item} {make_random_text(doc_id % 5 * 3, doc_id + 5000)}"
        )
        edits, end = reference_alignment(words, texts[-1].split())
        if edits <= len(words) // 5:
            expected[doc_id] = [(item_id, True, edits, end)]
    result_df = find_leaks(
        make_corpus(spark, texts),
        benchmark(spark),
        DecontaminationConfig(excerpt_words=1000),
    )
    actual = collect_leaks(result_df, "item_id", "whole", "edits", "end_word")
    assert all(leaks == expected.get(doc_id) for doc_id, leaks in actual.items())
    assert len(actual) >= 0.99 * len(expected) > 600


def test_finds_reformatted_items_excerpts_and_matches_in_long_documents(spark):
    words = BENCHMARK_ITEMS[5].split()
    texts = [
        ",\n".join(f"“{word.upper()}”" for word in words),
        f"{make_random_text(30, 1)} {' '.join(words[13:38])} {make_random_text(30, 2)}",
        f"{make_random_text(400_000, 3)} {BENCHMARK_ITEMS[0]} {BENCHMARK_ITEMS[1]}",
        " ".join(words[20:30]),
        *EDGE_CASE_TEXTS,
    ]
    expected = {0: [(5, True)], 1: [(5, False)], 2: [(0, True), (1, True)]}
    for rules in (DecontaminationConfig(), SHARDED_RULES):
        assert (
            collect_leaks(
                find_leaks(make_corpus(spark, texts), benchmark(spark), rules),
                "item_id",
                "whole",
            )
            == expected
        )


@pytest.mark.parametrize(
    "rules", [DecontaminationConfig(), SHARDED_RULES], ids=["broadcast", "joined"]
)
def test_full_and_partial_leaks_match_brute_force_search(spark, no_broadcast, rules):
    rng, texts, expected = random.Random(1), [], set()
    for doc_id in range(350):
        words = BENCHMARK_ITEMS[doc_id % 7].split()
        leaked_words = (
            words[rng.randrange(len(words) // 2) :][: rng.randrange(12, 40)]
            if doc_id % 2
            else words
        )
        texts.append(
            f"{make_random_text(doc_id % 4 * 9, doc_id)} {apply_random_edits(' '.join(leaked_words), len(leaked_words) // 5, rng)}"
        )
        for item_id, item in enumerate(map(str.split, BENCHMARK_ITEMS)):
            excerpts = [
                item[start : start + 16]
                for start in (*range(0, len(item) - 16, 8), len(item) - 16)
                if len(item) > 16
            ]
            candidates = [
                (
                    passage is not item,
                    *closest_match(passage, texts[-1].split()),
                    len(passage),
                )
                for passage in (item, *excerpts)
            ]
            if best := min(
                (leak for leak in candidates if leak[1] <= leak[3] // 5), default=None
            ):
                expected.add((doc_id, item_id, not best[0], *best[1:]))
    result_df = find_leaks(make_corpus(spark, texts), benchmark(spark), rules)
    leaks_by_doc = collect_leaks(
        result_df, "item_id", "whole", "edits", "end_word", "n_words"
    )
    actual = {
        (doc_id, *leak) for doc_id, leaks in leaks_by_doc.items() for leak in leaks
    }
    assert {leak[:2] for leak in actual} <= {leak[:2] for leak in expected}
    assert (
        len(actual & expected) >= 0.99 * len(expected)
        and min(Counter(leak[2] for leak in expected).values()) > 40
    )


def test_fully_matches_items_of_any_length_and_without_spaces(spark):
    # The last item is a synthetic Chinese question of 18 characters, excluding punctuation.
    lengths = (1, 2, 4, 64, 65, 200, 201, 2000)
    rng = random.Random(2)
    items = [
        " ".join(f"i{length}w{pos}" for pos in range(length)) for length in lengths
    ]
    texts = [
        f"{make_random_text(30, 1)} {item} {make_random_text(30, 2)}" for item in items
    ]
    expected = {
        item_id: [(item_id, True, 0, 30 + length, length)]
        for item_id, length in enumerate(lengths)
    }
    for item_id in (5, 6, 7):
        for variant in (
            apply_random_edits(items[item_id], lengths[item_id] // 5, rng),
            items[item_id].split(maxsplit=lengths[item_id] // 5)[-1],
        ):
            expected[len(texts)] = [
                (
                    item_id,
                    True,
                    *closest_match(items[item_id].split(), variant.split()),
                    lengths[item_id],
                )
            ]
            texts.append(variant)
    items.append("一个车站有十辆车，借走三辆，还剩下多少辆？")
    expected[len(texts)] = [(len(lengths), True, 0, 21, 18)]
    texts += [f"请回答{items[-1]}七辆", "i4w0 i4w1 other i4w3"]
    result_df = find_leaks(make_corpus(spark, texts), benchmark(spark, items))
    assert (
        collect_leaks(result_df, "item_id", "whole", "edits", "end_word", "n_words")
        == expected
    )


def test_shared_preamble_is_verified_and_reported_once(spark, monkeypatch):
    rules = DecontaminationConfig()
    preamble = make_random_text(24, 0)
    items = [
        f"{preamble} " + " ".join(f"i{item_id}w{pos}" for pos in range(12))
        for item_id in range(1600)
    ]
    texts = [
        f"{make_random_text(50, 1)} {preamble} {make_random_text(50, 2)}",
        items[700],
    ]
    result_df = find_leaks(make_corpus(spark, texts), benchmark(spark, items))
    actual = collect_leaks(result_df, "item_id", "whole", "n_items", "passage_id")
    assert [leak[:3] for leak in (*actual[0], *actual[1])] == [
        (0, False, 1600),
        (0, False, 1600),
        (700, True, 1),
    ]
    passage_table = build_benchmark_passages(benchmark(spark, items)).toArrow()
    assert passage_table["passage_id"].to_pylist().count(actual[0][0][3]) == 1600

    passages = HashedTexts.unpack(passage_table["words"].unique())
    hashed_docs = HashedTexts.split(pa.array(texts[:1]))
    index = PassageIndex(passages, rules.keys, rules.max_edit_percent)
    verified_passages = []
    filters = HashFilter(passage_ngrams(passages, rules.keys)), HashFilter(index.keys)
    monkeypatch.setattr(
        passage_index,
        "closest_match",
        lambda *args: verified_passages.append(args[0]) or closest_match(*args),
    )
    assert (
        len(
            index.verify(
                hashed_docs,
                CandidateFilter([rules.keys(16), rules.keys(32)], *filters).hits(
                    hashed_docs
                ),
            )
        )
        == 2
    )
    assert len(verified_passages) == len({*map(tuple, verified_passages)}) < 10


def test_sharded_benchmark_scans_corpus_once_to_search_and_once_to_label(spark):
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(lambda text: read_count.add(1) or text)
    docs_df = make_corpus(spark, [*BENCHMARK_ITEMS, "clean"]).withColumn(
        "text", count_reads_udf("text")
    )
    assert (
        build_benchmark_passages(benchmark(spark)).agg(F.sum("n_words")).first()[0]
        >= 10 * 75
    )
    assert (
        sum(
            collect_by_id(
                find_leaks(
                    docs_df, benchmark(spark), DecontaminationConfig(index_words=75)
                ),
                "contaminated",
            ).values()
        )
        == 7
    )
    assert read_count.value == 2 * 8


def test_sharded_search_matches_unsharded_on_edge_cases_and_stores_only_candidate_spans(
    spark, tmp_path, monkeypatch
):
    first_item = BENCHMARK_ITEMS[0]
    last_item = BENCHMARK_ITEMS[-1]
    long_text = (
        f"{BENCHMARK_ITEMS[1]} {make_random_text(200_000, 0)} {BENCHMARK_ITEMS[-1]}"
    )
    rows = [
        (None, first_item),
        (None, None),
        (1, first_item),
        (1, first_item),
        (1, last_item),
        (1, "clean"),
        (2, long_text),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 AS key", "2 AS before"
    )
    unsharded_df = find_leaks(docs_df, benchmark(spark))
    monkeypatch.setattr(tables, "shared_folder", lambda _: str(tmp_path))
    sharded_df = find_leaks(docs_df, benchmark(spark), SHARDED_RULES)
    assert sharded_df.dtypes == unsharded_df.dtypes
    assert sorted(map(str, sharded_df.collect())) == sorted(
        map(str, unsharded_df.collect())
    )
    candidate_spans = pq.read_table(next(tmp_path.glob("suspects-*")))
    assert 0 < sum(map(len, candidate_spans["words"].to_pylist())) < len(long_text) / 10


def test_matches_do_not_cross_document_boundaries(spark):
    words = BENCHMARK_ITEMS[1].split()
    docs_df = (
        make_corpus(spark, [" ".join(words[:6]), " ".join(words[6:])])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert find_leaks(docs_df, benchmark(spark)).filter("contaminated").isEmpty()


def test_fully_matches_very_long_item_with_evenly_spread_edits(spark):
    item = make_random_text(20_000, 7)
    edited_item = " ".join(
        "other" if pos % 5 == 0 else word for pos, word in enumerate(item.split())
    )
    result_df = find_leaks(
        make_corpus(spark, [edited_item, item[-200:], make_random_text(500, 8)]),
        benchmark(spark, [item]),
    )
    assert collect_leaks(result_df, "whole", "edits") == {
        0: [(True, 4000)],
        1: [(False, 0)],
    }


def test_handles_null_empty_and_duplicate_items(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "one"),
        (None, BENCHMARK_ITEMS[0]),
        (5, BENCHMARK_ITEMS[1]),
        (5, BENCHMARK_ITEMS[1]),
        (6, BENCHMARK_ITEMS[1]),
    ]
    items_df = spark.createDataFrame(rows, "item_id long, text string")
    docs_df = make_corpus(spark, ["one", *BENCHMARK_ITEMS[:2]])
    actual = collect_by_id(
        find_leaks(docs_df, items_df).selectExpr("doc_id", "leaks.item_id"), "item_id"
    )
    assert actual == {0: [4], 1: [None], 2: [5, 6]}
    for empty_items_df in (items_df.limit(0), items_df.filter("item_id < 4")):
        assert collect_by_id(
            find_leaks(docs_df, empty_items_df), "contaminated"
        ) == dict.fromkeys(range(3), False)


def test_report_flags_documents_containing_benchmark_items(spark, medium_dir):
    items = pq.read_table(f"{medium_dir}/benchmark.parquet").to_pylist()
    texts = read_sample_texts(medium_dir)
    exact_matches = {
        (doc_id, item["item_id"])
        for doc_id, text in texts.items()
        for item in items
        if item["text"] in (text or "")
    }
    report = collect_by_id(queries.benchmark_leaks(spark, medium_dir), "leaks")
    actual = {
        (doc_id, leak["item_id"])
        for doc_id, leaks in report.items()
        for leak in json.loads(leaks)
    }
    assert (
        report.keys() == texts.keys()
        and exact_matches <= actual
        and 0 < len(actual) <= 1.2 * len(exact_matches)
    )
    assert {
        (row.doc_id, row.item_id)
        for row in queries.quoted_items(spark, medium_dir).collect()
    } == actual
