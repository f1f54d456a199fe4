"""Tests for quality rules, checked against word-by-word reference counts. Low-quality texts are synthetic and designed to fail."""

import random
import re
import string
from collections import Counter

import pytest
import zstandard

from stationcast.llm import queries
from stationcast.llm.quality import evaluate_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_random_text,
    read_sample_texts,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(string.whitespace)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_noise_text(num_words):
    rng = random.Random(num_words)
    return " ".join(
        "".join(rng.choices(string.printable[:94], k=15)) for _ in range(num_words)
    )


def test_counts_match_reference_on_edge_cases_and_thresholds(spark):
    def make_numbered_text(count):
        return " ".join(map(str, range(count)))

    boundary_texts = [
        make_numbered_text(19),
        make_numbered_text(20),
        f"{make_numbered_text(85)} {make_numbered_text(15)}",
        f"{make_numbered_text(84)} {make_numbered_text(15)}",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "a " * 8,
        "a " * 9,
        "a\n \na\n \na \n#*$%&|<>!",
        make_numbered_text(8),
        make_numbered_text(400_000),
    ]
    result = collect_by_id(evaluate_quality(make_corpus(spark, texts)), *COUNT_COLUMNS)
    assert result == {
        doc_id: reference_quality_counts(text or "")
        for doc_id, text in enumerate(texts)
    }
    assert [result[len(EDGE_CASE_TEXTS) + i][-1] for i in range(4)] == [
        True,
        False,
        False,
        True,
    ]


def test_compression_ratio_rules_reject_texts_that_pass_count_rules(spark):
    template = " ".join(
        f"best cheap offer number {number} today" for number in range(150)
    )
    texts = [template, make_noise_text(300), f"{template} {make_noise_text(300)}", None]
    quality_df = evaluate_quality(make_corpus(spark, texts))
    assert collect_by_id(quality_df, "reason") == {
        0: "repetitive",
        1: "incompressible",
        2: "bad_chunks",
        3: "too_few_words",
    }
    compressed = zstandard.compress(texts[1].encode())
    assert collect_by_id(quality_df, "ratio")[1] == pytest.approx(
        len(compressed) / len(texts[1]), abs=0.001
    )


def test_chunk_counts_match_per_chunk_compression(spark):
    def reference_chunk_counts(data):
        starts = (
            [*range(0, len(data) - 1024, 1024), len(data) - 1024]
            if len(data) >= 1024
            else []
        )
        ratios = [len(compress(data[start : start + 1024])) / 1024 for start in starts]
        return (
            len(ratios),
            sum(ratio < 0.33 for ratio in ratios),
            sum(ratio > 0.75 for ratio in ratios),
        )

    compress = zstandard.ZstdCompressor(write_content_size=False).compress
    rng = random.Random(0)
    parts = [
        make_noise_text(100),
        "é" * 900,
        make_random_text(300, 0),
        make_random_text(40, 1),
    ]
    texts = ["x" * size for size in (0, 1023, 1024, 1025, 2048)]
    texts += ["".join(rng.choices(parts, k=4)) for _ in range(30)]
    counts = collect_by_id(
        evaluate_quality(make_corpus(spark, texts)),
        "n_chunks",
        "n_repetitive_chunks",
        "n_incompressible_chunks",
    )
    assert counts == {
        doc_id: reference_chunk_counts(text.encode())
        for doc_id, text in enumerate(texts)
    }


def test_report_matches_reference_and_keeps_high_quality_documents(spark, medium_dir):
    report_df = queries.quality_verdicts(spark, medium_dir)
    assert collect_by_id(report_df, *COUNT_COLUMNS) == {
        doc_id: reference_quality_counts(text or "")
        for doc_id, text in read_sample_texts(medium_dir).items()
    }
    assert report_df.filter("base_failed AND kept").isEmpty()
    high_quality_df = report_df.join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    ).filter("quality = 1")
    assert (
        high_quality_df.filter("NOT base_failed AND NOT kept").count()
        <= 0.01 * high_quality_df.count()
    )
