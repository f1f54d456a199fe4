"""Tests for suffix sorting and substring deduplication, checked against a naive suffix sort and a sliding-window reference."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationcast.llm import queries
from stationcast.llm.substring_dedup import remove_repeated_substrings
from stationcast.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, sorted_suffix_buckets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_random_text,
    read_sample_texts,
)


def reference_substring_dedup(texts, window):
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removed_mask)
        ]
        result[doc_id] = (
            len(data),
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removed_mask) if not is_removed
            ),
        )
    return result


def removed(spark, texts, **options):
    return collect_by_id(
        remove_repeated_substrings(make_corpus(spark, texts), **options),
        "n_bytes",
        "removed",
        "kept",
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"\0", b"a", b"ab", b"\xff\0", b"abc"]),
            st.integers(1, 150),
        ),
        max_size=8,
    )
)
def test_concatenated_buckets_equal_suffix_array(parts):
    data = b"".join(pattern * repeats for pattern, repeats in parts) * 2
    buckets = sorted_suffix_buckets(
        np.frombuffer(data, np.uint8), np.arange(len(data)), bucket_size=50
    )
    assert [start for bucket in buckets for start in bucket] == sorted(
        range(len(data)), key=lambda i: data[i:]
    )


def test_duplicate_requires_full_window_within_one_document(spark):
    line = "".join(chr(33 + i) for i in range(90)) + "ééééé"
    texts = {
        5: f"  {line} ",
        3: line,
        6: line[1:],
        7: line[:50],
        8: line[50:],
        9: "z" * 101,
    }
    result = removed(spark, texts)
    assert result.pop(5) == (103, [{"start": 2, "end": 102}], b"   ")
    assert result.pop(9) == (101, [{"start": 1, "end": 101}], b"z")
    assert all(
        kept == texts[doc_id].encode() for doc_id, (_, _, kept) in result.items()
    )


@pytest.mark.parametrize(("window", "crowd"), [(100, 1024), (100, 2), (12, 5)])
def test_overlapping_periodic_and_shared_substrings_match_reference(
    spark, no_broadcast, window, crowd
):
    rng = random.Random(window)
    fragments = [
        *(make_random_text(num_words, num_words) for num_words in range(5, 40)),
        "ab" * 400,
        "\0" * 150,
        "🙂" * 30,
    ]
    mixed_texts = [
        "".join(
            fragment[rng.randrange(9) :] for fragment in rng.choices(fragments, k=5)
        )
        for _ in range(300)
    ]
    two_letter_texts = ["".join(rng.choices("ab", k=3000)) for _ in range(5)]
    long_text = make_random_text(400_000, 1)
    contents = [
        *mixed_texts,
        *mixed_texts[:50],
        *two_letter_texts,
        *EDGE_CASE_TEXTS,
        long_text + long_text[:999],
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(contents)), contents))
    assert removed(
        spark, texts, window=window, crowd=crowd
    ) == reference_substring_dedup(texts, window)


def test_report_matches_reference(spark, medium_dir):
    expected = {
        doc_id: (
            n_bytes,
            n_bytes - len(kept),
            len(spans),
            hashlib.sha256(kept).hexdigest(),
        )
        for doc_id, (n_bytes, spans, kept) in reference_substring_dedup(
            read_sample_texts(medium_dir), 100
        ).items()
    }
    report_df = queries.substring_dedup(spark, medium_dir)
    assert (
        collect_by_id(report_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
