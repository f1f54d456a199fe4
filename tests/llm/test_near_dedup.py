"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stationcast.llm import components, near_dedup, queries
from stationcast.llm.components import connected_components
from stationcast.llm.near_dedup import drop_near_copies, group_near_duplicates
from stationcast.llm.queries_sql import NEAR_DUPLICATES_SQL
from stationcast.llm.shingles import MinHashConfig, parity, find_candidate_pairs
from tests.duck import assert_matches_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_random_text,
    read_sample_texts,
)


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[endpoint] for endpoint in edge)
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def reference_near_dedup(texts, settings):
    shingle_sets = []
    shingle_size = settings.shingle_words
    for text in texts:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, 1))
            }
            if words
            else set()
        )
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= settings.min_percent * len(left | right)
    ]
    return {
        node: (len(shingle_sets[node]), root, node == root)
        for node, root in find_component_roots(range(len(texts)), edges).items()
    }


def make_variant(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["xa", "xo", f"x{seed}"])
    return " ".join(words)


def collect_duplicate_groups(spark, texts, settings):
    return collect_by_id(
        group_near_duplicates(make_corpus(spark, texts), settings),
        "n_shingles",
        "component_id",
        "kept",
    )


@pytest.mark.parametrize("block_shingles", [1 << 18, 1500])
def test_large_clusters_near_threshold_match_reference_for_any_block_size(
    spark, no_broadcast, block_shingles
):
    chain = [make_random_text(120, 0)]
    for seed in range(60):
        chain.append(make_variant(chain[-1], 2, seed))
    variants = [
        make_variant(make_random_text(100, 1), 1 + seed % 3, seed)
        for seed in range(200)
    ]
    shared_prefix_texts = [
        f"{make_random_text(60, 2)} {make_random_text(2 + seed % 12, 1000 + seed)}"
        for seed in range(100)
    ]
    texts = [
        *chain,
        *variants,
        *shared_prefix_texts,
        *[make_random_text(30, 3)] * 100,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two\nwords",
    ]
    random.Random(0).shuffle(texts)
    settings = MinHashConfig(
        shingle_words=3, min_percent=85, block_shingles=block_shingles
    )
    assert collect_duplicate_groups(spark, texts, settings) == reference_near_dedup(
        texts, settings
    )


def test_shared_passage_causes_no_unrelated_comparisons_or_missed_pairs(
    spark, monkeypatch
):
    def make_text_with_suffix(suffix_words, suffix_id):
        return " ".join(
            [
                *(f"w{i}" for i in range(62)),
                *(f"own{suffix_id}x{i}" for i in range(suffix_words)),
            ]
        )

    # The first pair shares 68 of 80 shingles, exactly the Jaccard threshold; the second pair shares 67.
    boundary_texts = [
        make_text_with_suffix(suffix_words, suffix_id)
        for suffix_words, suffix_id in ((20, 0), (8, 0), (20, 1), (7, 1))
    ]
    texts = [
        *boundary_texts,
        *(make_text_with_suffix(20, suffix_id) for suffix_id in range(2, 400)),
    ]
    compared_ids = set()
    first_pass = near_dedup._likeliest_tiles
    second_pass = near_dedup._remaining_tiles

    def spy_second_pass(*args):
        routes_df = second_pass(*args)
        compared_ids.update(row.doc_id for row in routes_df.collect())
        return routes_df

    monkeypatch.setattr(
        near_dedup, "_likeliest_tiles", lambda *args: first_pass(*args).limit(0)
    )
    monkeypatch.setattr(near_dedup, "_remaining_tiles", spy_second_pass)
    settings = MinHashConfig(shingle_words=3, min_percent=85, crowd=0)
    expected = reference_near_dedup(texts, settings)
    assert collect_duplicate_groups(spark, texts, settings) == expected and expected[
        1
    ] == (68, 0, False)
    assert {0, 1} <= compared_ids <= {0, 1, 3}


def test_templated_documents_are_pruned_before_text_shuffle(spark, monkeypatch):
    rng = random.Random(3)
    template = [f"w{i}" for i in range(450)]

    def fill_template(words, num_slots):
        return [
            (
                f"choice{rng.randrange(8)}"
                if i % 15 == 7 and i < 15 * num_slots
                else words[i]
            )
            for i in range(450)
        ]

    forms = [fill_template(template, 30) for _ in range(600)]
    texts = [
        *map(" ".join, forms),
        *(" ".join(fill_template(form, 14)) for form in forms[:40]),
    ]
    route_dfs = []
    first_pass = near_dedup._likeliest_tiles
    second_pass = near_dedup._remaining_tiles

    def spy_second_pass(*args):
        route_dfs.append(second_pass(*args))
        return route_dfs[0]

    monkeypatch.setattr(
        near_dedup, "_likeliest_tiles", lambda *args: first_pass(*args).limit(0)
    )
    monkeypatch.setattr(near_dedup, "_remaining_tiles", spy_second_pass)
    settings = MinHashConfig(
        shingle_words=3, min_percent=85, block_shingles=20_000, shelf_blocks=4
    )
    expected = reference_near_dedup(texts, settings)
    assert (
        collect_duplicate_groups(spark, texts, settings) == expected
        and 10 < sum(not kept for *_, kept in expected.values()) < 35
    )
    assert route_dfs[0].count() <= 2 * 40


@given(
    st.lists(st.sets(st.integers(0, 70), min_size=1), min_size=1, max_size=6),
    st.integers(1, 100),
)
def test_parity_filter_has_no_false_negatives_across_widths(extra_sets, min_percent):
    hashes = np.random.RandomState(0).randint(0, 1 << 64, 300, np.uint64)
    shingle_sets = [
        extra | {*range(100, 100 + num_shared)}
        for extra in extra_sets
        for num_shared in (0, 25, 60, 120)
    ]
    parities = pa.array([parity(hashes[list(shingles)]) for shingles in shingle_sets])
    indices = np.arange(len(shingle_sets))
    candidate_batches = find_candidate_pairs(
        parities, np.array([*map(len, shingle_sets)]), indices, indices, min_percent
    )
    expected_pairs = {
        (a, b)
        for a in indices
        for b in indices
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= min_percent * len(shingle_sets[a] | shingle_sets[b])
    }
    assert expected_pairs <= {
        pair for batch in candidate_batches for pair in zip(*batch)
    }


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{number}" for number in range(104)]
    prefix = make_random_text(100_000, 0)
    suffixes = [make_random_text(30_000, 1), make_random_text(30_000, 2), "the end"]
    texts = [
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
        *(f"{prefix} {suffix}" for suffix in suffixes),
        prefix,
    ]
    assert sorted(
        collect_by_id(drop_near_copies(make_corpus(spark, texts)), "doc_id")
    ) == [0, 2, 3, 4, 5]


def test_minhash_signatures_estimate_jaccard_similarity():
    settings = MinHashConfig(shingle_words=1, bands=400)
    words = [f"w{number}" for number in range(2000)]
    texts = pa.array([" ".join(words[:1500]), " ".join(words[500:])])
    first, second = settings.signatures(settings.shingle_sets(texts))
    assert (first == second).mean() == pytest.approx(0.5, abs=0.04)


@pytest.mark.parametrize("hub_edges", [256, 3])
def test_connected_components_handles_shuffled_path_hubs_and_degenerate_edges(
    spark, no_broadcast, monkeypatch, hub_edges
):
    monkeypatch.setattr(components, "_HUB_EDGES", hub_edges)
    path = random.Random(1).sample(range(-20, 44), 64)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(100, 400)),
        (70, 70),
        (80, 81),
        (81, 80),
    ]
    edges += [(hub, leaf) for hub in (1300, 1301) for leaf in range(1000, 1700)]
    edges += [
        tuple(random.Random(seed).choices(range(2000, 2600), k=2))
        for seed in range(500)
    ]
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        spark.createDataFrame([*edges, (None, 90), (None, None)], "a long, b long")
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_report_matches_reference_and_sql(spark, medium_dir):
    report_df, (doc_ids, texts) = queries.near_duplicates(spark, medium_dir), zip(
        *sorted(read_sample_texts(medium_dir).items())
    )
    expected_by_index = reference_near_dedup(
        texts, MinHashConfig(shingle_words=3, min_percent=85)
    )
    expected = {
        doc_ids[index]: (n_shingles, doc_ids[root], kept)
        for index, (n_shingles, root, kept) in expected_by_index.items()
    }
    assert collect_by_id(report_df, "n_shingles", "component_id", "kept") == expected
    assert assert_matches_sql(report_df, medium_dir, NEAR_DUPLICATES_SQL) > 0
