"""Tests for sequence packing, using a reference that places one chunk at a time and exact round trips."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationcast.llm import queries
from stationcast.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    plan_packing,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    decode_token_ids,
    reference_token_ids,
    make_random_text,
    read_sample_texts,
)

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary"


def compute_packing_stats(histogram):
    plan = list(plan_packing(histogram, 2048))
    num_sequences = max(
        placement.first_sequence
        + (placement.end_rank - placement.first_rank) // placement.per_sequence
        for placement in plan
    )
    return sum(length * count for length, count in histogram.items()) / (
        2048 * num_sequences
    ), len(plan)


@given(
    st.dictionaries(st.integers(1, 24), st.integers(1, 30)),
    st.sampled_from([0, 0.75, 1]),
)
def test_plan_matches_chunk_by_chunk_packing(histogram, min_fill):
    pack_sizes = []
    pending = sorted(Counter(histogram).elements())
    total_tokens = sum(pending)
    while pending:
        length, free_space = pending.pop(), 24 - min(pack_sizes, default=24)
        if length > free_space and (
            24 * len(pack_sizes) < total_tokens
            or min_fill * 24 * (len(pack_sizes) + 1) <= total_tokens
        ):
            pack_sizes.append(length)
        else:
            pack_sizes[pack_sizes.index(24 - free_space)] += min(length, free_space)
            pending = (
                sorted([*pending, length - free_space])
                if length > free_space
                else pending
            )

    tokens_by_sequence = Counter()
    tokens_by_chunk = Counter()
    for placement in plan_packing(histogram, 24, min_fill):
        for rank in range(placement.first_rank, placement.end_rank):
            sequence_offset, position = divmod(
                rank - placement.first_rank, placement.per_sequence
            )
            assert (
                tokens_by_chunk[placement.length, rank] == placement.skipped
                and placement.taken > 0
            )
            assert (
                tokens_by_sequence[placement.first_sequence + sequence_offset]
                == placement.filled + position * placement.taken
            )
            tokens_by_chunk[placement.length, rank] += placement.taken
            tokens_by_sequence[
                placement.first_sequence + sequence_offset
            ] += placement.taken
    assert tokens_by_chunk == {
        (length, rank): length
        for length, count in histogram.items()
        for rank in range(count)
    }
    assert sorted(tokens_by_sequence.values()) == sorted(pack_sizes) and set(
        tokens_by_sequence
    ) == set(range(len(pack_sizes)))


@pytest.mark.parametrize(
    "lengths", [[1100], range(1025, 1401), range(600, 2048), range(1, 2049)]
)
def test_splits_poorly_fitting_chunks_to_fill_sequences(lengths):
    fill_ratio, num_placements = compute_packing_stats(
        {length: 10**9 + length**2 for length in lengths}
    )
    assert fill_ratio >= 0.995 and num_placements < 20 * len(lengths)


def test_plan_size_does_not_grow_with_corpus_size():
    assert len(list(plan_packing({300: 10**12, 100: 10**11, 7: 10**9}, 2048))) < 50
    with pytest.raises(ValueError, match="from 1 to 8"):
        list(plan_packing({9: 1}, 8))


def test_packed_sequences_round_trip_all_documents(spark, no_broadcast):
    varied_texts = [
        make_random_text(num_words, num_words) for num_words in (*range(60), 20_000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *varied_texts,
        "a " * 63,
        "a " * 64,
        *[make_random_text(5, 1)] * 200,
    ]
    packed_df = pack_chunks(
        tokenize_and_chunk(make_corpus(spark, texts), end_id=1, capacity=64),
        capacity=64,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=7, capacity=64).collect()
    }
    reconstructed = defaultdict(list)
    for chunk in packed_df.orderBy("doc_id", "start").collect():
        reconstructed[chunk.doc_id] += decode_token_ids(
            sequences[chunk.sequence_id].ids
        )[chunk.offset : chunk.offset + chunk.length]
    assert reconstructed == {
        doc_id: reference_token_ids(text, 1) for doc_id, text in enumerate(texts)
    }
    for row in sequences.values():
        num_tokens = sum(row.lengths)
        assert decode_token_ids(row.ids)[num_tokens:] == (
            [] if num_tokens.bit_count() == 1 else [7] * (64 - num_tokens)
        )


def test_split_chunks_preserve_token_ids_and_extra_columns(spark):
    ids_by_doc = {
        doc_id: np.arange(1100, dtype="<u4") + doc_id for doc_id in range(300)
    }
    rows = [
        (doc_id, 0, 1100, token_ids.tobytes())
        for doc_id, token_ids in ids_by_doc.items()
    ]
    chunks_df = spark.createDataFrame(
        [*rows, rows[0], (1, 0, None, None), (2, 0, 0, b"")], PIECE_SCHEMA
    )
    extra_columns = [
        "filled",
        "before",
        "a.b",
        "rank",
        "group",
        "piece",
        "taken",
        "bucket",
    ]
    packed_df = pack_chunks(
        chunks_df.withColumns(
            dict.fromkeys([*extra_columns, "OFFSET", "sequence_id"], F.lit("mine"))
        )
    )
    assert packed_df.columns == [
        *chunks_df.columns,
        *extra_columns,
        "sequence_id",
        "offset",
    ]
    rows, coverage = packed_df.collect(), Counter()
    for row in rows:
        assert {row[name] for name in extra_columns} == {"mine"}
        assert (
            decode_token_ids(row.ids)
            == ids_by_doc[row.doc_id][row.start : row.start + row.length].tolist()
        )
        coverage.update(
            (row.doc_id, position)
            for position in range(row.start, row.start + row.length)
        )
    assert coverage == {
        (doc_id, position): 1 + (doc_id == 0)
        for doc_id in ids_by_doc
        for position in range(1100)
    }
    assert coverage.total() > 0.99 * 2048 * len({row.sequence_id for row in rows})
    assert pack_chunks(chunks_df.limit(0)).collect() == []


def test_pads_sequence_unless_length_is_power_of_two(spark):
    def make_chunk_row(doc_id, token_ids, sequence_id, offset):
        return (
            doc_id,
            0,
            len(token_ids),
            np.array(token_ids, "<u4").tobytes(),
            sequence_id,
            offset,
            "mine",
        )

    rows = [
        make_chunk_row(2, [3], 0, 3),
        *[make_chunk_row(1, [4, 5, 6], 0, 0)] * 2,
        make_chunk_row(3, [1, 2, 3], 1, 0),
        make_chunk_row(4, [1], None, 0),
    ]
    packed_df = spark.createDataFrame(
        rows, f"{PIECE_SCHEMA}, sequence_id long, offset long, pieces string"
    )
    sequences = sorted(assemble_sequences(packed_df, pad_id=9, capacity=6).collect())
    assert [(row.doc_ids, decode_token_ids(row.ids)) for row in sequences] == [
        ([1, 2], [4, 5, 6, 3]),
        ([3], [1, 2, 3, 9, 9, 9]),
    ]
    assert assemble_sequences(packed_df.limit(0), pad_id=9).collect() == []


def test_report_packs_each_token_once_with_little_padding(spark, medium_dir):
    ids_by_doc = {
        doc_id: np.array(reference_token_ids(text, 1), "<u4")
        for doc_id, text in read_sample_texts(medium_dir).items()
    }
    chunks = queries.packed_pieces(spark, medium_dir).collect()
    tokens_by_doc = Counter()
    tokens_by_sequence = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.doc_tokens) == (
            tokens_by_doc[chunk.doc_id],
            len(ids_by_doc[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        tokens_by_doc[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == tokens_by_sequence[chunk.sequence_id]
        tokens_by_sequence[chunk.sequence_id] += chunk.length
    assert tokens_by_doc == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(
        tokens_by_sequence.values()
    ) <= 2048 and tokens_by_sequence.total() > 0.99 * 2048 * len(tokens_by_sequence)
