"""Round-trip tests for tokenization and token files."""

import io
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationcast.llm import queries, tokens
from stationcast.llm.token_files import read_token_files, write_token_files
from stationcast.llm.token_format import (
    TokenReader,
    TokenWriter,
    pack_bits,
    unpack_bits,
)
from stationcast.llm.tokens import encoder_for
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    decode_token_ids,
    reference_token_ids,
    make_random_text,
    read_sample_texts,
)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\u00a0",
        "\u0301",
        "'",
        "s",
        "Σ",
        "1",
        "~",
        "<|endoftext|>",
    ]
)


@pytest.mark.parametrize("tokenizer", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_whole_text_tokenization(tokenizer, texts):
    encoder = encoder_for(
        Path(os.environ["TOKENIZER_DIR"], tokenizer).read_text(encoding="utf-8")
    )
    ids, offsets = encoder.encode(pa.array(texts), 2)
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(text, 2, tokenizer) for text in texts
    ]


def test_token_ids_are_correct_after_word_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "_KNOWN_WORDS", 150)
    encoder = encoder_for(
        Path(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_TOKENIZER).read_text(
            encoding="utf-8"
        )
    )
    for text in (
        make_random_text(num_words, seed)
        for seed, num_words in enumerate((100, 400, 20, 100, 100))
    ):
        assert encoder.encode(pa.array([text]), 2)[0].tolist() == reference_token_ids(
            text, 2
        )


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_contiguous_and_round_trips(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(1 << bits, size=20), (1 << bits) - 1
    ).astype("<u4")
    packed = pack_bits(ids, bits)
    assert packed == sum(
        int(token_id) << i * bits for i, token_id in enumerate(ids)
    ).to_bytes(3 * bits, "little")
    assert unpack_bits(packed, bits).tolist() == [*ids, 0, 0, 0]


def test_range_reads_access_only_required_blocks():
    ids = np.random.default_rng(0).integers(1 << 13, size=20_001).astype("<u4")
    stream = io.BytesIO()
    writer = TokenWriter(stream, 13)
    writer.add(np.array([-3, 4]), ids[:5000], np.array([0, 1, 5000]))
    writer.add(np.array([9]), ids[5000:], np.array([0, 15_001]))
    writer.finish()
    reader = TokenReader(stream)
    assert len(stream.getvalue()) < len(ids) * 13 / 8 + 200
    for start, end in [
        (0, 0),
        (0, 20_001),
        (4095, 4097),
        (20_000, 20_001),
        (20_001, 20_001),
        (4096, 8192),
    ]:
        assert reader.tokens(start, end).tolist() == ids[start:end].tolist()
    assert stream.tell() == 8192 * 13 // 8
    assert reader.document(4).tolist() == ids[1:5000].tolist()
    with pytest.raises(KeyError):
        reader.document(5)
    with pytest.raises(ValueError, match="complete"):
        TokenReader(io.BytesIO(stream.getvalue()[:-1]))
    with pytest.raises(ValueError, match="12 bits"):
        pack_bits(ids, 12)


def test_multiple_files_with_odd_bit_width_round_trip_in_order(spark, tmp_path):
    texts = {
        7 - 3 * i: text
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, make_random_text(1000, 0) * 400, make_random_text(50, 1)]
        )
    }
    output_dir = str(tmp_path / "with space")
    manifest = write_token_files(
        make_corpus(spark, texts), output_dir, end_id=70_000, file_tokens=100
    ).collect()
    with open(f"{output_dir}/{manifest[0].file}", "rb") as stream:
        assert len(manifest) > 1 and TokenReader(stream).bits == 17
    expected_start = 0
    for doc_id, (start, n_tokens, ids) in sorted(
        collect_by_id(
            read_token_files(spark, output_dir), "start", "n_tokens", "ids"
        ).items()
    ):
        assert start == expected_start and decode_token_ids(ids) == reference_token_ids(
            texts.pop(doc_id), 70_000
        )
        expected_start += n_tokens
    assert not texts
    with pytest.raises(FileExistsError):
        write_token_files(make_corpus(spark, ["again"]), output_dir, end_id=2)


def test_report_matches_reference_tokenizer(spark, medium_dir):
    expected, start = {}, 0
    for doc_id, text in sorted(read_sample_texts(medium_dir).items()):
        ids = np.array(reference_token_ids(text, 2), "<u4")
        expected[doc_id], start = (start, len(ids), zlib.crc32(ids)), start + len(ids)
    assert (
        collect_by_id(
            queries.token_round_trip(spark, medium_dir),
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )
