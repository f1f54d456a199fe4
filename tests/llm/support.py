"""Test helpers for building small corpora. All of the text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Mapping, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two WORDS",
    "two\u00a0words\u2003only\x1c\x85",
    "ÉCOLE école İstanbul ΟΔΟΣ straße e\u0301 \u0301x 한국어 🙂🙂 \x00 <|endoftext|> it's",
]


def make_random_text(num_words: int, seed: int) -> str:
    """Generate random words. Texts with different seeds share no long word sequence."""
    rng = random.Random(seed)
    syllables = "ba be di do fu ga ki lo mé nu pa re si tö vu za".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_corpus(
    spark: SparkSession, texts: Sequence[str | None] | Mapping[int, str | None]
) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs start at 0 unless ``texts`` is keyed by ID."""
    texts_by_id = texts if isinstance(texts, Mapping) else dict(enumerate(texts))
    columns = {
        "doc_id": pa.array(texts_by_id, pa.int64()),
        "text": pa.array(texts_by_id.values(), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def embeddings(
    rows: Sequence[tuple], element_type: pa.DataType = pa.float32()
) -> pa.Table:
    """Build an Arrow table from ``(vec_id, embedding, label)`` tuples."""
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(element_type), "label": pa.int32()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_data_folder(data_dir: Path, **tables: pa.Table) -> str:
    """Write a report's input tables as Parquet files and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_sample_texts(data_dir: str) -> dict[int, str | None]:
    """Read the document texts in ``data_dir``, keyed by ``doc_id``."""
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to one column's value, or to a tuple for several columns. Assert that IDs are unique."""
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {
        row["doc_id"]: (
            row[columns[0]] if len(columns) == 1 else tuple(map(row.get, columns))
        )
        for row in rows
    }


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(
    text: str | None, end_id: int, tokenizer: str = "word_bpe_49k.json"
) -> list[int]:
    """Encode the full text directly with the ``tokenizers`` library and append ``end_id``."""
    return [
        *_tokenizer(tokenizer).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def decode_token_ids(data: bytes) -> list[int]:
    """Decode a binary column value into token IDs (little-endian uint32)."""
    return np.frombuffer(data, "<u4").tolist()
