"""Write a corpus as bit-packed token files sorted by document ID, and read them back."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcast.llm.batches import (
    SLICE_BYTES,
    Batches,
    to_binary_array,
    select_id_and_text,
    map_batches,
    run_offsets,
    slice_batches,
)
from stationcast.llm.tables import deduplicate_by_key, read_table, stored
from stationcast.llm.token_format import TokenReader, TokenWriter
from stationcast.llm.tokens import (
    DEFAULT_TOKENIZER,
    ID_TYPE,
    encoder_for,
    broadcast_tokenizer,
)
from stationcast.operators.skew import get_cluster_parallelism
from stationcast.sources.files import qualify_path, path_exists

_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    *,
    end_id: int,
    tokenizer: str = DEFAULT_TOKENIZER,
    file_tokens: int = 1 << 27,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write the token IDs to ``folder`` and return the manifest.

    ``folder`` must not exist yet and must be accessible to the executors. Each task writes one range of document
    IDs and rolls over to a new file once the current one reaches ``file_tokens``. ``manifest.parquet`` lists each
    file with its ID range and its ``start`` token offset in the corpus. It is written last and only references files
    from successful task attempts, so a lost executor at worst leaves an orphaned file.

    A null or empty text is encoded as just ``end_id``. Null and duplicate document IDs are handled by
    ``deduplicate_by_key``, and other columns are ignored. Empty input produces only an empty manifest.
    """
    spark = docs.sparkSession
    if path_exists(spark, folder):
        raise FileExistsError(folder)
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer)
    bits = max(encoder_for(tokenizer_bc.value).highest_id(), end_id, 1).bit_length()
    write_partition = partial(
        _write,
        uri=qualify_path(spark, folder),
        tokenizer=tokenizer_bc,
        end_id=end_id,
        bits=bits,
        file_tokens=file_tokens,
    )
    sorted_df = (
        select_id_and_text(deduplicate_by_key(docs))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    files_df = stored(
        map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA), "token-file-list"
    )
    # There is only one row per file, so the unpartitioned window is cheap even for a very large corpus.
    start_offset = F.sum("n_tokens").over(Window.orderBy("first_doc_id")) - F.col(
        "n_tokens"
    )
    files_df.withColumn("start", start_offset).write.parquet(
        f"{folder}/manifest.parquet"
    )
    return read_table(spark, folder, "manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``."""
    manifest_df = read_table(spark, folder, "manifest").select("file", "start")
    files_df = manifest_df.repartition(
        max(manifest_df.count(), get_cluster_parallelism(manifest_df))
    )
    output_schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(
        files_df, partial(_read, uri=qualify_path(spark, folder)), output_schema
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write(
    batches: Batches,
    uri: str,
    tokenizer: Broadcast[str],
    end_id: int,
    bits: int,
    file_tokens: int,
) -> Iterator[dict]:
    (file_system, folder), batch_iter = _resolve_filesystem(uri), iter(
        slice_batches(batches)
    )
    for first_batch in batch_iter:
        file_name = f"{first_batch['doc_id'][0].as_py():020d}-{uuid4().hex}.tokens"
        file_system.create_dir(folder)
        with file_system.open_output_stream(f"{folder}/{file_name}") as stream:
            writer = TokenWriter(stream, bits)
            for batch in chain([first_batch], batch_iter):
                writer.add(
                    batch["doc_id"].to_numpy(),
                    *encoder_for(tokenizer.value).encode(batch["text"], end_id),
                )
                if writer.n_tokens >= file_tokens:
                    break
            doc_ids = writer.finish()
        yield {
            "file": [file_name],
            "first_doc_id": doc_ids[:1],
            "last_doc_id": doc_ids[-1:],
            "n_documents": [len(doc_ids)],
            "n_tokens": [writer.n_tokens],
        }


def _read(batches: Batches, uri: str) -> Iterator[dict]:
    file_system, folder = _resolve_filesystem(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{folder}/{entry['file']}") as stream:
            reader = TokenReader(stream)
            for start_doc, end_doc in pairwise(
                run_offsets(reader.bounds[:-1] * ID_TYPE.itemsize // SLICE_BYTES)
            ):
                offsets = reader.bounds[start_doc : end_doc + 1]
                yield {
                    "doc_id": reader.doc_ids[start_doc:end_doc],
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        reader.tokens(offsets[0], offsets[-1]),
                        ID_TYPE.itemsize * (offsets - offsets[0]),
                    ),
                }
