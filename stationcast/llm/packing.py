"""Pack documents into training sequences using shortest-pack-first histogram packing.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). This implementation also caps the
number of packs at what the tokens can fill, and splits any chunk that no longer fits once the cap is reached.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    select_id_and_text,
    map_slices,
    ranges,
)
from stationcast.llm.tables import quoted_columns, deduplicate_by_key, stored
from stationcast.llm.tokens import (
    DEFAULT_TOKENIZER,
    ID_TYPE,
    encoder_for,
    broadcast_tokenizer,
)

SEQUENCE_TOKENS = 2048
MIN_FILL_RATIO = 0.995
# Number of hash groups, and of subgroups per group, used to rank chunks of the same length.
_RANK_GROUPS = 256


class Placement(NamedTuple):
    """Assignment of the chunks of one ``length`` with ranks in ``[first_rank, end_rank)`` to consecutive sequences.

    Each chunk contributes ``taken`` tokens, starting at offset ``skipped``. Each sequence, starting at
    ``first_sequence``, already contains ``filled`` tokens and receives ``per_sequence`` chunks.
    """

    length: int
    first_rank: int
    end_rank: int
    skipped: int
    taken: int
    first_sequence: int
    filled: int
    per_sequence: int


def tokenize_and_chunk(
    docs: DataFrame,
    *,
    end_id: int,
    tokenizer: str = DEFAULT_TOKENIZER,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into chunks of ``capacity`` tokens plus a remainder.

    Each chunk has a ``doc_id``, its ``start`` offset in the document, its ``length``, the document's token count
    (``doc_tokens``) and its token ``ids``. A null or empty text yields one chunk containing only ``end_id``. Each text
    must fit in task memory, at tens of bytes per input byte. Null and duplicate ids are handled by
    ``deduplicate_by_key``, and other columns are ignored.
    """
    chunk_fn = partial(
        _chunk_batch,
        tokenizer=broadcast_tokenizer(docs.sparkSession, tokenizer),
        end_id=end_id,
        capacity=capacity,
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_slices(select_id_and_text(deduplicate_by_key(docs)), chunk_fn, schema)


def pack_chunks(
    chunks: DataFrame,
    *,
    capacity: int = SEQUENCE_TOKENS,
    min_fill: float = MIN_FILL_RATIO,
) -> DataFrame:
    """Assign each chunk from ``tokenize_and_chunk`` a zero-based ``sequence_id`` and an ``offset`` in that sequence.

    Chunks are only split if the fill ratio would otherwise drop below ``min_fill``. A split chunk becomes several
    rows, each with its own ``start``, ``length`` and ``ids``. All other columns are preserved, whatever their names.
    Duplicate chunks are each placed, chunks without a positive length are dropped, and empty input gives empty output.

    Only the length histogram (at most ``capacity`` rows) is collected to the driver, and the size of the broadcast
    plan also depends on ``capacity`` rather than on the corpus. Chunks of equal length are ranked by hash, so the
    result is independent of partitioning.
    """
    valid = chunks.drop("sequence_id", "offset").filter("length > 0")
    chunks = stored(
        valid.select(
            "doc_id", "start", "length", F.struct(*quoted_columns(valid)).alias("piece")
        ),
        "pieces",
    )
    plan = plan_packing(
        dict(chunks.groupBy("length").count().collect()), capacity, min_fill
    )
    chunk = (
        F.col("piece")
        .withField("start", F.expr("start + skipped"))
        .withField("length", F.col("taken"))
    )
    if ("ids", "binary") in valid.dtypes:
        byte_offset, byte_length = (
            (ID_TYPE.itemsize * F.col(name)).cast("int")
            for name in ("skipped", "taken")
        )
        chunk = chunk.withField(
            "ids", F.substring("piece.ids", byte_offset + 1, byte_length)
        )
    return (
        _join_plan(_rank_by_length(chunks), plan)
        .withColumn("piece", chunk)
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "filled + (rank - first_rank) % per_sequence * taken AS offset",
        )
    )


def assemble_sequences(
    packed: DataFrame, *, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and, for attention masks, chunk ``doc_ids`` and ``lengths``.

    ``ids`` is padded to ``capacity`` unless the token count is a power of two. Chunks are deduplicated, and those with
    a null ``sequence_id`` or ``ids`` are dropped. Other columns are ignored, and empty input gives empty output.
    """
    chunks = packed.select("sequence_id", "offset", "doc_id", "length", "ids").dropna(
        subset=["sequence_id", "ids"]
    )
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    by_sequence = chunks.repartition("sequence_id").distinct().groupBy("sequence_id")
    padded_length = F.when(
        F.bit_count(F.sum("length")) == 1, F.sum("length")
    ).otherwise(capacity)
    sequences = by_sequence.agg(
        sorted_chunks, (ID_TYPE.itemsize * padded_length).cast("int").alias("bytes")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded_ids = F.call_function(
        "rpad", concatenated_ids, F.col("bytes"), F.lit(ID_TYPE.type(pad_id).tobytes())
    )
    columns = {
        "doc_ids": F.col("pieces.doc_id"),
        "lengths": F.col("pieces.length"),
        "ids": padded_ids,
    }
    return sequences.withColumns(columns).drop("pieces", "bytes")


def plan_packing(
    histogram: Mapping[int, int], capacity: int, min_fill: float = MIN_FILL_RATIO
) -> Iterator[Placement]:
    """Place chunks, longest first, into the emptiest packs that have room, opening new packs as needed.

    Once another pack would drop the fill ratio below ``min_fill``, chunks that do not fit are split to fill the
    emptiest packs and their remainders are requeued. ``min_fill=0`` disables splitting. Packs with the same pattern of
    lengths are processed in bulk, as are chunks queued together, so the cost does not grow with their number.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Pieces must have from 1 to {capacity} tokens.")
    total_tokens = sum(length * count for length, count in histogram.items())
    max_sequences = max(
        -(-total_tokens // capacity), int(total_tokens / max(capacity * min_fill, 1))
    )
    chunk_heap = [(-length, 0, 0, count) for length, count in histogram.items()]
    heapify(chunk_heap)
    pack_heap: list[tuple[int, int, int]] = []
    n_sequences = 0
    while chunk_heap:
        priority, skipped, rank, n_pending = heappop(chunk_heap)
        remaining_tokens = -priority
        if n_sequences == max_sequences or (
            pack_heap and pack_heap[0][0] + remaining_tokens <= capacity
        ):
            filled, first_sequence, n_available = heappop(pack_heap)
            n_packs = min(n_available, n_pending)
            per_sequence = 1
            if n_packs < n_available:
                heappush(
                    pack_heap, (filled, first_sequence + n_packs, n_available - n_packs)
                )
        else:
            per_sequence = min(capacity // remaining_tokens, n_pending)
            filled = 0
            first_sequence = n_sequences
            n_packs = min(n_pending // per_sequence, max_sequences - n_sequences)
            n_sequences += n_packs
        taken = min(remaining_tokens, capacity - filled)
        n_placed = n_packs * per_sequence
        yield Placement(
            skipped + remaining_tokens,
            rank,
            rank + n_placed,
            skipped,
            taken,
            first_sequence,
            filled,
            per_sequence,
        )
        heappush(pack_heap, (filled + per_sequence * taken, first_sequence, n_packs))
        if n_placed < n_pending:
            heappush(
                chunk_heap, (priority, skipped, rank + n_placed, n_pending - n_placed)
            )
        if taken < remaining_tokens:
            heappush(
                chunk_heap, (taken - remaining_tokens, skipped + taken, rank, n_placed)
            )


def _join_plan(ranked: DataFrame, plan: Iterator[Placement]) -> DataFrame:
    """Join each chunk to its placements with a bucketed range join on rank.

    The ranks of each length are split into as many buckets as it has placements, so a chunk is compared with only a
    few of them.
    """
    columns = np.array(list(plan), np.int64).reshape(-1, len(Placement._fields)).T
    lengths, first_ranks, end_ranks = columns[:3]
    strides = np.ones(lengths.max(initial=0) + 1, np.int64)
    np.maximum.at(strides, lengths, end_ranks // np.bincount(lengths)[lengths] + 1)
    first_buckets = first_ranks // strides[lengths]
    counts = (end_ranks - 1) // strides[lengths] - first_buckets + 1
    table = pa.table(
        [*columns.repeat(counts, axis=1), ranges(first_buckets, counts)],
        [*Placement._fields, "bucket"],
    )
    placements = F.broadcast(ranked.sparkSession.createDataFrame(table))
    bucketed = ranked.withColumn(
        "bucket", F.expr(f"rank DIV array({', '.join(map(str, strides))})[length]")
    )
    return bucketed.join(placements, ["length", "bucket"]).filter(
        "rank >= first_rank AND rank < end_rank"
    )


def _rank_by_length(chunks: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length, without shuffling all chunks of a common length to one task."""
    salt_cols = {
        name: F.pmod(F.xxhash64("doc_id", "start", F.lit(name)), _RANK_GROUPS)
        for name in ("group", "subgroup")
    }
    salted = chunks.withColumns(salt_cols)

    def count_preceding(order_by: str, *partition_by: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        ) - F.col("count")

    groups = (
        salted.groupBy("length", "group")
        .count()
        .withColumn("before", count_preceding("group", "length"))
    )
    subgroups = (
        salted.groupBy("length", *salt_cols)
        .count()
        .join(groups.drop("count"), ["length", "group"])
    )
    offsets = subgroups.withColumn(
        "before", F.col("before") + count_preceding("subgroup", "length", "group")
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy("length", *salt_cols).orderBy("doc_id", "start")
        )
        - 1
    )
    return salted.join(offsets.drop("count"), ["length", *salt_cols]).withColumn(
        "rank", F.col("before") + local_rank
    )


def _chunk_batch(
    rows: pa.RecordBatch, tokenizer: Broadcast[str], end_id: int, capacity: int
) -> dict:
    token_ids, offsets = encoder_for(tokenizer.value).encode(rows["text"], end_id)
    doc_tokens = np.diff(offsets)
    n_chunks = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(rows)), n_chunks)
    starts = capacity * ranges(np.zeros_like(n_chunks), n_chunks)
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    return {
        "doc_id": rows["doc_id"].take(doc_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[doc_indices],
        "ids": to_binary_array(
            token_ids, ID_TYPE.itemsize * lengths_to_offsets(lengths)
        ),
    }
