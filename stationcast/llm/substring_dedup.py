"""Exact substring deduplication: use suffix arrays to remove long byte strings that occur earlier in the corpus.

Only suffixes that share a full window need to be compared, so the suffix array is built in independent partitions:

1. Every window is keyed by its anchor (see ``anchors``). A window whose anchor occurs only once cannot be a duplicate
   and is filtered out.
2. The text spans of the remaining runs are deduplicated and shuffled by anchor. Runs of a skewed anchor are split into
   single windows keyed by a hash of their content, which bounds the amount of text per key.
3. Each task sorts the suffixes of about two megabytes at a time with ``suffix_sort``. Among adjacent suffixes that
   share a full window, the earliest is the first occurrence. Every other candidate window is a duplicate.

Hashes are used only for partitioning. Duplicates are identified by comparing the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from stationcast.llm.anchors import AnchorRuns, find_anchor_runs
from stationcast.llm.batches import (
    SLICE_BYTES,
    Batches,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    select_id_and_text,
    map_batches,
    map_slices,
    ranges,
    run_offsets,
    to_utf8_bytes,
    rebatch_whole_groups,
)
from stationcast.llm.groups import with_group_totals
from stationcast.llm.suffix_sort import (
    BUCKET_KEY_BYTES,
    sorted_suffix_buckets,
    strings_at,
)
from stationcast.llm.tables import deduplicate_by_key, stored


def remove_repeated_substrings(
    docs_df: DataFrame, *, window: int = 100, crowd: int = 1024
) -> DataFrame:
    """Return each document's ``n_bytes``, ``removed`` spans (``start`` and ``end``) and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``window`` bytes that also starts earlier, either
    in a document with a smaller id or at a lower offset in the same document. Substrings never cross documents, may
    overlap, and are matched against the original input. Spans are maximal and may end inside a multi-byte character,
    so ``kept`` is binary. Anchors with more than ``crowd`` runs are split to limit skew, without affecting the result.

    Null text is treated as empty, and text shorter than the window is unchanged. Null and duplicate ids are handled by
    ``deduplicate_by_key``, and other columns are ignored.
    """
    if window < BUCKET_KEY_BYTES:
        raise ValueError(f"The window must have at least {BUCKET_KEY_BYTES} bytes.")
    texts_df = select_id_and_text(deduplicate_by_key(docs_df))
    with_runs_df = texts_df.join(
        _find_candidate_runs(texts_df, window, crowd), "doc_id", "left"
    )

    span_schema = "anchor int, doc_id long, start long, text binary"
    spans_df = map_batches(
        with_runs_df.filter("runs IS NOT NULL"),
        partial(_extract_spans, window=window),
        span_schema,
    )
    partitioned_df = spans_df.repartition("anchor").sortWithinPartitions("anchor")
    first_occurrences_df = map_batches(
        partitioned_df,
        partial(_find_first_occurrences, window=window),
        "doc_id long, start long, windows long",
    )
    first_occurrences_by_doc_df = first_occurrences_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows")).alias("firsts")
    )

    output_schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_slices(
        with_runs_df.join(first_occurrences_by_doc_df, "doc_id", "left"),
        partial(_remove_duplicate_spans, window=window),
        output_schema,
    )


def _find_candidate_runs(texts_df: DataFrame, window: int, crowd: int) -> DataFrame:
    """Return, per document, the ``runs`` whose anchor occurs more than once in the corpus."""
    run_schema = "anchor long, doc_id long, start int, windows int, recurs boolean, follows boolean"
    runs_df = map_batches(texts_df, partial(_find_runs, window=window), run_schema)
    # A run whose anchor appeared earlier in its batch is already a candidate, so salt it by doc_id to avoid skew.
    anchor_count = F.count("*").over(
        Window.partitionBy("anchor", F.when(F.col("follows"), F.col("doc_id")))
    )
    candidates_df = runs_df.withColumn("company", anchor_count).filter(
        "recurs OR company > 1"
    )
    # From here on anchors are only partition keys, so occasional 32-bit hash collisions are harmless.
    candidates_df = stored(
        candidates_df.select(
            F.hash("anchor").alias("anchor"), "doc_id", "start", "windows"
        ),
        "suspect-runs",
    )
    is_skewed = (F.count("*") > crowd).alias("crowded")
    flagged_df = with_group_totals(
        candidates_df,
        "anchor",
        is_skewed,
        spread_by="doc_id",
        having="crowded",
        how="left",
    )
    collected_runs = F.collect_list(
        F.struct(
            "start", "windows", "anchor", F.col("crowded").isNotNull().alias("crowded")
        )
    )
    return stored(
        flagged_df.groupBy("doc_id").agg(F.sort_array(collected_runs).alias("runs")),
        "runs-by-document",
    )


def _find_runs(batches: Batches, window: int) -> Iterator[dict]:
    for batch in batches:
        if chunks := list(find_anchor_runs(*flatten_bytes(batch["text"]), window)):
            runs = AnchorRuns(*map(np.concatenate, zip(*chunks)))
            _, first_indices, inverse, counts = np.unique(
                runs.anchor, return_index=True, return_inverse=True, return_counts=True
            )
            yield {
                "anchor": runs.anchor,
                "doc_id": batch["doc_id"].take(runs.owner),
                "start": runs.start,
                "windows": runs.windows,
                "recurs": runs.recurs | (counts[inverse] > 1),
                "follows": first_indices[inverse] != np.arange(len(inverse)),
            }


def _extract_spans(batches: Batches, window: int) -> Iterator[dict]:
    for batch in batches:
        # Sort by anchor so that identical spans are extracted together and deduplicated before the shuffle.
        order = pc.sort_indices(batch["runs"].flatten().field("anchor"))
        runs, row_indices = (
            batch["runs"].flatten().take(order),
            pc.list_parent_indices(batch["runs"]).take(order).to_numpy(),
        )
        starts, window_counts, anchors, is_skewed = (
            field.to_numpy(zero_copy_only=False) for field in runs.flatten()
        )
        documents = batch.select(["doc_id", "text"]).append_column(
            "start", np.zeros(len(batch), np.int64)
        )
        for chunk, spans in _extract_substrings(
            documents, row_indices, starts, window_counts + window - 1
        ):
            keyed_spans = spans.append_column("anchor", anchors[chunk])
            yield _to_column_dict(
                _deduplicate_spans(keyed_spans.filter(~is_skewed[chunk]))
            )
            yield from _split_into_windows(
                _deduplicate_spans(spans.filter(is_skewed[chunk])), window
            )


def _split_into_windows(stretches: pa.RecordBatch, window: int) -> Iterator[dict]:
    window_counts = pc.binary_length(stretches["text"]).to_numpy() - window + 1
    row_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = ranges(np.zeros_like(window_counts), window_counts)
    for _, windows in _extract_substrings(
        stretches, row_indices, starts, np.full(len(starts), window)
    ):
        windows = _deduplicate_spans(windows)
        keys = np.fromiter(
            map(xxh3_64_intdigest, to_utf8_bytes(windows["text"])), np.uint64
        )
        yield {"anchor": keys.astype(np.int32), **_to_column_dict(windows)}


def _extract_substrings(
    rows: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> Iterator[tuple[slice, pa.RecordBatch]]:
    """Yield substrings of the texts in ``rows`` in size-bounded chunks, with their document ids and offsets."""
    texts = to_utf8_bytes(rows["text"])
    for chunk_start, chunk_end in pairwise(
        run_offsets(lengths_to_offsets(lengths)[:-1] // SLICE_BYTES)
    ):
        chunk = slice(chunk_start, chunk_end)
        substring_specs = zip(
            texts[row_indices[chunk]], starts[chunk].tolist(), lengths[chunk].tolist()
        )
        columns = {
            "doc_id": rows["doc_id"].take(row_indices[chunk]),
            "start": rows["start"].to_numpy()[row_indices[chunk]] + starts[chunk],
            "text": pa.array(
                [
                    text[start : start + length]
                    for text, start, length in substring_specs
                ],
                pa.binary(),
            ),
        }
        yield chunk, pa.RecordBatch.from_pydict(columns)


def _deduplicate_spans(stretches: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate spans by content, keeping the earliest of each, and return them in corpus order."""
    order = np.lexsort([stretches["start"].to_numpy(), stretches["doc_id"].to_numpy()])
    _, first_indices = np.unique(
        stretches["text"].dictionary_encode().indices.to_numpy()[order],
        return_index=True,
    )
    return stretches.take(order[np.sort(first_indices)])


def _to_column_dict(rows: pa.RecordBatch) -> dict:
    return dict(zip(rows.column_names, rows.columns))


def _find_first_occurrences(batches: Batches, window: int) -> Iterator[dict]:
    for spans in map(
        _deduplicate_spans,
        rebatch_whole_groups(batches, "anchor", shrink=_deduplicate_spans),
    ):
        data, offsets = flatten_bytes(spans["text"])
        is_first = np.zeros(len(data), bool)
        for suffixes in sorted_suffix_buckets(
            data, ranges(offsets[:-1], np.diff(offsets) - window + 1)
        ):
            group_starts = run_offsets(strings_at(data, suffixes, window))[:-1]
            is_first[np.minimum.reduceat(suffixes, group_starts)] = True
        starts, ends = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
        row_indices = np.searchsorted(offsets, starts, side="right") - 1
        yield {
            "doc_id": spans["doc_id"].take(row_indices),
            "start": spans["start"].to_numpy()[row_indices]
            + starts
            - offsets[row_indices],
            "windows": ends - starts,
        }


def _remove_duplicate_spans(rows: pa.RecordBatch, window: int) -> dict:
    data, offsets = flatten_bytes(rows["text"])
    # First occurrences lie within the candidate runs, so their sorted endpoints pair up into the duplicate ranges.
    endpoints = np.concatenate(
        [_to_global_offsets(rows[name], offsets) for name in ("runs", "firsts")]
    )
    starts, ends = np.sort(endpoints).reshape(-1, 2).T
    starts, ends = starts[starts < ends], ends[starts < ends] + window - 1
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    merge_indices = np.flatnonzero(
        (starts[1:] <= ends[:-1]) & (row_indices[1:] == row_indices[:-1])
    )
    starts = np.delete(starts, merge_indices + 1)
    ends = np.delete(ends, merge_indices)
    row_indices = np.delete(row_indices, merge_indices)

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[row_indices], ends - offsets[row_indices]], ["start", "end"]
    )
    return {
        "doc_id": rows["doc_id"],
        "n_bytes": np.diff(offsets),
        "removed": pa.ListArray.from_arrays(span_offsets, spans),
        "kept": to_binary_array(
            kept_bytes, offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
    }


def _to_global_offsets(range_lists: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Convert per-document window ranges to start and end offsets in the concatenated text."""
    flat_ranges = range_lists.flatten()
    counts = range_lists.value_lengths().fill_null(0).to_numpy()
    starts = np.repeat(offsets[:-1], counts) + flat_ranges.field("start").to_numpy()
    return np.concatenate([starts, starts + flat_ranges.field("windows").to_numpy()])
