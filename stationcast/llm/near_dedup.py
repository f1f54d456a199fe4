"""Near-duplicate detection using MinHash LSH, signature verification and connected components.

LSH buckets are never exploded into pairs. Documents are partitioned into *tiles* of bounded size, and a task compares
the documents in a tile and returns a spanning forest of their similarity edges. The first pass is linear in the number
of documents and connects nearly every group. The second covers all pairs that share a bucket but are not yet connected,
so no candidate is missed. Between passes, documents with too many unique shingles to match are pruned from hot buckets.

The second pass prefilters on parity bitmaps, which are about 20 times smaller than the texts and produce no false
negatives. A text is only fetched for the tiles in which it may still have a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from stationcast.llm.batches import (
    Batches,
    flatten_bytes,
    select_id_and_text,
    map_batches,
    map_slices,
    run_offsets,
    iter_sorted_groups,
    rebatch_whole_groups,
)
from stationcast.llm.components import connected_components
from stationcast.llm.groups import (
    SALT_COUNT_COLUMN,
    join_group_aggregates,
    join_salted,
    salts,
    with_group_totals,
)
from stationcast.llm.shingles import (
    MinHashConfig,
    merge_similar,
    parity,
    find_candidate_pairs,
)
from stationcast.llm.tables import deduplicate_by_key, stored

# Fixed per-document weight added to the shingle count, so that very short documents cannot overfill a block.
_BASE_WEIGHT = 64
_SIGNATURES = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>, sketch binary, parity binary"


def group_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near duplicates, returning ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for the document with that id.

    Texts are split on ASCII whitespace, with A-Z lowercased. Every match is verified on the full shingle sets. A text
    that is null or has no words matches nothing, not even another such text. Each text must fit in task memory, at
    tens of bytes per input byte. Null and duplicate ids are handled by ``deduplicate_by_key``, and other columns are
    ignored.
    """
    signatures, components = _compute_components(deduplicate_by_key(docs), settings)
    grouped = _with_component_id(signatures.select("doc_id", "n_shingles"), components)
    return grouped.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_copies(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the documents that ``group_near_duplicates`` marks as ``kept``, with all their columns."""
    docs = deduplicate_by_key(docs)
    _, components = _compute_components(docs, settings)
    return docs.join(
        components.select(F.col("node").alias("doc_id")), "doc_id", "left_anti"
    )


def _compute_components(
    docs: DataFrame, settings: MinHashConfig
) -> tuple[DataFrame, DataFrame]:
    texts = select_id_and_text(docs)
    signatures = stored(
        map_slices(texts, partial(_compute_signatures, settings=settings), _SIGNATURES),
        "signatures",
    )
    non_empty = signatures.filter("n_shingles > 0")
    exact_duplicates = stored(_link_exact_duplicates(non_empty), "equal-sets")
    members = stored(
        _find_colliding_buckets(
            non_empty.join(exact_duplicates, "doc_id", "left_anti")
        ),
        "buckets",
    )
    sketches = non_empty.select("doc_id", "sketch").join(members, "doc_id", "left_semi")
    candidates = stored(texts.join(sketches, "doc_id"), "candidates")

    def find_edges(assignments: DataFrame) -> DataFrame:
        tiles = (
            assignments.join(candidates, "doc_id")
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        return map_batches(
            tiles,
            partial(_verify_candidates, settings=settings),
            "node long, root long",
        )

    first_pass = connected_components(find_edges(_likeliest_tiles(members, settings)))
    pruned = _prune_hot_buckets(
        _find_unresolved_buckets(_with_component_id(members, first_pass)),
        candidates.drop("sketch"),
        settings,
    )
    second_pass = find_edges(
        _remaining_tiles(_find_unresolved_buckets(pruned), non_empty, settings)
    )
    return signatures, connected_components(
        first_pass.union(second_pass).union(exact_duplicates)
    )


def _with_component_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.toDF("doc_id", "component_id"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _link_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Link each duplicate to the smallest id with an identical shingle set, which represents it in later stages."""
    aggregates = F.min("doc_id").alias("original"), F.count("*").alias("copies")
    fingerprints = signatures.select("doc_id", "fingerprint")
    duplicates = with_group_totals(
        fingerprints,
        "fingerprint",
        *aggregates,
        spread_by="doc_id",
        having="copies > 1",
    )
    return duplicates.filter("doc_id != original").select("doc_id", "original")


def _find_colliding_buckets(signatures: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, each with its ``weight`` and the bucket's total as ``load``."""
    weight = (F.col("n_shingles") + _BASE_WEIGHT).alias("weight")
    banded = signatures.select("doc_id", weight, F.explode("buckets").alias("bucket"))
    aggregates = F.sum("weight").alias("load"), F.count("*").alias("members")
    return with_group_totals(
        banded, "bucket", *aggregates, spread_by="doc_id", having="members > 1"
    ).drop("members")


def _block_id(group_col: str, settings: MinHashConfig, merge_factor: int = 1) -> Column:
    """Hash-partition each group into blocks according to its ``load``, and return the document's block id.

    The hash includes ``group_col``, so each group is split differently. Every ``merge_factor`` consecutive blocks
    share one id.
    """
    block_index = F.pmod(
        F.xxhash64("doc_id", group_col), F.ceil(F.col("load") / settings.block_shingles)
    )
    return F.xxhash64(group_col, block_index - block_index % merge_factor)


def _likeliest_tiles(members: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Assign each document to one block in each of its two largest buckets by ``load``.

    The blocks of a large group then overlap at random, which connects them by short paths.
    """
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("load"), "bucket")
    )
    top_buckets = members.withColumn("rank", rank).filter("rank <= 2")
    tile = _block_id("bucket", settings)
    return top_buckets.select(
        "doc_id", F.col("doc_id").alias("component_id"), tile.alias("tile")
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Each row includes its bucket's total weight (``load``), minimum document weight (``lightest``), largest component
    by weight (``main``) and number of documents outside that component (``outsiders``).
    """
    members = members.select("doc_id", "component_id", "bucket", "weight")
    component_stats = members.groupBy("bucket", "component_id").agg(
        F.sum("weight").alias("load"),
        F.min("weight").alias("lightest"),
        F.count("*").alias("size"),
        salts("doc_id"),
    )
    main_component = F.max(F.struct("load", "component_id", "size"))
    buckets = component_stats.groupBy("bucket").agg(
        F.sum("load").alias("load"),
        F.min("lightest").alias("lightest"),
        main_component["component_id"].alias("main"),
        (F.sum("size") - main_component["size"]).alias("outsiders"),
        F.bit_or(SALT_COUNT_COLUMN).alias(SALT_COUNT_COLUMN),
    )
    return stored(
        join_group_aggregates(
            members, buckets.filter("outsiders > 0"), "bucket", spread_by="doc_id"
        ),
        "unsettled",
    )


def _prune_hot_buckets(
    unsettled: DataFrame, texts: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Remove documents from hot buckets in which they cannot reach the similarity threshold.

    Two facts bound the Jaccard similarity: shingles unique to one document across the hot buckets cannot be shared,
    and no candidate has fewer shingles than the bucket's smallest member. Counting unique shingles takes linear time,
    as common ones are pre-aggregated before the shuffle. This clears buckets that a shared passage or template fills
    with otherwise dissimilar documents.
    """
    is_hot = F.col("outsiders") > settings.crowd
    hot_docs = texts.join(unsettled.filter(is_hot), "doc_id", "left_semi")
    partial_freqs = map_slices(
        hot_docs,
        partial(_count_document_frequencies, settings=settings),
        "shingle long, holders long, doc_id long",
    )
    doc_freqs = partial_freqs.groupBy("shingle").agg(
        F.sum("holders").alias("holders"), F.min("doc_id").alias("doc_id")
    )
    unique_counts = stored(
        doc_freqs.filter("holders = 1").groupBy("doc_id").count(), "own-shingles"
    )

    size = F.col("weight") - _BASE_WEIGHT
    min_size = F.col("lightest") - _BASE_WEIGHT
    max_overlap = size - F.coalesce("count", F.lit(0))
    may_match = 100 * max_overlap >= settings.min_percent * (
        size + F.greatest(min_size, max_overlap) - max_overlap
    )
    return unsettled.join(unique_counts, "doc_id", "left").filter(~is_hot | may_match)


def _remaining_tiles(
    unsettled: DataFrame, signatures: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Assign each document to the block pairs where the parity filter finds a candidate in another component."""
    sharded = _build_candidate_shard_pairs(unsettled, settings).join(
        signatures.select("doc_id", "n_shingles", "parity"), "doc_id"
    )
    parity_filter = partial(_filter_candidates, min_percent=settings.min_percent)
    assignments = map_batches(
        sharded.repartition("tile").sortWithinPartitions("tile"),
        parity_filter,
        "doc_id long, component_id long, block long, partner long",
    )
    return assignments.select(
        "doc_id", "component_id", _pair_hash("block", "partner").alias("tile")
    )


def _build_candidate_shard_pairs(
    unsettled: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Co-locate every pair of documents that share a bucket but belong to different components.

    At least one document in each such pair is an ``outsider``, i.e. not in the bucket's main component. Every document
    is assigned to a single block within a shard (``shelf``) of several blocks, so a pair is compared once however many
    bands it shares. Documents are sharded by ``home``, a hash of their largest bucket's main component and their
    ``outsider`` flag in that bucket. A tile is a pair of shards: outsiders are paired with every shard in their
    buckets, and other documents only with the shards that contain an outsider.
    """
    flagged = unsettled.withColumn("outsider", F.col("component_id") != F.col("main"))
    shard_key = F.max_by(
        F.xxhash64("main", "outsider"), F.struct("load", "bucket")
    ).alias("home")
    keyed_docs = flagged.groupBy("doc_id", "weight").agg(shard_key)
    with_load = with_group_totals(
        keyed_docs, "home", F.sum("weight").alias("load"), spread_by="doc_id"
    )
    shard_id = _block_id("home", settings, settings.shelf_blocks)
    blocks = with_load.select(
        "doc_id", _block_id("home", settings).alias("block"), shard_id.alias("shelf")
    )
    assigned = stored(
        flagged.select("doc_id", "component_id", "bucket", "outsider").join(
            blocks, "doc_id"
        ),
        "blocks",
    )

    non_main_docs = assigned.filter("outsider")
    main_docs = assigned.filter("NOT outsider")
    non_main_shards, main_shards = (
        df.select("bucket", F.col("shelf").alias("partner")).distinct()
        for df in (non_main_docs, main_docs)
    )
    # To handle skew in hot buckets, each join is salted on the side that contains the main component.
    non_main_pairs = join_salted(
        assigned, non_main_shards, "bucket", spread_by="doc_id"
    )
    main_pairs = join_salted(main_shards, non_main_docs, "bucket", spread_by="partner")
    tile = _pair_hash("shelf", "partner").alias("tile")
    return (
        non_main_pairs.unionByName(main_pairs)
        .select("doc_id", "component_id", "block", "shelf", tile)
        .distinct()
    )


def _pair_hash(one: str, other: str) -> Column:
    return F.xxhash64(F.least(one, other), F.greatest(one, other))


def _compute_signatures(rows: pa.RecordBatch, settings: MinHashConfig) -> dict:
    shingle_sets = settings.shingle_sets(rows["text"])
    signatures = settings.signatures(shingle_sets)
    return {
        "doc_id": rows["doc_id"],
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "fingerprint": [xxh3_128_digest(shingles) for shingles in shingle_sets],
        "buckets": list(settings.buckets(signatures)),
        "sketch": [minhashes.tobytes() for minhashes in signatures.astype(np.uint8)],
        "parity": [parity(shingles) for shingles in shingle_sets],
    }


def _count_document_frequencies(rows: pa.RecordBatch, settings: MinHashConfig) -> dict:
    """Return each distinct shingle in the batch with its document frequency and one document that contains it."""
    shingle_sets = settings.shingle_sets(rows["text"])
    doc_ids = np.repeat(
        rows["doc_id"].to_numpy(), [len(shingles) for shingles in shingle_sets]
    )
    shingles, first_indices, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_index=True, return_counts=True
    )
    return {
        "shingle": shingles.view(np.int64),
        "holders": doc_freqs,
        "doc_id": doc_ids[first_indices],
    }


def _filter_candidates(batches: Batches, min_percent: int) -> Iterator[dict]:
    """Pair each document in a shard pair with every block of the other shard that may contain a match."""
    for tile in iter_sorted_groups(batches, "tile"):
        columns = ("doc_id", "component_id", "n_shingles", "block", "shelf")
        doc_ids, components, sizes, doc_blocks, shards = (
            tile[name].to_numpy() for name in columns
        )
        blocks, codes = np.unique(doc_blocks, return_inverse=True)
        shard_rows = np.flatnonzero(shards == shards.min()), np.flatnonzero(
            shards == shards.max()
        )
        may_match = np.zeros((len(tile), len(blocks)), bool)
        for left, right in find_candidate_pairs(
            tile["parity"], sizes, *shard_rows, min_percent
        ):
            unlinked = components[left] != components[right]
            may_match[left[unlinked], codes[right[unlinked]]] = may_match[
                right[unlinked], codes[left[unlinked]]
            ] = True
        if may_match.any():
            rows, partner_codes = np.nonzero(may_match)
            doc_columns = {
                "doc_id": doc_ids[rows],
                "component_id": components[rows],
                "block": doc_blocks[rows],
            }
            yield {**doc_columns, "partner": blocks[partner_codes]}


def _verify_candidates(batches: Batches, settings: MinHashConfig) -> Iterator[dict]:
    min_agreement = settings.min_agreement()
    for rows in rebatch_whole_groups(batches, "tile"):
        shingle_sets = settings.shingle_sets(rows["text"])
        old_labels = rows["component_id"].to_numpy()
        sketches = flatten_bytes(rows["sketch"])[0].reshape(len(rows), -1)
        new_labels = old_labels.copy()
        for start, end in pairwise(run_offsets(rows["tile"].to_numpy())):
            if end - start > 1:
                tile = slice(start, end)
                merge_similar(
                    new_labels[tile],
                    shingle_sets[tile],
                    sketches[tile],
                    min_agreement,
                    settings.min_percent,
                )
        yield {
            "node": old_labels[old_labels != new_labels],
            "root": new_labels[old_labels != new_labels],
        }
