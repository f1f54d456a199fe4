"""Benchmark decontamination: find documents that contain an exact or approximate match of a benchmark item.

The corpus is scanned once regardless of benchmark size. A small benchmark is broadcast as an index, so the search
needs no shuffle. For a larger one, only a candidate filter is broadcast. Text spans that pass the filter are joined
with the benchmark on their hash keys, then verified against only the benchmark shards that contain one of those keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import (
    Batches,
    distinct,
    map_batches,
    map_slices,
    apply_text_udf,
    slice_batches,
    iter_sorted_groups,
)
from stationcast.llm.columns import text_or_empty
from stationcast.llm.edit_search import WindowHasher, get_window_hasher, window_width
from stationcast.llm.groups import join_salted
from stationcast.llm.passage_index import (
    WORD_BYTES,
    PassageIndex,
    CandidateFilter,
    Spans,
    HashedTexts,
    passage_ngrams,
    passage_keys,
)
from stationcast.llm.tables import stored, unique_column_name
from stationcast.llm.words import HashFilter
from stationcast.operators.skew import join_dimension

_LEAK_FIELDS = "item_id: long, whole: boolean, edits: long, end_word: long, n_words: long, n_items: long, passage_id: long"
_LEAKS_TYPE = f"array<struct<{_LEAK_FIELDS}>>"
_SOURCE_COLUMNS = ["item_ids", "whole", "n_words", "n_items", "passage_id"]


@dataclass(frozen=True)
class DecontaminationConfig:
    """Criteria for matching a benchmark item. Text is compared by word, ignoring case and punctuation.

    A match may differ from its *passage* by ``max_edit_percent`` of the passage's words, rounded down, so very short
    passages must match exactly. A passage is either a whole item of any length or, to catch partial matches, an
    excerpt of ``excerpt_words`` words taken with 50% overlap. In scripts without spaces, each character is a word.

    Exact matches are always found, and the search is calibrated to reach ``recall`` at the maximum edit distance.
    ``index_words`` caps the passage words that are broadcast or indexed by one task; it affects only the query plan.
    """

    max_edit_percent: int = 20
    excerpt_words: int = 16
    recall: float = 0.99
    index_words: int = 500_000
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_edit_percent < 50
            or self.excerpt_words < 2
            or self.index_words < 1
        ):
            raise ValueError(
                f"Edits must stay under 50%, an excerpt needs two words and an index one: {self}."
            )

    def keys(self, width: int) -> WindowHasher:
        """Return the hasher for a size class. Its keys are deterministic across processes."""
        return get_window_hasher(width, self.max_edit_percent, self.recall, self.seed)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Add a ``leaks`` array with one entry per ``benchmark`` item found in the text, and a ``contaminated`` flag.

    Each leak holds the ``item_id``, whether the ``whole`` item or an excerpt matched, the exact number of ``edits``,
    and the word offset where the match ends. Multiple matches of an item are ranked by whole item first, then fewest
    edits, then earliest position. A leak also holds the passage's ``n_words`` and the ``n_items`` that share it, so
    callers can discount chance matches and boilerplate. A shared excerpt is attributed to its smallest item id; look
    up its ``passage_id`` in ``build_benchmark_passages`` to get all items.

    Items without words never match, duplicate items count once, and a null item id is reported as null. Null and
    empty documents are not contaminated. Each row is searched independently and in full, so null and duplicate ids
    pass through. Text length is limited only by task memory, at tens of bytes per input byte.
    """
    passages = stored(
        _deduplicate_passages(build_benchmark_passages(benchmark, rules)), "passages"
    )
    total_words, widths = passages.agg(F.sum("n_words"), F.collect_set("width")).first()
    if not total_words:
        with_leaks = docs.withColumn("leaks", F.array().cast(_LEAKS_TYPE))
    elif total_words <= rules.index_words:
        with_leaks = _find_leaks_by_broadcast(docs, passages, widths, rules)
    else:
        with_leaks = _find_leaks_by_join(docs, passages, widths, total_words, rules)
    return with_leaks.withColumns(
        {"leaks": F.sort_array("leaks"), "contaminated": F.size("leaks") > 0}
    )


def build_benchmark_passages(
    benchmark: DataFrame, rules: DecontaminationConfig = DecontaminationConfig()
) -> DataFrame:
    """Return the ``passage_id`` and hashed ``words`` of each ``item_id``'s full text (``whole``) and its excerpts."""
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), text_or_empty().alias("text")
    )
    extract_fn = partial(_extract_passages, excerpt_words=rules.excerpt_words)
    passages = map_slices(
        items,
        extract_fn,
        "item_id long, whole boolean, n_words long, width long, words binary",
    )
    return passages.distinct().withColumn("passage_id", F.xxhash64("whole", "words"))


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    # Wrap the id in a struct so that collect_list keeps nulls.
    whole_item_ids = F.collect_list(F.when(F.col("whole"), F.struct("item_id")))[
        "item_id"
    ]
    item_ids = F.when(F.col("whole"), whole_item_ids).otherwise(
        F.array(F.min("item_id"))
    )
    grouped = passages.groupBy(*passages.drop("item_id").columns)
    return grouped.agg(item_ids.alias("item_ids"), F.count("*").alias("n_items"))


def _find_leaks_by_broadcast(
    docs: DataFrame,
    passages: DataFrame,
    widths: list[int],
    rules: DecontaminationConfig,
) -> DataFrame:
    passage_batch = pa.concat_batches(passages.toArrow().to_batches())
    texts = HashedTexts.unpack(passage_batch["words"])
    index = PassageIndex(texts, rules.keys, rules.max_edit_percent)
    candidate_filter = CandidateFilter(
        [*map(rules.keys, widths)],
        HashFilter(passage_ngrams(texts, rules.keys)),
        HashFilter(index.keys),
    )
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (candidate_filter, index, passage_batch.select(_SOURCE_COLUMNS))
    )
    return docs.withColumn(
        "leaks", apply_text_udf(partial(_search_texts, broadcast_state), _LEAKS_TYPE)
    )


def _find_leaks_by_join(
    docs: DataFrame,
    passages: DataFrame,
    widths: list[int],
    total_words: int,
    rules: DecontaminationConfig,
) -> DataFrame:
    sharded = passages.withColumn(
        "shard", F.pmod("passage_id", F.lit(math.ceil(total_words / rules.index_words)))
    )
    shard_words = sharded.select("shard", "words")
    shard_keys = stored(
        map_batches(
            shard_words,
            partial(_emit_passage_keys, rules=rules),
            "key long, shard long",
        ).distinct(),
        "passage-keys",
    )
    ngrams = map_batches(
        shard_words, partial(_emit_passage_ngrams, rules=rules), "gram long"
    )
    hash_filters = HashFilter.of_column(
        ngrams, "gram", total_words
    ), HashFilter.of_column(shard_keys, "key", shard_keys.count())
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        CandidateFilter([*map(rules.keys, widths)], *hash_filters)
    )

    # The text hash distinguishes rows with the same id, and the id prevents skew from duplicate texts.
    row_key = F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.sha2(text_or_empty(), 256)
    )
    texts = docs.select(row_key.alias("row"), text_or_empty().alias("text"))
    key_column = unique_column_name(docs, "row")
    candidates = map_batches(
        texts,
        partial(_find_candidate_spans, broadcast_filter),
        "row string, start long, words binary, keys array<long>",
    )
    tiles = (
        _build_tiles(stored(candidates, "suspects"), shard_keys, sharded, rules)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    broadcast_filter.unpersist()

    verified = map_batches(
        tiles,
        partial(_verify_candidates, rules=rules),
        f"row string, start long, leaks {_LEAKS_TYPE}",
    )
    leak = F.col("leak").withField("end_word", F.col("start") + F.col("leak.end_word"))
    exploded = verified.select(
        "row", "start", F.explode("leaks").alias("leak")
    ).withColumn("leak", leak)
    best_matches = exploded.groupBy("row", "leak.item_id").agg(
        F.expr("min_by(leak, (NOT leak.whole, leak)) AS leak")
    )
    leaks_by_row = stored(
        best_matches.groupBy("row")
        .agg(F.collect_list("leak"))
        .toDF(key_column, "leaks"),
        "leaks",
    )
    joined = (
        docs.drop("leaks")
        .withColumn(key_column, row_key)
        .join(leaks_by_row, key_column, "left")
        .drop(key_column)
    )
    return joined.withColumn("leaks", F.coalesce("leaks", F.array().cast(_LEAKS_TYPE)))


def _build_tiles(
    candidates: DataFrame,
    shard_keys: DataFrame,
    passages: DataFrame,
    rules: DecontaminationConfig,
) -> DataFrame:
    """Co-locate each candidate span with the shards that contain its keys, replicating shards with many spans."""
    candidates = candidates.withColumn("stretch", F.xxhash64("row", "start", "words"))
    span_keys = candidates.select("stretch", F.explode("keys").alias("key")).distinct()
    matched = join_salted(span_keys, shard_keys, "key", spread_by="stretch")
    span_shards = matched.groupBy("stretch", "shard").agg(
        F.collect_list("key").alias("keys")
    )
    routed = stored(
        span_shards.join(candidates.drop("keys").distinct(), "stretch"),
        "routed-suspects",
    )

    shard_load = F.sum(F.length("words") / WORD_BYTES + F.size("keys"))
    partition_counts = stored(
        routed.groupBy("shard").agg(
            F.ceil(shard_load / rules.index_words).alias("parts")
        ),
        "shard-parts",
    )
    spans = join_dimension(routed, partition_counts, ["shard"], "inner", ["stretch"])
    partitioned_spans = spans.withColumn("part", F.pmod("stretch", "parts"))
    replicated_passages = passages.join(partition_counts, "shard").withColumn(
        "part", F.explode(F.expr("sequence(0L, parts - 1)"))
    )
    combined = partitioned_spans.unionByName(
        replicated_passages, allowMissingColumns=True
    )
    return combined.select(
        F.xxhash64("shard", "part").alias("tile"),
        "words",
        "row",
        "start",
        "keys",
        *_SOURCE_COLUMNS,
    )


def _extract_passages(items: pa.RecordBatch, excerpt_words: int) -> dict:
    texts = HashedTexts.split(items["text"])
    passages = []
    for row, (start, end) in enumerate(pairwise(texts.bounds.tolist())):
        if end > start:
            passages.append((row, True, start, end))
        if (last_start := end - excerpt_words) > start:
            passages += [
                (row, False, offset, offset + excerpt_words)
                for offset in (
                    *range(start, last_start, excerpt_words // 2),
                    last_start,
                )
            ]
    row_indices, is_whole, starts, ends = np.array(passages, np.int64).reshape(-1, 4).T
    return {
        "item_id": items["item_id"].take(row_indices),
        "whole": is_whole > 0,
        "n_words": ends - starts,
        "width": [window_width(length) for length in (ends - starts).tolist()],
        "words": texts.pack(starts, ends),
    }


def _search_texts(
    shared: Broadcast[tuple[CandidateFilter, PassageIndex, pa.RecordBatch]],
    strings: pa.Array,
) -> list[list[tuple]]:
    (candidate_filter, index, sources), texts = shared.value, HashedTexts.split(strings)
    return _select_best_matches(
        index.verify(texts, candidate_filter.hits(texts)), sources, len(strings)
    )


def _emit_passage_keys(
    batches: Batches, rules: DecontaminationConfig
) -> Iterator[dict]:
    for batch in batches:
        for keys, passage_indices in passage_keys(
            HashedTexts.unpack(batch["words"]), rules.keys
        ):
            yield {
                "key": keys.view(np.int64),
                "shard": batch["shard"].take(passage_indices),
            }


def _emit_passage_ngrams(
    batches: Batches, rules: DecontaminationConfig
) -> Iterator[dict]:
    return (
        {
            "gram": passage_ngrams(HashedTexts.unpack(batch["words"]), rules.keys).view(
                np.int64
            )
        }
        for batch in batches
    )


def _find_candidate_spans(
    screen: Broadcast[CandidateFilter], batches: Batches
) -> Iterator[dict]:
    for batch in slice_batches(batches):
        texts = HashedTexts.split(batch["text"])
        for hits in screen.value.hits(texts):
            _, starts, ends = Spans.merged(
                [hits._replace(labels=np.zeros_like(hits.starts))]
            )
            row_indices, keys_by_span = texts.owners(starts), np.split(
                hits.labels, np.searchsorted(hits.starts, starts[1:])
            )
            yield {
                "row": batch["row"].take(row_indices),
                "start": starts - texts.bounds[row_indices],
                "words": texts.pack(starts, ends),
                "keys": [
                    distinct(span_keys).view(np.int64) for span_keys in keys_by_span
                ],
            }


def _verify_candidates(
    batches: Batches, rules: DecontaminationConfig
) -> Iterator[dict]:
    for tile in iter_sorted_groups(batches, "tile"):
        candidates = tile.filter(tile["row"].is_valid())
        passages = tile.filter(tile["row"].is_null())
        index = PassageIndex(
            HashedTexts.unpack(passages["words"]), rules.keys, rules.max_edit_percent
        )
        texts = HashedTexts.unpack(candidates["words"])
        span_indices = candidates["keys"].value_parent_indices().to_numpy()
        keys = candidates["keys"].flatten().to_numpy().view(np.uint64)
        matches = index.verify(
            texts,
            [Spans(keys, texts.bounds[span_indices], texts.bounds[span_indices + 1])],
        )
        leaks = _select_best_matches(
            matches, passages.select(_SOURCE_COLUMNS), len(candidates)
        )
        yield {"row": candidates["row"], "start": candidates["start"], "leaks": leaks}


def _select_best_matches(
    matches: dict[tuple[int, int], tuple[int, int]],
    sources: pa.RecordBatch,
    num_texts: int,
) -> list[list[tuple]]:
    """Return the best match per benchmark item for each text."""
    best_matches: list[dict] = [{} for _ in range(num_texts)]
    for (row, passage_idx), match in matches.items():
        item_ids, is_whole, *metadata = (
            column[passage_idx].as_py() for column in sources.columns
        )
        leak = (not is_whole, *match, *metadata)
        for item_id in item_ids:
            best_matches[row][item_id] = min(leak, best_matches[row].get(item_id, leak))
    return [
        [
            (item_id, not is_excerpt, *rest)
            for item_id, (is_excerpt, *rest) in leaks.items()
        ]
        for leaks in best_matches
    ]
