"""Toxicity scoring with logistic regression on hashed word n-grams and skip-grams, trained with FTRL-Proximal.

The optimizer follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import (
    Batches,
    lengths_to_offsets,
    distinct,
    select_id_and_text,
    map_batches,
    map_slices,
    apply_text_udf,
)
from stationcast.llm.tables import stored
from stationcast.llm.words import TokenizedTexts, combine, split_normalized_words


@dataclass(frozen=True)
class FtrlConfig:
    """Feature extraction and training hyperparameters.

    Features are presence indicators for words, word prefixes of ``stem_lengths`` characters (shared by inflected
    forms), and word pairs with up to ``max_skip`` words between them.

    A present feature's value, from 0 to 1, measures how far the toxic rate of the texts containing it exceeds the
    base rate. To avoid overfitting to rare words in long toxic texts, the rate is first reduced by
    ``standard_errors`` standard errors and smoothed with ``prior_texts`` pseudo-counts at the base rate.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``, and a weight stays 0
    until its accumulator (``-z`` in the paper) exceeds ``l1``. Training uses at most ``max_per_class`` texts per label.
    """

    hash_bits: int = 22
    stem_lengths: tuple[int, ...] = (3, 4, 5, 6, 7, 8)
    max_skip: int = 1
    standard_errors: float = 2.0
    prior_texts: int = 8
    alpha: float = 10.0
    beta: float = 0.5
    l1: float = 0.3
    l2: float = 0.01
    epochs: int = 5
    max_per_class: int = 6_000


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model that stores only nonzero weights: at most ``2 ** hash_bits``, and typically a few hundred.

    Weights are non-negative, so padding abusive text with benign text cannot lower its score.
    """

    settings: FtrlConfig
    bias: float
    slots: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        doc_indices, feature_indices = _extract_selected_features(
            texts, self.slots, self.settings
        )
        return _sigmoid(
            self.bias
            + np.bincount(doc_indices, self.weights[feature_indices], len(texts))
        )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set, a deterministic third of all IDs reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: FtrlConfig = FtrlConfig()
) -> ToxicityModel:
    """Train on the documents whose ``toxic`` value in ``labels`` is 0 or 1, using only their text as input.

    Documents are sampled by text hash. Duplicate texts count once, and are labelled toxic if at least half of them
    are. Null IDs and labels are ignored. With no training examples, every text scores 0.5. Features are extracted
    and counted in parallel. FTRL updates are sequential, so the sample's feature indices stream through a single
    task, in an order that is independent of the input partitioning.
    """
    sample_df = _sample_training_data(docs, labels, settings.max_per_class)
    slots, values = _compute_feature_values(sample_df, settings)
    training_df = (
        map_slices(
            sample_df,
            partial(_build_training_examples, slots=slots, settings=settings),
            "key long, toxic int, places array<int>",
        )
        .repartition(1)
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(settings.epochs))))
        .sortWithinPartitions("epoch", F.xxhash64("key", "epoch"))
    )
    weights_df = map_batches(
        training_df,
        partial(_train_ftrl, values=values, settings=settings),
        "place long, weight double",
    )
    weights = np.zeros(len(slots) + 1)
    weight_indices, nonzero_weights = (
        column.to_numpy() for column in weights_df.toArrow().columns
    )
    weights[weight_indices] = nonzero_weights
    active_indices = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        settings,
        float(weights[-1]),
        slots[active_indices],
        weights[active_indices] * values[active_indices],
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``: 1 if the score is at least ``threshold``, else 0.

    Null and empty texts get the minimum score. Rows are scored independently and without truncation, so null and
    duplicate IDs pass through. Text length is limited only by task memory, at tens of bytes per input byte.
    """
    scored_df = docs.withColumn("score", apply_text_udf(model.scores, "double"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Return ``key``, ``text`` and ``toxic`` for the distinct labelled texts with the lowest hashes in each class."""
    texts_df = select_id_and_text(docs).withColumn("key", F.xxhash64("text"))
    valid_labels_df = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")
    ).filter("toxic IN (0, 1)")
    grouped = texts_df.drop("text").join(valid_labels_df, "doc_id").groupBy("key")
    examples_df = grouped.agg(
        F.min("doc_id").alias("doc_id"),
        F.round(F.avg("toxic")).cast("int").alias("toxic"),
    )
    examples_df = stored(examples_df, "toxicity-examples")
    non_toxic_df, toxic_df = (
        examples_df.filter(F.col("toxic") == label).orderBy("key").limit(max_per_class)
        for label in (0, 1)
    )
    sample_df = texts_df.join(
        F.broadcast(non_toxic_df.union(toxic_df)), ["doc_id", "key"]
    )
    return stored(sample_df.drop("doc_id").distinct(), "toxicity-sample")


def _compute_feature_values(
    sample_df: DataFrame, settings: FtrlConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hash slots that have a positive value and occur in at least two toxic texts, and their values."""
    base_rate = sample_df.agg(F.avg("toxic")).first()[0] or 0.0
    counts_df = map_slices(
        sample_df,
        partial(_count_document_frequencies, settings=settings),
        "slot int, holders int, toxic int",
    )
    totals_df = counts_df.groupBy("slot").agg(
        F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic")
    )
    doc_freq = F.col("holders")
    excess = (
        F.col("toxic")
        - base_rate * doc_freq
        - settings.standard_errors * F.sqrt(base_rate * (1 - base_rate) * doc_freq)
    )
    value = F.try_divide(
        excess, (1 - base_rate) * (doc_freq + settings.prior_texts)
    ).alias("value")
    feature_table = (
        totals_df.filter("toxic > 1")
        .select("slot", value)
        .filter("value > 0")
        .toArrow()
        .sort_by("slot")
    )
    return feature_table["slot"].to_numpy(), feature_table["value"].to_numpy()


def _hash_features(
    words: TokenizedTexts, settings: FtrlConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """For each feature type, yield its occurrences' document indices and hashes, and whether they are word pairs."""
    hashes = words.hashes()
    doc_indices = words.owners()
    words_remaining = words.remaining()
    yield doc_indices, hashes, False
    for length in settings.stem_lengths:
        stems = pc.utf8_slice_codeunits(words.vocabulary, 0, length).dictionary_encode()
        yield doc_indices, TokenizedTexts(
            stems.dictionary, stems.indices.to_numpy()[words.codes], words.bounds
        ).hashes(), False
    for gap in range(1, settings.max_skip + 2):
        pair_starts = np.flatnonzero(words_remaining > gap)
        yield doc_indices[pair_starts], combine(
            hashes[pair_starts], hashes[pair_starts + gap]
        ), True


def _extract_features(
    texts: pa.Array, settings: FtrlConfig, slot_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (document index, slot) pairs, filtered by ``slot_mask``. Word pairs use odd slots."""
    bits, packed_pairs = settings.hash_bits, []
    for feature_type, (doc_indices, hashes, is_pair) in enumerate(
        _hash_features(split_normalized_words(texts), settings)
    ):
        buckets = combine(hashes + np.uint64(feature_type), np.uint64(0)) >> np.uint64(
            65 - bits
        )
        slots = buckets.view(np.int64) << 1 | is_pair
        selection = slice(None) if slot_mask is None else slot_mask[slots]
        packed_pairs.append(doc_indices[selection] << bits | slots[selection])
    return np.divmod(distinct(np.concatenate(packed_pairs)), 1 << bits)


def _extract_selected_features(
    texts: pa.Array, slots: np.ndarray, settings: FtrlConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return (document index, index into ``slots``) pairs for the selected features. ``slots`` must be sorted."""
    slot_mask = np.zeros(1 << settings.hash_bits, bool)
    slot_mask[slots] = True
    doc_indices, present_slots = _extract_features(texts, settings, slot_mask)
    return doc_indices, np.searchsorted(slots, present_slots)


def _count_document_frequencies(rows: pa.RecordBatch, settings: FtrlConfig) -> dict:
    doc_indices, present_slots = _extract_features(rows["text"], settings)
    slots, feature_indices, doc_freqs = np.unique(
        present_slots, return_inverse=True, return_counts=True
    )
    toxic_mask = rows["toxic"].to_numpy()[doc_indices] == 1
    return {
        "slot": slots,
        "holders": doc_freqs,
        "toxic": np.bincount(feature_indices[toxic_mask], minlength=len(slots)),
    }


def _build_training_examples(
    rows: pa.RecordBatch, slots: np.ndarray, settings: FtrlConfig
) -> dict:
    doc_indices, feature_indices = _extract_selected_features(
        rows["text"], slots, settings
    )
    features_by_doc = pa.ListArray.from_arrays(
        np.searchsorted(doc_indices, np.arange(len(rows) + 1)),
        feature_indices.astype(np.int32),
    )
    return {"key": rows["key"], "toxic": rows["toxic"], "places": features_by_doc}


def _train_ftrl(
    batches: Batches, values: np.ndarray, settings: FtrlConfig
) -> Iterator[dict]:
    """Run FTRL-Proximal and yield the nonzero weights by index into ``values``. Index ``len(values)`` is the bias."""
    bias_index = len(values)
    values = np.append(values, 1.0)
    neg_z, grad_sq_sums = np.zeros((2, len(values)))
    for batch in batches:
        feature_indices = batch["places"].flatten().to_numpy()
        offsets = lengths_to_offsets(batch["places"].value_lengths().to_numpy())
        for (start, end), label in zip(pairwise(offsets), batch["toxic"].to_numpy()):
            active_indices = np.append(feature_indices[start:end], bias_index)
            old_sq_sums = grad_sq_sums[active_indices]
            weights = _compute_weights(neg_z[active_indices], old_sq_sums, settings)
            gradient = (
                _sigmoid((weights * values[active_indices]).sum()) - label
            ) * values[active_indices]
            grad_sq_sums[active_indices] = new_sq_sums = old_sq_sums + gradient**2
            neg_z[active_indices] += (
                np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums)
            ) / settings.alpha * weights - gradient
    weights = _compute_weights(neg_z, grad_sq_sums, settings)
    yield {"place": np.flatnonzero(weights), "weight": weights[weights != 0]}


def _compute_weights(
    neg_z: np.ndarray, grad_sq_sums: np.ndarray, settings: FtrlConfig
) -> np.ndarray:
    """Compute the closed-form proximal update. The bias (last element) has no L1 penalty and may be negative."""
    thresholded = np.append(np.maximum(neg_z[:-1] - settings.l1, 0), neg_z[-1])
    return thresholded / (
        (settings.beta + np.sqrt(grad_sq_sums)) / settings.alpha + settings.l2
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
