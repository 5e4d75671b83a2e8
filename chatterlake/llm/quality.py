"""A quality classifier: a support vector machine over Naive Bayes features (NBSVM).

Implements Wang and Manning (2012), trained with the dual coordinate descent method of Hsieh et
al. (2008). A text's features are its hashed word and word-shape n-grams. Each is scaled by the log
ratio of its document frequency in good and bad texts. Word and shape features are normalised
separately, so that the many word features of a long text do not dominate its shape features.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.llm import arrays
from chatterlake.llm.frames import store
from chatterlake.operators.lookup import lookup

FEATURE_BITS = 20
N_FEATURES = 1 << FEATURE_BITS

# Maximum n-gram lengths for words and word shapes.
_WORD_GRAMS, _SHAPE_GRAMS = 2, 3

# Feature counts are shuffled in this many blocks so that they can be summed in parallel.
_COUNT_BLOCKS = 256

# Sigmoid slope: a decision value of +0.5 scores 0.98, and one of -0.5 scores 0.02.
_SCORE_SLOPE = 8.0

_MAX_EPOCHS, _TOLERANCE = 30, 0.05


class SvmFit(NamedTuple):
    """A fitted SVM. ``converged`` is true if every step of the last epoch was within tolerance."""

    weights: np.ndarray
    bias: float
    n_epochs: int
    converged: bool


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier: per-feature log-count ratios and weights, and the bias.

    Training ran for ``n_epochs``. If ``converged`` is false, it stopped at the epoch limit; the
    model is still usable, and a lower ``cost`` converges faster.
    """

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    n_epochs: int
    converged: bool

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a score between 0 and 1 for each text."""
        row_indices, features = extract_ngram_features(texts)
        values = _normalise_ratios(row_indices, features, self.ratios)
        margins = (
            np.bincount(row_indices, values * self.weights[features], len(texts))
            + self.bias
        )
        return (1 + np.tanh(_SCORE_SLOPE * margins / 2)) / 2


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    cost: float = 10.0,
    max_examples: int = 20_000,
    max_entries: int = 25_000_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Train a binary classifier on texts labelled 0 or 1. ``labels`` are joined by document id.

    The log-count ratios are computed over all labelled documents. The SVM, with hinge loss
    weighted by ``cost``, is fitted in a single task on a bounded sample of untruncated texts: the
    first ``max_examples`` labelled documents ordered by a hash of their id, stopping early once
    their total feature count reaches ``max_entries``.

    Null ids, labels other than 0 and 1, and labels without a document are ignored. Conflicting
    labels for an id resolve to 0. Duplicate documents are each counted. With only one class the
    model favours that class for every text, and with no examples it scores everything 0.5.
    """
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    doc_labels = labels.select(
        F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")
    )
    doc_labels, stats = store(
        doc_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(texts.select("id").distinct(), "id", "left_semi"),
        "labels",
    )
    labelled = lookup(
        texts, doc_labels, ["id"], spread_by="text", dimension_bytes=16 * stats.rows
    )
    ratios = _log_count_ratios(labelled)

    sampled_labels = (
        doc_labels.withColumn("order", F.xxhash64("id"))
        .orderBy("order", "id")
        .limit(max_examples)
    )
    broadcast_ratios = documents.sparkSession.sparkContext.broadcast(ratios)
    fit = partial(
        _fit_sample, ratios=broadcast_ratios, cost=cost, max_entries=max_entries
    )
    (fit_result,) = (
        texts.join(F.broadcast(sampled_labels), "id")
        .mapInArrow(
            _build_training_examples, "order bigint, label int, features binary"
        )
        .repartition(1)
        .sortWithinPartitions("order", "features")
        .mapInArrow(
            fit, "weights binary, bias double, n_epochs bigint, converged boolean"
        )
        .collect()
    ) or [(bytes(4 * N_FEATURES), 0.0, 0, True)]
    broadcast_ratios.unpersist()
    return QualityModel(
        ratios, np.frombuffer(fit_result[0], np.float32), *fit_result[1:]
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    threshold: float = 0.3,
    text: str = "text",
) -> DataFrame:
    """Add each full text's ``score``, and ``predicted``: 1 if it is at least ``threshold``, else 0.

    Existing columns with these names are replaced. The score depends only on the text, so
    duplicates get the same score. Null and empty texts have no features and are scored by the bias.
    """
    broadcast_params = documents.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(**broadcast_params.value)
        chunk_scores = [
            local_model.scores(texts[chunk_slice])
            for chunk_slice in arrays.iter_chunk_slices(texts)
        ]
        return pa.array(np.concatenate([np.empty(0), *chunk_scores]))

    # Mark the UDF nondeterministic to prevent filter pushdown from scoring every text twice.
    scored = documents.withColumn("score", score.asNondeterministic()(text))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, feature index) pairs as two parallel arrays.

    Word n-grams hash to the lower half of the feature space, and shape n-grams to the upper half.
    """
    words = arrays.split_words(texts)
    pair_arrays = []
    feature_groups = [
        (words.hashes(), _WORD_GRAMS),
        (_compute_word_shapes(words), _SHAPE_GRAMS),
    ]
    for group, (tokens, max_n) in enumerate(feature_groups):
        group_keys = (2 * words.rows + group).astype(np.uint64) << (FEATURE_BITS - 1)
        ngram_hashes = np.zeros(len(tokens) + 1, np.uint64)
        for offset in range(max_n):
            ngram_hashes = arrays.splitmix64(ngram_hashes[:-1] + tokens[offset:])
            start_keys = group_keys[: len(ngram_hashes)]
            end_keys = group_keys[offset:]
            pair_arrays.append(
                (start_keys | ngram_hashes >> (65 - FEATURE_BITS))[
                    start_keys == end_keys
                ]
            )
    pairs = np.concatenate(pair_arrays).view(np.int64)
    pairs.sort()
    pairs = pairs[arrays.changes(pairs)]
    return pairs >> FEATURE_BITS, pairs & (N_FEATURES - 1)


def dual_coordinate_descent(
    examples: list[np.ndarray], signs: list[int], ratios: np.ndarray, cost: float
) -> SvmFit:
    """Fit the weights and bias that minimise the regularised hinge loss.

    Each example is an array of feature indices. Its vector holds their normalised ``ratios``
    and a constant 1 for the bias. Each step solves the dual problem for one example exactly.
    """
    weights, bias = np.zeros(len(ratios)), 0.0
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for epoch in range(1, _MAX_EPOCHS + 1):
        max_step = 0.0
        for i in rng.permutation(len(examples)).tolist():
            features = examples[i].astype(np.intp)
            sign = signs[i]
            values = _normalise_ratios(0, features, ratios)
            gradient = sign * (weights[features] @ values + bias) - 1
            curvature = values @ values + 1
            step = min(max(duals[i] - gradient / curvature, 0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[features] += step * sign * values
                bias += step * sign
                max_step = max(max_step, abs(step) * curvature)
        if max_step < _TOLERANCE:
            return SvmFit(weights, float(bias), epoch, True)
    return SvmFit(weights, float(bias), _MAX_EPOCHS, False)


def _normalise_ratios(
    row_indices: np.ndarray | int, features: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Return the features' ratios, L2-normalised separately for each text's words and shapes."""
    group_ids = 2 * row_indices + (features >> (FEATURE_BITS - 1))
    values = ratios[features]
    norms = np.sqrt(np.bincount(group_ids, values * values))
    return values / np.where(norms > 0, norms, 1)[group_ids]


def _compute_word_shapes(words: arrays.TokenizedTexts) -> np.ndarray:
    """Encode each word's character classes, length bucket and whether it repeats the previous word."""
    char_classes = [ascii_lowercase, ascii_uppercase, digits, *punctuation]
    class_masks = np.zeros(256, np.uint64)
    for bit, characters in enumerate(char_classes):
        class_masks[list(characters.encode())] = 1 << bit
    data, offsets = arrays.utf8_bytes(words.vocabulary)
    is_long = np.diff(offsets) > 4
    shapes = (np.bitwise_or.reduceat(class_masks[data], offsets[:-1]) << 1 | is_long)[
        words.codes
    ]
    return shapes << 1 | ~(arrays.changes(words.codes) | arrays.changes(words.rows))


def _log_count_ratios(labelled: DataFrame) -> np.ndarray:
    """Compute the log ratio of each feature's smoothed relative frequency in good vs. bad texts."""
    schema = "block int, counts binary"
    blocks = labelled.mapInArrow(_count_features_by_class, schema).repartition("block")
    counts = np.ones((_COUNT_BLOCKS, 2 * N_FEATURES // _COUNT_BLOCKS))
    for block, total in blocks.mapInArrow(_sum_count_blocks, schema).collect():
        counts[block] += np.frombuffer(total, np.int64)
    neg_counts, pos_counts = counts.reshape(2, N_FEATURES)
    return np.log(
        (pos_counts / pos_counts.sum()) / (neg_counts / neg_counts.sum())
    ).astype(np.float32)


def _count_features_by_class(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * N_FEATURES, np.int64)
    for chunk in arrays.chunks(batches, "text"):
        row_indices, features = extract_ngram_features(chunk["text"])
        np.add.at(
            counts, chunk["label"].to_numpy()[row_indices] * N_FEATURES + features, 1
        )
    yield _blocks_to_record_batch(dict(enumerate(counts.reshape(_COUNT_BLOCKS, -1))))


def _sum_count_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = defaultdict(int)
    for batch in batches:
        for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
            totals[block] += np.frombuffer(counts.as_buffer(), np.int64)
    yield _blocks_to_record_batch(totals)


def _blocks_to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    nonzero_blocks = {
        block: counts.tobytes() for block, counts in blocks.items() if counts.any()
    }
    return pa.record_batch(
        {
            "block": pa.array(list(nonzero_blocks), pa.int32()),
            "counts": pa.array(nonzero_blocks.values(), pa.binary()),
        }
    )


def _build_training_examples(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunks(batches, "text"):
        row_indices, features = extract_ngram_features(chunk["text"])
        offsets = np.searchsorted(row_indices, np.arange(len(chunk) + 1))
        packed_features = arrays.to_binary_array(features.astype(np.int32), offsets)
        yield chunk.select(["order", "label"]).append_column(
            "features", packed_features
        )


def _fit_sample(
    batches: Iterable[pa.RecordBatch], ratios: Broadcast, cost: float, max_entries: int
) -> Iterator[pa.RecordBatch]:
    examples, signs, n_entries = [], [], 0
    for batch in batches:
        for label, features in zip(batch["label"].to_pylist(), batch["features"]):
            if n_entries < max_entries:
                examples.append(np.frombuffer(features.as_py(), np.int32))
                signs.append(2 * label - 1)
                n_entries += len(examples[-1])
    fit_result = dual_coordinate_descent(examples, signs, ratios.value, cost)
    packed_weights = {"weights": fit_result.weights.astype(np.float32).tobytes()}
    yield pa.RecordBatch.from_pylist([fit_result._asdict() | packed_weights])
