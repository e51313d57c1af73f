"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013. Training examples are
hash-partitioned into shards. In each epoch every shard runs FTRL independently, and the optimiser
states are then averaged. The model therefore does not depend on how the input is partitioned.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import deterministic_uniform
from tricorn.llm.averaging import train_and_average
from tricorn.llm.batches import TokenizedTexts, chunks, segment_sums, apply_text_kernel
from tricorn.llm.columns import text_or_empty, with_struct_fields
from tricorn.llm.sharing import broadcast_with_code
from tricorn.plans.scratch import store, temporary_tables

_EXAMPLES_PER_SHARD = 4096
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Word shapes keep ASCII punctuation and map letters, digits and non-ASCII bytes to their class.
_BYTE_CLASS_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


@dataclass(frozen=True)
class HashedNgrams:
    """Word and word-shape n-grams up to ``order``, hashed into ``2 ** bits`` feature buckets.

    A shape encodes the character classes of a word's first and last bytes and whether it repeats
    the previous word, so it generalises to unseen words. A feature's value is its count divided by
    the number of words. Two extra features have the value 1: the intercept and the length bucket.
    """

    order: int = 2
    bits: int = 18

    def extract(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-word feature indices, the texts' word offsets, and two indices per text."""
        words = TokenizedTexts.of(texts, lower=False)
        encoded = words.values.dictionary_encode()
        digests = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(digests, np.uint64, len(encoded.dictionary))[
            encoded.indices.to_numpy()
        ]

        def lag(values: np.ndarray) -> np.ndarray:
            shifted = np.roll(values, 1)
            shifted[words.bounds[:-1][words.counts > 0]] = 0
            return shifted

        classes = np.frombuffer(_BYTE_CLASS_TABLE, np.uint8).astype(np.uint64)
        first = classes[words.data[words.starts]]
        last = classes[words.data[words.ends - 1]]
        shapes = first << 9 | last << 1 | (hashes == lag(hashes))
        indices = []
        for unigrams in (hashes, shapes):
            ngrams = np.zeros_like(unigrams)
            for order in range(self.order):
                ngrams = (
                    lag(ngrams) + unigrams + np.uint64(order << 32)
                ) * _HASH_MULTIPLIER
                indices.append((ngrams >> (64 - self.bits)).astype(np.int32))
        length_bins = 1 + np.log2(1 + words.counts).astype(np.int32)
        return (
            np.array(indices).T,
            words.bounds,
            np.column_stack([0 * length_bins, length_bins]),
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with L1 and L2 regularisation.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 1.0
    beta: float = 0.01
    l1: float = 0.001
    l2: float = 0.001

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised sum of linearised losses so far."""
        z, squared_sums = state
        thresholded = z - np.clip(z, -self.l1, self.l1)
        return -thresholded / (
            (self.beta + np.sqrt(squared_sums)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place from one example's distinct feature indices and values."""
        active = state[:, indices]
        weights = self.weights(active)
        gradient = (_sigmoid(weights @ values) - label) * values
        squared_sums = active[1] + gradient**2
        state[0, indices] += (
            gradient
            - (np.sqrt(squared_sums) - np.sqrt(active[1])) / self.alpha * weights
        )
        state[1, indices] = squared_sums


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its size is fixed by the features, so it is safe to broadcast."""

    features: HashedNgrams
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= 0.5``).

        Each row is scored independently on its full text. Null is treated as empty text, which is
        scored on its length alone. Input columns named ``score`` or ``predicted`` are replaced, and
        all others pass through.
        """
        model_bc = broadcast_with_code(docs.sparkSession, self)
        schema = "score double, predicted int"
        scores = apply_text_kernel(
            lambda texts: model_bc.value._score(texts), schema, text_or_empty()
        )
        return with_struct_fields(docs, scores)

    def _score(self, texts: pa.Array) -> pa.RecordBatch:
        word_features, offsets, text_features = self.features.extract(texts)
        word_weights = sum(self.weights.take(column) for column in word_features.T)
        means = segment_sums(word_weights, offsets) / np.maximum(np.diff(offsets), 1)
        scores = _sigmoid(means + self.weights[text_features].sum(axis=1))
        return pa.record_batch(
            {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    epochs: int = 3,
    features: HashedNgrams = HashedNgrams(),
    optimiser: Ftrl = Ftrl(),
) -> QualityModel:
    """Fit a classifier on documents with a ``(doc_id, label)`` row, using only text features.

    If there are more than ``max_examples`` labels, at most that many are sampled by a hash of the
    id. The sample is broadcast, so only the sampled texts are shuffled.

    Labels other than 0 and 1, null ids and labels without a document are ignored. Duplicate labels
    count once, and conflicting labels both count. Without training examples every score is 0.5.
    """
    state = np.zeros((2, 1 << features.bits))
    sample_key = deterministic_uniform(0, "doc_id")
    with temporary_tables():
        valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
            "label IN (0, 1)"
        )
        matched = store(
            valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi").distinct()
        )
        sampled = matched.rows.filter(
            sample_key * matched.count < max_examples
        ).orderBy(sample_key, "label")
        train_labels = sampled.limit(max_examples)
        num_shards = max(
            1, math.ceil(min(matched.count, max_examples) / _EXAMPLES_PER_SHARD)
        )
        examples = (
            docs.select("doc_id", text_or_empty().alias("text"))
            .join(F.broadcast(train_labels), "doc_id")
            .repartitionById(num_shards, F.pmod(F.hash("doc_id"), num_shards))
            .sortWithinPartitions(sample_key, "label", F.xxhash64("text"))
            .select("text", "label")
            .persist()
        )
        try:
            for _ in range(epochs):
                state, _ = train_and_average(
                    examples, partial(_train_epoch, features, optimiser), state
                )
        finally:
            examples.unpersist()
    return QualityModel(features, optimiser.weights(state).astype(np.float32))


def _train_epoch(
    features: HashedNgrams,
    optimiser: Ftrl,
    batches: Iterable[pa.RecordBatch],
    state: np.ndarray,
) -> int:
    """Train on a shard for one epoch and return the number of examples processed."""
    num_examples = 0
    for chunk in (
        batch[chunk_slice] for batch in batches for chunk_slice in chunks(batch["text"])
    ):
        word_features, offsets, text_features = features.extract(chunk["text"])
        for start, end, bias_features, label in zip(
            offsets, offsets[1:], text_features, chunk["label"].to_numpy()
        ):
            num_words = max(end - start, 1)
            indices = np.concatenate(
                [word_features[start:end].ravel(), bias_features.repeat(num_words)]
            )
            unique_indices, counts = np.unique(indices, return_counts=True)
            optimiser.update(state, unique_indices, counts / num_words, label)
        num_examples += chunk.num_rows
    return num_examples


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
