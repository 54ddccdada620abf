"""A quality classifier: logistic regression over hashed word n-grams, trained by follow-the-regularised-leader.

The features are unigrams and bigrams of both lowercased words and word shapes. Shape features let the model
generalize from a few examples of all-caps text, markup or repeated words. See McMahan et al., "Ad Click
Prediction: a View from the Trenches" (2013), for the FTRL-Proximal update.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rowgate.llm.arrays import GOLDEN_RATIO_64, Ragged, mix, sigmoid
from rowgate.llm.examples import sample_examples
from rowgate.llm.frames import scratch_tables
from rowgate.llm.tasks import (
    TEXT_PORTION_BYTES,
    make_record_batch,
    map_partitions,
    iter_text_batches,
    text_function,
)
from rowgate.llm.words import WordSpans, hash_ngrams

N_FEATURES = 1 << 20

_EXAMPLES_PER_TASK = 2500

# Character classes for word shapes: "a" for lowercase and non-ASCII bytes, "A" for uppercase, "0" for digits.
# All other bytes map to themselves.
_CHAR_CLASS_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: the learning rate ``alpha / (beta + sqrt(n))`` and L1/L2 regularization.

    Small training sets get more than ``epochs`` passes, to reach about ``min_updates`` updates.
    """

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 4
    min_updates: int = 4000

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray, int]], n_features: int
    ) -> np.ndarray:
        """Fit weights to examples of (distinct feature indices, values, label), processed in the given order."""
        z = np.zeros(n_features)
        grad_sq_sum = np.zeros(n_features)
        for _ in range(max(self.epochs, self.min_updates // max(len(examples), 1))):
            for features, values, label in examples:
                old_z = z[features]
                old_sq_sum = grad_sq_sum[features]
                weights = self._weights(old_z, old_sq_sum)
                gradient = (sigmoid(weights @ values) - label) * values
                new_sq_sum = old_sq_sum + gradient**2
                z[features] = (
                    old_z
                    + gradient
                    - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha * weights
                )
                grad_sq_sum[features] = new_sq_sum
        return self._weights(z, grad_sq_sum)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """A sparse linear model, stored as feature indices and their weights. Index ``N_FEATURES`` is the bias term."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_table(cls, weights: DataFrame) -> QualityModel:
        """Load a model from the output of :meth:`to_table`, which has at most one row per feature."""
        table = weights.select("feature", "weight").toArrow()
        return cls(table["feature"].to_numpy(), table["weight"].to_numpy())

    def to_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            pa.table({"feature": self.features, "weight": self.weights})
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null and empty texts use only the bias term."""
        return text_function(self._score, "double")(text)

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged. A row's score depends only on its text."""
        return docs.where(self.score(col("text").cast("string")) >= threshold)

    @cached_property
    def _dense(self) -> np.ndarray:
        dense = np.zeros(N_FEATURES + 1, np.float32)
        dense[self.features] = self.weights
        return dense

    def _score(self, texts: pa.Array) -> pa.Array:
        features, values = extract_ngram_features(texts)
        return pa.array(
            sigmoid(
                Ragged(
                    self._dense[features.values] * values.values, features.offsets
                ).reduce()
            )
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_examples: int = 20_000,
    ftrl: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Train a model on a sample of at most ``max_examples`` documents whose ``label`` is 1 (high quality) or 0.

    FTRL runs on evenly sized partitions of the sample, and the resulting weights are averaged. Null, conflicting
    and unmatched labels are skipped, null texts are treated as empty, texts are deduplicated, and other columns
    are ignored. With no training examples, every text scores 0.5.
    """
    with scratch_tables(docs.sparkSession, "quality") as store:
        examples = sample_examples(docs, labels, label, max_examples, store)
        n_tasks = max(1, -(-examples.count() // _EXAMPLES_PER_TASK))
        partitioned = examples.repartitionById(
            n_tasks, expr(f"int(pmod(draw, {n_tasks}))")
        ).sortWithinPartitions("draw")
        partition_weights = map_partitions(
            partitioned, partial(_train_partition, ftrl), "feature long, weight double"
        )
        mean_weight = (F.sum("weight") / n_tasks).cast("float")
        return QualityModel.from_table(
            partition_weights.groupBy("feature").agg(mean_weight.alias("weight"))
        )


def extract_ngram_features(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return each text's distinct feature indices and their values, ``sqrt(feature count / word count)``."""
    words = WordSpans.of(texts)
    word_hashes = words.hashes(lower=True)
    shapes = _word_shapes(words, word_hashes)
    groups = [word_hashes, hash_ngrams(word_hashes, 2), shapes, hash_ngrams(shapes, 2)]
    rows = [
        Ragged((group.values & (N_FEATURES - 1)).astype(np.int32), group.offsets).rows()
        for group in groups
    ]
    bias = np.array([N_FEATURES], np.int32)
    flat_indices = np.concatenate(
        [bias[:0], *(part for parts in zip(*rows) for part in (*parts, bias))]
    )
    features, counts = Ragged.of_sizes(
        flat_indices, sum(group.sizes for group in groups) + 1
    ).tally()
    values = np.sqrt(counts / np.repeat(np.maximum(words.counts, 1), features.sizes))
    values[features.offsets[1:] - 1] = 1
    return features, Ragged(values, features.offsets)


def _word_shapes(words: WordSpans, word_hashes: Ragged) -> Ragged:
    """Hash the classes of each word's first, middle and last two bytes, plus whether it repeats the previous word."""
    char_classes = np.frombuffer(words.data.translate(_CHAR_CLASS_TABLE), np.uint8)
    padded, positions = word_hashes.spaced(1)
    shapes = (padded[positions - 1] == word_hashes.values).astype(np.uint64)
    last_idx = words.ends - 1
    for byte_idx in (
        words.starts,
        (words.starts + last_idx) >> 1,
        np.maximum(last_idx - 1, words.starts),
        last_idx,
    ):
        shapes = (shapes << 8) | char_classes[byte_idx]
    return Ragged(mix(shapes * GOLDEN_RATIO_64), words.offsets)


def _train_partition(
    ftrl: FtrlParams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in iter_text_batches(batches, TEXT_PORTION_BYTES):
        features, values = extract_ngram_features(batch["text"])
        examples += zip(features.rows(), values.rows(), batch["label"].to_pylist())
    weights = ftrl.fit(examples, N_FEATURES + 1)
    yield make_record_batch(
        feature=np.flatnonzero(weights), weight=weights[weights != 0]
    )
