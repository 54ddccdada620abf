"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

No fixed word list covers all languages and slang, so the lexicon is extended with words and stems that occur
mostly in toxic examples. Training uses k-fold cross-fitting to limit label leakage: each example's features come
from an out-of-fold lexicon and its calibration margin from out-of-fold trees, as they would for unseen text.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, greatest, lit, pmod, when

from rowgate.llm.abuse_features import (
    FEATURES,
    INSULTS,
    Lexicon,
    Tier,
    extract_abuse_features,
    split_words,
    hash_words_and_stems,
)
from rowgate.llm.arrays import Ragged, matrix_to_ragged, sigmoid
from rowgate.llm.boosting import Booster, Calibration, TreeEnsemble
from rowgate.llm.examples import sample_examples
from rowgate.llm.frames import scratch_tables
from rowgate.llm.tasks import make_record_batch, map_texts, text_function
from rowgate.sources import files

_N_FOLDS = 5

# Term occurrences are capped per text. Each tier requires (minimum toxic texts, minimum occurrences in them).
_MAX_USES_PER_TEXT = 3
_MIN_EVIDENCE = {Tier.WEAK: (2, 3), Tier.STRONG: (3, 5)}

# Minimum ratio of a term's per-text frequency in toxic examples to that in clean examples.
_MIN_LIFT = 15

# Isotonic calibration has long plateaus. Blend in a little of the raw probability to preserve ranking within them.
_RAW_SCORE_WEIGHT = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    forest: TreeEnsemble
    calibration: Calibration

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Read what :meth:`save` wrote. A model whose trees were grown on other features is refused."""
        payload = json.loads(files.read_text(spark, path), object_hook=_array_from_json)
        if tuple(payload["features"]) != FEATURES:
            raise ValueError(
                f"the model in {path} was trained on other features; train it again"
            )
        return cls(
            Lexicon(**payload["lexicon"]),
            TreeEnsemble(**payload["forest"]),
            Calibration(**payload["calibration"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file at ``path`` so that later runs can reproduce its scores without the labels."""
        files.write_text(
            spark,
            path,
            json.dumps({"features": FEATURES, **asdict(self)}, default=_array_to_json),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, based on the full text. Null text is treated as empty."""
        return text_function(self._score, "double")(text)

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged. A row's score depends only on its text."""
        return docs.where(self.score(col("text").cast("string")) < threshold)

    def _score(self, texts: pa.Array) -> pa.Array:
        margins = self.forest.margins(extract_abuse_features(texts, self.lexicon))
        return pa.array(
            (1 - _RAW_SCORE_WEIGHT) * self.calibration(margins)
            + _RAW_SCORE_WEIGHT * sigmoid(margins)
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    listed_words: Iterable[str] = INSULTS,
    max_examples: int = 20_000,
    max_terms: int = 50_000,
    booster: Booster = Booster(),
) -> ToxicityModel:
    """Train on a sample of at most ``max_examples`` documents whose ``label`` is 1 (toxic) or 0.

    Term counting and feature extraction run in Spark. Only the top ``max_terms`` terms by toxic occurrences and one
    feature vector per example are collected to the driver. Null, conflicting and unmatched labels are skipped, null
    text is treated as empty, texts are deduplicated, and other columns are ignored. With no training examples,
    every text scores 0.5.
    """
    with scratch_tables(docs.sparkSession, "toxicity") as store:
        examples_df = sample_examples(docs, labels, label, max_examples, store)
        examples_df = examples_df.withColumn("fold", pmod("draw", lit(_N_FOLDS)))
        *out_of_fold_lexicons, lexicon = _learn_lexicons(
            examples_df, Lexicon.of_words(listed_words), max_terms
        )
        schema = "draw long, fold long, label int, features array<double>"
        feature_table = (
            map_texts(
                examples_df, partial(_extract_features, out_of_fold_lexicons), schema
            )
            .toArrow()
            .sort_by("draw")
        )

    features = Ragged.from_lists(
        feature_table["features"].combine_chunks()
    ).values.reshape(-1, len(FEATURES))
    folds = feature_table["fold"].to_numpy()
    targets = feature_table["label"].to_numpy()
    margins = np.zeros(len(targets))
    for held_out in (folds == fold for fold in range(_N_FOLDS)):
        margins[held_out] = booster.fit(
            features[~held_out], targets[~held_out]
        ).margins(features[held_out])
    return ToxicityModel(
        lexicon, booster.fit(features, targets), Calibration.fit(margins, targets)
    )


def _array_to_json(array: np.ndarray) -> dict:
    return {"dtype": array.dtype.name, "values": array.tolist()}


def _array_from_json(fields: dict) -> np.ndarray | dict:
    return np.array(fields["values"], fields["dtype"]) if "dtype" in fields else fields


def _learn_lexicons(
    examples_df: DataFrame, seed_lexicon: Lexicon, max_terms: int
) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon learned from all folds."""
    term_counts_df = map_texts(
        examples_df, _count_terms, "term long, fold long, label int, uses long"
    )
    held_out_folds = range(_N_FOLDS + 1)
    class_counts = Counter(dict(examples_df.groupBy("label").count().collect()))

    def compute_out_of_fold_tier(fold: int) -> Column:
        is_toxic = when(col("fold") != fold, col("label"))
        toxic_count = F.sum(is_toxic * col("uses"))
        clean_count = F.sum((1 - is_toxic) * col("uses"))
        eligible_tiers = [
            when((F.sum(is_toxic) >= min_texts) & (toxic_count >= min_count), int(tier))
            for tier, (min_texts, min_count) in _MIN_EVIDENCE.items()
        ]
        meets_min_lift = (
            toxic_count * class_counts[0] >= _MIN_LIFT * clean_count * class_counts[1]
        )
        return coalesce(when(meets_min_lift, greatest(*eligible_tiers)), lit(0))

    terms_df = term_counts_df.groupBy("term").agg(
        F.array(*map(compute_out_of_fold_tier, held_out_folds)).alias("tiers"),
        expr("sum(uses * label)").alias("evidence"),
    )
    top_terms = (
        terms_df.where("array_max(tiers) > 0")
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()
    )
    hashes = top_terms["term"].to_numpy().view(np.uint64)
    tiers = Ragged.from_lists(top_terms["tiers"].combine_chunks()).values.reshape(
        -1, len(held_out_folds)
    )
    return [
        seed_lexicon.extended(hashes[fold_tiers > 0], fold_tiers[fold_tiers > 0])
        for fold_tiers in tiers.T
    ]


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(batch["text"])
    terms = np.column_stack(hash_words_and_stems(words))
    keep_mask = np.column_stack(
        [np.ones(len(terms), bool), terms[:, 1:] != terms[:, :1]]
    )
    distinct_terms, counts = (
        Ragged(terms.ravel(), words.offsets * terms.shape[1])
        .where(keep_mask.ravel())
        .tally()
    )
    fold, label = (
        batch[name].take(distinct_terms.owners) for name in ("fold", "label")
    )
    return make_record_batch(
        term=distinct_terms.values,
        fold=fold,
        label=label,
        uses=np.minimum(counts, _MAX_USES_PER_TEXT),
    )


def _extract_features(
    without_fold: Sequence[Lexicon], batch: pa.RecordBatch
) -> pa.RecordBatch:
    features = np.zeros((len(batch), len(FEATURES)))
    for fold, lexicon in enumerate(without_fold):
        in_fold = batch["fold"].to_numpy() == fold
        features[in_fold] = extract_abuse_features(
            batch["text"].filter(in_fold), lexicon
        )
    return make_record_batch(
        draw=batch["draw"],
        fold=batch["fold"],
        label=batch["label"],
        features=matrix_to_ragged(features).to_lists(),
    )
