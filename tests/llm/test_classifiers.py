import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from rowgate.llm import jobs
from rowgate.llm.abuse_features import (
    FEATURES,
    INSULTS,
    Lexicon,
    extract_abuse_features,
)
from rowgate.llm.boosting import Booster, Calibration
from rowgate.llm.examples import sample_examples
from rowgate.llm.frames import scratch_tables
from rowgate.llm.quality import (
    FtrlParams,
    QualityModel,
    extract_ngram_features,
    train_quality_model,
)
from rowgate.llm.toxicity import ToxicityModel, train_toxicity_model
from rowgate.sources.tables import read_table
from tests.llm.plain import EDGE_CASE_ROWS, generate_text, collect_sorted_tuples

JOBS = [(jobs.quality_scores, "quality", 0.5), (jobs.toxicity_scores, "toxic", 0.7)]
TRAINERS = [train_quality_model, train_toxicity_model]


@pytest.mark.parametrize(("job", "label", "threshold"), JOBS)
def test_classifies_held_out_documents_of_both_classes(
    spark, larger_sample_dir, job, label, threshold
):
    rows = job(spark, larger_sample_dir).collect()
    assert len(rows) == read_table(spark, larger_sample_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in rows
    )

    # Some low-quality documents are labelled toxic even though they no longer contain any abusive words.
    labels_df = read_table(spark, larger_sample_dir, "labels").where(
        f"'{label}' = 'quality' OR quality >= toxic"
    )
    true_labels = dict(labels_df.select("doc_id", label).collect())
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    )
    assert all(
        confusion_matrix[actual, actual] > 30 * confusion_matrix[actual, 1 - actual]
        for actual in (0, 1)
    )


@pytest.mark.parametrize(("job", "label", "threshold"), JOBS)
def test_scores_ignore_held_out_labels_metadata_and_partitioning(
    spark, sample_dir, tmp_path, job, label, threshold
):
    docs_df = read_table(spark, sample_dir, "documents").withColumns(
        {"lang": lit("xx"), "source": lit("other")}
    )
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    flipped_label = expr(f"if(crc32(string(doc_id)) % 3 = 1, 1 - {label}, {label})")
    read_table(spark, sample_dir, "labels").withColumn(
        label, flipped_label
    ).write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_sorted_tuples(job(spark, str(tmp_path))) == collect_sorted_tuples(
        job(spark, sample_dir)
    )


@pytest.mark.parametrize("train", TRAINERS)
def test_scores_every_edge_case_row_by_text_only(frame, odd_docs, train):
    labels_df = frame(
        "doc_id long, mark int",
        [(1, 0), (2, 0), (4, 1), (6, 1), (7, 0), (8, None), (9, 1), (None, 1)],
    )
    rows = odd_docs.select(
        "text", train(odd_docs, labels_df, "mark").score("text")
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in rows
    )
    assert len({(text or "", score) for text, score in rows}) == len(
        {text or "" for text, _ in rows}
    )


@pytest.mark.parametrize("train", TRAINERS)
@pytest.mark.parametrize(
    ("marks", "low", "high"), [([], 0.5, 0.5), ([1] * 9, 0.7, 1), ([0] * 9, 0, 0.3)]
)
def test_handles_empty_and_single_class_training_data(
    frame, numbered, no_docs, train, marks, low, high
):
    docs_df = (
        numbered([generate_text(seed, 20) for seed in range(9)]) if marks else no_docs
    )
    score_col = train(
        docs_df, frame("doc_id long, mark int", list(enumerate(marks))), "mark"
    ).score("text")
    assert all(
        low <= score <= high
        for (score,) in numbered([generate_text(99, 20), None])
        .select(score_col)
        .collect()
    )
    assert no_docs.select(score_col).collect() == []


def test_sampling_respects_limit_and_skips_invalid_labels(spark, frame, numbered):
    docs_df = numbered(["same", "same", "torn", "null", "seven", *map(str, range(500))])
    edge_case_labels = [
        (0, 1),
        (0, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (9999, 1),
        (None, 0),
    ]
    valid_labels_df = frame(
        "doc_id long, mark int", [(doc_id, doc_id % 2) for doc_id in range(5, 505)]
    )
    with scratch_tables(spark, "test") as store:
        sample_df = sample_examples(
            docs_df, frame("doc_id long, mark int", edge_case_labels), "mark", 10, store
        )
        assert collect_sorted_tuples(sample_df.drop("draw")) == [("same", 1)]
        assert (
            sample_examples(docs_df, valid_labels_df, "mark", 40, store).count() == 40
        )


def test_ftrl_matches_per_coordinate_reference():
    rng = np.random.default_rng(1)
    ftrl = FtrlParams(alpha=0.3, beta=1, l1=1, l2=0.1, epochs=1, min_updates=0)
    feature_indices = np.argsort(rng.random((200, 30)))[:, :3]
    examples = [
        (features, rng.random(3), int(0 in features)) for features in feature_indices
    ]
    z, grad_sq_sums = [0.0] * 30, [0.0] * 30

    def compute_weight(i):
        soft_thresholded = math.copysign(max(abs(z[i]) - ftrl.l1, 0), z[i])
        return -soft_thresholded / (
            (ftrl.beta + math.sqrt(grad_sq_sums[i])) / ftrl.alpha + ftrl.l2
        )

    for features, values, label in examples:
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(compute_weight(i) * x for i, x in zip(features, values))
                )
            )
            - label
        )
        for i, gradient in zip(features, error * values):
            z[i] += gradient - (
                math.sqrt(grad_sq_sums[i] + gradient**2) - math.sqrt(grad_sq_sums[i])
            ) / ftrl.alpha * compute_weight(i)
            grad_sq_sums[i] += gradient**2
    assert ftrl.fit(examples, 30) == pytest.approx(
        [compute_weight(i) for i in range(30)]
    )


def test_ngram_features_capture_word_order_without_truncating_text():
    long_text = generate_text(1, 50_000)
    features, _ = extract_ngram_features(
        pa.array(["red green", "green red", long_text, f"{long_text} LAST!"])
    )
    feature_sets = [set(row.tolist()) for row in features.rows()]
    assert (
        len(feature_sets[0] ^ feature_sets[1]) == 2
        and feature_sets[2] < feature_sets[3]
    )


def test_quality_model_filters_rows_after_table_round_trip(spark, frame, numbered):
    def make_texts(seeds):
        return [
            (
                generate_text(seed, 40)
                if seed % 2
                else generate_text(seed, 40).upper().replace(" ", "!! ")
            )
            for seed in seeds
        ]

    labels_df = frame(
        "doc_id long, quality int", [(doc_id, doc_id % 2) for doc_id in range(20)]
    )
    model = QualityModel.from_table(
        train_quality_model(numbered(make_texts(range(20))), labels_df).to_table(spark)
    )
    filtered_df = model.keep_good(
        numbered(make_texts(range(100, 106))).withColumn("score", lit("mine"))
    )
    assert collect_sorted_tuples(filtered_df.select("doc_id", "score")) == [
        (1, "mine"),
        (3, "mine"),
        (5, "mine"),
    ]


def test_abuse_features_match_expected_values():
    # Synthetic insults, some of them obfuscated.
    texts = ["YOU are an 1d10t, a “m0ron”!!!", "sooo you", "trash day", None]
    abusive, friendly, neutral, empty = (
        dict(zip(FEATURES, row))
        for row in extract_abuse_features(pa.array(texts), Lexicon.of_words(INSULTS))
    )
    expected = {
        "listed_density": 2 / 6,
        "peak_hits": 2,
        "second_person_proximity": 1,
        "shouted_word_rate": 1 / 6,
    }
    assert (
        abusive.items()
        >= {**expected, "exclamation_rate": 3 / 6, "obfuscation_rate": 3 / 6}.items()
    )
    assert (
        friendly.items()
        >= {
            "strong_hits": 0,
            "second_person_density": 0.5,
            "stretched_letter_rate": 0.5,
        }.items()
    )
    assert (
        neutral.items()
        >= {
            "strong_hits": 1,
            "second_person_proximity": 0,
            "punctuation_rate": 0,
        }.items()
    )
    assert set(empty.values()) == {0}


def test_lexicon_learns_unlisted_stems(frame, numbered):
    # "zorq" is a made-up slur that gets a different suffix in each text.
    def make_texts(seeds):
        return [
            generate_text(seed, 39)
            + f" zorq{generate_text(seed, 1)}" * 2 * (seed % 3 == 0)
            for seed in seeds
        ]

    labels_df = frame(
        "doc_id long, toxic int",
        [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(90)],
    )
    model = train_toxicity_model(
        numbered(make_texts(range(90))), labels_df, listed_words=[]
    )
    assert collect_sorted_tuples(
        model.drop_toxic(numbered(make_texts(range(300, 306)))).select("doc_id")
    ) == [(1,), (2,), (4,), (5,)]


def test_toxicity_model_save_and_load_preserves_scores(
    spark, frame, numbered, odd_docs, tmp_path
):
    # "zorq" is a made-up slur.
    docs_df = numbered(
        [
            generate_text(seed, 39) + " you zorq" * 2 * (seed % 3 == 0)
            for seed in range(60)
        ]
    )
    labels_df = frame(
        "doc_id long, toxic int",
        [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(60)],
    )
    model = train_toxicity_model(docs_df, labels_df)
    path = tmp_path / "toxicity.json"
    model.save(spark, str(path))
    loaded_model = ToxicityModel.load(spark, str(path))
    texts_df = docs_df.select("text").union(odd_docs.select("text"))
    before, after = zip(
        *texts_df.select(model.score("text"), loaded_model.score("text")).collect()
    )
    assert before == after and min(after) < 0.3 and max(after) > 0.7

    path.write_text(path.read_text().replace(FEATURES[0], "retired_feature"))
    with pytest.raises(ValueError, match="other features"):
        ToxicityModel.load(spark, str(path))


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(1).random((3000, 4))
    labels = ((features[:, 0] > 0.3) != (features[:, 1] > 0.6)).astype(int)
    assert (
        (Booster().fit(features[:2000], labels[:2000]).margins(features[2000:]) > 0)
        == labels[2000:]
    ).mean() > 0.97


def test_calibration_matches_isotonic_min_max_formula():
    labels = (np.random.default_rng(1).random(40) < np.linspace(0, 1, 40)).astype(int)
    expected = [
        max(min(labels[i : j + 1].mean() for j in range(k, 40)) for i in range(k + 1))
        for k in range(40)
    ]
    margins = np.arange(40.0)
    assert Calibration.fit(margins[::-1], labels[::-1])(margins) == pytest.approx(
        expected
    )
    assert Calibration.fit(np.zeros(4), np.array([0, 1, 1, 1]))(
        np.array([-9, 9])
    ) == pytest.approx([0.75, 0.75])
