"""Labelled examples for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, coalesce, col, lit, pmod, xxhash64

from rowgate.llm.frames import Store, select_id_and_text, deduplicate_by_id

_SAMPLING_HASH_RANGE = 1 << 40


def sample_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int, store: Store
) -> DataFrame:
    """Sample and materialize up to ``max_examples`` rows of ``text``, ``label`` and ``draw`` (a hash of both).

    ``labels`` must contain ``doc_id`` and the column named by ``label_col``. Labels other than 0 and 1 are ignored,
    and documents with conflicting labels are dropped. Sampling uses a hash of the id, so it is independent of
    partitioning. Examples are deduplicated by text and label so heavily duplicated documents are not overweighted.
    """
    texts = select_id_and_text(deduplicate_by_id(docs))
    parsed_labels = labels.select(
        col("doc_id").cast("long").alias("doc_id"),
        col(label_col).try_cast("double").alias("mark"),
    )
    valid_labels = (
        parsed_labels.where("mark IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("mark").alias("mark"))
        .where("mark IN (0, 1)")
    )
    matched = store(
        valid_labels.join(texts, "doc_id", "left_semi").selectExpr(
            "doc_id", "int(mark) AS label"
        )
    )

    # Downsample first so the sort before the limit stays small regardless of the number of labels.
    fraction = min(1, (2 * max_examples + 100) / max(matched.count(), 1))
    id_hash = pmod(xxhash64("doc_id"), lit(_SAMPLING_HASH_RANGE))
    sampled = (
        matched.where(id_hash < fraction * _SAMPLING_HASH_RANGE)
        .orderBy(id_hash, "doc_id")
        .limit(max_examples)
    )

    examples = texts.join(broadcast(sampled), "doc_id").select(
        coalesce("text", lit("")).alias("text"), "label"
    )
    return store(examples.distinct().withColumn("draw", xxhash64("text", "label")))
