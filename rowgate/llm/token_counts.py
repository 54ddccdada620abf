"""Token counting, cached by content digest to avoid encoding the same content twice with the same tokenizer."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
    unhex,
    xxhash64,
)

from rowgate.llm.frames import (
    Store,
    filter_by_keys,
    select_id_and_text,
    materialize_result,
    scratch_tables,
)
from rowgate.llm.tasks import text_function
from rowgate.llm.vocabulary import ENCODING_PORTION_BYTES, Vocabulary
from rowgate.sources import files
from rowgate.sources.tables import create_empty_df

_CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"


@dataclass(frozen=True)
class TokenCountCache:
    """An append-only Parquet table of token counts, keyed by content digest and partitioned by tokenizer version."""

    path: str

    def read(self, spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
        """Return one row per digest for this tokenizer, deduplicating entries appended by concurrent runs."""
        exists = files.exists(spark, self.path)
        cache_df = (
            spark.read.schema(_CACHE_SCHEMA).parquet(self.path)
            if exists
            else create_empty_df(spark, _CACHE_SCHEMA)
        )
        counts_df = cache_df.where(col("tokenizer") == vocabulary.version)
        return counts_df.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    def append(self, counts_df: DataFrame, vocabulary: Vocabulary) -> None:
        entries_df = counts_df.select(
            "digest", "n_tokens", lit(vocabulary.version).alias("tokenizer")
        )
        entries_df.write.parquet(self.path, "append", partitionBy="tokenizer")


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, cache: TokenCountCache
) -> DataFrame:
    """Count the tokens in each text. Only distinct cache misses are encoded, and their counts are then cached.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``from_cache`` for every input row, including duplicates
    and rows with a null id. Null text is treated as empty, texts are never truncated, other columns are
    ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    texts_df = (
        select_id_and_text(docs)
        .fillna({"text": ""})
        .withColumn("row_key", xxhash64("doc_id", "text"))
    )
    digest = _content_digest(col("text"), vocabulary).alias("digest")
    count_udf = text_function(
        lambda batch: pa.array(vocabulary.encode(batch).sizes),
        "long",
        ENCODING_PORTION_BYTES,
    )

    with scratch_tables(spark, "token-counts") as store:
        metadata_df = store(
            texts_df.select(
                "doc_id",
                octet_length("text").cast("long").alias("n_bytes"),
                "row_key",
                digest,
            )
        )
        digests_df = metadata_df.groupBy("digest").agg(
            F.min("row_key").alias("row_key")
        )
        digests_df = store(
            digests_df.join(cache.read(spark, vocabulary), "digest", "left")
        )
        counts_df = digests_df.where("n_tokens IS NOT NULL").select(
            "digest", "n_tokens", lit(True).alias("from_cache")
        )

        cache_misses_df = digests_df.where("n_tokens IS NULL").select("row_key")
        if not cache_misses_df.isEmpty():
            uncached_texts_df = _deduplicate_texts_by_key(
                texts_df, cache_misses_df, metadata_df.select("row_key"), store
            )
            new_counts_df = store(
                uncached_texts_df.select(
                    digest, count_udf("text").alias("n_tokens")
                ).distinct()
            )
            cache.append(new_counts_df, vocabulary)
            counts_df = counts_df.union(
                new_counts_df.withColumn("from_cache", lit(False))
            )

        result_df = metadata_df.join(counts_df, "digest").select(
            "doc_id", "n_bytes", "n_tokens", "from_cache"
        )
        return materialize_result(result_df, "token-counts")


def _deduplicate_texts_by_key(
    texts_df: DataFrame, target_keys_df: DataFrame, all_keys_df: DataFrame, store: Store
) -> DataFrame:
    """Return the text for each target key. Exact duplicate rows share a key, and only those go through ``distinct``."""
    duplicate_keys_df = store(
        all_keys_df.groupBy("row_key")
        .count()
        .where("count > 1")
        .join(target_keys_df, "row_key")
        .drop("count")
    )
    if duplicate_keys_df.isEmpty():
        return filter_by_keys(texts_df, target_keys_df).select("text")
    unique_df = filter_by_keys(
        texts_df, store(target_keys_df.join(duplicate_keys_df, "row_key", "left_anti"))
    )
    return unique_df.select("text").union(
        filter_by_keys(texts_df, duplicate_keys_df).select("text").distinct()
    )


def _content_digest(text: Column, vocabulary: Vocabulary) -> Column:
    """Return the SHA-256 of the text, applying only normalization that cannot change its token count."""
    if vocabulary.by_word:
        text = trim(regexp_replace(text, r"[\t-\r ]{2,}|[\t-\r]", " "))
    return unhex(sha2(text, 256))
