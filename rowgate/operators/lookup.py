"""Skew-tolerant joins against lookup tables that may be as large as the input."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    equal_null,
    explode,
    isnotnull,
    lit,
    octet_length,
    posexplode_outer,
    rand,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from rowgate.functions.columns import build_struct
from rowgate.functions.predicates import all_of
from rowgate.rules import RuleError
from rowgate.session import session_settings, get_shared_folder

# Broadcast threshold for join keys. Their size includes a fixed per-row overhead.
BROADCAST_BYTES = 32 * 2**20
ROW_OVERHEAD_BYTES = 64

# A key is hot if it has at least this many rows, estimated from a sample. Any key outside the top
# MAX_HOT_KEYS accounts for less than 0.1% of the rows, which an unsalted join can handle.
HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 1_000
SAMPLE_FRACTION = 0.002

_SALT = "_salt"
_LOOKUP_SALT = "_lookup_salt"


@dataclass(frozen=True)
class JoinKeyStats:
    """Statistics used to choose a join strategy: the exact size of the keys and the hashes of hot keys."""

    size_in_bytes: int
    hot_hashes: tuple[int, ...]


def measure_keys(
    rows: DataFrame, key_lists: Sequence[Sequence[Column]]
) -> list[JoinKeyStats]:
    """Compute statistics for several join keys in one scan of ``rows``, shuffling only a small sample of hashes."""
    key_metrics = [
        build_struct(
            size=octet_length(concat_ws("", *(key.cast("string") for key in keys))),
            hash=when(col("_sampled"), xxhash64(*keys)),
        )
        for keys in key_lists
    ]
    flagged_df = rows.withColumn("_sampled", rand(seed=0) < SAMPLE_FRACTION)
    counts_df = (
        flagged_df.select(posexplode_outer(array(*key_metrics)).alias("key_no", "key"))
        .groupBy("key_no", "key.hash")
        .agg(count("*").alias("rows"), F.sum("key.size").alias("size"))
    )
    hot_key = when(
        isnotnull("hash") & (col("rows") >= HOT_KEY_ROWS * SAMPLE_FRACTION),
        struct("rows", "hash"),
    )
    top_hashes = F.slice(sort_array(collect_list(hot_key), asc=False), 1, MAX_HOT_KEYS)[
        "hash"
    ]
    totals_df = counts_df.groupBy("key_no").agg(
        F.sum(col("size") + col("rows") * ROW_OVERHEAD_BYTES), top_hashes
    )
    key_stats = {
        key_no: JoinKeyStats(size, tuple(hashes))
        for key_no, size, hashes in totals_df.collect()
    }
    return [
        key_stats.get(key_no, JoinKeyStats(0, ())) for key_no in range(len(key_lists))
    ]


def left_join_lookup(
    rows: DataFrame,
    keys: Sequence[Column],
    lookup_df: DataFrame,
    precomputed: tuple[DataFrame, JoinKeyStats] | None = None,
) -> DataFrame:
    """Left join the fixed-width columns of ``lookup_df`` onto ``rows`` using null-safe key equality.

    The leading columns of ``lookup_df`` are its join keys, which must be unique and match the types of ``keys``.
    ``precomputed`` may supply a cheaper DataFrame with the same keys, such as ``rows`` before earlier
    lookups, along with its key statistics.

    Small inputs, such as a micro-batch, are not shuffled: their keys filter the lookup table in a
    broadcast semi join and the matches are broadcast back. Otherwise both sides are shuffled, with
    hot keys salted across many tasks. Sampling affects only the salting, never the result.
    """
    key_names = [f"_lookup_key_{i}" for i in range(len(keys))]
    lookup_df = lookup_df.toDF(*key_names, *lookup_df.columns[len(keys) :])
    key_source_df, stats = precomputed or (rows, *measure_keys(rows, [keys]))
    keys_df = key_source_df.select(*keys).toDF(
        *(f"_wanted{name}" for name in key_names)
    )
    join_condition = all_of(
        equal_null(key, col(name)) for key, name in zip(keys, key_names)
    )

    if stats.size_in_bytes <= BROADCAST_BYTES:
        semi_join_condition = all_of(
            equal_null(col(name), col(f"_wanted{name}")) for name in key_names
        )
        matched_df = lookup_df.join(
            broadcast(keys_df), semi_join_condition, "left_semi"
        )
        return rows.join(broadcast(matched_df), join_condition, "left").drop(*key_names)

    if stats.hot_hashes:
        num_salts = max(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 64
        )
        hot_hashes = [lit(key_hash) for key_hash in stats.hot_hashes]
        # Salting by partition ID distributes even identical rows and is stable across task retries.
        rows = rows.withColumn(
            _SALT,
            when(
                xxhash64(*keys).isin(hot_hashes), spark_partition_id() % num_salts
            ).otherwise(0),
        )
        max_salt = when(xxhash64(*key_names).isin(hot_hashes), num_salts - 1).otherwise(
            0
        )
        lookup_df = lookup_df.withColumn(
            _LOOKUP_SALT, explode(sequence(lit(0), max_salt))
        )
        join_condition &= col(_SALT) == col(_LOOKUP_SALT)
    return rows.join(lookup_df, join_condition, "left").drop(
        *key_names, _SALT, _LOOKUP_SALT
    )


class PreparedSets:
    """Cache of reference sets that are deduplicated, partitioned and sorted once for reuse across micro-batches."""

    def __init__(self) -> None:
        self._sets: list[tuple[DataFrame, DataFrame]] = []

    def matches(self, keys_df: DataFrame, ref_df: DataFrame) -> DataFrame:
        """Return the distinct ``ref_df`` rows found in ``keys_df``. The join shuffles only ``keys_df``."""
        key = struct("*").alias("key")
        prepared = next(
            (
                cached_df
                for source_df, cached_df in self._sets
                if source_df.sameSemantics(ref_df)
            ),
            None,
        )
        if prepared is None:
            get_shared_folder(ref_df.sparkSession)
            # A checkpoint preserves partitioning and sort order only if it was planned without AQE.
            with session_settings(
                ref_df.sparkSession, {"spark.sql.adaptive.enabled": "false"}
            ):
                prepared = (
                    ref_df.select(key)
                    .distinct()
                    .sortWithinPartitions("key")
                    .checkpoint()
                )
            self._sets.append((ref_df, prepared))
        return prepared.join(
            keys_df.toDF(*ref_df.columns).distinct().select(key), "key", "left_semi"
        ).select("key.*")


class Lookups:
    """Collects the membership checks required by a table's row rules and applies them as joins."""

    def __init__(
        self,
        rows: DataFrame,
        by: Sequence[str] = (),
        prepared: PreparedSets | None = None,
    ) -> None:
        self.rows = rows
        self._prepared = prepared
        self.by = list(by)
        self._tests: list[tuple[Sequence[Column], DataFrame, bool]] = []

    def __len__(self) -> int:
        return len(self._tests)

    @property
    def flags(self) -> list[str]:
        """Names of the match flag columns that ``joined()`` adds."""
        return [f"_found_{i}" for i in range(len(self._tests))]

    def contains(
        self, keys: Sequence[Column], ref_df: DataFrame, *, stored: bool = True
    ) -> Column:
        """Register a check that ``keys`` exist in ``ref_df``. The returned column resolves against ``joined()``.

        Use ``stored=False`` when ``ref_df`` is derived from the input rows; it must then already be deduplicated.
        """
        self._tests.append((keys, ref_df, stored))
        return isnotnull(self.flags[-1])

    def joined(self) -> DataFrame:
        if not self._tests:
            return self.rows
        if self.rows.isStreaming:
            raise RuleError(
                "rules about uniqueness or stored sets apply to micro-batches, not to a whole stream"
            )
        df = self.rows
        key_stats = measure_keys(self.rows, [keys for keys, _, _ in self._tests])
        for (keys, ref_df, stored), flag, stats in zip(
            self._tests, self.flags, key_stats
        ):
            if stored and self._prepared:
                ref_df = self._prepared.matches(self.rows.select(*keys), ref_df)
            elif stored:
                ref_df = ref_df.distinct()
            df = left_join_lookup(
                df, keys, ref_df.withColumn(flag, lit(True)), (self.rows, stats)
            )
        return df
