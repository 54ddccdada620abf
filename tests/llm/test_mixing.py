from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from rowgate.llm import jobs, mixing
from rowgate.llm.mixing import allocate_capped_shares, mix_sources, cycle_weights
from tests.llm.plain import (
    EDGE_CASE_IDS,
    WORD_PATTERN,
    load_document_texts,
    collect_sorted_tuples,
)


def allocate_with_caps(total, weights, caps):
    """Allocate the total by weight, redistributing the excess until no share exceeds its cap."""
    capped = set()
    while True:
        uncapped_weight = sum(
            weight for index, weight in enumerate(weights) if index not in capped
        )
        remaining = total - sum(caps[index] for index in capped)
        shares = [
            caps[index] if index in capped else remaining * weight / uncapped_weight
            for index, weight in enumerate(weights)
        ]
        if not (
            over_cap := {
                index for index, share in enumerate(shares) if share > caps[index]
            }
        ):
            return shares
        capped |= over_cap


@pytest.fixture
def sized(spark):
    """Return documents skewed across three sources: one dominant, one medium and one tiny."""
    source = (
        when(col("id") < 4, "tiny").when(col("id") < 600, "middle").otherwise("hot")
    )
    return spark.range(3000).select(
        col("id").alias("doc_id"), source.alias("source"), (col("id") % 97).alias("n")
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 9), st.integers(0, 500)), min_size=1, max_size=8),
    st.integers(0, 2000),
)
def test_capped_shares_match_iterative_redistribution(sources, total):
    weights, caps = zip(*sources)
    assert allocate_capped_shares(total, weights, caps) == pytest.approx(
        allocate_with_caps(total, weights, caps), abs=1e-9
    )


def test_job_meets_every_source_target(spark, sample_dir):
    rows = jobs.source_mix(spark, sample_dir).collect()
    texts = load_document_texts(sample_dir)
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(WORD_PATTERN.findall(text)) for doc_id, text in texts.items()
    }
    assert all(0 <= row.taken <= 3 * row.size for row in rows)

    groups = [
        [row for row in rows if row.source == source]
        for source in sorted({row.source for row in rows})
    ]
    sizes = [sum(row.size for row in group) for group in groups]
    targets = allocate_with_caps(
        sum(sizes),
        [1 + index % 3 for index in range(len(sizes))],
        [3 * size for size in sizes],
    )
    for group, size, target in zip(groups, sizes, targets):
        assert all(
            row.source_size == size and row.target == pytest.approx(target)
            for row in group
        )
        assert sum(row.taken for row in group) == pytest.approx(target, rel=0.01)


def test_blocks_have_equal_size_and_every_schedule_prefix_follows_weights(sized):
    weights = {"hot": 0.7, "middle": 0.3}
    mix = mix_sources(sized, weights, size=col("n"), block_size=32)
    rows_by_slot = defaultdict(list)
    for row in mix.schedule.orderBy("slot", "offset").collect():
        assert row.offset == sum(previous.length for previous in rows_by_slot[row.slot])
        assert row.start + row.length <= row.doc_id % 97
        rows_by_slot[row.slot].append(row)
    assert list(rows_by_slot) == list(range(len(rows_by_slot)))
    assert (
        {sum(row.length for row in block) for block in rows_by_slot.values()}
        == {mix.block_size}
        == {32}
    )

    block_counts = Counter()
    for slot, block in rows_by_slot.items():
        block_counts.update({row.source for row in block})
        assert all(
            abs(block_counts[source] - weight * (slot + 1)) < 4
            for source, weight in weights.items()
        )
    rows = [row for block in rows_by_slot.values() for row in block]
    tokens = [
        (row.doc_id, row.epoch, row.start + offset)
        for row in rows
        for offset in range(row.length)
    ]
    assert len(tokens) == len(set(tokens))


def test_mix_caps_small_source_at_max_epochs_and_is_deterministic_per_seed(sized):
    def collect_usage(docs_df, seed):
        return collect_sorted_tuples(
            mix_sources(
                docs_df, cycle_weights(1), size=col("n"), max_epochs=2, seed=seed
            ).usage()
        )

    rows = collect_usage(sized, 0)
    assert [
        (size, taken)
        for _, source, size, _, _, taken in rows
        if source == "tiny" and taken > 2 * size
    ] == []
    assert {target for _, source, _, _, target, _ in rows if source == "tiny"} == {12}
    assert collect_usage(sized.repartition(7), 0) == rows != collect_usage(sized, 1)


def test_mixes_edge_case_rows_and_preserves_columns(odd_docs):
    mix = mix_sources(odd_docs, jobs.SOURCE_WEIGHTS)
    usage = {row.doc_id: row for row in mix.usage().collect()}
    assert sorted(usage) == EDGE_CASE_IDS
    assert [(usage[doc_id].size, usage[doc_id].taken) for doc_id in (1, 2, 3)] == [
        (0, 0)
    ] * 3
    assert (usage[4].source, usage[4].source_size, usage[4].target) == (None, 80, 240)

    mixed_rows = mix.apply(odd_docs).collect()
    assert set(mixed_rows) <= set(odd_docs.collect())
    expected = {
        doc_id: int(row.taken / row.size + 0.5)
        for doc_id, row in usage.items()
        if row.size
    }
    assert Counter(row.doc_id for row in mixed_rows) == +Counter(expected)


def test_empty_input_returns_empty_mix(no_docs):
    mix = mix_sources(no_docs, jobs.SOURCE_WEIGHTS)
    assert (
        mix.usage().count() == mix.schedule.count() == mix.apply(no_docs).count() == 0
    )


def test_rejects_negative_weights_and_too_many_sources(sized, monkeypatch):
    with pytest.raises(ValueError, match="not negative"):
        allocate_capped_shares(1, [-1], [1])
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="more than 2 sources"):
        mix_sources(sized, {}, size=col("n"))
