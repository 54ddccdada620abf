import random
from pathlib import Path

import pytest

from rowgate.llm import frames
from rowgate.llm.components import connected_components
from tests.llm.plain import (
    EDGE_CASE_IDS,
    find_connected_components,
    collect_sorted_tuples,
)


def test_failure_cleans_up_scratch_tables_and_keeps_materialized_results(spark):
    with pytest.raises(ZeroDivisionError), frames.scratch_tables(
        spark, "test"
    ) as store:
        scratch_df = store(spark.range(3))
        result_df = frames.materialize_result(scratch_df, "test")
        raise ZeroDivisionError
    assert not any(Path.from_uri(uri).exists() for uri in scratch_df.inputFiles())
    assert result_df.count() == 3


def test_deduplicate_by_id_is_independent_of_row_order(odd_docs):
    deduplicated_rows = collect_sorted_tuples(frames.deduplicate_by_id(odd_docs))
    assert [row[0] for row in deduplicated_rows] == EDGE_CASE_IDS
    assert (
        collect_sorted_tuples(
            frames.deduplicate_by_id(odd_docs.orderBy("text", ascending=False))
        )
        == deduplicated_rows
    )


@pytest.mark.parametrize("limit", [2, 3])
def test_keys_are_broadcast_only_up_to_the_limit(spark, monkeypatch, limit):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", limit)
    df, keys_df = spark.range(6), spark.range(3)
    for joined_df in (
        frames.filter_by_keys(df, keys_df),
        frames.join_by_key(df, keys_df, "id"),
    ):
        assert (
            "BroadcastHashJoin"
            in joined_df._jdf.queryExecution().executedPlan().toString()
        ) == (limit == 3)
        assert collect_sorted_tuples(joined_df) == [(0,), (1,), (2,)]


def test_connected_components_on_chain_star_and_random_graphs(spark, frame):
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(300, 600), 300)
    edges = [
        *zip(range(299), range(1, 300)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((999, node) for node in range(900, 999)),
    ]
    edges += [tuple(rng.sample(range(600, 900), 2)) for _ in range(200)] * 2
    edges_df = frame(
        "node long, target long", [(max(edge), min(edge)) for edge in edges]
    )
    with frames.scratch_tables(spark, "test") as store:
        actual = collect_sorted_tuples(connected_components(edges_df, store))
    assert actual == [
        (node, root)
        for node, root in find_connected_components(range(1000), edges).items()
        if node != root
    ]
