from collections import Counter

import corpus_pipeline
from rowgate.llm.frames import materialize_result
from rowgate.sources.tables import read_table
from tests.llm.plain import (
    CONFLICTING_COLUMN_NAMES,
    expected_near_duplicate_rows,
    find_repeated_spans,
    get_validated_sequence_lengths,
)


def collect_stage_outputs(spark, docs, data_dir):
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(
            materialize_result(
                stage(spark, outputs[-1] if outputs else docs, data_dir), "test"
            )
        )
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    return [output.collect() for output in outputs]


def test_each_stage_processes_previous_stage_output(spark, sample_dir, library_ids):
    *cleaned, mixed, packed = collect_stage_outputs(
        spark, read_table(spark, sample_dir, "documents"), sample_dir
    )
    filtered, deduplicated, trimmed = (
        {row.doc_id: row.text for row in rows} for rows in cleaned
    )

    labels = read_table(spark, sample_dir, "labels").collect()
    assert all(row.doc_id in filtered for row in labels if row.quality)
    assert sum(row.doc_id in filtered for row in labels if not row.quality) <= 2
    assert (
        sorted(deduplicated)
        == [
            doc_id
            for doc_id, _, _, is_kept in expected_near_duplicate_rows(filtered, 5, 80)
            if is_kept
        ]
        != sorted(filtered)
    )
    ids_with_repeated_spans = {
        doc_id for doc_id, spans in find_repeated_spans(deduplicated).items() if spans
    }
    assert {
        doc_id for doc_id, text in deduplicated.items() if trimmed.get(doc_id) != text
    } == ids_with_repeated_spans

    assert all(
        row.text == trimmed[row.doc_id] and row.n_chars == len(row.text)
        for row in mixed
    )
    copy_counts = Counter(row.doc_id for row in mixed)
    assert len(copy_counts) < len(trimmed) and 1 < max(copy_counts.values()) <= 3
    assert sum(get_validated_sequence_lengths(packed, 4096)) == sum(
        len(library_ids(row.text)) + 1 for row in mixed
    )
    end_to_end_rows = corpus_pipeline.run(spark, sample_dir).collect()
    assert sorted(row[:5] for row in end_to_end_rows) == sorted(
        row[:5] for row in packed
    )


def test_pipeline_handles_edge_case_rows_and_preserves_columns(
    spark, odd_docs, sample_dir
):
    *intermediate_outputs, packed = collect_stage_outputs(spark, odd_docs, sample_dir)
    assert all(
        row[name] == "mine"
        for rows in intermediate_outputs
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
    )
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in intermediate_outputs[-1]
    )
    assert {row.doc_id for row in packed} & {4, 5, 6, None} == {4, 6}


def test_empty_input_produces_empty_stage_outputs(spark, no_docs, sample_dir):
    assert collect_stage_outputs(spark, no_docs, sample_dir) == [[]] * 5
