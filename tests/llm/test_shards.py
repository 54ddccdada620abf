import itertools
import zlib
from collections import Counter

import numpy as np
import pytest

from rowgate.llm import jobs, tasks
from rowgate.llm.feistel import FeistelPermutation
from rowgate.llm.shards import TokenShards, write_token_shards
from tests.llm.plain import (
    EDGE_CASE_ROWS,
    generate_text,
    load_document_texts,
    collect_sorted_tuples,
)


def read_corpus_token_ids(shards: TokenShards) -> list[int]:
    """Read token IDs from the shard files in original corpus order, including padding."""
    slots = shards.order.forward(range(shards.n_sequences))
    return np.array(list(shards.read()))[slots].ravel().tolist()


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    permutation = FeistelPermutation(size, key=5)
    slots = permutation.forward(range(size))
    assert sorted(slots) == permutation.backward(slots).tolist() == list(range(size))


def test_permutation_depends_on_key_decorrelates_neighbours_and_supports_large_sizes():
    slots_a, slots_b = (
        FeistelPermutation(10_000, key).forward(range(10_000)) for key in (1, 2)
    )
    assert (slots_a == slots_b).sum() < 10
    assert abs(np.corrcoef(slots_a[1:], slots_a[:-1])[0, 1]) < 0.05
    large_permutation = FeistelPermutation(2**62 + 1, key=1)
    indices = [0, 2**40, 2**62]
    assert (
        large_permutation.backward(large_permutation.forward(indices)).tolist()
        == indices
    )
    with pytest.raises(ValueError):
        large_permutation.forward([-1])


def test_job_writes_all_tokens_and_matching_index(
    spark, sample_dir, library_ids, tmp_path
):
    output_dir = tmp_path / "with a space"
    index = jobs.training_shards(spark, sample_dir, path=str(output_dir)).collect()
    documents = [
        [*library_ids(text), jobs.END_OF_TEXT_ID]
        for _, text in sorted(load_document_texts(sample_dir).items())
    ]
    expected = list(itertools.chain(*documents))
    assert read_corpus_token_ids(TokenShards.open(str(output_dir))) == expected + [
        jobs.END_OF_TEXT_ID
    ] * (-len(expected) % 2048)

    assert sorted(row.slot for row in index) == list(range(len(index)))
    doc_start_offsets = {}
    for row in sorted(index, key=lambda row: row.sequence_id):
        sequence_bytes = (output_dir / f"shard-{row.shard:06d}.bin").read_bytes()[
            row.byte_offset :
        ][:4096]
        assert zlib.crc32(sequence_bytes) == row.ids_crc32
        assert (
            np.frombuffer(sequence_bytes, "<u2")[: row.n_tokens].tolist()
            == expected[row.sequence_id * 2048 :][:2048]
        )
        for doc_id, offset in zip(row.doc_ids, row.doc_offsets):
            doc_start_offsets.setdefault(doc_id, row.sequence_id * 2048 + offset)
    assert list(doc_start_offsets.values()) == [
        0,
        *itertools.accumulate(map(len, documents[:-1])),
    ]


def test_shards_are_deterministic_per_key_and_reads_resume_from_any_slot(
    numbered, vocabulary, tmp_path
):
    docs = numbered([generate_text(seed, 5 + seed % 40) for seed in range(100)])

    def write_shards(name, df, **options):
        layout = {"end_id": 0, "sequence_length": 8, "shard_sequences": 400}
        shards = write_token_shards(
            df, vocabulary, str(tmp_path / name), **layout, **options
        )
        return shards, [
            path.read_bytes() for path in sorted((tmp_path / name).glob("*shard*"))
        ]

    shards, contents = write_shards("one", docs)
    assert len(contents) == shards.n_shards > 2 and {
        len(content) for content in contents[:-1]
    } == {400 * 16}
    assert (
        write_shards("again", docs.repartition(5), n_waves=1)[1]
        == contents
        != write_shards("other", docs, key=1)[1]
    )
    for slot in (0, 399, 400, 555, shards.n_sequences):
        assert b"".join(shards.read(slot)) == b"".join(contents)[slot * 16 :]
    with pytest.raises(FileExistsError):
        write_shards("one", docs)


def test_shard_output_is_independent_of_task_count(
    spark, numbered, vocabulary, tmp_path, monkeypatch
):
    docs = numbered([generate_text(seed, 5 + seed % 40) for seed in range(100)])

    def write_shards(name):
        layout = {"end_id": 0, "sequence_length": 8, "shard_sequences": 100}
        shards = write_token_shards(docs, vocabulary, str(tmp_path / name), **layout)
        return {
            path.name: path.read_bytes() for path in (tmp_path / name).glob("*shard*")
        }, collect_sorted_tuples(shards.index(spark))

    contents, index = write_shards("alone")
    monkeypatch.setattr(tasks, "MAX_TASKS", 2)
    assert len(contents) > 6 and write_shards("together") == (contents, index)


def test_writes_all_edge_case_rows_and_uses_uint32_for_large_ids(
    odd_docs, vocabulary, library_ids, tmp_path
):
    shards = write_token_shards(
        odd_docs, vocabulary, str(tmp_path / "odd"), end_id=70_000
    )
    assert shards.dtype == "<u4"
    ids = np.array(read_corpus_token_ids(shards)[: shards.n_tokens])
    documents = [
        tuple(part[:-1].tolist())
        for part in np.split(ids, np.flatnonzero(ids == 70_000)[:-1] + 1)
    ]
    assert Counter(documents) == Counter(
        tuple(library_ids(row[1])) for row in EDGE_CASE_ROWS
    )


def test_empty_input_writes_only_manifest(spark, no_docs, vocabulary, tmp_path):
    write_token_shards(no_docs, vocabulary, str(tmp_path / "none"), end_id=0)
    shards = TokenShards.open(str(tmp_path / "none"))
    assert (shards.n_shards, list(shards.read()), shards.index(spark).count()) == (
        0,
        [],
        0,
    )
