import math

import pytest

from rowgate.llm import jobs, jobs_sql
from rowgate.sources.tables import read_table
from tests.comparing import assert_same_rows, collect_as_dicts, run_sql
from tests.llm.plain import generate_text

# Synthetic test data.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\v",
    "Two WORDS",
    "two\fwords",
    "É",
    "é",
    generate_text(1, 19),
    generate_text(1, 22),
    generate_text(1, 25),
]
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [1.0],
    [1.0, 0.0],
    [1.0, 0.39],
]


@pytest.fixture(scope="module")
def corpus_dir(spark, frame, sample_dir, tmp_path_factory) -> str:
    """Return a directory with the sample documents and embeddings, plus edge-case rows with negative IDs."""
    output_dir = tmp_path_factory.mktemp("corpus")
    labelled_vectors = [
        (vector, label)
        for vector in EDGE_CASE_VECTORS
        for label in (1, 1, 2, None, None)
    ]
    edge_case_tables = {
        "documents": frame(
            "doc_id long, text string", list(enumerate(EDGE_CASE_TEXTS, -100))
        ),
        "embeddings": frame(
            "vec_id long, embedding array<float>, label int",
            [(vec_id, *row) for vec_id, row in enumerate(labelled_vectors, -100)],
        ),
    }
    for name, edge_case_df in edge_case_tables.items():
        combined_df = (
            read_table(spark, sample_dir, name)
            .select(edge_case_df.columns)
            .union(edge_case_df)
        )
        combined_df.coalesce(2).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            jobs.near_duplicate_groups, jobs_sql.NEAR_DUPLICATE_GROUPS_SQL, id="texts"
        ),
        pytest.param(
            jobs.embedding_groups, jobs_sql.EMBEDDING_GROUPS_SQL, id="embeddings"
        ),
    ],
)
def test_duplicate_detection_matches_reference_sql(spark, corpus_dir, job, sql):
    expected = run_sql(sql, corpus_dir)
    assert not all(row["kept"] for row in expected)
    assert_same_rows(collect_as_dicts(job(spark, corpus_dir)), expected)
