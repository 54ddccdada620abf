"""DuckDB versions of the duplicate detection jobs. They compare all pairs, so use them only on small tables."""

# Connected components of ``nodes(id)``. The edge list ``links(one, other)`` must contain both directions.
_COMPONENTS = """
reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.one = reached.other
),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE
lowered AS (
    SELECT doc_id AS id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
    WHERE doc_id IS NOT NULL
),
words AS (
    SELECT id, unnest(found) AS word, generate_subscripts(found, 1) AS place, len(found) AS n_words
    FROM (SELECT DISTINCT id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS found FROM lowered)
),
shingles AS MATERIALIZED (
    SELECT DISTINCT id, concat_ws(' ', word, lead(word, 1) OVER in_text, lead(word, 2) OVER in_text) AS shingle
    FROM words
    WINDOW in_text AS (PARTITION BY id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
),
nodes AS MATERIALIZED (SELECT id, count(DISTINCT shingle) AS n FROM lowered LEFT JOIN shingles USING (id) GROUP BY id),
pairs AS (
    SELECT a.id AS one, b.id AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.id <> b.id
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other
    FROM pairs JOIN nodes a ON a.id = one JOIN nodes b ON b.id = other
    WHERE 100 * n_shared >= 85 * (a.n + b.n - n_shared)
),
{_COMPONENTS}
SELECT id AS doc_id, n AS n_shingles, component_id, id = component_id AS kept FROM nodes JOIN components USING (id)
"""

EMBEDDING_GROUPS_SQL = f"""
WITH RECURSIVE
nodes AS MATERIALIZED (
    SELECT DISTINCT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings WHERE vec_id IS NOT NULL
),
directed AS MATERIALIZED (
    SELECT *
    FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other
    FROM directed a JOIN directed b ON a.label = b.label AND len(a.vector) = len(b.vector) AND a.id <> b.id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.93
),
{_COMPONENTS}
SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links ON one = id
GROUP BY id, component_id
"""
