"""DuckDB reference implementations of the corpus queries expressible in SQL, run against views of the input tables."""

EXACT_COPIES = """
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM texts
WINDOW copies AS (PARTITION BY text)
"""

NEAR_COPY_GROUPS = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT doc_id, place, n_words, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM (
            SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
            FROM worded
        )
    )
    WHERE place <= greatest(n_words - 4, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
overlapping AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS shared
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT overlapping.doc_id, other_id
    FROM overlapping JOIN sizes one USING (doc_id) JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * shared >= 75 * (one.n + other.n - shared)
),
reached (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n AS n_shingles, min(other_id) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * entry::DOUBLE)::BIGINT FOR entry IN embedding] AS vector
    FROM embeddings
    WHERE len([1 FOR entry IN embedding IF isfinite(entry)]) = len(embedding)
),
scored AS (
    SELECT asked.vec_id AS query_id, item.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(asked.vector, item.vector)]), 0)::BIGINT AS score
    FROM vectors asked JOIN vectors item ON item.vec_id != asked.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""
