"""DuckDB equivalents of the queries that can be expressed in SQL."""

DEDUPLICATED_ARCHIVES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), ranked AS (
    SELECT *, payload_bytes >= 100 AND row_number() OVER same > 1 AS revisits, first(page_id) OVER same AS original
    FROM payloads
    WINDOW same AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest, IF(revisits, 'revisit', 'response') AS record_type,
    IF(revisits, original, NULL) AS refers_to
FROM ranked
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, min(list_transform(embedding, lambda x: floor(256 * x::DOUBLE))) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    GROUP BY vec_id
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id % 50 = 0 AND query.vec_id <> other.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""
