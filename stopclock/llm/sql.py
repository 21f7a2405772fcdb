"""DuckDB reference queries that the tests use to validate results expressible in SQL."""

EXACT_DUPLICATES_SQL = r"""
SELECT
    doc_id,
    min(doc_id) OVER equal_texts AS keep_id,
    count(*) OVER equal_texts AS group_size,
    doc_id = min(doc_id) OVER equal_texts AS kept,
    text_sha256
FROM (
    SELECT
        doc_id,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
WINDOW equal_texts AS (PARTITION BY text_sha256)
"""

ARCHIVED_PAGES_SQL = """
SELECT
    page_id,
    payload_bytes,
    payload_digest,
    CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(response_id, page_id) AS refers_to
FROM (
    SELECT
        page_id,
        strlen(payload) AS payload_bytes,
        sha1(payload) AS payload_digest,
        CASE
            WHEN strlen(payload) < 1000 THEN page_id
            ELSE max(page_id) OVER (PARTITION BY payload)
        END AS response_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""
