"""DuckDB SQL equivalents for the corpus job outputs that do not depend on a model."""

# Reproduces the full output of ``queries.warc_round_trip``.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), compared AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS original FROM payloads
), records AS (
    SELECT *,
           CASE WHEN strlen(payload) >= 1000 AND page_id IS DISTINCT FROM original
                THEN original END AS refers_to
    FROM compared
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       refers_to,
       NULL::VARCHAR AS problem
FROM records
"""
