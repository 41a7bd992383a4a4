"""Independent DuckDB SQL reference implementations of some of the predefined queries."""

LINE_DEDUP = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM lines
), common AS (
    SELECT line_key, max(doc_id) AS keeper
    FROM keyed
    WHERE length(line_key) >= 20
    GROUP BY line_key
    HAVING count(DISTINCT doc_id) >= 3
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (doc_id <> keeper) AS n_dropped,
    sha256(coalesce(
        string_agg(line, chr(10) ORDER BY line_no) FILTER (keeper IS NULL OR doc_id = keeper), ''
    )) AS kept_sha256
FROM keyed LEFT JOIN common USING (line_key)
GROUP BY doc_id
"""

WARC_ROUND_TRIP = """
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    if(payload_bytes >= 1000 AND page_id < original, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', original, NULL) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS original
    FROM pages
)
"""
