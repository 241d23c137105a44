"""Brute-force DuckDB reference queries for validating the results of corpus jobs."""

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY html) AS last_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 1000 AND page_id < last_id, 'revisit', 'response') AS record_type,
       if(payload_bytes >= 1000 AND page_id < last_id, last_id, NULL) AS refers_to
FROM payloads
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents
          UNION ALL BY NAME SELECT coalesce(item_id::VARCHAR, '') AS item_id, text FROM benchmark)
), passages AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + 9], ' ')
                   FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS passage
    FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
), runs AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM texts, (SELECT DISTINCT size FROM passages) WHERE item_id IS NULL
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
          FROM runs JOIN passages USING (size, passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE item_id IS NULL
"""
