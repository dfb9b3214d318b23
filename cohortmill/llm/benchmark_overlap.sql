-- The result of queries.benchmark_overlap by comparing every window, for DuckDB and small tables.
WITH words AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark)
),
stretches AS (
    SELECT side, id, n, place,
           list(word) OVER (PARTITION BY side, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS stretch
    FROM (SELECT side, id, len(words) AS n, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM words)
),
windows AS (SELECT id AS item_id, stretch FROM stretches WHERE side = 'item' AND place <= greatest(n - 9, 1)),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(stretch))) AS place
    FROM (SELECT id AS doc_id, place, stretch[:size] AS stretch
          FROM stretches, (SELECT DISTINCT len(stretch) AS size FROM windows) WHERE side = 'document')
    JOIN windows USING (stretch)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM words LEFT JOIN hits ON hits.doc_id = id
WHERE side = 'document'
