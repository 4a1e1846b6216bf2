WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS position,
        unnest([array_to_string(words[p:p + size - 1], ' ') FOR p IN range(1, len(words) - size + 2)]) AS content
    FROM worded JOIN sizes ON NOT is_item OR size = least(len(words), 13)
), hits AS (
    SELECT seen.id, CAST(item.id AS VARCHAR) AS item_id,
        unnest(range(seen.position, seen.position + seen.size)) AS word
    FROM windows seen JOIN windows item USING (content)
    WHERE item.is_item AND NOT seen.is_item
), found AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * found.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN found USING (id)
WHERE NOT is_item
