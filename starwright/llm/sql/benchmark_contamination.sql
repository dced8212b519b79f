WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT coalesce(id::VARCHAR, '') AS item, least(len(words), 10) AS width, array_to_string(words[p:p + 9], ' ') AS phrase
    FROM texts, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS starts(p)
    WHERE is_item AND len(words) > 0
), passages AS (
    SELECT id, width, unnest(list_transform(range(1, len(words) - width + 2),
        lambda p: {'p': p, 'phrase': array_to_string(words[p:p + width - 1], ' ')}), recursive := true)
    FROM texts, (SELECT DISTINCT width FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT id, item, unnest(range(p, p + width)) AS word FROM passages JOIN windows USING (width, phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
