WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents),
split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
widths AS (SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE is_item AND words != []),
windows AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i + 1:i + width], ' ')
                   FOR i IN range(len(words) - width + 1)]) AS ngram
    FROM split, widths WHERE NOT is_item OR width = least(len(words), 13)),
hits AS (
    SELECT d.id, item.id::varchar AS item_id, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows d JOIN windows item USING (ngram) WHERE item.is_item AND NOT d.is_item),
totals AS (
    SELECT id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item_id)) AS items
    FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hit >= len(words), false) AS contaminated
FROM split LEFT JOIN totals USING (id) WHERE NOT is_item
