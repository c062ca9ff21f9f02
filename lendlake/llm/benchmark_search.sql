WITH texts AS (
    SELECT DISTINCT true AS is_item, item_id AS id, coalesce(text, '') AS text FROM benchmark
    UNION ALL SELECT false, doc_id, coalesce(text, '') FROM documents),
terms AS (
    SELECT is_item, id, row, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT *, row_number() OVER () AS row FROM texts)),
counts AS MATERIALIZED (SELECT is_item, id, row, term, count(*) AS tf FROM terms GROUP BY ALL),
postings AS (
    SELECT *, sum(tf) OVER (PARTITION BY row) AS n, count(*) OVER (PARTITION BY term) AS df
    FROM counts WHERE NOT is_item),
corpus AS (SELECT count(DISTINCT row) AS documents, sum(tf) AS length FROM postings),
scores AS (
    SELECT item.id AS item_id, item.row AS item_row, d.id AS doc_id, d.row,
           sum(item.tf * floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::bigint
               * (1000000000 * d.tf
                  // (1000 * d.tf + 8 * (25 + 75 * n * documents // length))))::bigint AS score
    FROM counts item JOIN postings d USING (term), corpus WHERE item.is_item GROUP BY ALL)
SELECT item_id,
       row_number() OVER (PARTITION BY item_row ORDER BY score DESC, doc_id NULLS LAST)::int AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
