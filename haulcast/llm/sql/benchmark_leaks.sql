-- Every run of document words is compared with every window of every item.
WITH texts AS (
    SELECT 'document' AS kind, row_number() OVER () AS number, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', row_number() OVER (), item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT kind, number, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), places AS (
    SELECT kind, number, id, len(words) AS n_words,
        generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM worded
), ahead AS MATERIALIZED (
    SELECT *, list(word) OVER (
        PARTITION BY kind, number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS next_words
    FROM places
), windows AS (
    SELECT DISTINCT id AS item_id, word, next_words AS window_words
    FROM ahead
    WHERE kind = 'item' AND len(next_words) = least(n_words, 10)
), hit_words AS (
    SELECT number, item_id, unnest(range(place, place + len(window_words))) AS hit
    FROM ahead JOIN windows USING (word)
    WHERE kind = 'document' AND next_words[1:len(window_words)] = window_words
), hits AS (
    SELECT number, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hit_words
    GROUP BY number
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.number IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (number)
WHERE kind = 'document'
