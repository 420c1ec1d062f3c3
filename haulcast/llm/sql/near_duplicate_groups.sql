-- All documents that share a shingle are compared, and links are followed to their ends.
WITH RECURSIVE worded AS (
    SELECT row_number() OVER () AS number, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT number, doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 2, sign(len(words)))),
        lambda skipped: array_to_string(words[skipped + 1:skipped + 3], ' ')
    )) AS shingles
    FROM worded
), members AS MATERIALIZED (
    SELECT number, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.number AS origin, other.number AS target
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.number, other.number, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
), reached AS (
    SELECT number, number AS member FROM sets
    UNION
    SELECT number, target FROM reached JOIN links ON member = origin
)
SELECT own.doc_id, len(own.shingles) AS n_shingles, min(fellow.doc_id) AS component_id,
    count(*) AS group_size
FROM reached JOIN sets AS own USING (number) JOIN sets AS fellow ON member = fellow.number
GROUP BY own.number, own.doc_id, n_shingles
