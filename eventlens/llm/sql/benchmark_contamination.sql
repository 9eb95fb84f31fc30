-- Every run of document words against every window of the benchmark, with no filter in between.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words, row_number() OVER () AS row
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), numbered AS MATERIALIZED (
    FROM texts
), runs AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT is_item, id, row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM numbered)
), windows AS (
    SELECT DISTINCT id AS item_id, ahead AS passage FROM runs WHERE is_item AND (len(ahead) = 10 OR place = 1)
), hit_words AS (
    SELECT row, item_id, unnest(range(place, place + size)) AS place
    FROM runs, (SELECT DISTINCT len(passage) AS size FROM windows), windows
    WHERE NOT is_item AND len(passage) = size AND ahead[:size] = passage
), hits AS (
    SELECT row, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM hit_words
    GROUP BY row
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.row IS NOT NULL AS contaminated
FROM numbered LEFT JOIN hits ON numbered.row = hits.row
WHERE NOT is_item
