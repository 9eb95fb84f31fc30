-- One row per word, with the counts that all other documents have for the n-grams that end in it.
WITH texts AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS row,
        regexp_extract_all(lower(coalesce(text, '')), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), tokens AS (
    SELECT *, lag(word) OVER text AS before, lag(word, 2) OVER text AS earlier
    FROM (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW text AS (PARTITION BY row ORDER BY place)
), counted AS (
    SELECT row, place,
        greatest(count(*) OVER () - count(*) OVER (PARTITION BY row), 1) AS corpus,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, row) AS unigrams,
        (place > 1)::INT * (count(*) OVER (PARTITION BY before, word)
            - count(*) OVER (PARTITION BY before, word, row)) AS bigrams,
        (place > 2)::INT * (count(*) OVER (PARTITION BY earlier, before, word)
            - count(*) OVER (PARTITION BY earlier, before, word, row)) AS trigrams
    FROM tokens
), scored AS (
    SELECT row, sign(unigrams) + sign(bigrams) + sign(trigrams) AS longest,
        pow(0.4, least(place, 3) - longest) * CASE
            WHEN trigrams > 0 THEN trigrams / lag(bigrams) OVER text
            WHEN bigrams > 0 THEN bigrams / lag(unigrams) OVER text
            ELSE greatest(unigrams, 1) / corpus
        END AS score
    FROM counted
    WINDOW text AS (PARTITION BY row ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(log10(score)), 0) AS log10_score,
    pow(10, -avg(log10(score))) AS perplexity,
    count(*) FILTER (longest = 0) AS n_unknown, count(*) FILTER (longest = 1) AS n_unigram,
    count(*) FILTER (longest = 2) AS n_bigram, count(*) FILTER (longest = 3) AS n_trigram
FROM texts LEFT JOIN scored USING (row)
GROUP BY row, doc_id
