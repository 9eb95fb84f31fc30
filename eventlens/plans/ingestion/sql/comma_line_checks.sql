-- Checks a table `lines`, whose rows say how many fields (`width`) and leading ids (`ids`) they must have.
WITH split AS (
    SELECT *,
        [nullif(regexp_replace(part, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
         FOR part IN string_split(line, ',')] AS texts
    FROM lines
), parsed AS (
    SELECT *,
        [CASE WHEN regexp_full_match(part, '[+-]?[0-9]+') THEN TRY_CAST(part AS BIGINT) END
         FOR part IN texts] AS numbers
    FROM split
)
SELECT feed, width, ids, seq, line, texts, numbers,
    CASE WHEN numbers[width] BETWEEN 0 AND 4102444799 THEN make_timestamp(numbers[width] * 1000000) END AS ts,
    CASE
        WHEN line IS NULL OR regexp_full_match(line, '[\x00-\x20]*') THEN 'blank'
        WHEN len(texts) < width THEN 'missing_field'
        WHEN ids >= 1 AND numbers[1] IS NULL THEN 'bad_id'
        WHEN ids >= 2 AND numbers[2] IS NULL THEN 'bad_id'
        WHEN ids >= 3 AND TRY_CAST(numbers[3] AS INTEGER) IS NULL THEN 'bad_id'
        WHEN ts IS NULL THEN 'bad_time'
    END AS reason
FROM parsed
