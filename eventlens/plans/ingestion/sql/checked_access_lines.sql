-- Every line of the access log, with its trimmed fields and the reason to reject it, if any.
WITH split AS (
    SELECT seq, line,
        [nullif(regexp_replace(part, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
         FOR part IN string_split(line, ' ')] AS texts
    FROM access_lines
)
SELECT 'access_lines' AS feed, seq, line, texts,
    CASE WHEN regexp_full_match(texts[4], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}(:[0-9]{1,2}){3}')
        THEN try_strptime(texts[4], '%d/%m/%Y:%H:%M:%S') END AS ts,
    CASE
        WHEN line IS NULL OR regexp_full_match(line, '[\x00-\x20]*') THEN 'blank'
        WHEN texts[7] IS NULL THEN 'missing_field'
        WHEN ts IS NULL OR year(ts) NOT BETWEEN 1970 AND 2099 THEN 'bad_time'
    END AS reason
FROM split
