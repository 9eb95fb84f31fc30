-- The rows of a table `visits`, with the user's slot in a bitmap of 2^29 bits.
SELECT user_id, ts::TIMESTAMP AS ts,
    list_reduce(
        [ascii(digit)::BIGINT FOR digit IN string_split(user_id::TEXT, '')],
        lambda total, code: (total * 61 + code) % 536870912
    ) AS slot
FROM visits
WHERE user_id IS NOT NULL AND ts IS NOT NULL
