-- uses: feed_lines
WITH indicators AS (
    SELECT rhost FROM address_verdicts WHERE hostile IS NOT NULL
    GROUP BY rhost HAVING last(hostile ORDER BY judged_at, verdict_id)
)
SELECT line_id, rhost, ts, sender_ip, count(*) AS occurrences
FROM (SELECT *, unnest(regexp_extract_all(message, '[A-Za-z0-9.:]+')) AS rhost FROM feed_lines)
JOIN indicators USING (rhost)
GROUP BY ALL
