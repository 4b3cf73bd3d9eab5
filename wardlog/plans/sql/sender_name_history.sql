WITH marked AS (
    SELECT *, host IS DISTINCT FROM lag(host) OVER (PARTITION BY sender_ip ORDER BY ts, line_id)
                  AS renamed
    FROM syslog_store
    WHERE program IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (renamed) OVER (PARTITION BY sender_ip ORDER BY ts, line_id) AS number
    FROM marked
)
SELECT sender_ip, number::INT AS run_no, host, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY sender_ip ORDER BY number) AS valid_to, count(*) AS line_count
FROM numbered
GROUP BY sender_ip, number, host
