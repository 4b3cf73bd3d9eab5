WITH hosts AS (
    SELECT ts::DATE AS event_date, host, count(*) AS host_lines,
           row_number() OVER (PARTITION BY event_date ORDER BY host_lines DESC, host) AS host_rank
    FROM syslog_store
    GROUP BY event_date, host
    QUALIFY host_rank <= 500
), remotes AS (
    SELECT ts::DATE AS event_date, host, rhost, count(*) AS n,
           row_number() OVER (PARTITION BY event_date, host ORDER BY n DESC, rhost) AS place
    FROM syslog_store
    WHERE rhost IS NOT NULL
    GROUP BY event_date, host, rhost
    QUALIFY place <= 100
)
SELECT event_date, host, host_rank::INT AS host_rank, host_lines,
       coalesce(place, 0)::INT AS remote_rank, rhost, coalesce(n, 0) AS remote_lines
FROM hosts LEFT JOIN remotes USING (event_date, host)
