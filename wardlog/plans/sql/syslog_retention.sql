SELECT date_trunc('hour', ts) AS hour_start, host,
       if(ts < TIMESTAMPTZ '2024-12-31 00:00:00+00', 'summary', 'detail') AS tier,
       count(*) AS line_count, count(*) FILTER (authentication = 'failure') AS failures
FROM syslog_store
GROUP BY ALL
