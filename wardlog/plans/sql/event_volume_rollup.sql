SELECT CASE grouping(event_date, host, program)
           WHEN 0 THEN 'program' WHEN 1 THEN 'host' WHEN 3 THEN 'day' ELSE 'total' END AS grain,
       event_date, host, program, count(*) AS line_count,
       count(*) FILTER (authentication = 'failure') AS failures,
       count(*) FILTER (authentication = 'successful') AS successes,
       count(*) FILTER (parse_failed) AS unparsed, count(DISTINCT nullif(rhost, '')) AS remote_count
FROM (SELECT *, ts::DATE AS event_date FROM syslog_store)
GROUP BY ROLLUP (event_date, host, program)
