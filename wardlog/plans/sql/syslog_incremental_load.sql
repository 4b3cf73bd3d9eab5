-- uses: syslog_ingest
SELECT ts::DATE AS event_date, count(*) FILTER (NOT added) AS rows_before,
       count(*) FILTER (added) AS rows_added, count(*) AS rows_after,
       count(*) FILTER (parse_failed) AS unparsed_after
FROM (SELECT ts, parse_failed, false AS added FROM syslog_store
      UNION ALL SELECT ts, parse_failed, true FROM syslog_ingest)
GROUP BY ALL
