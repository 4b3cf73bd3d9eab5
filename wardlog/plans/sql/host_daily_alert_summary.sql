-- uses: ssh_burst_replay, outage_history
SELECT ts::DATE AS event_date, host, count(*) FILTER (kind = 'ssh') AS ssh_alerts,
       count(*) FILTER (kind = 'sudo') AS sudo_events, count(*) FILTER (kind = 'outage') AS outages,
       count(DISTINCT kind)::INT AS kind_count
FROM (SELECT ts, host, 'ssh' AS kind FROM ssh_burst_replay
      UNION ALL SELECT ts, host, program FROM syslog_store WHERE program = 'sudo'
      UNION ALL SELECT ts, host, 'outage' FROM outage_history)
GROUP BY ALL
