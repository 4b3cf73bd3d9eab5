-- uses: outage_history
SELECT probe_id, 0 AS version, host, port, ts, message, false AS resolved,
       NULL::TIMESTAMPTZ AS resolved_time
FROM outage_history
UNION ALL
SELECT probe_id, 1, host, port, ts, message, true, resolved_time FROM outage_history WHERE resolved
