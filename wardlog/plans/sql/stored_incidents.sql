-- The current outage incidents. The open ones of an endpoint take turns from the oldest.
-- uses: current_alerts
SELECT alert_id, host, port, ts, message, resolved, resolved_time, version,
       CASE WHEN NOT resolved
            THEN row_number() OVER (PARTITION BY host, port, resolved ORDER BY ts, alert_id)
       END AS turn
FROM current_alerts
WHERE kind = 'outage'
