-- uses: stored_incidents
WITH updates AS (
    SELECT alert_id, count(*) AS n,
           last(resolved ORDER BY sent_at, update_id) FILTER (resolved IS NOT NULL) AS state,
           last(resolved_time ORDER BY sent_at, update_id) FILTER (resolved_time IS NOT NULL) AS moment
    FROM (SELECT DISTINCT * FROM incident_updates)
    GROUP BY alert_id
)
SELECT alert_id,
       version + (coalesce(state, resolved) IS DISTINCT FROM resolved
                  OR coalesce(moment, resolved_time) IS DISTINCT FROM resolved_time)::INT AS version,
       host, port, ts, message, coalesce(state, resolved) AS resolved,
       coalesce(moment, resolved_time) AS resolved_time, coalesce(n, 0) AS update_count
FROM stored_incidents LEFT JOIN updates USING (alert_id)
