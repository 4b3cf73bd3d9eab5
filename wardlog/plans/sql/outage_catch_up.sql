-- A probe finds an endpoint's queue shortened by one for each up probe before it.
-- uses: usable_probes, stored_incidents
WITH counted AS (
    SELECT *, count(*) FILTER (is_up) OVER (PARTITION BY host, port ORDER BY ts, probe_id) AS ups
    FROM usable_probes
), openers AS (
    SELECT * FROM counted p
    WHERE NOT is_up AND ups >= (SELECT count(turn) FROM stored_incidents i
                                WHERE i.host = p.host AND i.port = p.port)
    QUALIFY row_number() OVER (PARTITION BY host, port, ups ORDER BY ts, probe_id) = 1
), incidents AS (
    SELECT * FROM stored_incidents
    UNION ALL
    SELECT NULL, host, port, ts, 'Host is unreachable.', false, NULL, 0, ups + 1 FROM openers
)
SELECT alert_id AS stored_id, i.host, i.port, i.ts, message, coalesce(is_up, resolved) AS resolved,
       coalesce(p.ts, resolved_time) AS resolved_time, version + if(is_up, 1, 0) AS version
FROM incidents i
LEFT JOIN (FROM counted WHERE is_up) p ON p.host = i.host AND p.port = i.port AND ups = turn
