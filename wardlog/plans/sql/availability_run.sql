-- uses: usable_probes, stored_incidents
WITH latest AS (
    SELECT * FROM usable_probes
    WHERE ts > TIMESTAMPTZ '2025-01-02 00:04:00+00' AND ts <= TIMESTAMPTZ '2025-01-02 00:05:00+00'
    QUALIFY row_number() OVER (PARTITION BY host, port ORDER BY ts DESC, probe_id DESC) = 1
)
SELECT alert_id AS stored_id, i.host, i.port, i.ts, message, coalesce(is_up, resolved) AS resolved,
       coalesce(p.ts, resolved_time) AS resolved_time, version + if(is_up, 1, 0) AS version,
       if(is_up, 'resolved', 'none') AS action
FROM stored_incidents i
LEFT JOIN latest p ON p.host = i.host AND p.port = i.port AND is_up AND turn = 1
UNION ALL
SELECT NULL, host, port, ts, 'Host is unreachable.', false, NULL, 0, 'opened'
FROM latest ANTI JOIN (FROM stored_incidents WHERE turn = 1) USING (host, port)
WHERE NOT is_up
