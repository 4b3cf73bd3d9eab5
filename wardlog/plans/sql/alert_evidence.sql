-- uses: ssh_burst_replay, usb_alert_replay, usb_events, outage_history
WITH counted AS (
    SELECT ts, host, unnest(json_extract_string(connections, '$[*].rhost')) AS rhost FROM ssh_burst_replay
), ordered AS (
    SELECT p.*, lag(is_up, 1, true) OVER endpoint AS was_up, last(o.probe_id IGNORE NULLS) OVER endpoint AS opener,
           last(o.ts IGNORE NULLS) OVER endpoint AS opened
    FROM usable_probes p LEFT JOIN outage_history o USING (probe_id)
    WINDOW endpoint AS (PARTITION BY p.host, p.port ORDER BY p.ts, p.probe_id)
), evidence AS (
    SELECT 'ssh' AS kind, a.ts AS alert_ts, host, line_id AS source_id, e.ts AS source_ts, rhost AS detail
    FROM counted a JOIN syslog_store e USING (host, rhost)
    WHERE e.ts > a.ts - INTERVAL 10 MINUTE AND e.ts <= a.ts
    UNION ALL BY NAME
    SELECT 'usb' AS kind, a.ts AS alert_ts, a.host, entry_id AS source_id, e.ts AS source_ts, device_id AS detail
    FROM usb_alert_replay a JOIN usb_events e ON e.tick = a.ts AND e.host = a.host
    UNION ALL BY NAME
    SELECT 'outage' AS kind, opened AS alert_ts, host, port, probe_id AS source_id, ts AS source_ts,
           if(is_up, 'up', 'down') AS detail, opener
    FROM ordered WHERE NOT (is_up AND was_up)
)
SELECT sha256(to_json(if(opener IS NULL, [kind, epoch_us(alert_ts)::VARCHAR, host],
                         [kind, opener::VARCHAR]))::VARCHAR) AS alert_id, * EXCLUDE (opener)
FROM evidence
