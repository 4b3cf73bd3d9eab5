-- uses: sudo_audit, syslog_ingest as ssh_input, ssh_totals
-- uses: winlog_ingest as event_log, usb_alerts, outage_history
WITH alerts AS (
    SELECT kind, ts, host, message, line_id AS source_id FROM sudo_audit
    UNION ALL BY NAME
    SELECT 'ssh' AS kind, ts, host, message, event_count FROM ssh_totals
    WHERE NOT failures_only AND event_count >= 10
    UNION ALL BY NAME
    SELECT 'usb' AS kind, * FROM usb_alerts
    UNION ALL BY NAME
    SELECT 'outage' AS kind, * RENAME (probe_id AS source_id) FROM outage_history
)
SELECT sha256(to_json(if(source_id IS NULL, [kind, epoch_us(ts)::VARCHAR, host],
                         [kind, source_id::VARCHAR]))::VARCHAR) AS alert_id, *
FROM alerts
