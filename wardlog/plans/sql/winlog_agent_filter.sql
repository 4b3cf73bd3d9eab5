SELECT entry_id, ts, collected_at, log_name, event_id, host.name AS host
FROM winlog
WHERE log_name IN ('Security', 'System')
   OR log_name = 'Application' AND collected_at <= ts + INTERVAL 72 HOUR
