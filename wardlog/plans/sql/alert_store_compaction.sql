-- uses: current_alerts
SELECT alert_id, version, kind, ts, host, message, event_count,
       len(connections)::INT AS connection_count, port, resolved, resolved_time,
       user_name, sudo_user, command
FROM current_alerts
