-- uses: stored_incidents
SELECT host, port, count(*) AS open_count, arg_min(alert_id, turn) AS alert_id, min(ts) AS opened
FROM stored_incidents
WHERE turn IS NOT NULL AND port IS NOT NULL
GROUP BY host, port
