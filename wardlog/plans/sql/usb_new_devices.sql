-- uses: event_log, usb_events
SELECT host,
       translate(device_id, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS device,
       min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS event_count,
       rank() OVER (PARTITION BY device ORDER BY min(ts)) - 1 AS earlier_hosts
FROM usb_events
WHERE device_id IS NOT NULL
GROUP BY host, device
