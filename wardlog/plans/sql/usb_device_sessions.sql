-- uses: event_log
WITH changes AS (
    SELECT *,
           translate(device_id, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS device
    FROM event_log
    WHERE event_id IN (2003, 2102) AND host IS NOT NULL AND device_id IS NOT NULL
    QUALIFY event_id <> lag(event_id, 1, 2102) OVER (PARTITION BY host, device ORDER BY ts, entry_id)
)
SELECT entry_id, host, device, ts AS attached,
       lead(ts) OVER (PARTITION BY host, device ORDER BY ts, entry_id) AS detached,
       (epoch_us(detached) - epoch_us(ts)) / 1e6 AS duration_seconds
FROM changes
QUALIFY event_id = 2003
