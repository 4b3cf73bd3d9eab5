-- uses: event_log, usb_events
WITH arrived AS (
    SELECT *, date_trunc('minute', collected_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 MINUTE AS arrival,
           (SELECT date_trunc('minute', max(collected_at) - INTERVAL 1 MICROSECOND) + INTERVAL 1 MINUTE
            FROM winlog) AS final_tick
    FROM usb_events
), seen AS (
    SELECT host, ts AS stamped,
           unnest(generate_series(arrival, greatest(arrival, least(tick, final_tick)), INTERVAL 1 MINUTE)) AS run
    FROM arrived
), counts AS (
    SELECT run AS ts, host, count(*) FILTER (stamped > run - INTERVAL 1 MINUTE) AS event_count,
           count(*) FILTER (stamped > run) AS future_count,
           count(*) FILTER (stamped <= run - INTERVAL 1 MINUTE) AS late_count
    FROM seen GROUP BY ALL
)
SELECT *, CASE WHEN event_count > 0 AND row_number() OVER (PARTITION BY ts ORDER BY event_count DESC, host) <= 10
               THEN 'Newly discovered USB device.' END AS message
FROM counts
