-- uses: event_log, usb_events
SELECT tick AS ts, host, count(*) AS event_count,
       count(*) FILTER (collected_at <= tick) AS visible_count,
       if(visible_count = 0, 'late', 'cap') AS reason
FROM usb_events
GROUP BY tick, host
QUALIFY visible_count = 0
     OR row_number() OVER (PARTITION BY tick ORDER BY visible_count DESC, host) > 10
