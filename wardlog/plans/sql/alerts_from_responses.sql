-- uses: response_buckets_flatten
WITH totals AS (
    SELECT response_id, host_pos, rule_name AS kind, ts, host,
           (sum(doc_count) FILTER (remote_pos > 0 AND rule_name = 'ssh'))::BIGINT AS event_count
    FROM response_buckets_flatten
    GROUP BY ALL
)
SELECT *, if(kind = 'usb', 'Newly discovered USB device.',
             'Failed SSH connections in last 10 min: ' || event_count || ' ') AS message
FROM totals
WHERE kind = 'usb' OR event_count >= 10
