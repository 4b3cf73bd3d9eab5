-- uses: syslog_envelope
WITH readings AS (
    SELECT line_id, sender_ip,
           epoch(try_strptime((year(ts) + unnest([-1, 0, 1])) || ' ' || log_date, '%Y %b %d %H:%M:%S'))
               - epoch(date_trunc('second', ts)) AS skew
    FROM envelopes
), nearest AS (
    SELECT * FROM readings WHERE skew IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY abs(skew), skew) = 1
)
SELECT sender_ip, count(*) AS line_count, min(skew)::BIGINT AS min_skew,
       median(skew) AS median_skew, max(skew)::BIGINT AS max_skew
FROM nearest
GROUP BY sender_ip
