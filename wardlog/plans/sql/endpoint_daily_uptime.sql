-- uses: usable_probes
WITH held AS (
    SELECT *, least(lead(ts) OVER (PARTITION BY host, port ORDER BY ts, probe_id),
                    ts + INTERVAL 5 MINUTE) AS ends
    FROM usable_probes
), days AS (
    SELECT *, date_trunc('day', ts) + to_days(unnest([0, 1])) AS midnight FROM held
), spans AS (
    SELECT *, epoch_us(least(ends, midnight + INTERVAL 1 DAY))
                  - epoch_us(greatest(ts, midnight)) AS span
    FROM days
)
SELECT host, port, midnight::DATE AS event_date, sum(if(is_up, span, 0)) / 1e6 AS up_seconds,
       sum(if(is_up, 0, span)) / 1e6 AS down_seconds,
       sum(if(is_up, span, 0)) / sum(span) AS availability
FROM spans
WHERE span > 0
GROUP BY ALL
