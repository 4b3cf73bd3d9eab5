WITH hourly AS (
    SELECT host, date_trunc('hour', ts) AS hour_start, count(*) AS line_count
    FROM syslog_store
    GROUP BY ALL
), training AS (
    SELECT host, TIMESTAMPTZ '2024-12-28 00:00:00+00' + to_hours(unnest(range(96))) AS hour_start
    FROM (SELECT DISTINCT host FROM syslog_store)
), baselines AS (
    SELECT host, avg(coalesce(line_count, 0)) AS baseline_mean,
           stddev_pop(coalesce(line_count, 0)) AS baseline_std
    FROM training LEFT JOIN hourly USING (host, hour_start)
    GROUP BY host
)
SELECT *, (line_count - baseline_mean) / greatest(baseline_std, 1) AS score
FROM hourly JOIN baselines USING (host)
WHERE hour_start >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
