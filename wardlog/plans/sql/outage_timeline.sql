-- uses: outage_history
WITH ticks AS (
    SELECT unnest(generate_series(min(tick), max(tick), INTERVAL 1 MINUTE)) AS tick
    FROM (SELECT date_trunc('minute', ts - INTERVAL 1 MICROSECOND) + INTERVAL 1 MINUTE AS tick
          FROM probes)
), incidents AS (
    SELECT host, ts AS opened, coalesce(resolved_time, 'infinity') AS closed FROM outage_history
)
SELECT tick AS ts, count(*) FILTER (closed > tick) AS endpoints_down,
       count(DISTINCT host) FILTER (closed > tick) AS hosts_down,
       count(*) FILTER (opened > tick - INTERVAL 1 MINUTE) AS opened_count,
       count(*) FILTER (closed <= tick) AS resolved_count
FROM ticks LEFT JOIN incidents ON opened <= tick AND closed > tick - INTERVAL 1 MINUTE
GROUP BY tick
