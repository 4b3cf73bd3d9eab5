-- uses: stored_incidents
SELECT host, port, count(*) AS incidents, count(duration) AS recovered,
       avg(duration) AS mean_seconds, quantile_cont(duration, 0.5) AS median_seconds,
       quantile_cont(duration, 0.95) AS p95_seconds, max(duration) AS max_seconds
FROM (SELECT *, if(resolved AND resolved_time >= ts,
                   (epoch_us(resolved_time) - epoch_us(ts)) / 1e6, NULL) AS duration
      FROM stored_incidents)
WHERE port IS NOT NULL
GROUP BY host, port
