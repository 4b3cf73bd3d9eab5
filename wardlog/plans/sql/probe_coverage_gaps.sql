WITH once AS (
    SELECT DISTINCT *, date_trunc('minute', ts) AS minute FROM probes
), bounds AS (
    SELECT host, port, minute, first(is_up ORDER BY ts, probe_id) AS first_result,
           last(is_up ORDER BY ts, probe_id) AS last_result
    FROM once WHERE is_up IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME
    SELECT host, port,
           unnest([min(minute) - INTERVAL 1 MINUTE, (SELECT max(minute) FROM once) + INTERVAL 1 MINUTE]) AS minute
    FROM once GROUP BY host, port
), gaps AS (
    SELECT host, port, lag(minute) OVER endpoint + INTERVAL 1 MINUTE AS gap_start, minute AS gap_end,
           lag(last_result) OVER endpoint AS up_before, first_result AS up_after
    FROM bounds
    WINDOW endpoint AS (PARTITION BY host, port ORDER BY minute)
)
SELECT *, date_diff('minute', gap_start, gap_end) AS missed_minutes, up_after IS NULL AS ongoing,
       (SELECT count(*) FROM once p
        WHERE p.host = g.host AND p.port = g.port AND p.ts >= gap_start AND p.ts < gap_end) AS empty_probes
FROM gaps g
WHERE gap_start < gap_end
