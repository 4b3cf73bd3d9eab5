-- uses: usable_probes
WITH changes AS (
    SELECT * FROM usable_probes
    QUALIFY is_up <> lag(is_up) OVER (PARTITION BY host, port ORDER BY ts, probe_id)
), counted AS (
    SELECT a.probe_id, a.host, a.port, a.ts, count(*) AS n
    FROM changes a JOIN changes b USING (host, port)
    WHERE b.ts > a.ts - INTERVAL 30 MINUTE AND b.ts <= a.ts
    GROUP BY ALL
)
SELECT host, port, count(*) AS total_changes, max(n) AS peak_changes,
       first(ts ORDER BY n DESC, ts) AS peak_ts
FROM counted
GROUP BY host, port
HAVING peak_changes >= 6
