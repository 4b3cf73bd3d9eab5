-- uses: usable_probes
WITH changes AS (
    SELECT * FROM usable_probes
    QUALIFY is_up <> lag(is_up, 1, true) OVER (PARTITION BY host, port ORDER BY ts, probe_id)
)
SELECT probe_id, host, port, ts, 'Host is unreachable.' AS message,
       lead(ts) OVER endpoint IS NOT NULL AS resolved, lead(ts) OVER endpoint AS resolved_time
FROM changes
WINDOW endpoint AS (PARTITION BY host, port ORDER BY ts, probe_id)
QUALIFY NOT is_up
