-- uses: sudo_commands
WITH steps AS (
    SELECT line_id, host, user_name, lag(executable) OVER account AS a, executable AS b,
           ts < TIMESTAMPTZ '2025-01-01 00:00:00+00' AS is_training
    FROM sudo_commands
    WINDOW account AS (PARTITION BY host, user_name ORDER BY ts, line_id)
    QUALIFY ts <= lag(ts) OVER account + INTERVAL 30 MINUTE
), training AS (
    SELECT a, b FROM steps WHERE is_training
)
SELECT line_id, host, user_name, a AS previous_executable, b AS executable,
       ln(((SELECT count(*) FROM training t WHERE t.a = s.a)
           + (SELECT 1 + count(*) FROM (SELECT a FROM training UNION SELECT b FROM training)))
          / (SELECT 1 + count(*) FROM training t WHERE t.a = s.a AND t.b = s.b)) AS surprise
FROM steps s
WHERE NOT is_training
