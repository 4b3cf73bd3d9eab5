-- uses: sudo_commands
SELECT executable, count(*) AS runs, count(*) FILTER (sudo_user = 'root') AS root_runs,
       count(DISTINCT user_name) AS user_count, count(DISTINCT host) AS host_count,
       min(ts) AS first_seen, first(user_name ORDER BY ts, line_id) AS first_user,
       first(command ORDER BY ts, line_id) AS first_command
FROM sudo_commands
GROUP BY executable
HAVING user_count <= 2
