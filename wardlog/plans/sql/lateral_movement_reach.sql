-- uses: brute_force_success
WITH RECURSIVE usable AS (
    SELECT line_id, ts, sender_ip, rhost FROM brute_force_success
    UNION
    SELECT l.line_id, l.ts, l.sender_ip, l.rhost
    FROM usable u JOIN syslog_store l ON l.rhost = u.sender_ip AND l.ts > u.ts
    WHERE l.authentication = 'successful'
)
SELECT sender_ip, ts AS reached_at, line_id AS via_line_id, rhost AS via_rhost,
       line_id IN (SELECT line_id FROM brute_force_success) AS is_entry
FROM usable
QUALIFY row_number() OVER (PARTITION BY sender_ip ORDER BY ts, line_id) = 1
