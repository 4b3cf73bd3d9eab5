-- One row per sshd line and class, with the fields that the class gives it.
-- uses: sshd_headers
WITH classed AS (
    SELECT line_id, msg, unnest(classes) AS line_class, generate_subscripts(classes, 1) AS precedence,
           '((?:(?:25[0-5]|2[0-4]\d|[01]?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|[01]?\d?\d)\b'
               || '|[0-9A-Fa-f]*:[0-9A-Fa-f:]*:[0-9A-Fa-f.]*)' AS ip,
           '([a-zA-Z0-9._-]+)' AS account,
           '(\b\w+\b); logname=([^\n]*) uid=([+-]?\d+) euid=([+-]?\d+) tty=(\b\w+\b) '
               || 'ruser=([^\n]*) rhost=' AS pam
    FROM sshd_headers
), shaped AS (
    SELECT *, account || ' from ' || ip || ' port ([+-]?\d+)' AS client,
           CASE line_class
               WHEN 'pam_known' THEN pam || ip || '  user=' || account
               WHEN 'pam_unknown' THEN pam || ip
               WHEN 'failed_invalid' THEN 'Failed password for invalid user ' || client
               WHEN 'failed' THEN 'Failed password for ' || client || ' ssh2'
               WHEN 'invalid_request' THEN ': invalid user ' || account
               WHEN 'accepted' THEN 'Accepted password for ' || client || ' ssh2'
               WHEN 'closed' THEN 'Connection ([^\n]*) by ' || ip || ' port ([+-]?\d+) '
           END || '()()()()()()()' AS shape
    FROM classed
), matched AS (
    SELECT *, line_class LIKE 'pam%' AS is_pam, line_class = 'closed' AS is_closed,
           [nullif(capture, '') FOR capture IN string_split(regexp_replace(
               regexp_extract(msg, shape), shape,
               concat_ws(chr(10), '\1', '\2', '\3', '\4', '\5', '\6', '\7', '\8')), chr(10))] AS g
    FROM shaped
)
SELECT line_id, msg, line_class, precedence,
       CASE WHEN is_pam THEN g[1] WHEN line_class = 'accepted' THEN 'successful'
            WHEN NOT is_closed THEN 'failure' END AS authentication,
       CASE WHEN is_pam THEN g[2] WHEN NOT is_closed THEN '' END AS logname,
       CASE WHEN is_pam THEN g[3] WHEN NOT is_closed THEN '' END AS uid,
       CASE WHEN is_pam THEN g[4] WHEN NOT is_closed THEN '' END AS euid,
       CASE WHEN is_pam THEN g[5] WHEN NOT is_closed THEN '' END AS tty,
       CASE WHEN is_pam THEN g[6] WHEN NOT is_closed THEN '' END AS ruser,
       CASE WHEN is_pam THEN g[7] WHEN line_class = 'invalid_request' THEN '' ELSE g[2] END AS rhost,
       CASE line_class WHEN 'pam_known' THEN g[8] WHEN 'pam_unknown' THEN ''
            WHEN 'closed' THEN NULL ELSE g[1] END AS user_name,
       CASE WHEN line_class IN ('pam_unknown', 'invalid_request') THEN ''
            WHEN NOT is_pam THEN g[3] END AS port,
       CASE WHEN NOT is_closed THEN 'auth-log' END AS log_section,
       CASE WHEN is_closed THEN g[1] END AS conn_state,
       len(g) = 1 AS shape_failed
FROM matched
