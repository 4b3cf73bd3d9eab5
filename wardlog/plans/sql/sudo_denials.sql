-- uses: lenient_envelopes
SELECT line_id, ts, host, d.user_name, d.reason, d.sudo_user, nullif(d.command, '') AS command
FROM (
    SELECT *, regexp_extract(
        rest,
        '^[^:]*: +([a-zA-Z0-9._-]+) : ([^=;]+) ; (?:TTY=[^;]* ; )?PWD=.*? ; USER=([a-zA-Z0-9._-]+)'
            || '(?: ; .*?)?? ; COMMAND=(.*)',
        ['user_name', 'reason', 'sudo_user', 'command']) AS d
    FROM lenient_envelopes
    WHERE program = 'sudo'
)
WHERE d.user_name <> ''
