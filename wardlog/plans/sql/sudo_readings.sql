-- Each sudo line of envelopes with the fields of its command.
SELECT line_id, nullif(s.caller, '') AS user_name, nullif(s.tty, '') AS tty, nullif(s.pwd, '') AS pwd,
       nullif(s.target, '') AS sudo_user, nullif(s.command, '') AS command,
       s.caller = '' AS shape_failed
FROM (
    SELECT line_id, regexp_extract(
        sudo_text,
        ':   ([a-zA-Z0-9._-]+) : TTY=([^\n]*) ; PWD=([^\n]*) ; USER=([a-zA-Z0-9._-]+)'
            || ' ; COMMAND=([^\n]*)',
        ['caller', 'tty', 'pwd', 'target', 'command']) AS s
    FROM envelopes
    WHERE program = 'sudo'
)
