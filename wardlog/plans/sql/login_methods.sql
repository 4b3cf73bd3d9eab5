-- uses: lenient_envelopes
SELECT l.user_name, sum(if(l.method = 'publickey', logins, 0))::BIGINT AS key_logins,
       sum(if(l.method = 'password', logins, 0))::BIGINT AS password_logins,
       count(DISTINCT host) FILTER (l.method = 'password') AS password_hosts,
       max(ts) FILTER (l.method = 'password') AS last_password_login
FROM (
    SELECT *, regexp_extract(
        rest,
        '^[^:]*: (?:message repeated (\d{1,9}) times: \[ ?)?Accepted (password|publickey) for ([^ ]+) from ',
        ['repeats', 'method', 'user_name']) AS l,
        coalesce(try_cast(l['repeats'] AS BIGINT), 1) AS logins
    FROM lenient_envelopes
    WHERE program = 'sshd'
)
WHERE l.method <> ''
GROUP BY ALL
