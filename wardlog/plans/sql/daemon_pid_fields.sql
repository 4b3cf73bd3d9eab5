-- uses: feed_lines
SELECT line_id, nullif(e.pri, '') AS syslog5424_pri, nullif(e.stamp, '') AS log_date,
       coalesce(nullif(e.host, ''), sender_ip) AS host, nullif(e.program, '') AS program,
       nullif(e.pid, '') AS pid, nullif(e.msg, '') AS msg, e.pri = '' AS parse_failed
FROM (
    SELECT *, regexp_extract(
        coalesce(message, ''),
        '([+-]?\d+)>([A-Z][a-z]{2} +\d{1,2} \d{2}:\d{2}:\d{2}) (\b\w+\b) ([^\n]*)?'
            || '\[([+-]?\d+)?\]: ([^\n]*)',
        ['pri', 'stamp', 'host', 'program', 'pid', 'msg']) AS e
    FROM feed_lines
)
