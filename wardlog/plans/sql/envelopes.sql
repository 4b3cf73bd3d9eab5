-- Each row of lines with the fields of its envelope.
SELECT line_id, ts, sender_ip, message,
       nullif(e.pri, '') AS syslog5424_pri, nullif(e.stamp, '') AS log_date,
       coalesce(nullif(e.host, ''), sender_ip) AS host, nullif(e.program, '') AS program,
       nullif(e.rest, '') AS rest, e.rest AS sudo_text, e.pri = '' AS envelope_failed
FROM (
    SELECT *, regexp_extract(
        coalesce(message, ''),
        '([+-]?\d+)>([A-Z][a-z]{2} +\d{1,2} \d{2}:\d{2}:\d{2}) (\b\w+\b) (\b\w+\b)([^\n]*)',
        ['pri', 'stamp', 'host', 'program', 'rest']) AS e
    FROM lines
)
