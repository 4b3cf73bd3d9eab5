-- Each distinct raw line with the fields of an envelope whose host may hold '-' and '.'.
-- In sudo_text, the padding of the caller is brought to the three spaces of the strict shape.
SELECT line_id, ts, sender_ip, message,
       nullif(e.pri, '') AS syslog5424_pri, nullif(e.stamp, '') AS log_date,
       coalesce(nullif(e.host, ''), sender_ip) AS host, nullif(e.program, '') AS program,
       nullif(e.rest, '') AS rest,
       regexp_replace(e.rest, ': +([a-zA-Z0-9._-]+ : TTY=)', ':   \1') AS sudo_text,
       e.pri = '' AS envelope_failed
FROM (
    SELECT DISTINCT *, regexp_extract(
        coalesce(message, ''),
        '([+-]?\d+)>([A-Z][a-z]{2} +\d{1,2} \d{2}:\d{2}:\d{2}) ([a-zA-Z0-9._-]+) (\b\w+\b)([^\n]*)',
        ['pri', 'stamp', 'host', 'program', 'rest']) AS e
    FROM raw_syslog
)
