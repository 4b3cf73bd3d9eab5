-- Each archived line with its true time, if it has one.
WITH stamps AS (
    SELECT *, regexp_extract(
        line_text,
        '^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) +(\d{1,2}) '
            || '((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)',
        ['month', 'day', 'time']) AS s
    FROM archived_lines
), readings AS (
    SELECT line_id, line_text, rotated_at,
           try_strptime(concat_ws(' ', year(rotated_at) + unnest([-1, 0, 1]), s.month, s.day, s.time),
                        '%Y %b %d %H:%M:%S')::TIMESTAMPTZ - to_minutes(utc_offset_min) AS reading
    FROM stamps
)
SELECT line_id, max(reading) FILTER (reading <= rotated_at) AS ts,
       NULL::VARCHAR AS sender_ip, '<13>' || line_text AS message
FROM readings
GROUP BY line_id, line_text
