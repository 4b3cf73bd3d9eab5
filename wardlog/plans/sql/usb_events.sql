-- The USB driver events of event_log, each with the tick that sees it.
SELECT *, date_trunc('minute', ts - INTERVAL 1 MICROSECOND) + INTERVAL 1 MINUTE AS tick
FROM event_log
WHERE host IS NOT NULL AND event_id IN (2003, 2004, 2006, 2010, 2100, 2101, 2105, 2106)
