-- Any copy may stand for an event, so the entry id is not part of the definition.
-- uses: event_log
SELECT host, log_name, record_number, ts
FROM event_log
QUALIFY host IS NULL OR log_name IS NULL OR record_number IS NULL
     OR row_number() OVER (PARTITION BY host, log_name, record_number, ts) = 1
