-- uses: winlog_ingest
SELECT beat_id, collected_at, ts, ts::DATE AS event_date, host, log_name, event_id, record_number,
       message
FROM winlog_ingest
WHERE destination = 'beats'
