WITH documents AS (
    SELECT DISTINCT beat_id, collected_at, CASE WHEN json_valid(payload) THEN payload END AS document
    FROM raw_beats
), members AS (
    SELECT beat_id, collected_at, json_extract(document, [
        '$."@timestamp"', '$.type', '$.host.name', '$.log_name', '$.event_id', '$.record_number',
        '$.event_data.target_user', '$.event_data.ip_address', '$.event_data.logon_type',
        '$.event_data.device_id', '$.message']) AS found
    FROM documents
), typed AS (
    SELECT beat_id, collected_at,
           [if(json_type(v) IN ('OBJECT', 'ARRAY'), NULL, v ->> '$') FOR v IN found] AS texts,
           [if(regexp_full_match(v::VARCHAR, '-?\d+|"\d+"'), v ->> '$', NULL) FOR v IN found] AS digits,
           CASE WHEN regexp_full_match(
               texts[1], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
               THEN try_cast(texts[1] AS TIMESTAMPTZ) END AS ts
    FROM members
)
SELECT beat_id, 'beats' AS destination, collected_at, ts, texts[3] AS host, texts[4] AS log_name,
       try_cast(digits[5] AS INT) AS event_id, try_cast(digits[6] AS BIGINT) AS record_number,
       texts[7] AS target_user, texts[8] AS ip_address, try_cast(digits[9] AS INT) AS logon_type,
       texts[10] AS device_id, texts[11] AS message
FROM typed
WHERE ts IS NOT NULL AND texts[2] = 'wineventlog'
UNION ALL BY NAME
SELECT beat_id, 'quarantine' AS destination, collected_at FROM typed WHERE ts IS NULL
