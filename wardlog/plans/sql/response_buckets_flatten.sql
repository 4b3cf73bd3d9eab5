WITH lists AS (
    SELECT DISTINCT response_id, rule_name, ts, CASE WHEN json_valid(body) THEN body END AS document,
           CASE rule_name WHEN 'ssh' THEN json_extract(document, '$.aggregations.ssh.buckets[*]')
                WHEN 'usb' THEN json_extract(document, '$.aggregations.uniq_host.buckets[*]')
           END AS buckets
    FROM search_responses
), hosts AS (
    SELECT response_id, rule_name, ts, generate_subscripts(buckets, 1) AS host_pos,
           unnest(buckets) AS bucket
    FROM lists
), entries AS (
    SELECT *, generate_subscripts(nested, 1) - 1 AS remote_pos, unnest(nested) AS entry
    FROM (SELECT *, [bucket] || json_extract(bucket, '$.uniq_ips.buckets[*]') AS nested FROM hosts)
)
SELECT response_id, host_pos::INT AS host_pos, remote_pos::INT AS remote_pos, rule_name, ts,
       bucket ->> 'key' AS host, if(remote_pos > 0, entry ->> 'key', NULL) AS rhost,
       try_cast(entry ->> 'doc_count' AS BIGINT) AS doc_count
FROM entries
