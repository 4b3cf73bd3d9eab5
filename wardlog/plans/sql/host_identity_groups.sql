WITH RECURSIVE links AS (
    SELECT DISTINCT host, sender_ip FROM syslog_store WHERE program IS NOT NULL
), chained AS (
    SELECT sender_ip, sender_ip AS other FROM links
    UNION
    SELECT c.sender_ip, b.sender_ip
    FROM chained c JOIN links a ON a.sender_ip = c.other JOIN links b ON b.host = a.host
), nodes AS (
    SELECT DISTINCT unnest(['name', 'address']) AS node_kind, unnest([host, sender_ip]) AS node,
           group_id
    FROM links
    JOIN (SELECT sender_ip, min(other) AS group_id FROM chained GROUP BY ALL) USING (sender_ip)
)
SELECT *, count(*) FILTER (node_kind = 'name') OVER (PARTITION BY group_id) AS name_count,
       count(*) FILTER (node_kind = 'address') OVER (PARTITION BY group_id) AS address_count
FROM nodes
