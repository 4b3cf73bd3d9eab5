SELECT host, log_name,
       lag(record_number) OVER (PARTITION BY host, log_name ORDER BY record_number) + 1
           AS first_missing,
       record_number - 1 AS last_missing, record_number - first_missing AS missing_count
FROM (SELECT DISTINCT host.name AS host, log_name, record_number FROM winlog)
WHERE host IS NOT NULL AND log_name IS NOT NULL AND record_number IS NOT NULL
QUALIFY missing_count > 0
