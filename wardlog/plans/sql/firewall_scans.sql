-- uses: lenient_envelopes, remote_failures
WITH drops AS (
    SELECT ts::DATE AS event_date, host, regexp_extract(rest, ' SRC=([0-9A-Fa-f.:]+) ', 1) AS rhost,
           regexp_extract(rest, ' DPT=(\d+)', 1) AS port
    FROM lenient_envelopes
    WHERE program = 'kernel'
      AND regexp_matches(lower(split_part(rest, '=', 1)), '[^a-z](drop|block|reject|deny|denied)')
)
SELECT event_date, rhost, count(*) AS packets, count(DISTINCT host) AS host_count,
       count(DISTINCT port) AS port_count, count(DISTINCT (host, port)) AS targets,
       (SELECT count(*) FROM remote_failures f
        WHERE f.rhost = d.rhost AND f.ts::DATE = d.event_date) AS ssh_failures
FROM drops d
WHERE rhost <> '' AND port <> ''
GROUP BY event_date, rhost
HAVING targets >= 5
