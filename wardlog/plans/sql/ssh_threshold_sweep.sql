-- uses: recorded_events as ssh_input, ssh_totals
WITH settings AS (
    SELECT *, unnest([false, true]) AS failures_only
    FROM (SELECT unnest([5, 10, 20, 50, 100]) AS alert_limit)
)
SELECT alert_limit, s.failures_only, count(host) AS alerts, count(DISTINCT host) AS host_count,
       coalesce(sum(event_count), 0)::BIGINT AS event_total
FROM settings s
LEFT JOIN ssh_totals t ON t.failures_only = s.failures_only AND event_count >= alert_limit
GROUP BY ALL
