-- uses: recorded_events as ssh_input, ssh_totals
SELECT * EXCLUDE (failures_only) FROM ssh_totals WHERE NOT failures_only AND event_count >= 10
