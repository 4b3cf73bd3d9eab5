SELECT DISTINCT probe_id, ts, ts::DATE AS event_date, host, port, is_up FROM probes
