-- uses: event_log, usb_events
WITH changes AS (
    SELECT * FROM event_log
    WHERE log_name = 'Security' AND event_id IN (4624, 4634) AND logon_type IN (2, 7, 10, 11)
)
SELECT u.entry_id, u.ts, u.host, if(c.event_id = 4624, c.target_user, NULL) AS target_user,
       if(c.event_id = 4624, c.ts, NULL) AS logon_ts
FROM usb_events u LEFT JOIN changes c ON c.host = u.host AND c.ts <= u.ts
QUALIFY row_number() OVER (PARTITION BY u.entry_id ORDER BY c.ts DESC, c.entry_id DESC) = 1
