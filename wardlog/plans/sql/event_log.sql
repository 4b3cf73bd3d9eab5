-- The recorded events of the Windows event log, flat.
SELECT * EXCLUDE (host, event_data), host.name AS host, event_data.*
FROM winlog
WHERE type = 'wineventlog'
