-- The failed authentications from a known address.
SELECT * FROM syslog_store WHERE authentication = 'failure' AND rhost <> ''
