-- The recorded syslog events, as the input of the SSH rule.
SELECT * FROM syslog_store
