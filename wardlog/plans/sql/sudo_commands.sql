-- The sudo events with a caller and a command.
SELECT *, split_part(command, ' ', 1) AS executable
FROM syslog_store
WHERE program = 'sudo' AND user_name IS NOT NULL AND command IS NOT NULL
