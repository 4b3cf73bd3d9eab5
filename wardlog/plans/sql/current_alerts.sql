-- Each alert at its highest version.
SELECT * FROM alert_log QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY version DESC) = 1
