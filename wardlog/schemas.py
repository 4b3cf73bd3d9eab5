"""Explicit schemas for all inputs and stored tables, as Spark DDL strings.

Parsed syslog fields stay strings, including IDs and ports, because an empty string (the
field is absent from the line) and null (the field could not be parsed) mean different things.
"""

RAW_SYSLOG = "line_id BIGINT, ts TIMESTAMP, sender_ip STRING, message STRING"

RAW_BEATS = "beat_id BIGINT, collected_at TIMESTAMP, payload STRING"

PROBES = "probe_id BIGINT, ts TIMESTAMP, host STRING, port INT, is_up BOOLEAN"

ARCHIVED_LINES = """
    line_id BIGINT, file_name STRING, line_no INT, rotated_at TIMESTAMP,
    utc_offset_min INT, line_text STRING
"""

SYSLOG_EVENTS = """
    line_id BIGINT, ts TIMESTAMP, sender_ip STRING, syslog5424_pri STRING, log_date STRING,
    host STRING, program STRING, pid STRING, authentication STRING, logname STRING,
    uid STRING, euid STRING, tty STRING, ruser STRING, rhost STRING, user_name STRING,
    port STRING, log_section STRING, conn_state STRING, pwd STRING, sudo_user STRING,
    command STRING, parse_failed BOOLEAN
"""

WINLOG = """
    entry_id BIGINT, ts TIMESTAMP, collected_at TIMESTAMP, type STRING, log_name STRING,
    event_id INT, host STRUCT<name: STRING>, record_number BIGINT,
    event_data STRUCT<target_user: STRING, ip_address: STRING, logon_type: INT, device_id: STRING>,
    message STRING
"""

ALERT_LOG = """
    alert_id STRING, version INT, kind STRING, ts TIMESTAMP, host STRING, message STRING,
    event_count BIGINT, connections ARRAY<STRUCT<rhost: STRING, event_count: BIGINT>>,
    port INT, resolved BOOLEAN, resolved_time TIMESTAMP,
    user_name STRING, sudo_user STRING, command STRING
"""

INCIDENT_UPDATES = """
    update_id BIGINT, alert_id STRING, sent_at TIMESTAMP, resolved BOOLEAN, resolved_time TIMESTAMP
"""

SEARCH_RESPONSES = "response_id BIGINT, ts TIMESTAMP, rule_name STRING, body STRING"

ADDRESS_VERDICTS = (
    "verdict_id BIGINT, rhost STRING, judged_at TIMESTAMP, hostile BOOLEAN"
)

NETWORKS = "network_id BIGINT, cidr STRING, net_name STRING, category STRING"

# Collectors and archives assign line IDs independently; origin disambiguates them.
STORED_SYSLOG = f"{SYSLOG_EVENTS}, message STRING, type STRING, origin STRING"

STORED_NOISE = """
    line_id BIGINT, ts TIMESTAMP, sender_ip STRING, host STRING, program STRING,
    type STRING, reason STRING, message STRING
"""

STORED_BEATS = """
    beat_id BIGINT, collected_at TIMESTAMP, ts TIMESTAMP, type STRING, host STRING,
    log_name STRING, event_id INT, record_number BIGINT, target_user STRING,
    ip_address STRING, logon_type INT, device_id STRING, message STRING
"""

# source_id is the line, probe or response that triggered the alert; source_pos is its position in a response.
# A version with withdrawn set is a tombstone that retracts the alert.
STORED_ALERTS = f"""
    {ALERT_LOG}, tty STRING, pwd STRING, parse_failed BOOLEAN, rhost STRING,
    source_id BIGINT, source_pos INT, withdrawn BOOLEAN
"""

ATTACK_SESSIONS = """
    rhost STRING, started TIMESTAMP, ended TIMESTAMP, failures BIGINT, host_count BIGINT
"""

USB_ARRIVALS = "ts TIMESTAMP, host STRING, event_count BIGINT, future_count BIGINT, late_count BIGINT"

SENDER_STATUS = """
    sender_ip STRING, version BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP,
    last_line_id BIGINT, last_message STRING
"""

REMOTE_SKETCHES = (
    "host STRING, day DATE, version BIGINT, line_count BIGINT, sketch BINARY"
)
