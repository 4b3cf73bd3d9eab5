"""Threat-hunting queries that identify attackers and trace account and device activity."""

from pyspark.sql import DataFrame, SparkSession

from wardlog.analytics import addresses, attacks, logins, sudo, usb, windows
from wardlog.functions.text import is_non_empty
from wardlog.plans.common import (
    load_probe_results,
    load_syslog_events,
    load_windows_events,
)
from wardlog.rules import intrusion
from wardlog.sources.feeds import ADDRESS_VERDICTS, NETWORKS, RAW_SYSLOG


def brute_force_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely breaches: successful logins shortly after many failures from the same address."""
    login_columns = ("line_id", "ts", "host", "sender_ip", "rhost", "user_name")
    brute_force_logins = intrusion.detect_brute_force_logins(
        load_syslog_events(spark, data_dir)
    )
    return brute_force_logins.select(
        *login_columns, "failures", "same_account", "first_failure"
    )


def password_spray(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect addresses that target many accounts within an hour."""
    return attacks.detect_password_sprays(load_syslog_events(spark, data_dir))


def distributed_account_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accounts targeted by many addresses within an hour."""
    return attacks.detect_distributed_attacks(load_syslog_events(spark, data_dir))


def slow_brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect addresses that brute-force one host for hours while staying below the burst threshold."""
    return attacks.detect_slow_brute_force(load_syslog_events(spark, data_dir))


def attack_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each address's failures over the full history, including late-arriving lines."""
    return intrusion.attack_sessions(load_syslog_events(spark, data_dir))


def firewall_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect addresses that scan many closed ports in a day, flagging those that also guess passwords."""
    events = load_syslog_events(spark, data_dir)
    return attacks.detect_firewall_scans(RAW_SYSLOG.table(spark, data_dir), events)


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster attacking addresses by the rare account names they share."""
    return attacks.cluster_attack_campaigns(load_syslog_events(spark, data_dir))


def approx_similar_wordlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of addresses that try nearly identical sets of account names."""
    return attacks.find_similar_wordlists(load_syslog_events(spark, data_dir))


def remote_address_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the activity of each remote address in one row."""
    return addresses.build_address_profiles(load_syslog_events(spark, data_dir))


def remote_network_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event from a remote address with the most specific known network containing it."""
    events = (
        load_syslog_events(spark, data_dir)
        .where(is_non_empty("rhost"))
        .select("line_id", "rhost")
    )
    enriched = addresses.enrich_with_network(events, NETWORKS.table(spark, data_dir))
    return enriched.select("line_id", "rhost", "network_id", "net_name", "category")


def indicator_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw lines from any program that mention an address later labelled hostile."""
    verdicts = ADDRESS_VERDICTS.table(spark, data_dir)
    return addresses.find_indicator_matches(RAW_SYSLOG.table(spark, data_dir), verdicts)


def cross_platform_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses with failed logins on both Linux and Windows."""
    events = load_syslog_events(spark, data_dir)
    return addresses.find_cross_platform_attackers(
        events, load_windows_events(spark, data_dir)
    )


def ssh_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct SSH connections from log lines, each with its client, account and outcome."""
    return logins.connections(load_syslog_events(spark, data_dir))


def login_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's key and password logins. Key logins are not visible to the rules."""
    return logins.count_logins_by_method(RAW_SYSLOG.table(spark, data_dir))


def new_login_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logins by known accounts from addresses they have not used before."""
    return logins.find_new_login_sources(load_syslog_events(spark, data_dir))


def lateral_movement_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the machines an intruder could have reached from the likely breaches, and when."""
    return logins.trace_lateral_movement(load_syslog_events(spark, data_dir))


def login_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score addresses by PageRank on the login graph to prioritize hardening."""
    return logins.compute_machine_pagerank(load_syslog_events(spark, data_dir))


def sudo_login_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each sudo command to the SSH login it most likely came from."""
    return sudo.attribute_commands_to_logins(load_syslog_events(spark, data_dir))


def sudo_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denied sudo commands with the requesting user and the denial reason."""
    return sudo.find_denied_commands(RAW_SYSLOG.table(spark, data_dir))


def sudo_rare_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find programs that only one or two accounts run through sudo."""
    return sudo.find_rare_commands(load_syslog_events(spark, data_dir))


def sudo_before_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sudo commands run on a host in the ten minutes before one of its outages."""
    probes = load_probe_results(spark, data_dir)
    return sudo.find_commands_before_outages(
        load_syslog_events(spark, data_dir), probes
    )


def usb_new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each USB device was first seen on each machine, with its count of prior machines."""
    return usb.compute_device_first_seen(load_windows_events(spark, data_dir))


def usb_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each USB device was connected."""
    return usb.build_device_sessions(load_windows_events(spark, data_dir))


def usb_user_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each USB event to the user logged on at the time."""
    return usb.attribute_events_to_users(load_windows_events(spark, data_dir))


def windows_logon_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of failed logons on Windows machines."""
    return windows.detect_logon_bursts(load_windows_events(spark, data_dir))
