"""Reporting queries for rule effectiveness, availability and log data quality."""

from pyspark.sql import DataFrame, SparkSession

from wardlog.analytics import (
    outages,
    resends,
    rule_review,
    senders,
    sketches,
    volume,
    windows,
)
from wardlog.plans.common import (
    create_empty_store,
    load_latest_alerts,
    load_probe_results,
    load_syslog_events,
    load_windows_events,
)
from wardlog.sources.feeds import RAW_SYSLOG
from wardlog.storage.store import Store


def ssh_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of actual authentication failures and flag those the deployed SSH rule reports."""
    return rule_review.find_failure_bursts(load_syslog_events(spark, data_dir))


def ssh_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts the SSH rule would have raised at each of five thresholds."""
    return rule_review.sweep_thresholds(load_syslog_events(spark, data_dir))


def ssh_burst_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge SSH alerts from overlapping windows into one row per burst."""
    return rule_review.sessionize_burst_alerts(load_syslog_events(spark, data_dir))


def ssh_true_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed password attempts and their log lines per date, host and address."""
    return rule_review.count_failed_password_attempts(RAW_SYSLOG.table(spark, data_dir))


def resent_datagrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datagrams duplicated under different line ids, and SSH alerts caused only by duplicates."""
    return resends.find_resends_and_dependent_alerts(RAW_SYSLOG.table(spark, data_dir))


def usb_missed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find USB activity that a live run of the rule misses, with the reason."""
    return rule_review.find_missed_usb_alerts(load_windows_events(spark, data_dir))


def host_daily_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize alerts by kind for triage, with one row per Linux host and date."""
    probes = load_probe_results(spark, data_dir)
    return rule_review.build_daily_alert_summary(
        load_syslog_events(spark, data_dir), probes
    )


def busiest_hosts_remotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 500 hosts by event volume per date, each with its top 100 remote addresses."""
    return volume.get_top_hosts(load_syslog_events(spark, data_dir))


def event_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up log volume and login outcomes by date, host and program, with subtotals."""
    return volume.build_volume_rollup(load_syslog_events(spark, data_dir))


def open_incident_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return endpoints with unresolved outages, each with the next incident to be resolved."""
    return outages.get_incident_queue(load_latest_alerts(spark, data_dir))


def outage_recovery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outage counts and recovery times per endpoint."""
    return outages.compute_recovery_stats(load_latest_alerts(spark, data_dir))


def endpoint_daily_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each endpoint's daily uptime as a share of observed time."""
    return outages.compute_daily_uptime(load_probe_results(spark, data_dir))


def flapping_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect endpoints that change state so often that their alerts are noise."""
    return outages.detect_flapping_endpoints(load_probe_results(spark, data_dir))


def outage_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the endpoints and hosts down in each minute to reveal correlated failures."""
    return outages.build_outage_timeline(load_probe_results(spark, data_dir))


def probe_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals when a monitored endpoint had no probe results, so outages would go undetected."""
    return outages.find_coverage_gaps(load_probe_results(spark, data_dir))


def parse_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parse failures per sender and pattern."""
    return senders.count_parse_failures(RAW_SYSLOG.table(spark, data_dir))


def silent_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than twelve hours in which a machine sent no log lines."""
    return senders.find_inactivity_gaps(RAW_SYSLOG.table(spark, data_dir))


def sender_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's clock skew."""
    return senders.compute_clock_skew(RAW_SYSLOG.table(spark, data_dir))


def sender_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hostname history of each sender address, with validity intervals."""
    return senders.build_hostname_history(load_syslog_events(spark, data_dir))


def host_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hostnames and addresses that may belong to the same machine."""
    return senders.resolve_host_identities(load_syslog_events(spark, data_dir))


def winlog_record_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost or deleted Windows events from gaps in record numbers."""
    return windows.find_record_gaps(load_windows_events(spark, data_dir))


def approx_distinct_remotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct address counts at four grains from stored sketches per host and day.

    Existing sketches are reused without being refreshed. If there are none, they are built in scratch space.
    """
    store = Store.existing(spark, data_dir)
    if not store or store.remote_sketches.current().isEmpty():
        store = create_empty_store(spark)
        store.remote_sketches.upsert(
            sketches.remote_sketches(load_syslog_events(spark, data_dir))
        )
    return sketches.distinct_remotes(store.remote_sketches.current())


def approx_top_remotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the addresses responsible for at least 0.5% of all failures, using bounded memory."""
    return sketches.find_heavy_hitters(load_syslog_events(spark, data_dir))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Windows event delivery lag per channel, to tune how long live rules wait for late data."""
    return sketches.compute_delivery_lag(load_windows_events(spark, data_dir))
