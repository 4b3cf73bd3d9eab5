"""Queries that train a model on data before a ``cutoff`` and score the remaining data.

The model is saved to ``model_dir``, which must be a new directory, or to scratch space by default.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardlog.jobs.scoring import score_new_addresses
from wardlog.models import (
    host_behaviour,
    hostile_addresses,
    login_habits,
    outage_risk,
    sudo_sequences,
    templates,
)
from wardlog.plans.common import new_output_path, load_probe_results, load_syslog_events
from wardlog.sources.feeds import ADDRESS_VERDICTS, RAW_SYSLOG

TRAINING_BASELINE_PERIOD = timedelta(days=4)
EVENT_CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)
PROBE_CUTOFF = datetime(2025, 1, 2, tzinfo=UTC)
VERDICT_CUTOFF = datetime(2025, 1, 11, tzinfo=UTC)


def hostile_address_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = VERDICT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each remote address with the probability that analysts would label it hostile."""
    events = load_syslog_events(spark, data_dir)
    verdicts = ADDRESS_VERDICTS.table(spark, data_dir)
    return hostile_addresses.score_addresses(
        events, verdicts, cutoff, model_dir or new_output_path(spark)
    )


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = VERDICT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Train, save and reload a hostile-address model, then score the addresses in the raw lines."""
    model_dir = model_dir or new_output_path(spark)
    hostile_address_model(spark, data_dir, cutoff, model_dir)
    return score_new_addresses(
        RAW_SYSLOG.table(spark, data_dir), model_dir, new_output_path(spark)
    )


def outage_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = PROBE_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each up probe after the cutoff with the risk that its endpoint fails within ten minutes."""
    probes = load_probe_results(spark, data_dir)
    return outage_risk.score_probes(probes, cutoff, model_dir or new_output_path(spark))


def host_behaviour_clusters(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Group hosts into five clusters by event mix, with each host's distance from its cluster centre."""
    return host_behaviour.cluster_hosts(
        load_syslog_events(spark, data_dir), model_dir or new_output_path(spark)
    )


def host_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = EVENT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each host's hourly volume after the cutoff against a baseline of the four days before it."""
    events = load_syslog_events(spark, data_dir)
    baseline_start = cutoff - TRAINING_BASELINE_PERIOD
    return host_behaviour.score_volume_anomalies(
        events, baseline_start, cutoff, model_dir or new_output_path(spark)
    )


def sudo_sequence_surprise(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = EVENT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each sudo command after the cutoff by how rarely it follows the previous command."""
    events = load_syslog_events(spark, data_dir)
    return sudo_sequences.score_transitions(
        events, cutoff, model_dir or new_output_path(spark)
    )


def unusual_login_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = EVENT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank logins after the cutoff by how unusual the host is for the account and its peers."""
    events = load_syslog_events(spark, data_dir)
    return login_habits.rank_logins(events, cutoff, model_dir or new_output_path(spark))


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine templates from lines that match no pattern. The most frequent show which patterns to add."""
    return templates.mine_templates(
        templates.unparsed_lines(RAW_SYSLOG.table(spark, data_dir))
    )
