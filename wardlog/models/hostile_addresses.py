"""Classify addresses as hostile from their behaviour, using analyst verdicts as labels."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, log1p, signum, when

from wardlog.analytics.addresses import build_address_profiles, get_latest_verdicts
from wardlog.cluster.scratch import stage
from wardlog.functions.clock import timestamp_lit, seconds_between
from wardlog.models.classifier import Classifier


def _feature_columns() -> dict[str, Column]:
    """Return behavioural features only; the address or its network would not generalise to new attackers."""
    line_count = col("line_count")
    return {
        "failure_share": col("failures") / line_count,
        "success_share": col("successes") / line_count,
        "close_share": col("closes") / line_count,
        "ever_succeeded": signum("successes"),
        "log_failures": log1p("failures"),
        "log_hosts": log1p("host_count"),
        "log_accounts": log1p("user_count"),
        "log_lifetime": log1p(seconds_between("first_seen", "last_seen")),
    }


def score_addresses(
    events: DataFrame, verdicts: DataFrame, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Train on the verdicts before ``cutoff``, score every address, and evaluate on the later verdicts.

    The model and its evaluation report are saved in ``model_dir``.
    """
    features = _feature_columns()
    split = (
        when(isnull("hostile"), "unlabelled")
        .when(col("judged_at") < timestamp_lit(cutoff), "train")
        .otherwise("test")
    )
    profiles_df = build_address_profiles(events).join(
        get_latest_verdicts(verdicts), "rhost", "left"
    )
    features_df = profiles_df.withColumns(features | {"split": split})
    addresses_df = stage(
        features_df.select("rhost", "split", "hostile", *features)
    ).rows

    classifier = _build_classifier(model_dir)
    classifier.fit(addresses_df.where(col("split") == "train"))
    scored_df = classifier.score(addresses_df, "score")
    classifier.report(scored_df.where(col("split") == "test"), "score")
    return scored_df.select("rhost", "split", "hostile", "score")


def score_with_saved_model(events: DataFrame, model_dir: str) -> DataFrame:
    """Score every address in ``events`` with the model saved in ``model_dir``, which must already exist."""
    scored_df = _build_classifier(model_dir).score(
        build_address_profiles(events).withColumns(_feature_columns()), "score"
    )
    return scored_df.select("rhost", "line_count", "failures", "score")


def _build_classifier(model_dir: str) -> Classifier:
    return Classifier(
        model_dir, list(_feature_columns()), label="hostile", baseline="failure_share"
    )
