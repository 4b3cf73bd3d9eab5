"""Predict imminent endpoint outages from each endpoint's probe history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, log, log1p

from wardlog.cluster.scratch import stage
from wardlog.functions.clock import MINUTE, timestamp_lit, shift_time
from wardlog.models.classifier import Classifier
from wardlog.operators.sliding import Neighbourhood
from wardlog.operators.timeline import with_running_totals, time_slice
from wardlog.rules.availability import ENDPOINT_KEYS, filter_probes_with_result

PREDICTION_HORIZON = 10 * MINUTE

_LOOKBACK_WINDOWS = {"downs_10m": 10 * MINUTE, "downs_50m": 50 * MINUTE}
_FEATURES = ("down_share", "log_down_share", *_LOOKBACK_WINDOWS)


def build_probe_features(probes: DataFrame) -> DataFrame:
    """Return historical features and the ``fails_soon`` label per endpoint and timestamp with an up probe."""
    probe_counts_df = (
        filter_probes_with_result(probes)
        .distinct()
        .groupBy(*ENDPOINT_KEYS, "ts")
        .agg(count("*").alias("probes"), count_if(~col("is_up")).alias("downs"))
    )
    history_df = with_running_totals(
        probe_counts_df,
        ENDPOINT_KEYS,
        ["ts"],
        time_slice(),
        seen=col("probes"),
        failed=col("downs"),
    )
    window = Neighbourhood(
        tuple(ENDPOINT_KEYS),
        before=max(_LOOKBACK_WINDOWS.values()),
        after=PREDICTION_HORIZON,
    )
    next_down_ts = window.earliest_after(col("downs") > 0, timedelta(0))
    columns = {
        "down_share": col("failed") / col("seen"),
        "log_down_share": log((col("failed") + 0.1) / (col("seen") + 10)),
        **{
            name: log1p(window.trailing_sum("downs", lookback))
            for name, lookback in _LOOKBACK_WINDOWS.items()
        },
        "fails_soon": coalesce(
            next_down_ts <= shift_time("ts", PREDICTION_HORIZON), lit(False)
        ),
    }
    features_df = window.add(history_df, columns).where(col("downs") < col("probes"))
    return features_df.select(*ENDPOINT_KEYS, "ts", *columns)


def score_probes(probes: DataFrame, cutoff: datetime, model_dir: str) -> DataFrame:
    """Train on the probes before ``cutoff`` and compute a ``risk`` score for each later up probe.

    Training data ends one prediction horizon before the cutoff to prevent label leakage.
    The model and its evaluation report are saved in ``model_dir``.
    """
    features_df = stage(build_probe_features(probes)).rows
    classifier = Classifier(
        model_dir, _FEATURES, label="fails_soon", baseline="down_share"
    )
    classifier.fit(
        features_df.where(col("ts") < timestamp_lit(cutoff - PREDICTION_HORIZON))
    )

    test_df = probes.where(
        col("is_up") & (col("ts") >= timestamp_lit(cutoff))
    ).distinct()
    scored_df = stage(
        classifier.score(test_df.join(features_df, [*ENDPOINT_KEYS, "ts"]), "risk")
    ).rows
    classifier.report(scored_df, "risk")
    return scored_df.select("probe_id", *ENDPOINT_KEYS, "ts", "fails_soon", "risk")
