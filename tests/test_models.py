"""Tests for models on held-out data and on data with known structure. Hand-built rows are synthetic."""

import json
import random

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    time_at,
    list_data_files,
    make_event,
    create_events_df,
    create_df,
    rows,
    sql,
)
from wardlog import schemas
from wardlog.analytics.addresses import get_latest_verdicts
from wardlog.models import (
    host_behaviour,
    hostile_addresses,
    login_habits,
    outage_risk,
    templates,
)
from wardlog.plans import models
from wardlog.sources import feeds

RATIO_COLUMNS = ["failure_share", "success_share", "sudo_share", "unparsed_share"]


def auc(labels, scores):
    is_positive = np.asarray(labels, bool)
    ranks = pd.Series(np.asarray(scores)).rank()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_hostile_address_model_predicts_held_out_labels_without_leakage(
    spark, recorded, tmp_path
):
    scored_df = models.hostile_address_model(spark, recorded)
    test_pdf = scored_df.where("split = 'test'").toPandas()
    assert auc(test_pdf.hostile, test_pdf.score) > 0.9

    cutoff = models.VERDICT_CUTOFF
    verdicts_df = feeds.ADDRESS_VERDICTS.table(spark, recorded)
    flipped_verdicts_df = verdicts_df.withColumn(
        "hostile", verdicts_df.hostile != (verdicts_df.judged_at >= cutoff)
    )
    events_df = feeds.SYSLOG_EVENTS.table(spark, recorded)
    rescored_df = hostile_addresses.score_addresses(
        events_df, flipped_verdicts_df, cutoff, str(tmp_path)
    )

    assert rows(rescored_df, "rhost", "score") == rows(scored_df, "rhost", "score")
    report = json.loads(list_data_files(tmp_path / "quality")[0].read_text())
    assert report["auc"] == pytest.approx(1 - auc(test_pdf.hostile, test_pdf.score))


def test_single_class_training_data_falls_back_to_failure_baseline(spark, tmp_path):
    events_df = create_events_df(
        spark,
        [make_event(0), make_event(1, authentication=None), make_event(2, rhost="")],
    )
    verdicts_df = create_df(
        spark, schemas.ADDRESS_VERDICTS, [(1, "192.0.2.1", time_at(0), True)]
    )

    scored_df = hostile_addresses.score_addresses(
        events_df, verdicts_df, time_at(1), str(tmp_path)
    )

    assert rows(scored_df) == [("192.0.2.1", "train", True, 0.5)]
    assert (
        json.loads(list_data_files(tmp_path / "quality")[0].read_text())["model"]
        == "baseline"
    )
    with pytest.raises(FileNotFoundError, match="no fitted model"):
        hostile_addresses.score_with_saved_model(events_df, str(tmp_path / "elsewhere"))


def test_saved_model_generalises_to_new_lines(spark, recorded, tmp_path):
    new_scores_df = models.saved_model_scoring(spark, recorded, model_dir=str(tmp_path))
    labelled_pdf = (
        new_scores_df.join(
            get_latest_verdicts(feeds.ADDRESS_VERDICTS.table(spark, recorded)), "rhost"
        )
        .dropna()
        .toPandas()
    )
    assert auc(labelled_pdf.hostile, labelled_pdf.score) >= 0.8

    rescored_df = hostile_addresses.score_with_saved_model(
        feeds.SYSLOG_EVENTS.table(spark, recorded), str(tmp_path)
    )
    assert rows(rescored_df, "rhost", "score") == rows(
        models.hostile_address_model(spark, recorded), "rhost", "score"
    )


def test_peer_group_labels_propagate_until_convergence(spark):
    chain = [(f"user{n}", f"host{n + offset}") for n in range(6) for offset in (0, 1)]
    groups_df = login_habits.assign_peer_groups(
        create_df(spark, "user_name STRING, host STRING", chain)
    )
    assert rows(groups_df, "peer_group") == [("host6",)] * 6


def test_empty_clusters_are_reseeded_from_farthest_hosts(spark):
    ratios = [0.0, 0.01, 0.5, 0.51, 1.0]
    hosts_df = create_df(
        spark,
        ", ".join(f"{name} DOUBLE" for name in RATIO_COLUMNS),
        [(ratio, 0, 0, 0) for ratio in ratios],
    )
    clustered_df = host_behaviour.refine_clusters(
        hosts_df, [[0.0] * 4, [9.0] * 4], clusters=3
    )
    assert rows(
        clustered_df.groupBy("cluster").max("failure_share").drop("cluster")
    ) == [(0.01,), (0.51,), (1.0,)]


def test_outage_risk_is_no_worse_than_historical_failure_rate(spark, recorded):
    expected_pdf = sql(
        recorded,
        """
        WITH usable AS (SELECT DISTINCT * FROM probes WHERE is_up IS NOT NULL)
        SELECT p.probe_id, avg(1 - o.is_up::INT) FILTER (o.ts <= p.ts) AS down_share,
               bool_or(NOT o.is_up AND o.ts > p.ts AND o.ts <= p.ts + INTERVAL 10 MINUTE) AS fails_soon
        FROM usable p JOIN usable o USING (host, port)
        WHERE p.is_up AND p.ts >= TIMESTAMPTZ '2025-01-02 00:00:00+00'
        GROUP BY ALL ORDER BY ALL
        """,
    ).to_pandas()

    scored_pdf = (
        models.outage_risk_model(spark, recorded).orderBy("probe_id").toPandas()
    )

    assert scored_pdf[["probe_id", "fails_soon"]].equals(
        expected_pdf[["probe_id", "fails_soon"]]
    )
    assert scored_pdf.risk.between(0, 1).all()
    assert auc(scored_pdf.fails_soon, scored_pdf.risk) >= auc(
        expected_pdf.fails_soon, expected_pdf.down_share
    )


def test_outage_risk_does_not_leak_future_data(spark, tmp_path):
    rng = random.Random(1)
    past_probes = [
        (n, time_at(60 * n), "web", 80, n == 0 or rng.random() > 0.05)
        for n in range(-400, 1)
    ]

    def score_at_cutoff(future_is_up):
        future_probes = [
            (n, time_at(60 * n), "web", 80, future_is_up) for n in range(1, 30)
        ]
        probes_df = create_df(spark, schemas.PROBES, past_probes + future_probes)
        scored_df = outage_risk.score_probes(
            probes_df, time_at(0), str(tmp_path / str(future_is_up))
        )
        return rows(scored_df.where("probe_id = 0"), "fails_soon", "risk")[0]

    (outage_label, outage_score), (healthy_label, healthy_score) = score_at_cutoff(
        False
    ), score_at_cutoff(True)

    assert (outage_label, healthy_label) == (True, False)
    assert outage_score == healthy_score


def reference_kmeans_cost(points, num_clusters):
    """Return the lowest sum of squared distances over many random restarts of standard k-means."""
    rng, costs = np.random.default_rng(1), []
    for _ in range(200):
        centroids = rng.choice(points, num_clusters, replace=False)
        for _ in range(20):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_host_clusters_are_deterministic_and_near_optimal(spark, recorded):
    runs = [models.host_behaviour_clusters(spark, recorded) for _ in range(2)]
    hosts_pdf, rerun_pdf = (run.orderBy("host").toPandas() for run in runs)
    points = hosts_pdf[RATIO_COLUMNS].to_numpy()
    distances = np.linalg.norm(
        points[:, None] - hosts_pdf.groupby("cluster")[RATIO_COLUMNS].mean().to_numpy(),
        axis=2,
    )

    assert sorted(set(hosts_pdf.cluster)) == [0, 1, 2, 3, 4]
    assert (
        hosts_pdf.cluster.tolist()
        == rerun_pdf.cluster.tolist()
        == distances.argmin(axis=1).tolist()
    )
    assert hosts_pdf.distance.tolist() == pytest.approx(distances.min(axis=1))
    assert (hosts_pdf.distance**2).sum() <= 1.2 * reference_kmeans_cost(points, 5)


@pytest.mark.parametrize("mixes", [1, 5, 6])
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, tmp_path, mixes):
    records = [make_event(0, host=f"plain{n}") for n in range(200)]
    for non_auth_count in range(1, mixes):
        host = f"mixed{non_auth_count}"
        records += [make_event(0, host=host)] + [
            make_event(0, host=host, authentication=None)
        ] * non_auth_count

    hosts_pdf = host_behaviour.cluster_hosts(
        create_events_df(spark, records), str(tmp_path)
    ).toPandas()

    assert sorted(set(hosts_pdf.cluster)) == list(range(min(mixes, 5)))
    assert hosts_pdf[hosts_pdf.host.str.startswith("plain")].cluster.nunique() == 1


def test_login_outside_peer_group_ranks_above_new_login_within_it(spark, tmp_path):
    def make_login(second, user_name, host):
        return make_event(
            second, authentication="successful", user_name=user_name, host=host
        )

    train_logins = [
        make_login(-1, f"{team}{member}", host)
        for team in ("web", "db", "mail", "build")
        for member in range(5)
        for host in ["gate", *(f"{team}-{n}" for n in range(5) if n != member)]
    ]
    test_logins = [
        make_login(1, "web0", host) for host in ("db-1", "web-0", "web-1")
    ] + [make_login(1, "newcomer", "gate")]

    ranked_df = login_habits.rank_logins(
        create_events_df(spark, train_logins + test_logins), time_at(0), str(tmp_path)
    )

    ranked_rows = rows(
        ranked_df.where("user_name = 'web0'"),
        "rank",
        "host",
        "own_logins",
        "peer_logins",
    )
    assert [row[1:] for row in ranked_rows] == [
        ("db-1", 0, 0),
        ("web-0", 0, 4),
        ("web-1", 1, 4),
    ]
    assert ranked_rows[0][0] == 1
    assert rows(
        ranked_df.where("user_name = 'newcomer'"), "peer_group", "own_logins"
    ) == [(None, 0)]


def test_recorded_logins_have_lower_surprisal_than_logins_with_shuffled_hosts(
    spark, recorded
):
    events_df = feeds.SYSLOG_EVENTS.table(spark, recorded)
    logins_df = events_df.where("authentication = 'successful' AND user_name <> ''")
    profiles = login_habits.fit_login_profiles(
        logins_df.where(logins_df.ts < models.EVENT_CUTOFF)
    )
    real_logins = rows(
        logins_df.where(logins_df.ts >= models.EVENT_CUTOFF), "user_name", "host"
    )
    shuffled_logins = random.Random(1).sample(real_logins, len(real_logins))
    labelled_logins = [(*login, False) for login in real_logins]
    labelled_logins += [
        (real[0], shuffled[1], True)
        for real, shuffled in zip(real_logins, shuffled_logins)
    ]

    test_df = create_df(
        spark, "user_name STRING, host STRING, swapped BOOLEAN", labelled_logins
    )
    scored_pdf = login_habits.with_surprisal(test_df, profiles).toPandas()

    assert auc(scored_pdf.swapped, scored_pdf.surprise) > 0.8


def test_templates_mask_variable_tokens_and_cover_all_unparsed_lines(spark):
    names = [f"user{letter}" for letter in "abcdefghijkl"]
    messages = [
        f"cron[1]: session {verb} for {name}"
        for verb in ("opened", "closed")
        for name in names
    ]
    messages += [f"kernel: drop SRC=192.0.2.{n} DPT={n * 7}" for n in range(9)]
    messages += [
        f"app: {words} {name}"
        for words in ("a b", "c d", "e f", "g h")
        for name in names
    ]
    messages += [
        "sshd[1]: Failed password for bob from 192.0.2.1 port 22 ssh2",
        "sudo: session closed",
    ]
    lines = [
        (n, time_at(n), "10.0.0.1", f"<13>Jan  2 00:00:00 srv1 {text}")
        for n, text in enumerate(messages)
    ]
    raw_df = create_df(
        spark,
        schemas.RAW_SYSLOG,
        [*lines, lines[0], (-1, time_at(0), "10.0.0.1", None)],
    )

    templates_df = templates.mine_templates(templates.unparsed_lines(raw_df))

    assert rows(
        templates_df, "program", "template", "line_count", "envelope_failures"
    ) == [
        ("", "", 1, 1),
        *(("app", f"{words} <*>", 12, 0) for words in ("a b", "c d", "e f", "g h")),
        ("cron", "session closed for <*>", 12, 0),
        ("cron", "session opened for <*>", 12, 0),
        ("kernel", "drop SRC=<ip> DPT=<num>", 9, 0),
    ]
