"""Host behaviour models: clustering by event distribution, and hourly volume anomaly scoring."""

from datetime import datetime
from functools import partial
from math import dist

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    sqrt,
    struct,
)

from wardlog.cluster.concurrency import run_concurrently
from wardlog.cluster.scratch import stage
from wardlog.functions.clock import HOUR, floor_time, timestamp_lit
from wardlog.parsing.sshd import is_failure, is_success
from wardlog.parsing.syslog import is_sudo
from wardlog.storage.table import save_table

_SHARE_COLUMNS = ("failure_share", "success_share", "sudo_share", "unparsed_share")
_NUM_RESTARTS = 6
_CONVERGENCE_TOLERANCE = 1e-9
_MIN_TASKS = 4
_HOSTS_PER_TASK = 100_000


def compute_event_shares(events: DataFrame) -> DataFrame:
    """Return the share of each host's log lines that are failures, logins, sudo commands and unparsed."""
    predicates = (is_failure(), is_success(), is_sudo(), col("parse_failed"))
    return events.groupBy("host").agg(
        *(
            (count_if(predicate) / count("*")).alias(name)
            for name, predicate in zip(_SHARE_COLUMNS, predicates)
        )
    )


def cluster_hosts(events: DataFrame, output_dir: str, clusters: int = 5) -> DataFrame:
    """Return each host's event shares, its ``cluster`` and its ``distance`` from the cluster centroid.

    The centroids, one row per cluster, are saved in ``output_dir`` as the table ``centres``.
    """
    assigned = _assign_clusters(stage(compute_event_shares(events)).rows, clusters)
    means = assigned.groupBy("cluster").agg(
        count("*").alias("host_count"),
        *(avg(name).alias(f"mean_{name}") for name in _SHARE_COLUMNS),
    )
    centroids = save_table(means, f"{output_dir}/centres")
    distance = sqrt(
        sum((col(name) - col(f"mean_{name}")) ** 2 for name in _SHARE_COLUMNS)
    )
    joined = assigned.join(broadcast(centroids), "cluster")
    return joined.select("host", *_SHARE_COLUMNS, "cluster", distance.alias("distance"))


def _assign_clusters(hosts: DataFrame, clusters: int) -> DataFrame:
    """Add a ``cluster`` column using the best of several seeded k-means runs."""
    shares = array(*_SHARE_COLUMNS)
    distinct_rows = (
        hosts.select(shares.alias("mix")).distinct().orderBy("mix").take(clusters + 1)
    )
    if len(distinct_rows) <= clusters:
        centroids = array(*(lit(row.mix) for row in distinct_rows)).cast(
            "array<array<double>>"
        )
        return hosts.withColumn(
            "cluster", array_position(centroids, shares).cast("int") - 1
        )

    # K-means initialization samples by row position, so partitioning and order must depend only on the hosts.
    num_partitions = max(_MIN_TASKS, hosts.count() // _HOSTS_PER_TASK)
    features_df = hosts.withColumn("features", array_to_vector(shares))
    train_df = features_df.repartition(num_partitions, "host").sortWithinPartitions(
        "host"
    )
    make_estimator = partial(
        KMeans, k=clusters, predictionCol="cluster", initSteps=3, maxIter=200, tol=1e-6
    )
    fit_jobs = (
        partial(make_estimator(seed=seed).fit, train_df)
        for seed in range(_NUM_RESTARTS)
    )
    best_model = min(
        run_concurrently(hosts.sparkSession, *fit_jobs), key=_model_selection_key
    )
    return refine_clusters(
        hosts, [centroid.tolist() for centroid in best_model.clusterCenters()], clusters
    )


def refine_clusters(
    hosts: DataFrame, centroids: list[list[float]], clusters: int
) -> DataFrame:
    """Add a ``cluster`` column by iterating k-means from ``centroids`` until it converges with no empty clusters.

    A missing or empty cluster is reinitialized at the host farthest from its assigned centroid. ``hosts``
    must contain at least ``clusters`` distinct share vectors.
    """

    def distance_struct(cluster: int) -> Column:
        squared_distance = sum(
            (col(name) - value) ** 2
            for name, value in zip(_SHARE_COLUMNS, centroids[cluster])
        )
        return struct(squared_distance.alias("squares"), lit(cluster).alias("cluster"))

    while True:
        nearest = array_min(array(*map(distance_struct, range(len(centroids)))))
        assigned = hosts.withColumn("cluster", nearest["cluster"])
        farthest = F.max(
            struct(nearest["squares"], array(*_SHARE_COLUMNS).alias("mix"))
        )
        cluster_stats = sorted(
            assigned.groupBy("cluster")
            .agg(array(*map(avg, _SHARE_COLUMNS)), farthest)
            .collect()
        )
        new_centroids = [mean for _, mean, _ in cluster_stats]
        if len(new_centroids) < clusters:
            new_centroids.append(max(outlier for _, _, outlier in cluster_stats).mix)
        elif max(map(dist, new_centroids, centroids)) <= _CONVERGENCE_TOLERANCE:
            return assigned
        centroids = new_centroids


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
    return -num_non_empty, float(f"{model.summary.trainingCost:.9g}")


def score_volume_anomalies(
    events: DataFrame, start: datetime, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Score each host's hourly line counts from ``cutoff`` onwards against its baseline over [``start``, ``cutoff``).

    Both timestamps must fall on the hour. The score is a z-score with the standard deviation floored at
    one line. The baselines are saved in ``output_dir`` as the table ``baselines``.
    """

    def count_by_hour(df: DataFrame) -> DataFrame:
        hour = floor_time("ts", HOUR).alias("hour_start")
        return df.groupBy("host", hour).agg(count("*").alias("line_count"))

    # Hours with no events count as zero, so derive the mean and variance from exact sums over the other hours.
    num_hours = (cutoff - start) // HOUR
    line_count = col("line_count").cast("decimal(18, 0)")
    variance_numerator = num_hours * F.sum(line_count * line_count) - F.sum(
        line_count
    ) * F.sum(line_count)
    train_df = events.where(
        (col("ts") >= timestamp_lit(start)) & (col("ts") < timestamp_lit(cutoff))
    )
    baselines = (
        count_by_hour(train_df)
        .groupBy("host")
        .agg(
            (F.sum("line_count") / num_hours).alias("baseline_mean"),
            (sqrt(variance_numerator) / num_hours).alias("baseline_std"),
        )
    )
    deviation = col("line_count") - col("baseline_mean")
    return (
        count_by_hour(events.where(col("ts") >= timestamp_lit(cutoff)))
        .join(save_table(baselines, f"{output_dir}/baselines"), "host", "left")
        .fillna(0.0, ["baseline_mean", "baseline_std"])
        .withColumn("score", deviation / greatest("baseline_std", lit(1.0)))
    )
