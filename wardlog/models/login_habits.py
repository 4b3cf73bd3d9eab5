"""Score login anomalies against the host usage of each account and its peer group."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    struct,
    zeroifnull,
)

from wardlog.cluster.scratch import Staged, stage
from wardlog.functions.clock import timestamp_lit
from wardlog.functions.text import is_non_empty
from wardlog.operators.joins import lookup_join
from wardlog.operators.timeline import with_running_totals
from wardlog.parsing.sshd import is_success
from wardlog.storage.table import save_table

_TEAM_SIZE = 10
# Scale votes to integers so that label selection does not depend on summation order.
_VOTE_SCALE = 1_000_000

# Smoothing weights of the peer-group and fleet priors, in pseudo-counts of logins.
_PEER_WEIGHT = 3.0
_FLEET_WEIGHT = 20.0


def assign_peer_groups(usage_df: DataFrame) -> DataFrame:
    """Assign a ``peer_group`` to each account in ``usage_df`` (``user_name``, ``host``).

    Uses label propagation. Each host starts with its own label; accounts and hosts then
    alternately adopt the label with the highest total edge weight. Edges of hosts with more than
    ``_TEAM_SIZE`` accounts are down-weighted so that a jump host does not merge all teams.
    Every update increases either the intra-group edge weight or a label, which guarantees convergence.
    """
    account_counts_df = usage_df.groupBy("host").agg(count("*").alias("accounts"))
    edge_weight = ceil(_VOTE_SCALE / greatest("accounts", lit(_TEAM_SIZE))).alias(
        "strength"
    )
    edges = stage(
        lookup_join(usage_df, account_counts_df, ["host"]).select(
            "user_name", "host", edge_weight
        )
    )

    def propagate_labels(labelled_edges_df: DataFrame, node_col: str) -> Staged:
        votes_df = labelled_edges_df.groupBy(node_col, "peer_group").agg(
            F.sum("strength").alias("votes")
        )
        top_label = F.max(struct("votes", "peer_group"))["peer_group"]
        return stage(votes_df.groupBy(node_col).agg(top_label.alias("peer_group")))

    account_labels = propagate_labels(
        edges.rows.withColumn("peer_group", col("host")), "user_name"
    )
    while True:
        host_labels = propagate_labels(
            lookup_join(edges, account_labels, ["user_name"]), "host"
        )
        with host_labels, account_labels as previous_labels_df:
            account_labels = propagate_labels(
                lookup_join(edges, host_labels, ["host"]), "user_name"
            )
            if account_labels.rows.subtract(previous_labels_df).isEmpty():
                return account_labels.rows


def fit_login_profiles(logins_df: DataFrame) -> DataFrame:
    """Return the number of ``logins`` per account and host, with the account's ``peer_group``."""
    usage_df = stage(
        logins_df.groupBy("user_name", "host").agg(count("*").alias("logins"))
    ).rows
    return lookup_join(usage_df, assign_peer_groups(usage_df), ["user_name"])


def with_surprisal(logins_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Add ``surprise``, the negative log of P(host | account), and the counts used to compute it.

    The account's history is smoothed towards its peer group's, which is smoothed towards the fleet's.
    A host that is new to the account therefore scores low if its peers use it.
    """

    def sum_logins(output_col: str, *keys: str) -> Staged:
        return stage(profiles_df.groupBy(*keys).agg(F.sum("logins").alias(output_col)))

    def smooth(level: str, prior: Column, weight: float) -> Column:
        return (col(f"{level}_logins") + weight * prior) / (
            col(f"{level}_total") + weight
        )

    host_counts = sum_logins("fleet_logins", "host")
    lookups = [
        (sum_logins("own_total", "user_name", "peer_group"), ["user_name"]),
        (sum_logins("own_logins", "user_name", "host"), ["user_name", "host"]),
        (sum_logins("peer_total", "peer_group"), ["peer_group"]),
        (sum_logins("peer_logins", "peer_group", "host"), ["peer_group", "host"]),
        (host_counts, ["host"]),
    ]
    for counts, keys in lookups:
        logins_df = lookup_join(logins_df, counts, keys, "left").fillna(
            0, counts.rows.columns
        )

    num_hosts, total_logins = host_counts.rows.select(
        count("*"), zeroifnull(F.sum("fleet_logins"))
    ).first()
    fleet_prior = (col("fleet_logins") + 1) / (total_logins + num_hosts + 1)
    probability = smooth(
        "own", smooth("peer", fleet_prior, _FLEET_WEIGHT), _PEER_WEIGHT
    )
    return logins_df.withColumn("surprise", log(1 / probability))


def rank_logins(events: DataFrame, cutoff: datetime, model_dir: str) -> DataFrame:
    """Train on the logins before ``cutoff`` and rank all later ones by descending surprisal.

    Logins whose ``surprise`` is equal to three decimal places share a ``rank``. The model is
    saved in ``model_dir`` as the table ``habits``.
    """
    logins_df = events.where(is_success() & is_non_empty("user_name")).select(
        "line_id", "ts", "user_name", "host", "rhost"
    )
    is_training = col("ts") < timestamp_lit(cutoff)
    profiles_df = save_table(
        fit_login_profiles(logins_df.where(is_training)), f"{model_dir}/habits"
    )
    test_df = logins_df.where(~is_training)
    pair_keys = ["user_name", "host"]
    surprisal_df = with_surprisal(test_df.groupBy(pair_keys).count(), profiles_df)
    scored_pairs = stage(surprisal_df.withColumn("grade", -F.round("surprise", 3)))

    histogram_df = scored_pairs.rows.groupBy("grade").agg(F.sum("count").alias("count"))
    cumulative_df = with_running_totals(
        histogram_df, [], ["grade"], floor("grade"), through=col("count")
    )
    ranks_df = cumulative_df.select(
        "grade", (col("through") - col("count") + 1).alias("rank")
    )
    return lookup_join(
        test_df, lookup_join(scored_pairs, ranks_df, ["grade"]), pair_keys
    ).select(
        "rank",
        *logins_df.columns,
        "peer_group",
        "own_logins",
        "peer_logins",
        "surprise",
    )
