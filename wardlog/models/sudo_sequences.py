"""A first-order Markov model of transitions between sudo executables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, log

from wardlog.analytics.sudo import get_parsed_commands
from wardlog.cluster.scratch import stage
from wardlog.functions.clock import MINUTE, timestamp_lit, shift_time
from wardlog.operators.joins import lookup_join
from wardlog.operators.timeline import instant_slice, time_slice, with_previous_row
from wardlog.storage.table import save_table

_TRANSITION_COLUMNS = ["previous_executable", "executable"]


def extract_transitions(
    events: DataFrame, max_gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Return commands run within ``max_gap`` of the previous command by the same account on the same host."""
    commands_df = get_parsed_commands(events).select(
        "line_id", "ts", "host", "user_name", "executable"
    )
    lagged_df = with_previous_row(
        commands_df,
        keys=["host", "user_name"],
        order=["ts", "line_id"],
        slices=[instant_slice("line_id"), time_slice()],
        columns=["ts", "executable"],
        keep=col("ts") <= shift_time("previous.ts", max_gap),
    )
    return lagged_df.withColumn("previous_executable", col("previous.executable")).drop(
        "previous"
    )


def score_transitions(events: DataFrame, cutoff: datetime, model_dir: str) -> DataFrame:
    """Train on the transitions before ``cutoff`` and compute ``surprise`` for each later one.

    The score is the negative log probability, with add-one smoothing and one out-of-vocabulary slot
    for unseen executables. The counts are saved in ``model_dir`` as the table ``transitions``.
    """
    transitions_df = stage(extract_transitions(events)).rows
    is_training = col("ts") < timestamp_lit(cutoff)
    counts_df = save_table(
        transitions_df.where(is_training).groupBy(_TRANSITION_COLUMNS).count(),
        f"{model_dir}/transitions",
    )
    outgoing_totals_df = counts_df.groupBy("previous_executable").agg(
        F.sum("count").alias("departures")
    )
    vocab_size = (
        1 + counts_df.select(explode(array(*_TRANSITION_COLUMNS))).distinct().count()
    )

    with_counts_df = lookup_join(
        transitions_df.where(~is_training), counts_df, _TRANSITION_COLUMNS, "left"
    )
    with_totals_df = lookup_join(
        with_counts_df, outgoing_totals_df, ["previous_executable"], "left"
    )
    surprisal = log((col("departures") + vocab_size) / (col("count") + 1))
    return with_totals_df.fillna(0, ["count", "departures"]).select(
        "line_id",
        "host",
        "user_name",
        *_TRANSITION_COLUMNS,
        surprisal.alias("surprise"),
    )
