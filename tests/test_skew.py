"""Tests that joins relying on adaptive query execution (AQE) for hot keys get skew join optimization."""

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    time_at,
    make_event,
    create_events_df,
    create_df,
    get_physical_plan,
)
from wardlog import schemas
from wardlog.analytics import sudo
from wardlog.rules import intrusion

NUM_DUPLICATES = 40_000


@pytest.fixture(autouse=True)
def small_skew_limits(configure, no_broadcast):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


def create_skewed_events_df(spark, background_events, repeated_event):
    """Return the background events plus many duplicates of one event, each with its own line ID."""
    background_df = create_events_df(spark, background_events)
    literal_columns = {name: lit(value) for name, value in repeated_event.items()}
    duplicates_df = (
        spark.range(100, 100 + NUM_DUPLICATES, numPartitions=8)
        .toDF("line_id")
        .withColumns(literal_columns)
    )
    return background_df.unionByName(duplicates_df, allowMissingColumns=True)


def assert_complete_with_skew_join(result_df):
    assert result_df.toArrow().num_rows == NUM_DUPLICATES
    assert "skew=true" in get_physical_plan(result_df)


def test_brute_force_detection_uses_skew_join(spark):
    events_df = create_skewed_events_df(
        spark, [make_event(0)] * 10, make_event(1, authentication="successful")
    )

    assert_complete_with_skew_join(intrusion.detect_brute_force_logins(events_df))


def test_sudo_command_analytics_use_skew_join(spark):
    login = make_event(0, authentication="successful")
    command = make_event(1, program="sudo", authentication=None)
    events_df = create_skewed_events_df(spark, [login], command)
    probes_df = create_df(spark, schemas.PROBES, [(1, time_at(2), "srv1", 80, False)])

    assert_complete_with_skew_join(sudo.attribute_commands_to_logins(events_df))
    assert_complete_with_skew_join(
        sudo.find_commands_before_outages(events_df, probes_df)
    )
