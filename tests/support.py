"""Test helpers for building small DataFrames and comparing results."""

import io
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlog import schemas

BASE_TIME = datetime(2025, 1, 2, tzinfo=UTC)


def time_at(seconds):
    """Return the timestamp ``seconds`` after ``BASE_TIME``."""
    return BASE_TIME + timedelta(seconds=seconds)


def create_arrow_table(schema, records):
    """Build an Arrow table from dicts or tuples using the DDL ``schema``. Missing fields are null."""
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema))


def create_df(spark, schema, records):
    return spark.createDataFrame(create_arrow_table(schema, records))


def make_event(seconds, **overrides):
    """Build a synthetic sshd authentication failure in the syslog store's format, with optional field overrides."""
    defaults = {
        "sender_ip": "10.0.0.1",
        "host": "srv1",
        "program": "sshd",
        "authentication": "failure",
        "rhost": "192.0.2.1",
        "user_name": "alice",
        "parse_failed": False,
    }
    return defaults | {"ts": time_at(seconds)} | overrides


def add_sequential_ids(records, id_column="line_id"):
    return [{id_column: index} | record for index, record in enumerate(records)]


def create_events_df(spark, records):
    return create_df(spark, schemas.SYSLOG_EVENTS, add_sequential_ids(records))


def to_sorted_tuples(table):
    """Convert an Arrow table to sorted tuples, with timestamps in UTC."""
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sort_nulls_first(zip(*(column.to_pylist() for column in columns)))


def sort_nulls_first(records):
    """Sort tuples in ascending order with nulls first."""
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def rows(df, *columns):
    """Collect the given columns of a DataFrame (all by default) as sorted tuples."""
    return to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def assert_same_rows(actual, expected):
    """Assert that two sorted lists of tuples are equal within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


def sql(data_dir, query):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(query).to_arrow_table()


def get_physical_plan(df):
    """Return the DataFrame's formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def list_data_files(directory):
    return sorted(Path(directory).rglob("part-*"))
