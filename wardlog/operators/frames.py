"""DataFrame helpers for schema alignment, unions, task sizing and caching."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, octet_length, struct, zeroifnull
from pyspark.sql.types import StructType

from wardlog.cluster.session import get_conf_bytes, configured

TASK_BYTES = 64 << 20

# Estimated in-memory size of a row excluding its strings, with headroom for parsed fields.
_BYTES_PER_ROW = 400

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Settings that cap a task's input size, each mapped to the estimated expansion of those bytes in memory.
_EXPANSION_FACTORS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8,
    "spark.sql.files.maxPartitionBytes": 2,
}


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, filling missing columns with nulls."""
    existing_columns = set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({f'`{field.name}`' if field.name in existing_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty, so it can prune joins and unions with it."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return conform_to_schema(spark.range(0), struct_type).limit(0)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which
    would rerun a regex or JSON parser for every downstream predicate. A generator blocks that
    pushdown, and a single-row generator stays inside whole-stage code generation.
    """
    struct_col = struct(*(expr.alias(name) for name, expr in columns.items()))
    return rows.select("*", inline(array(struct_col)))


def task_count(rows: DataFrame) -> int:
    """Scan ``rows`` once to estimate the number of partitions needed for about :data:`TASK_BYTES` each.

    Adaptive execution uses compressed sizes and never adds partitions, so its tasks grow with the input.
    Inputs that need more than one task get at least one per core.
    """
    string_sizes = (
        zeroifnull(octet_length(rows[i]))
        for i, (_, dtype) in enumerate(rows.dtypes)
        if dtype == "string"
    )
    (total_bytes,) = rows.select(
        zeroifnull(F.sum(sum(string_sizes, lit(_BYTES_PER_ROW))))
    ).first()
    if total_bytes <= TASK_BYTES:
        return 1
    return max(
        ceil(total_bytes / TASK_BYTES),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


@contextmanager
def bounded_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Temporarily cap scan and shuffle partition sizes so that larger ``inputs`` produce more tasks.

    Unlike a repartition, this lets map-side aggregation reduce a hot key before the shuffle.
    It changes session-wide settings, so enter it before starting threads, not only inside them.
    """
    spark = inputs[0].sparkSession
    num_tasks = max(map(task_count, inputs))
    limits = {
        name: TASK_BYTES // expansion for name, expansion in _EXPANSION_FACTORS.items()
    }
    settings = {
        name: str(limit)
        for name, limit in limits.items()
        if limit < get_conf_bytes(spark, name)
    }
    if num_tasks > int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        settings[_INITIAL_PARTITIONS_KEY] = str(num_tasks)
    with configured(spark, settings if num_tasks > 1 else {}):
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
