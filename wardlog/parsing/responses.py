"""Parsing of saved search engine responses to the rule queries: nested aggregation buckets with counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from wardlog.operators.frames import with_columns_evaluated_once
from wardlog.parsing.documents import (
    as_integer,
    as_text,
    elements,
    member,
    members,
    with_document,
)

# JSON path to each rule's host buckets, relative to "aggregations".
HOST_BUCKET_PATHS = {"ssh": "ssh.buckets", "usb": "uniq_host.buckets"}


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Deduplicate responses and add their host ``buckets``, which is null if a response cannot be parsed."""
    parsed_df = with_document(responses_df.distinct(), "body", ["aggregations"])
    buckets_by_rule = (
        when(
            col("rule_name") == rule,
            elements(member(col("document.aggregations"), path)),
        )
        for rule, path in HOST_BUCKET_PATHS.items()
    )
    return with_columns_evaluated_once(
        parsed_df, buckets=coalesce(*buckets_by_rule)
    ).drop("document")


def explode_host_buckets(parsed_df: DataFrame) -> DataFrame:
    """Return one row per host bucket, numbered from 1, with its IP address buckets as ``connections``."""

    def to_connection(ip_bucket: Column) -> Column:
        event_count = as_integer(ip_bucket["doc_count"], "bigint")
        return struct(
            as_text(ip_bucket["key"]).alias("rhost"), event_count.alias("event_count")
        )

    response_cols = ("response_id", "rule_name", "ts")
    host_buckets = transform(
        "buckets", lambda bucket: members(bucket, "key", "doc_count", "uniq_ips")
    )
    host_bucket = col("bucket")
    ip_buckets = elements(member(host_bucket["uniq_ips"], "buckets"))
    ip_counts = transform(
        ip_buckets, lambda ip_bucket: members(ip_bucket, "key", "doc_count")
    )
    return parsed_df.select(
        *response_cols, posexplode(host_buckets).alias("index", "bucket")
    ).select(
        *response_cols,
        (col("index") + 1).alias("host_pos"),
        as_text(host_bucket["key"]).alias("host"),
        as_integer(host_bucket["doc_count"], "bigint").alias("doc_count"),
        transform(ip_counts, to_connection).alias("connections"),
    )


def flatten_buckets(parsed_df: DataFrame) -> DataFrame:
    """Return one row per bucket: the host bucket at ``remote_pos`` 0, then its IP address buckets from 1."""
    host_entry = struct(
        lit(None).cast("string").alias("rhost"), col("doc_count").alias("event_count")
    )
    entries = concat(array(host_entry), coalesce("connections", array()))
    return (
        explode_host_buckets(parsed_df)
        .select("*", posexplode(entries).alias("remote_pos", "entry"))
        .select(
            "response_id",
            "host_pos",
            "remote_pos",
            "rule_name",
            "ts",
            "host",
            "entry.rhost",
            col("entry.event_count").alias("doc_count"),
        )
    )
