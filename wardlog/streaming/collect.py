"""Ingest plain text files into a feed, for collectors that do not assign line IDs."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    lit,
    monotonically_increasing_id,
    split,
    url_decode,
)
from pyspark.sql.types import StructType

from wardlog.cluster import files
from wardlog.cluster.files import ManagedDirectory
from wardlog.sources.feeds import Feed
from wardlog.streaming.stream import Batch, Carry, Stream


def collect_stream(
    spark: SparkSession, input_dir: str, feed: Feed, landing_dir: str
) -> Stream:
    """Build a stream that lands each line of the text files under ``input_dir`` exactly once, with a new ID.

    Input files must be fully written, and ``feed`` must be the raw syslog or Windows document feed. A line's
    arrival time is its file's modification time, and its sender is the name of the file's parent directory.
    """
    checkpoint = f"{landing_dir}/_checkpoint"
    id_state = Carry(spark, checkpoint, "first_free BIGINT")
    id_column, *data_columns = StructType.fromDDL(feed.schema).names
    received_at = col("_metadata.file_modification_time")
    line = col("value")
    sender = url_decode(element_at(split("_metadata.file_path", "/"), -2))
    column_exprs = {
        "ts": received_at,
        "collected_at": received_at,
        "sender_ip": sender,
        "message": line,
        "payload": line,
    }
    text_df = spark.readStream.text(input_dir, recursiveFileLookup=True)

    def write_batch(batch: Batch) -> None:
        (start_id,) = id_state.left_for(batch).first() or (0,)
        batch_path = f"{landing_dir}/{batch.number:012d}"
        # A retry could assign different IDs, so publish each batch atomically and never rewrite it.
        if not files.exists(spark, batch_path):
            line_id = (monotonically_increasing_id() + start_id).alias(id_column)
            staging_dir = ManagedDirectory(spark, landing_dir, "_draft")
            batch.rows.select(line_id, *data_columns).write.mode("append").parquet(
                staging_dir.path
            )
            staging_dir.publish(batch_path)
        next_id = coalesce(F.max(id_column) + 1, lit(start_id))
        id_state.leave(
            batch, feed.read(spark, batch_path).select(next_id.alias("first_free"))
        )

    return Stream(
        text_df.select(*(column_exprs[name].alias(name) for name in data_columns)),
        write_batch,
        checkpoint,
    )
