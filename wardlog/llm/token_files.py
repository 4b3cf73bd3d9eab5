"""Read and write token ids as ORC files sorted by document id.

A token dataset contains ``shards``, ORC files range-partitioned by ``doc_id``, and a ``manifest`` with
each shard's offset in the global token stream. Token ids are stored as integer arrays, which ORC
run-length encodes. Spark reads a file's stripes in parallel, and a filter on ``doc_id`` prunes files
and stripes using their statistics, and row groups using the row index and its Bloom filters.
"""

import os
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from wardlog.cluster.session import configured
from wardlog.llm.corpus import (
    SLICE_BYTES,
    iter_with_memory_release,
    iter_text_slices,
    select_texts,
)
from wardlog.llm.piece_encoder import PieceEncoder
from wardlog.operators.joins import lookup_join

_SHARD_SCHEMA = (
    "doc_id BIGINT, shard INT, offset BIGINT, n_tokens BIGINT, ids ARRAY<INT>"
)
_MANIFEST_SCHEMA = "shard INT, first_doc_id BIGINT, last_doc_id BIGINT, n_tokens BIGINT, shard_start BIGINT"
# Each batch is held twice in JVM off-heap memory and once in the worker. Size batches to fit in one slice.
_SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES * 3 // 4)
}


@dataclass(frozen=True)
class OrcLayout:
    """ORC file layout settings. If ``shards`` is unset, the shuffle partitioning determines the shard count."""

    shards: int | None = None
    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01

    def writer_options(self) -> dict[str, str]:
        return {
            "compression": "zstd",
            "orc.compression.zstd.level": "1",
            # Format version 0.12 uses the more compact RLEv2 integer encoding.
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(self.rows_per_index_entry),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.rows_per_index_entry),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize every document, append ``end_id`` to each and write a new token dataset to ``path``.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file on the driver; no special tokens are added.
    An empty text is encoded as just ``end_id``. Duplicate rows are preserved. The manifest is written
    last, so its presence marks the dataset as complete.
    """
    spark = docs.sparkSession
    # Workers reuse the broadcast encoder across tasks, which preserves its cache of encoded pieces.
    broadcast_encoder = spark.sparkContext.broadcast(
        PieceEncoder(Tokenizer.from_file(tokenizer_path))
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark allocates one core per task, so disable the tokenizer's own parallelism.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = broadcast_encoder.value
        shard = TaskContext.get().partitionId()
        shard_offset = 0
        for batch in iter_text_slices(batches):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard, np.int32),
                    "offset": shard_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
                }
            )
            shard_offset += len(ids)

    partition_args = [layout.shards, "doc_id"] if layout.shards else ["doc_id"]
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(*partition_args)
        .sortWithinPartitions("doc_id", "text")
    )
    with configured(spark, _SMALL_ARROW_BATCH_CONF):
        sorted_docs.mapInArrow(encode_partition, _SHARD_SCHEMA).write.options(
            **layout.writer_options()
        ).orc(f"{path}/shards")
    _build_manifest(_read_shards(spark, path)).write.orc(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``shard`` with its ``doc_id`` range, ``n_tokens`` and global token offset."""
    return spark.read.schema(_MANIFEST_SCHEMA).orc(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for each document."""
    joined = lookup_join(
        _read_shards(spark, path),
        read_manifest(spark, path).select("shard", "shard_start"),
        ["shard"],
    )
    return joined.select(
        "doc_id", (col("shard_start") + col("offset")).alias("start"), "n_tokens", "ids"
    )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def compute_checksums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_with_memory_release(batches):
            values = batch["ids"].values.to_numpy().astype("<i4", copy=False)
            checksums = [
                zlib.crc32(values[start:stop])
                for start, stop in pairwise(batch["ids"].offsets.to_pylist())
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    return tokens.mapInArrow(
        compute_checksums, f"{tokens.drop('ids').schema.toDDL()}, ids_crc32 BIGINT"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).orc(f"{path}/shards")


def _build_manifest(shards: DataFrame) -> DataFrame:
    """Build the manifest without reading ``ids``. The unpartitioned window only sees one row per file."""
    shard_stats = shards.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return shard_stats.withColumn(
        "shard_start", F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    )
