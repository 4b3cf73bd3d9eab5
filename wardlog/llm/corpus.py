"""Helpers for selecting, sampling and computing per-text metrics over a document table."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlog.cluster.scratch import Staged, stage
from wardlog.operators.joins import fits_broadcast

# Bytes of text a task processes at a time. Bounds memory usage regardless of Spark's batch size.
SLICE_BYTES = 4 << 20


def select_texts(docs: DataFrame, *extra_cols) -> DataFrame:
    """Select ``doc_id``, ``text`` (never null) and ``extra_cols`` for every document."""
    valid_docs = docs.where(isnotnull("doc_id"))
    return valid_docs.select(
        col("doc_id").cast("long"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        *extra_cols
    )


def select_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return each row of ``docs``, unchanged, once per occurrence of its ``doc_id`` in ``ids``.

    Documents are joined only against ids that do not occur exactly once. If those are few enough to
    broadcast, no text is shuffled.
    """
    valid_docs = docs.where(isnotnull("doc_id"))
    occurrences = ids.select("doc_id", lit(1).alias("times")).union(
        valid_docs.select("doc_id", lit(0))
    )
    id_counts = occurrences.groupBy("doc_id").agg(
        F.sum("times").cast("int").alias("times")
    )
    count_overrides = stage(id_counts.where(col("times") != 1))
    lookup = (
        broadcast(count_overrides.rows)
        if fits_broadcast(count_overrides)
        else count_overrides.rows
    ).alias("listed")
    joined = valid_docs.alias("docs").join(
        lookup, col("docs.doc_id") == col("listed.doc_id"), "left"
    )
    return joined.select(
        inline(array_repeat(struct("docs.*"), coalesce("listed.times", lit(1))))
    )


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``ids`` on ``doc_id``. If the ids can be broadcast, no text is shuffled."""
    excluded_ids = stage(ids.select("doc_id").distinct())
    lookup = (
        broadcast(excluded_ids.rows)
        if fits_broadcast(excluded_ids)
        else excluded_ids.rows
    )
    return docs.where(isnotnull("doc_id")).join(
        lookup, docs["doc_id"] == lookup["doc_id"], "anti"
    )


def hash_sample(rows: DataFrame, keys: Sequence[str], max_rows: int) -> Staged:
    """Return a deterministic sample of up to ``max_rows`` rows: those with the smallest hashes of ``keys``.

    ``keys`` must be unique. A plain top-k would send ``max_rows`` rows from every partition to a single
    task, so a hash threshold first prefilters to about twice ``max_rows`` in total. The threshold is
    raised if too few rows pass, so the result is the same.
    """
    key_hash = xxhash64(*keys)
    with stage(rows) as staged_df:
        fraction = 2 * max_rows / max(staged_df.count(), 1)
        while True:
            candidates = staged_df.where(key_hash / 2.0**64 + 0.5 <= fraction)
            if fraction >= 1 or candidates.count() >= max_rows:
                return stage(candidates.orderBy(key_hash, *keys).limit(max_rows))
            fraction *= 2


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> Staged:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``label`` columns. Null labels are ignored, and the maximum is used
    when a document has several.
    """
    corpus = select_texts(docs)
    valid_labels = labels.where(isnotnull("label")).join(corpus, "doc_id", "semi")
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    with hash_sample(doc_labels, ["doc_id"], max_rows) as sampled_labels:
        return stage(
            corpus.join(broadcast(sampled_labels), "doc_id").dropDuplicates(["doc_id"])
        )


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose ``sizes`` sum to at most ``limit`` plus the size of one element."""
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(sizes)])
        if stop > start
    )


def iter_with_memory_release(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a task's ``batches``, releasing unused worker memory to the OS before and after iterating.

    Spark reuses Python workers, and both Arrow and NumPy retain freed memory. Without this, a worker
    would hold the peak memory of earlier jobs throughout all later ones.
    """

    def release_memory() -> None:
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    release_memory()
    yield from batches
    release_memory()


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches`` with about ``limit`` bytes of ``text`` each. Texts are never split."""
    for batch in iter_with_memory_release(batches):
        for row_slice in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice]


def map_texts(
    rows: DataFrame,
    measure: Callable[[pa.RecordBatch], Sequence],
    columns: str,
    keep_text: bool = False,
) -> DataFrame:
    """Add ``columns`` (a DDL string), computed per batch by ``measure``. Drop ``text`` unless ``keep_text`` is set."""
    passthrough_schema = (rows if keep_text else rows.drop("text")).schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(columns)])
    arrow_schema = to_arrow_schema(schema)
    passthrough_cols = passthrough_schema.names

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *measure(batch)],
                schema=arrow_schema,
            )

    return rows.mapInArrow(process_batches, schema)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
